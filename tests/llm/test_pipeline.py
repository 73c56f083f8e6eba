import corpus_pipeline
from pyspark.sql import functions as F

from pricecast.llm import toxicity


def test_stages_keep_clean_documents_and_their_columns(spark, sf001):
    # Rows made up for the test: missing values, copies, an unknown language and columns named like the stages' own.
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    odd = [(-1, None, "en", "src0", None), (-2, "", None, None, 0), (-3, "12 34", "en", "src1", 5), (-4, "", "de", "src1", 0)]
    docs = documents.union(spark.createDataFrame(odd, documents.schema)).union(documents.filter("doc_id = 3"))
    for name in ("toxicity", "language", "size", "copies", "document", "simhash", "tokens"):
        docs = docs.withColumn(name, F.lit("own"))
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        docs = kept.checkpoint()
        now = docs.count()
        assert now > 0.6 * before and docs.filter("size = 'own' AND copies = 'own'").count() == now
        if name == "near_duplicates":
            assert docs.select("doc_id").distinct().count() == now
        before = now
    tokens = corpus_pipeline.tokenize(spark, docs, sf001)
    assert tokens.count() == before and tokens.filter("size(tokens) = 0").count() == 0
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents.limit(0), sf001).count() == 0


def test_the_whole_run(spark, sf0001):
    corpus = corpus_pipeline.run(spark, sf0001)
    assert corpus.columns == ["doc_id", "lang", "source", "tokens"] and corpus.count() > 100
    toxic = toxicity.score_toxicity(spark, sf0001).filter("predicted = 1").select("doc_id")
    assert corpus.join(toxic, "doc_id").count() == 0


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    story, other = " ".join(f"word{i}" for i in range(300)), " ".join(f"thing{i * 7}" for i in range(300))
    rows = [(1, story), (2, story), (2, other), (None, story), (None, "a b c d " * 50), (None, "a b c d  " * 50)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text[:5]) for r in kept) == [(0, "a b c"), (1, "word0"), (2, "thing")]
