"""From raw documents to a tokenised training corpus.

``STAGES`` are applied in order.  Each is called with the session, the documents the
stage before it kept and the folder of the tables, and returns what it keeps.  Every
stage's result is written as Parquet and read again, so a lost executor never reaches
further back than one stage.  Rows keep all their columns whatever they are called.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.llm import bpe, language, mixing, simhash, toxicity
from pricecast.llm.text import word_count
from pricecast.session import delete_folder, reliable_checkpoint, work_path
from pricecast.sources.tables import read_table


def _beside(docs: DataFrame, *columns) -> DataFrame:
    """The whole row as ``document`` next to the columns that a decision needs."""
    return docs.select(*columns, F.struct("*").alias("document"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep what isn't toxic; documents without text are kept."""
    model = toxicity.fit_on_labels(spark, sf_dir)
    scored = toxicity.with_toxicity(_beside(docs, "text"), model)
    return scored.filter(F.col("toxicity") < toxicity.TOXIC_SCORE).select("document.*")


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts whose language is certain enough; texts without a letter go."""
    model = language.fit_on_learnable(spark, sf_dir)
    return language.with_language(_beside(docs, "text"), model).filter("language.accepted").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates.

    Repeated rows count once.  Rows are told apart by their contents, so that
    different ones may share an id or have none; those without come last.
    """
    names = [F.col(f"`{c}`") for c in docs.columns]
    row = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        F.coalesce("doc_id", F.lit(0)).alias("id"),
        F.xxhash64(*names, *[c.isNull() for c in names]).alias("contents"),
    )
    groups = simhash.near_duplicate_groups(docs.select(row.alias("doc_id"), "text"))
    first = groups.select(F.col("component_id").alias("row")).distinct()
    return _beside(docs, row.alias("row")).join(first, "row", "left_semi").select("document.*").distinct()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of all words."""
    sized = _beside(docs, "doc_id", "source", word_count(F.col("text")).alias("size"))
    sizes = reliable_checkpoint(sized.drop("document"))
    mixed = mixing.with_copies(sized, mixing.mixing_plan(sizes, mixing.cycling_weights(docs)))
    repeated = mixed.filter("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    return repeated.select("document.*")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every text, with the columns that describe it."""
    pieces = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.MULTILINGUAL_RANKS))
    return bpe.with_tokens(docs, pieces).select("doc_id", "lang", "source", "tokens")


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the tokenised corpus."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    before = None
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        if before:
            delete_folder(spark, f"{folder}/{before}")
        before = name
    return docs
