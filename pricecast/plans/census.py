"""Jobs over the census table: staging, publishing, the census model and batch scoring."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions.hashing import split_bucket
from pricecast.operators import model as ml
from pricecast.operators.joins import join_on_keys
from pricecast.operators.metrics import prediction_errors, regression_metrics
from pricecast.operators.ordering import with_sequence
from pricecast.operators.prepare import usable
from pricecast.operators.publish import publish_table
from pricecast.operators.split import keyed_split
from pricecast.plans.catalog import (
    CENSUS_FEATURES,
    CENSUS_FIT_BUCKETS,
    CENSUS_ID,
    CENSUS_LABEL,
    FOREST_SEED,
    SPLIT_SEED,
    TRAIN_BUCKETS,
)
from pricecast.plans.models import census_model, census_sets, streaming_set, train_census
from pricecast.session import content_signature, reliable_checkpoint, work_path
from pricecast.sources import files
from pricecast.sources.messages import mirror_layout, write_messages
from pricecast.sources.tables import read_table, table_path


log = logging.getLogger(__name__)


def _census(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "census_blocks")


def stage_census_sets(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Land the training and streaming sets as CSV (overwriting) and count them back."""
    census = _census(spark, tables_dir)
    target = folder or work_path(
        spark, "landing", f"census-{content_signature(spark, table_path(tables_dir, 'census_blocks'))}"
    )
    training, held_back = keyed_split(census, CENSUS_ID, SPLIT_SEED, TRAIN_BUCKETS)
    out = []
    for name, rows in (("train", training), ("stream", held_back)):
        path = f"{target}/{name}"
        files.write_csv(rows, path)
        back = files.read_landed_csv(spark, path, census.schema)
        out.append(
            back.agg(
                F.count(F.lit(1)).alias("n_rows"), F.countDistinct(CENSUS_ID).alias("n_blocks")
            ).select(F.lit(name).alias("set_name"), "n_rows", "n_blocks")
        )
    return out[0].unionByName(out[1])


def census_request_messages(census: DataFrame) -> DataFrame:
    """The streaming set as labelled request messages: ``id`` and JSON ``value``.

    Rows are numbered from 0 in ``block_id`` order; the target travels as
    ``actual_price``.
    """
    return publish_table(streaming_set(census), CENSUS_FEATURES, CENSUS_LABEL, [CENSUS_ID])


def publish_census_requests(
    spark: SparkSession, tables_dir: str, sink: str | None = None, kafka_servers: str | None = None
) -> DataFrame:
    """Publish the census streaming set as request messages to a sink or a topic."""
    messages = census_request_messages(_census(spark, tables_dir))
    if kafka_servers:
        write_messages(messages.select(F.col("value")), sink or "census-requests", kafka_servers=kafka_servers)
        return messages
    target = sink or work_path(spark, "topics", "census-requests", uuid.uuid4().hex)
    write_messages(mirror_layout(messages, "census-requests", offset=F.col("id")), target)
    published = spark.read.parquet(target)
    return published.select(F.col("offset").alias("id"), F.col("value").cast("string").alias("value"))


def train_census_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The census training job: split counts and evaluation metrics; the model is saved."""
    result, rows = train_census(spark, tables_dir)
    fit = split_bucket(CENSUS_ID, SPLIT_SEED) < CENSUS_FIT_BUCKETS
    counts = rows.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(fit, 1)).alias("n_fit"),
        F.count(F.when(~fit, 1)).alias("n_eval"),
    )
    return join_on_keys(counts, result.metrics.select("rmse", "mae", "r2"), [], right_rows=1)


def holdout_metrics_by_district(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Census model RMSE, MAE and R-squared per district on its evaluation rows.

    The evaluation rows are the usable training-set rows held out from the
    fit; R-squared is null for a district whose targets do not vary.
    """
    _, _, eval_rows = census_sets(_census(spark, tables_dir))
    scored = ml.score(census_model(spark, tables_dir), eval_rows, keep=["district", CENSUS_LABEL])
    return regression_metrics(scored, CENSUS_LABEL, "prediction", by=["district"])


def census_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much the census model's error grows when one input is taken from the next block."""
    _, _, eval_rows = census_sets(_census(spark, tables_dir))
    inputs = [F.col(c).cast("double").alias(c) for c in (*CENSUS_FEATURES, CENSUS_LABEL)]
    rows = reliable_checkpoint(with_sequence(eval_rows.select(CENSUS_ID, *inputs), [CENSUS_ID], name="n"))
    following = rows.select(
        F.when(F.col("n") == 1, F.lit(rows.count())).otherwise(F.col("n") - 1).alias("n"),
        *[F.col(f).alias(f"next_{f}") for f in CENSUS_FEATURES],
    )
    # Each row once as it is (no feature named), and once per exchanged input.
    variants = [
        F.struct(
            F.lit(changed).alias("feature"),
            *[F.col(f"next_{f}" if f == changed else f).alias(f) for f in CENSUS_FEATURES],
            F.col(CENSUS_LABEL),
        )
        for changed in (None, *CENSUS_FEATURES)
    ]
    scored = ml.score(
        census_model(spark, tables_dir), rows.join(following, "n").select(F.inline(F.array(*variants))),
        keep=["feature", CENSUS_LABEL],
    )
    error = F.col("prediction") - F.col(CENSUS_LABEL)
    rmse = scored.groupBy("feature").agg(F.sqrt(F.avg(error * error)).alias("rmse"))
    before = rmse.filter("feature IS NULL").select(F.col("rmse").alias("rmse_before"))
    after = rmse.filter("feature IS NOT NULL").select("feature", F.col("rmse").alias("rmse_after"))
    return join_on_keys(after, before, [], right_rows=1).select(
        "feature", "rmse_before", "rmse_after", (F.col("rmse_after") - F.col("rmse_before")).alias("importance")
    )


def tune_census_forest(
    spark: SparkSession, tables_dir: str, depths: tuple[int, ...] = (5, 10), trees: tuple[int, ...] = (20, 100)
) -> DataFrame:
    """Cross-validated error of every depth and number of trees; the best forest is fitted and saved.

    Folds go by the block's bucket, so copies of a block are never on both sides.
    """
    _, fit_rows, eval_rows = census_sets(_census(spark, tables_dir))
    features = list(CENSUS_FEATURES)
    folded = fit_rows.select(*features, CENSUS_LABEL, (split_bucket(CENSUS_ID, SPLIT_SEED) % 3).alias("fold")).persist()
    runs = []
    for depth in depths:
        for n in trees:
            errors = []
            for fold in range(3):
                learned, measured = folded.filter(F.col("fold") != fold), folded.filter(F.col("fold") == fold)
                result = ml.train(learned, measured, features, CENSUS_LABEL, None, n, depth, FOREST_SEED)
                errors.append(result.metrics.first()["rmse"])
            runs.append((depth, n, sum(errors) / len(errors)))
    folded.unpersist()
    best = min(runs, key=lambda r: (r[2], r[0], r[1]))
    path = work_path(spark, "models", f"census-tuned-{uuid.uuid4().hex}")
    final = ml.train(fit_rows, eval_rows, features, CENSUS_LABEL, path, best[1], best[0], FOREST_SEED)
    log.info("tuned census forest %s at %s: %s", best[:2], path, final.metrics.first())
    return spark.createDataFrame(
        [(*r, r is best) for r in runs], "max_depth int, num_trees int, rmse double, is_best boolean"
    )


def batch_score_census(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the census streaming set in one batch, as result records."""
    model = census_model(spark, tables_dir)
    rows = streaming_set(_census(spark, tables_dir)).filter(usable(list(CENSUS_FEATURES)))
    scored = ml.score(model, rows, keep=[CENSUS_ID, CENSUS_LABEL])
    shaped = scored.select(
        CENSUS_ID,
        F.col(CENSUS_LABEL).alias("actual_price"),
        F.col("prediction").alias("predicted_price"),
    )
    return prediction_errors(shaped, keep=[CENSUS_ID])


# What the jobs above return, stated in SQL for DuckDB over the same tables.
_BUCKET = (
    "CAST(CAST(concat('0x', substr(md5(concat('42:', CAST(block_id AS VARCHAR))), 1, 8)) "
    "AS BIGINT) % 100 AS INTEGER)"
)

STAGE_CENSUS_SETS_SQL = f"""
SELECT CASE WHEN {_BUCKET} < 80 THEN 'train' ELSE 'stream' END AS set_name,
       count(*) AS n_rows, count(DISTINCT block_id) AS n_blocks
FROM census_blocks GROUP BY 1"""
