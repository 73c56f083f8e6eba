"""Streaming jobs: scoring request topics and keeping the monitors current.

Each job runs its query over the whole topic (``availableNow``) into fresh
folders under the session's work folder, waits for it, and returns what the
sink or the monitor state then holds.  The same query objects run forever on
a live topic by starting them without ``available_now``.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricecast.functions.codec import decode_json
from pricecast.operators.feed import kept_predictions
from pricecast.operators.results import TO_THOUSANDS, scaled_abs_error, valid_results
from pricecast.plans.catalog import (
    CENSUS_NON_NEGATIVE,
    FEED_NAMES,
    FEED_ROWS,
    LISTING_FEATURES,
    RECENT_ROWS,
)
from pricecast.plans.census import census_request_messages
from pricecast.plans.models import census_model, listing_model
from pricecast.session import work_path
from pricecast.sources.messages import ARRIVAL_ORDER, mirror_layout, write_messages
from pricecast.sources.tables import read_table, table_path
from pricecast.streaming import summaries
from pricecast.streaming.monitors import RecentState, start_monitor
from pricecast.streaming.scoring import ScoringJob, read_sink

#: Census requests from this time on are followed as a stream.
TAKE_OVER_AT = datetime(2026, 5, 1, tzinfo=timezone.utc)

CENSUS_CARRY = (("id", "bigint"), ("actual_price", "double"))
RESULT_FIELDS = (
    ("id", "bigint"),
    ("actual_price", "double"),
    ("predicted_price", "double"),
    ("error", "double"),
    ("error_percentage", "double"),
)


def _run_dir(spark: SparkSession, name: str) -> str:
    return work_path(spark, "streams", name, uuid.uuid4().hex)


def _await(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# ------------------------------------------------------------------ scoring


def listing_scoring_job(spark: SparkSession, tables_dir: str, folder: str, on_invalid: str = "skip") -> ScoringJob:
    return ScoringJob(
        model=listing_model(spark, tables_dir),
        sink=f"{folder}/sink",
        quarantine=f"{folder}/skipped",
        progress=f"{folder}/progress",
        key_name="market",
        on_invalid=on_invalid,
        topic="price-predictions",
    )


def census_scoring_job(spark: SparkSession, tables_dir: str, folder: str, **options) -> ScoringJob:
    return ScoringJob(
        model=census_model(spark, tables_dir),
        sink=f"{folder}/sink",
        quarantine=f"{folder}/rejected",
        key_name="district",
        carry=CENSUS_CARRY,
        labelled=True,
        topic="price-results",
        non_negative=CENSUS_NON_NEGATIVE,
        **options,
    )


def listing_predictions(sink_records: DataFrame) -> DataFrame:
    """Scored listing records read back from a prediction sink."""
    fields = [(f, "double") for f in LISTING_FEATURES] + [("prediction", "double")]
    decoded = decode_json(
        sink_records,
        fields,
        keep=["partition", "offset", "timestamp", F.col("key").cast("string").alias("market")],
        object_flag=None,
    )
    return decoded.select("partition", "offset", "timestamp", "market", *LISTING_FEATURES, "prediction")


def census_results(sink_records: DataFrame) -> DataFrame:
    """Result records read back from a result sink."""
    decoded = decode_json(
        sink_records, RESULT_FIELDS, keep=["partition", "offset", "timestamp"], object_flag=None
    )
    return decoded.select("partition", "offset", "id", "actual_price", "predicted_price", "error", "error_percentage")


def score_listing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the listing request topic as a stream and return the prediction messages."""
    folder = _run_dir(spark, "score-listing")
    job = listing_scoring_job(spark, tables_dir, folder)
    _await(job.start(spark, table_path(tables_dir, "listing_requests"), f"{folder}/checkpoint"))
    return listing_predictions(read_sink(spark, job.sink))


def score_census_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the labelled census request topic as a stream and return the result records."""
    folder = _run_dir(spark, "score-census")
    job = census_scoring_job(spark, tables_dir, folder)
    _await(job.start(spark, table_path(tables_dir, "census_requests"), f"{folder}/checkpoint"))
    return census_results(read_sink(spark, job.sink))


def take_over_census_topic(spark: SparkSession, tables_dir: str, start: datetime = TAKE_OVER_AT) -> DataFrame:
    """Score the census topic's backlog in one batch and follow what came since ``start`` as a stream.

    Returns the results of both from their one result topic; ``source`` tells them apart.
    """
    folder = _run_dir(spark, "take-over-census")
    job = census_scoring_job(spark, tables_dir, folder, tell_source=True)
    _await(job.take_over(spark, table_path(tables_dir, "census_requests"), f"{folder}/checkpoint", start))
    fields = (("source", "string"), *RESULT_FIELDS)
    results = decode_json(read_sink(spark, job.sink), fields, keep=["partition", "offset"], object_flag=None)
    return results.select("partition", "offset", *[name for name, _ in fields])


def replay_census_streaming_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the census streaming set to a topic, score it as a stream, collect the results."""
    folder = _run_dir(spark, "replay-census")
    messages = census_request_messages(read_table(spark, tables_dir, "census_blocks"))
    topic = f"{folder}/topic"
    write_messages(mirror_layout(messages, "census-requests", offset=F.col("id")), topic)
    job = census_scoring_job(spark, tables_dir, folder)
    _await(job.start(spark, topic, f"{folder}/checkpoint"))
    results = census_results(read_sink(spark, job.sink))
    return results.select("id", "actual_price", "predicted_price", "error", "error_percentage")


# ----------------------------------------------------------------- monitors


def prediction_rows(stream: DataFrame, dedupe: bool = False) -> DataFrame:
    """Kept prediction records shaped for the price and feed monitors."""
    return kept_predictions(stream, LISTING_FEATURES, FEED_NAMES, dedupe=dedupe)


def result_rows(stream: DataFrame, dedupe: bool = False) -> DataFrame:
    """Valid result records shaped for the error monitors."""
    valid = valid_results(stream, dedupe=dedupe)
    return valid.select(
        *ARRIVAL_ORDER,
        "district",
        "id",
        (F.col("actual_price") * TO_THOUSANDS).alias("actual_k"),
        (F.col("predicted_price") * TO_THOUSANDS).alias("predicted_k"),
        scaled_abs_error(F.col("error")).alias("abs_error_k"),
        scaled_abs_error(F.col("error")).alias("scaled_error"),
    )


def price_state(checkpoint: str, by=()) -> RecentState:
    """Price and feed monitor state, kept inside the stream's checkpoint folder."""
    return RecentState(f"{checkpoint}/monitor", ["price", "features", "epoch_ms"], n=RECENT_ROWS, by=by)


def error_state(checkpoint: str, by=()) -> RecentState:
    """Error monitor state, kept inside the stream's checkpoint folder."""
    return RecentState(
        f"{checkpoint}/monitor", ["id", "actual_k", "predicted_k", "abs_error_k", "scaled_error"], n=RECENT_ROWS, by=by
    )


def _monitor(spark, source, folder, make_state, prepare, by=()) -> RecentState:
    checkpoint = f"{folder}/checkpoint"
    state = make_state(checkpoint, by)
    _await(start_monitor(spark, source, checkpoint, state, prepare))
    return state


def monitor_price_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the dashboard price summary current over the prediction topic."""
    folder = _run_dir(spark, "monitor-price")
    state = _monitor(spark, table_path(tables_dir, "prediction_messages"), folder, price_state, prediction_rows)
    return summaries.price_summary(spark, state)


def monitor_price_feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the 50 newest feed records current over the prediction topic."""
    folder = _run_dir(spark, "monitor-feed")
    state = _monitor(spark, table_path(tables_dir, "prediction_messages"), folder, price_state, prediction_rows)
    return summaries.newest_feed(spark, state, FEED_ROWS)


def monitor_price_stream_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each market's count and newest-100 price summary current."""
    folder = _run_dir(spark, "monitor-price-market")
    state = _monitor(
        spark, table_path(tables_dir, "prediction_messages"), folder, price_state, prediction_rows, ["market"]
    )
    return summaries.price_summary(spark, state)


def monitor_error_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep MAE, RMSE and samples over the newest 100 valid results current."""
    folder = _run_dir(spark, "monitor-error")
    state = _monitor(spark, table_path(tables_dir, "result_messages"), folder, error_state, result_rows)
    return summaries.error_summary(spark, state)


def monitor_error_series_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the error chart data (newest 100 valid results) current."""
    folder = _run_dir(spark, "monitor-error-series")
    state = _monitor(spark, table_path(tables_dir, "result_messages"), folder, error_state, result_rows)
    return summaries.error_series(spark, state)


def monitor_error_stream_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep each district's error summary current."""
    folder = _run_dir(spark, "monitor-error-key")
    state = _monitor(
        spark, table_path(tables_dir, "result_messages"), folder, error_state, result_rows, ["district"]
    )
    return summaries.error_summary(spark, state)


def _sink_glob(sink: str) -> str:
    return f"{sink}/batch=*/*.parquet"


def listing_stream_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score listing requests, then keep the price summary of the predictions current."""
    folder = _run_dir(spark, "listing-chain")
    job = listing_scoring_job(spark, tables_dir, folder)
    _await(job.start(spark, table_path(tables_dir, "listing_requests"), f"{folder}/score-checkpoint"))
    monitor_folder = f"{folder}/monitor"
    state = _monitor(spark, _sink_glob(job.sink), monitor_folder, price_state, prediction_rows)
    return summaries.price_summary(spark, state)


def labelled_stream_error_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score labelled census requests, then keep the error summary of the results current."""
    folder = _run_dir(spark, "census-chain")
    job = census_scoring_job(spark, tables_dir, folder)
    _await(job.start(spark, table_path(tables_dir, "census_requests"), f"{folder}/score-checkpoint"))
    monitor_folder = f"{folder}/monitor"

    state = _monitor(spark, _sink_glob(job.sink), monitor_folder, error_state, result_rows)
    return summaries.error_summary(spark, state)
