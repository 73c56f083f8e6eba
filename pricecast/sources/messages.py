"""Message topics: Kafka, or a folder that mirrors a topic's records.

A record has the columns of Spark's Kafka source: ``key`` and ``value``
(bytes), ``topic``, ``partition``, ``offset``, ``timestamp`` and
``timestampType``.  A mirror folder of Parquet files with those columns is
read the same way, in batch or as a stream, so every job runs unchanged on a
topic or on its landed copy.

A record is identified by ``(partition, offset)``.  A mirror may hold a
record twice; :func:`distinct_records` keeps one.  Producer retries sit at
new offsets and are separate records.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricecast.session import is_file
from pricecast.sources.offsets import Start, is_reached, kept_offsets, start_offsets

#: Arrival order of records: create time, then partition, then offset.
ARRIVAL_ORDER = ("timestamp", "partition", "offset")
RECORD_KEY = ("partition", "offset")

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)


def key_text(key: str | Column = "key") -> Column:
    """The record key as UTF-8 text; null when the producer sent none."""
    col = F.col(key) if isinstance(key, str) else key
    return col.cast("string")


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record ``(partition, offset)``.

    Copies of a record are identical in every column, so a plain hash
    ``distinct`` over the projected columns keeps exactly one of each.  Apply
    it after projecting to the needed columns, so the shuffle carries only
    those.
    """
    return df.distinct()


def kafka_options(
    servers: str,
    topic: str,
    starting: Start = "latest",
    max_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options of Spark's Kafka source for one topic.

    Offsets have to name every partition that the topic has.
    """
    opts = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if isinstance(starting, datetime):
        opts["startingTimestamp"] = str(int(starting.timestamp() * 1000))
        opts["startingOffsetsByTimestampStrategy"] = "latest"
    elif isinstance(starting, Mapping):
        opts["startingOffsets"] = json.dumps({topic: {str(p): o for p, o in starting.items()}})
    else:
        opts["startingOffsets"] = starting
    if max_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_per_trigger))
    return opts


def read_messages(
    spark: SparkSession,
    source: str,
    *,
    stream: bool = False,
    kafka_servers: str | None = None,
    starting: Start = "earliest",
    max_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
    checkpoint: str | None = None,
) -> DataFrame:
    """Read a topic as a batch or a stream, from ``starting`` on (see :func:`start_offsets`).

    With ``kafka_servers`` the ``source`` is a topic name read through Spark's
    Kafka source.  Otherwise ``source`` is a mirror folder (or file) of
    Parquet records; ``max_per_trigger`` then caps files per micro-batch, and
    the offsets that a stream starts at are kept in its ``checkpoint`` folder,
    so that it starts there again after a stop, whatever has arrived since.
    """
    if kafka_servers:
        opts = kafka_options(kafka_servers, source, starting, max_per_trigger, fail_on_data_loss)
        reader = spark.readStream if stream else spark.read
        if not stream:
            opts.pop("maxOffsetsPerTrigger", None)
            opts["endingOffsets"] = "latest"
        return reader.format("kafka").options(**opts).load()
    landed = spark.read.schema(MESSAGE_SCHEMA)
    find = lambda: start_offsets(landed.parquet(source), starting)
    kept = stream and checkpoint and starting != "earliest"
    offsets = kept_offsets(spark, f"{checkpoint}/start", find) if kept else find() if starting != "earliest" else {}
    if stream:
        reader = spark.readStream.schema(MESSAGE_SCHEMA)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", int(max_per_trigger))
        records = reader.parquet(_stream_path(spark, source))
    else:
        records = landed.parquet(source)
    return records.filter(is_reached(offsets)) if offsets else records


def _stream_path(spark: SparkSession, source: str) -> str:
    """A file stream needs a folder or a pattern; a single file becomes a pattern matching it."""
    if is_file(spark, source):
        head, _, name = source.rstrip("/").rpartition("/")
        return f"{head}/[{name[0]}]{name[1:]}"
    return source


def mirror_layout(
    messages: DataFrame,
    topic: str,
    offset: Column,
    partition: Column | None = None,
    timestamp: Column | None = None,
) -> DataFrame:
    """``key``/``value`` rows in the layout of a topic record, for a mirror folder.

    A broker assigns positions and create times itself; a mirror takes them
    from the given columns (the publish time when ``timestamp`` is omitted).
    """
    key = F.col("key") if "key" in messages.columns else F.lit(None)
    return messages.select(
        key.cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        (partition if partition is not None else F.lit(0)).cast("int").alias("partition"),
        offset.cast("bigint").alias("offset"),
        (timestamp if timestamp is not None else F.current_timestamp()).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def write_messages(
    messages: DataFrame,
    sink: str,
    *,
    kafka_servers: str | None = None,
    mode: str = "append",
) -> None:
    """Append messages to a Kafka topic (``key``/``value``) or to a mirror folder."""
    if kafka_servers:
        cols = [c for c in ("key", "value") if c in messages.columns]
        (
            messages.select(*[F.col(c).cast("string") for c in cols])
            .write.format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", sink)
            .save()
        )
        return
    messages.write.mode(mode).parquet(sink)


def write_message_stream(
    messages: DataFrame,
    sink: str,
    checkpoint: str,
    *,
    kafka_servers: str | None = None,
    fmt: str = "parquet",
    trigger: dict | None = None,
    query_name: str | None = None,
):
    """Append a streaming DataFrame of messages to a topic, a folder or the console.

    The query resumes from ``checkpoint``.  A Kafka sink is at-least-once; a
    file sink records committed files in its own log, so a restart adds no
    duplicates.  ``trigger`` takes the keyword of ``DataStreamWriter.trigger``
    (for example ``{"availableNow": True}`` or ``{"processingTime": "5 seconds"}``).
    """
    writer = messages.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if kafka_servers:
        cols = [c for c in ("key", "value") if c in messages.columns]
        writer = (
            messages.select(*[F.col(c).cast("string") for c in cols])
            .writeStream.outputMode("append")
            .option("checkpointLocation", checkpoint)
            .format("kafka")
            .option("kafka.bootstrap.servers", kafka_servers)
            .option("topic", sink)
        )
    elif fmt == "console":
        writer = writer.format("console").option("truncate", "false")
    else:
        writer = writer.format(fmt).option("path", sink)
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def run_for(query, seconds: float | None = None) -> bool:
    """Wait for a streaming query; stop it after ``seconds`` if it is still running.

    Returns whether the query ended by itself.
    """
    if seconds is None:
        query.awaitTermination()
        return True
    finished = bool(query.awaitTermination(seconds))
    if not finished:
        query.stop()
    return finished
