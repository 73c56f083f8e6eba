"""Scoring message streams with a saved model.

The job reads a topic as a stream, decodes each record against the model's
input columns, scores every complete record and writes one JSON message per
scored record; records that cannot be scored are set aside with a reason.
The model is loaded once, before the query starts.  Mirror copies of a record
(same partition and offset) are dropped by the ranges of positions already taken,
so a record counts however late it arrives.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from pricecast.functions.codec import encode_json
from pricecast.operators.metrics import error_percentage, signed_error
from pricecast.operators.model import model_features, score
from pricecast.operators.requests import (
    complete,
    decode_requests,
    first_missing_reason,
    validation_reasons,
)
from pricecast.session import path_exists
from pricecast.sources.messages import MESSAGE_SCHEMA, distinct_records, read_messages
from pricecast.sources.offsets import Start, is_reached, kept_offsets, start_offsets
from pricecast.streaming.batches import BACKLOG, batch_folder, read_batches, write_batch
from pricecast.streaming.positions import TakenPositions, position_ranges

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)


@dataclass
class ScoringJob:
    """A stream scoring job: what to decode, how to score, where to write.

    ``key_name`` names the decoded record key.  ``carry`` lists extra JSON
    fields decoded and written through (for instance an id and a label).
    ``labelled`` adds ``predicted_price``, ``error`` and ``error_percentage``
    against ``actual_price`` instead of a plain ``prediction``.  ``progress``
    is a folder for the log of finished micro-batches.  ``tell_source`` adds
    to each message whether the stream or a batch over its backlog wrote it.
    Every message names the ``partition`` and ``offset`` of its record, so that
    readers can tell results that were written again.
    """

    model: PipelineModel
    sink: str
    quarantine: str | None = None
    progress: str | None = None
    key_name: str = "market"
    carry: Sequence[tuple[str, str]] = ()
    labelled: bool = False
    on_invalid: str = "skip"
    topic: str = "predictions"
    non_negative: Sequence[str] | None = None
    tell_source: bool = False
    features: list[str] = field(init=False)

    def __post_init__(self) -> None:
        if self.on_invalid not in ("skip", "error"):
            raise ValueError("on_invalid must be 'skip' or 'error'")
        self.features = model_features(self.model)

    # -- plan pieces ------------------------------------------------------

    def decode(self, messages: DataFrame) -> DataFrame:
        """Decoded records; a batch is freed of mirror copies, a stream still holds them.

        Only records that cannot be scored keep their text.
        """
        decoded = decode_requests(
            messages, self.features, list(self.carry), key_name=self.key_name, with_text=True, dedupe=False
        )
        decoded = decoded.withColumn("text", F.when(~complete(self.features), F.col("text")))
        return decoded if messages.isStreaming else distinct_records(decoded)

    def output_rows(self, decoded: DataFrame, model: PipelineModel | None = None) -> DataFrame:
        """Scored rows of the complete records, as flat columns; ``model`` stands in for the job's own."""
        ok = decoded.filter(complete(self.features))
        base = ["partition", "offset", "timestamp", self.key_name]
        carried = [name for name, _ in self.carry]
        scored = score(model or self.model, ok, keep=[*base, *self.features, *carried])
        if not self.labelled:
            return scored
        actual, predicted = F.col("actual_price"), F.col("prediction")
        return scored.select(
            *base,
            *[c for c in carried if c != "actual_price"],
            actual.alias("actual_price"),
            predicted.alias("predicted_price"),
            signed_error(actual, predicted).alias("error"),
            error_percentage(actual, predicted).alias("error_percentage"),
        )

    def messages(self, rows: DataFrame, source: str = "stream") -> DataFrame:
        """Output rows as topic records: the key, and one JSON value per row."""
        if self.tell_source:
            rows = rows.withColumn("source", F.lit(source))
        fields = [c for c in rows.columns if not self.labelled or c not in ("timestamp", self.key_name)]
        doubles = [f.name for f in rows.schema.fields if isinstance(f.dataType, T.DoubleType)]
        return rows.select(
            F.col(self.key_name).cast("binary").alias("key"),
            encode_json(fields, doubles).cast("binary").alias("value"),
            F.lit(self.topic).alias("topic"),
            "partition",
            "offset",
            "timestamp",
            F.lit(0).alias("timestampType"),
        )

    def skipped(self, decoded: DataFrame) -> DataFrame:
        """Records set aside: with ``non_negative`` every failing input, else the first."""
        if self.non_negative is not None:
            reasons = validation_reasons(self.features, self.non_negative)
            return (
                decoded.select("partition", "offset", reasons.alias("reasons"))
                .filter(F.size("reasons") > 0)
            )
        return decoded.filter(~complete(self.features)).select(
            "partition",
            "offset",
            "timestamp",
            first_missing_reason(self.features).alias("reason"),
            F.col("text").alias("value"),
        )

    def finished(self, decoded: DataFrame, batch_id: int) -> DataFrame:
        """The ranges of offsets that a micro-batch read, with the present time."""
        return position_ranges(decoded).select(
            F.lit(batch_id).cast("bigint").alias("batch_id"),
            "partition",
            F.col("first").alias("first_offset"),
            F.col("last").alias("last_offset"),
            F.current_timestamp().alias("processed_at"),
        )

    # -- running ------------------------------------------------------------

    def process_batch(self, batch: DataFrame, batch_id: int, taken: TakenPositions | None = None) -> None:
        """Write one micro-batch's outputs; with ``taken``, only of records not taken before."""
        batch = (taken.new_records(batch, batch_id) if taken else batch).persist()
        try:
            if batch.isEmpty():
                return
            if self.on_invalid == "error":
                batch.filter(~complete(self.features)).select(
                    F.raise_error(
                        F.concat(
                            F.lit("record cannot be scored: partition "),
                            F.col("partition").cast("string"),
                            F.lit(" offset "),
                            F.col("offset").cast("string"),
                        )
                    )
                ).collect()
            write_batch(self.messages(self.output_rows(batch)), self.sink, batch_id)
            if self.quarantine:
                write_batch(self.skipped(batch), self.quarantine, batch_id)
            if taken:
                taken.take(batch, batch_id)
            if self.progress:
                write_batch(self.finished(batch, batch_id), self.progress, batch_id)
        finally:
            batch.unpersist()

    def start(
        self,
        spark: SparkSession,
        source: str,
        checkpoint: str,
        *,
        kafka_servers: str | None = None,
        starting: Start = "earliest",
        fail_on_data_loss: bool = True,
        max_per_trigger: int | None = None,
        available_now: bool = True,
        query_name: str | None = None,
        dedupe: bool | None = None,
    ) -> StreamingQuery:
        """Start the streaming query; it resumes from ``checkpoint`` when one exists.

        The first time it reads from ``starting`` on: ``earliest``, ``latest``, a
        time, or an offset for each partition.

        Copies of a record are dropped for a mirror folder and not for Kafka,
        where no two records share a position; ``dedupe`` overrules that.
        """
        stream = read_messages(
            spark,
            source,
            stream=True,
            kafka_servers=kafka_servers,
            starting=starting,
            max_per_trigger=max_per_trigger,
            fail_on_data_loss=fail_on_data_loss,
            checkpoint=checkpoint,
        )
        dedupe = kafka_servers is None if dedupe is None else dedupe
        taken = TakenPositions(f"{checkpoint}/positions") if dedupe else None
        writer = self.decode(stream).writeStream.foreachBatch(
            lambda batch, batch_id: self.process_batch(batch, batch_id, taken)
        ).option("checkpointLocation", checkpoint)
        if query_name:
            writer = writer.queryName(query_name)
        if available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def score_backlog(
        self, spark: SparkSession, source: str, upto: Mapping[int, int], kafka_servers: str | None = None
    ) -> None:
        """Score in one batch, into the same sink, what lies before each partition's offset in ``upto``.

        Partitions that aren't named have no backlog.  A backlog that is written is
        not scored again.
        """
        if path_exists(spark, f"{batch_folder(self.sink, BACKLOG)}/_SUCCESS"):
            return
        older = read_messages(spark, source, kafka_servers=kafka_servers).filter(~is_reached(upto))
        decoded = self.decode(older).persist()
        try:
            if self.quarantine:
                write_batch(self.skipped(decoded), self.quarantine, BACKLOG)
            write_batch(self.messages(self.output_rows(decoded), BACKLOG), self.sink, BACKLOG)
        finally:
            decoded.unpersist()

    def take_over(
        self, spark: SparkSession, source: str, checkpoint: str, start: Start, *, kafka_servers: str | None = None, **options
    ) -> StreamingQuery:
        """Follow a topic from ``start`` on as a stream, and score everything before it in one batch.

        Both write to the same sink, and each record belongs to exactly one of them.
        The stream is started first, so new requests don't wait for the backlog.
        Called again after a stop, it carries on with what is left of either.
        ``options`` are those of :meth:`start`.
        """
        find = lambda: start_offsets(read_messages(spark, source, kafka_servers=kafka_servers), start)
        offsets = kept_offsets(spark, f"{checkpoint}/start", find)
        starting = offsets or "earliest"
        query = self.start(spark, source, checkpoint, kafka_servers=kafka_servers, starting=starting, **options)
        self.score_backlog(spark, source, offsets, kafka_servers)
        return query


def score_stream(
    messages: DataFrame,
    model: PipelineModel,
    key_name: str = "market",
    on_invalid: str = "skip",
    topic: str = "predictions",
    carry: Sequence[tuple[str, str]] = (),
    labelled: bool = False,
) -> DataFrame:
    """Score a message stream without state or side outputs: records in, JSON messages out.

    For any sink of :func:`pricecast.sources.messages.write_message_stream`,
    for instance from Kafka to Kafka; a record that the source delivers twice
    is scored twice.  ``skip`` drops records that cannot be scored; ``error``
    fails the query at the first one.  ``carry`` and ``labelled`` are those of
    :class:`ScoringJob`.
    """
    job = ScoringJob(
        model=model, sink="", key_name=key_name, on_invalid=on_invalid, topic=topic, carry=carry, labelled=labelled
    )
    decoded = job.decode(messages)
    if on_invalid == "error":
        reason = F.concat(
            F.lit("record cannot be scored: partition "),
            F.col("partition").cast("string"),
            F.lit(" offset "),
            F.col("offset").cast("string"),
        )
        decoded = decoded.withColumn(
            "_checked", F.when(~complete(job.features), F.raise_error(reason)).otherwise(F.lit(True))
        ).filter(F.col("_checked")).drop("_checked")
    return job.messages(job.output_rows(decoded))


def read_sink(spark: SparkSession, sink: str) -> DataFrame:
    """The records a scoring job wrote to a mirror folder, as topic records."""
    return read_batches(spark, sink, MESSAGE_SCHEMA)
