"""Idempotent per-micro-batch outputs.

``foreachBatch`` may run a micro-batch again after a failure, with the same
batch id and the same input.  Each output of a batch therefore goes to its own
folder named by the batch id and is written in overwrite mode: a retry
replaces its earlier attempt instead of adding to it.  Readers take the union
of the folders that completed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricecast.session import list_dir, path_exists

_PREFIX = "batch="


#: The batch of what a topic held before its stream began.
BACKLOG = "backlog"


def batch_folder(root: str, batch_id: int | str) -> str:
    """A micro-batch's folder, or that of a batch with a name of its own."""
    return f"{root.rstrip('/')}/{_PREFIX}{batch_id if isinstance(batch_id, str) else format(int(batch_id), '012d')}"


def write_batch(df: DataFrame, root: str, batch_id: int | str, fmt: str = "parquet") -> None:
    """Write one micro-batch's output, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").format(fmt).save(batch_folder(root, batch_id))


def completed_batches(spark: SparkSession, root: str) -> list[str]:
    """Folders of batches whose write finished, oldest first."""
    names = sorted(n for n in list_dir(spark, root) if n.startswith(_PREFIX))
    return [f"{root.rstrip('/')}/{n}" for n in names if path_exists(spark, f"{root.rstrip('/')}/{n}/_SUCCESS")]


def read_batches(spark: SparkSession, root: str, schema) -> DataFrame:
    """The union of all completed batches (empty with ``schema`` when none)."""
    folders = completed_batches(spark, root)
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)
