"""Small tables in a checkpoint folder, one version per micro-batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricecast.session import delete_folder, list_dir, path_exists


class VersionedFolder:
    """Versions named by batch id; a retried batch replaces its own."""

    def __init__(self, folder: str, prefix: str = "version") -> None:
        self.folder = folder.rstrip("/")
        self.prefix = prefix
        self._written: dict[int, str] = {}

    def path(self, batch_id: int) -> str:
        return f"{self.folder}/{self.prefix}={int(batch_id):012d}"

    def complete(self, spark: SparkSession, before: int | None = None) -> list[tuple[int, str]]:
        """(Batch id, path) of the newest complete version before a batch; empty if there is none."""
        numbers = [
            int(name.partition("=")[2])
            for name in list_dir(spark, self.folder)
            if name.startswith(f"{self.prefix}=") and name.partition("=")[2].isdigit()
        ]
        for batch_id in sorted(numbers, reverse=True):
            if (before is None or batch_id < before) and path_exists(spark, f"{self.path(batch_id)}/_SUCCESS"):
                return [(batch_id, self.path(batch_id))]
        return []

    def write(self, table: DataFrame, batch_id: int) -> None:
        table.write.mode("overwrite").parquet(self.path(batch_id))
        self._written[batch_id] = self.path(batch_id)

    def drop_before(self, spark: SparkSession, batch_id: int, keep: int) -> None:
        """Delete versions that this object wrote, but for the newest ``keep`` up to a batch."""
        for old in sorted(b for b in self._written if b <= batch_id)[:-keep]:
            delete_folder(spark, self._written.pop(old))
