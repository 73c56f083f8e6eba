"""Session helpers: the shared work folder and reliable checkpoints.

Jobs that must cut lineage or keep state (global numbering, saved models,
stream checkpoints and monitor state) write into the folder the cluster
names as its checkpoint directory (``spark.checkpoint.dir``, or whatever
``SparkContext.setCheckpointDir`` was given).  A machine-local folder is
only chosen when the session runs in local mode, where every task shares
the one machine's disk.
"""

from __future__ import annotations

import hashlib
import tempfile
import threading

from pyspark.sql import DataFrame, SparkSession

_lock = threading.Lock()
_WORK_SUBDIR = "pricecast-work"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Reads ``SparkContext.getCheckpointDir()`` first, then the
    ``spark.checkpoint.dir`` setting.  When neither is set and the master is
    local, a fresh folder is made and registered; on a cluster an unset
    folder is an error, since executors could not share a local one.
    """
    sc = spark.sparkContext
    with _lock:
        current = sc.getCheckpointDir()
        if current:
            return current
        configured = sc.getConf().get("spark.checkpoint.dir", None)
        if not configured:
            try:
                configured = spark.conf.get("spark.checkpoint.dir")
            except Exception:
                configured = None
        if configured:
            sc.setCheckpointDir(configured)
            return sc.getCheckpointDir() or configured
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; give the session a folder on shared storage"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        return sc.getCheckpointDir()


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under this session's shared work folder."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, _WORK_SUBDIR, *[p.strip("/") for p in parts]])


def digest(*parts: str) -> str:
    """A short stable name for a set of inputs, used to key cached artefacts."""
    return hashlib.sha1("\x1f".join(parts).encode("utf-8")).hexdigest()[:16]


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where later stages must see exactly the same rows and positions as
    earlier ones (for instance numbering by partition position), and where a
    lost executor must not force a recomputation that could differ.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling run wrote itself."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (not a folder or a pattern)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isFile())


def content_signature(spark: SparkSession, path: str) -> str:
    """A digest of the files under ``path``: names, sizes and modification times.

    Artefacts derived from a table (such as a model trained on it) are keyed
    by it, so a changed table never reuses what was built from its old
    contents.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return digest(path)
    parts = [fs.makeQualified(root).toString()]
    it = fs.listFiles(root, True)
    while it.hasNext():
        status = it.next()
        parts.append(f"{status.getPath().getName()}:{status.getLen()}:{status.getModificationTime()}")
    return digest(*sorted(parts))
