"""Writing results as immutable Parquet snapshots in the cluster's shared folder.

Parquet folders cannot be updated in place, so every changed table is written as a new folder and
read back; the input is never overwritten.  The shared folder is the one the cluster names in
``spark.checkpoint.dir`` (every executor can read it, unlike a machine-local temporary folder).
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder for checkpoints and written results that every executor can reach.

    It is the session's ``spark.checkpoint.dir``; where that is unset, a folder inside the SQL
    warehouse, which the driver and the executors share as well.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def fresh_folder(spark: SparkSession, *parts: str) -> str:
    """A new, never used folder name under the shared folder, for one run's output."""
    return "/".join([shared_folder(spark), "tally", *parts, uuid.uuid4().hex])


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new Parquet folder (failing if it exists) and return it read back.

    Reading back cuts the lineage: later steps start from the written files, so a lost executor
    re-reads them instead of recomputing the whole plan.
    """
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def state_of(spark: SparkSession, path: str, *parameters: object) -> str:
    """A digest of the files under ``path`` (names, sizes, times of change) and of ``parameters``."""
    fs, root = _fs_and_path(spark, path)
    files, found = fs.listFiles(root, True), []
    while files.hasNext():
        file = files.next()
        found.append((file.getPath().toString(), file.getLen(), file.getModificationTime()))
    return hashlib.sha256(repr((sorted(found), parameters)).encode()).hexdigest()


def resume_or_write(
    spark: SparkSession, path: str, build: Callable[[], DataFrame], source: str
) -> tuple[DataFrame, str]:
    """The snapshot at ``path`` if an earlier run committed it, else ``build()`` written there.

    ``source`` says what the result is made from (see ``state_of``) and is kept with it.  A snapshot
    made from something else is an error, never returned.

    A folder an earlier run left unfinished (no ``_SUCCESS``) is kept as it is, and the result is
    written beside it as ``<path>@<attempt>``; a committed attempt folder is reused the same way.
    Returns the snapshot read back and the folder it lives in.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    done = sorted(c for c in committed_children(spark, parent) if c == name or c.startswith(f"{name}@"))
    if done:
        found = f"{parent}/{done[0]}"
        kept = spark.read.parquet(found)
        if kept.schema.fields[0].metadata.get("source") != source:
            raise ValueError(f"{found} holds the result of other input; choose a new folder")
        return kept, found
    target = path if not path_exists(spark, path) else f"{path}@{uuid.uuid4().hex[:12]}"
    result = build()
    first = result.columns[0]
    return write_snapshot(result.withMetadata(first, {"source": source}), target), target


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_and_path(spark, path)
    return bool(fs.exists(jpath))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder; only for those that the caller has written itself in the same run."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)


def committed_children(spark: SparkSession, folder: str) -> list[str]:
    """Names of the sub-folders of ``folder`` whose write completed (they hold ``_SUCCESS``)."""
    fs, root = _fs_and_path(spark, folder)
    if not fs.exists(root):
        return []
    names = []
    for status in fs.listStatus(root):
        if status.isDirectory():
            child = status.getPath()
            if fs.exists(child.suffix("/_SUCCESS")):
                names.append(child.getName())
    return sorted(names)
