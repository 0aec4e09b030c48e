"""Stored tables and report outputs.

Everything a job stores lives under one shared root: the cluster's
``spark.checkpoint.dir``.  A local session without that setting gets a fresh folder,
but a cluster session without it is refused, because a machine-local folder would
not be visible to every executor.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

def storage_root(spark: SparkSession) -> str:
    """Shared folder for stored tables, read from the session."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if spark.sparkContext.master.startswith("local"):
        root = tempfile.mkdtemp(prefix="arrearage-")
        spark.sparkContext.setCheckpointDir(root)
        return root
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def dataset_tag(*parts: object) -> str:
    """Short stable name for a combination of inputs and parameters."""
    text = "|".join(str(p) for p in parts)
    return hashlib.sha1(text.encode()).hexdigest()[:12]


# Bumped whenever a stored table's columns or rules change, so that a job never
# reads a table another version of the library stored.
STORAGE_LAYOUT = 1


def job_folder(spark: SparkSession, job: str, *parts: object) -> str:
    """Folder of one job's stored tables for a given input and parameters."""
    return f"{storage_root(spark)}/arrearage/{job}/{dataset_tag(STORAGE_LAYOUT, *parts)}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Store a stage as Parquet, fully replacing it, and return the stored table.

    Later stages read the stored copy, which cuts lineage: a lost executor then
    recomputes from the table, not from the sources.  Such tables are read a few times at
    most, so they are compressed for size.
    """
    df.write.mode("overwrite").parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def file_version(spark: SparkSession, path: str) -> tuple:
    """What changes when a stored file or table folder is written anew; nothing if absent."""
    fs, jpath = _hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return ()
    content = fs.getContentSummary(jpath)
    return content.getLength(), content.getFileCount(), fs.getFileStatus(jpath).getModificationTime()


def stored_files(spark: SparkSession, folder: str, pattern: str = "*") -> set[str]:
    """A folder's files that match ``pattern``, each with its length and time of change."""
    fs, jpath = _hadoop_fs(spark, f"{folder}/{pattern}")
    return {f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}" for f in fs.globStatus(jpath) or []}


def generation(spark: SparkSession, folder: str, files: set[str]) -> str:
    """The subfolder of ``folder`` for results of a growing set of files.

    It stays the same while files are only added.  Once one that was seen before is gone or
    changed, the table was written anew, and a new subfolder begins.  The names seen so far
    are kept in ``folder`` as a table.
    """
    path, schema = f"{folder}/_files", "generation int, file string"
    rows = read_stored(spark, path, schema).collect()
    latest = max((r.generation for r in rows), default=0)
    seen = {r.file for r in rows if r.generation == latest}
    if not seen <= files:
        latest, seen = latest + 1, set()
    if files - seen:
        spark.createDataFrame([(latest, f) for f in sorted(files - seen)], schema).coalesce(1).write.mode("append").parquet(path)
    return f"{folder}/{latest}"


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def read_stored(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A stored table by its declared schema; empty when nothing has been stored yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def publish(df: DataFrame, folder: str, fmt: str = "csv", options: dict[str, str] | None = None,
            single_file: bool = False) -> None:
    """Write ``df`` as the output at ``folder``, in place of an earlier one.

    The rows are written beside it first and take its name once they are complete, so a
    failed run leaves the earlier output as it was.  That one is kept beside the new one,
    under a name that begins with ``_replaced``.
    """
    run = uuid.uuid4().hex
    parent, name = folder.rstrip("/").rsplit("/", 1)
    fresh = f"{parent}/_writing-{name}-{run}"
    out = df.coalesce(1) if single_file else df
    out.write.format(fmt).options(**(options or {})).save(fresh)
    fs, target = _hadoop_fs(df.sparkSession, folder)
    moves = [(_hadoop_fs(df.sparkSession, fresh)[1], target)]
    if fs.exists(target):
        moves.insert(0, (target, _hadoop_fs(df.sparkSession, f"{parent}/_replaced-{name}-{run}")[1]))
    for source, to in moves:
        if not fs.rename(source, to):
            raise OSError(f"cannot rename {source} to {to}")


def local_path(path: str) -> str:
    """``path`` without a ``file:`` scheme, for Python-side checks in tests."""
    return path[5:] if path.startswith("file:") else path


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


