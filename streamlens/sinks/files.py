"""File sinks that stay correct when a micro-batch is retried.

``foreachBatch`` is at-least-once: after a failure Spark may run the same batch
id again. Every writer here puts a batch's rows into a folder of its own,
``<root>/batch_id=<n>``, written in overwrite mode, so a replay replaces its
earlier attempt instead of adding to it. Readers see the folders as one table
with a ``batch_id`` partition column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

def batch_folder(root: str, batch_id: int) -> str:
    """The folder holding one micro-batch's rows."""
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet",
                partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows, replacing any earlier attempt of the same batch id."""
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(batch_folder(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All micro-batches written under ``root`` as one table with a ``batch_id`` column."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    return reader.option("basePath", root).parquet(root)


def read_newest(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the newest micro-batch under ``root``."""
    newest = max(int(f.rpartition("=")[2]) for f in subfolders(spark, root))
    return spark.read.parquet(batch_folder(root, newest))


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it knows it."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path on any of Spark's file systems is a single file."""
    system, found = _file_system(spark, path)
    return system.exists(found) and system.getFileStatus(found).isFile()


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists; other trouble with the storage is an error, not an absence."""
    system, found = _file_system(spark, path)
    return system.exists(found)


def subfolders(spark: SparkSession, root: str) -> list[str]:
    """The partition folders (``name=value``) directly under ``root``, from one listing."""
    system, found = _file_system(spark, root)
    return [f.getPath().toString() for f in system.listStatus(found) if f.isDirectory() and "=" in f.getPath().getName()]


def latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """From a change log, the rows of each key written by the newest batch that touched the key.

    Used where every batch writes a key's complete current rows (an updated
    aggregate, or all ranked rows of a window), so the newest batch wins.
    """
    newest = F.max("batch_id").over(Window.partitionBy(*keys))
    return changes.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest")).drop("_newest")
