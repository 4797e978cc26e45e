"""Readers for the raw inputs, with fixed schemas so nothing is inferred from data.

Each landed table is a Parquet file or folder named ``<table>.parquet`` under a
data folder. Reading through these functions keeps column pruning and filter
pushdown: only the columns a job touches are read from the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of a landed table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, partitions: int | None = None) -> DataFrame:
    """A landed Parquet table with its declared schema.

    ``partitions`` deals the rows out anew before the work on them, for a table that is
    stored in too few pieces to keep all cores busy.
    """
    table = spark.read.schema(schemas.TABLES[name]).parquet(table_path(data_dir, name))
    return table.repartition(partitions) if partitions else table


def access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines with their arrival position and clock: ``seq, ts, value``."""
    return read_table(spark, data_dir, "access_lines")


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """A folder of raw log files read with the fixed one-column text schema ``value STRING``.

    Plain files carry no arrival clock or position, so ``ts`` is the file's
    modification time and ``seq`` a position that is unique within this read.
    Only line feeds end lines.
    """
    return (
        spark.read.schema(schemas.TEXT_LINE).option("lineSep", "\n").text(path)
        .select(
            F.monotonically_increasing_id().alias("seq"),
            F.col("_metadata.file_modification_time").alias("ts"),
            "value",
        )
    )


def log_lines(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Access-log lines from a landed table (``parquet``: seq, ts, value) or raw files (``text``)."""
    if fmt == "text":
        return text_lines(spark, path)
    if fmt == "parquet":
        return spark.read.schema(schemas.ACCESS_LINES).parquet(path)
    raise ValueError(f"unsupported line format {fmt!r}")


def topic_records(spark: SparkSession, data_dir: str, topic: str = "logs") -> DataFrame:
    """Landed records of a message topic, in the topic record schema, for one topic."""
    return read_table(spark, data_dir, "log_records").where(F.col("topic") == topic)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str = "logs",
                 starting_offsets: str = "earliest", min_partitions: int | None = None) -> DataFrame:
    """A live Kafka topic in the topic record schema; offsets are tracked in the query's checkpoint.

    ``min_partitions`` splits busy topic partitions over more tasks without a shuffle.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if min_partitions:
        reader = reader.option("minPartitions", min_partitions)
    return reader.load()
