"""Records landed as JSON text by feed and stream collectors, decoded with fixed schemas.

A collector for a post feed or a sharded record stream typically lands one
JSON document per line. These readers decode them with the same schemas as the
Parquet tables, batch or streaming, so every job runs on either landing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas

# Sharded-stream records as a collector writes them: the payload is base64 text.
KINESIS_JSON = (
    "partition_key STRING, sequence_number STRING, shard_id STRING, arrival_time TIMESTAMP, data STRING"
)


def _json(spark: SparkSession, path: str, schema: str, stream: bool) -> DataFrame:
    reader = spark.readStream if stream else spark.read
    return reader.schema(schema).option("mode", "PERMISSIVE").json(path)


def posts_json(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Posts landed as JSON lines, in the post schema."""
    return _json(spark, path, schemas.POSTS, stream)


def posts_from_json_column(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Posts carried as JSON text in a column (for example a topic's value), in the post schema."""
    return df.select(F.from_json(F.col(value_col).cast("string"), schemas.POSTS).alias("_p")).select("_p.*")


def kinesis_json(spark: SparkSession, path: str, stream: bool = False) -> DataFrame:
    """Sharded-stream records landed as JSON lines, payload decoded from base64 to bytes."""
    raw = _json(spark, path, KINESIS_JSON, stream)
    return raw.select("partition_key", "sequence_number", "shard_id", "arrival_time",
                      F.unbase64(F.col("data")).alias("data"))


def line_stream(spark: SparkSession, fmt: str, options: dict[str, str] | None = None,
                path: str | None = None) -> DataFrame:
    """Any streaming source that yields a ``value`` column of raw lines, with an arrival clock.

    ``fmt`` may be a built-in source (``text``, ``socket`` with
    ``includeTimestamp``, ``kafka``) or a registered Python data source. Rows
    get ``ts`` from the source's timestamp when it has one, else the time they
    are read.
    """
    reader = spark.readStream.format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load(path) if path else reader.load()
    clock = F.col("timestamp") if "timestamp" in df.columns else F.current_timestamp()
    return df.select(F.col("value").cast("string").alias("value"), clock.alias("ts"))
