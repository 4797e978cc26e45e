"""Raw log files read as a stream, with an account of every line of every file.

Each micro-batch classifies its lines once and writes three tables under its batch id: the typed
lines, the rejected ones as they came, and the number of lines per file. A retried batch
replaces its part of all three, so none can get ahead of the others.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import schemas
from ..plans.logs import PARSED_COLUMNS, classify_lines
from ..sinks.files import read_batches, write_batch
from .runner import start


def file_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files that land under ``path``: ``file, ts, value``, with the file's time as ``ts``.

    Only line feeds end lines; a carriage return stays part of its line.
    """
    reader = spark.readStream.schema(schemas.TEXT_LINE).option("lineSep", "\n").option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path).select(F.col("_metadata.file_path").alias("file"),
                                    F.col("_metadata.file_modification_time").alias("ts"), "value")


def start_ingest_log_files(lines: DataFrame, output: str, checkpoint: str, trigger: dict | None = None
                           ) -> StreamingQuery:
    """Append ``file, ts, value`` lines to the typed table, or to quarantine where they fail the log grammar."""
    def ingest(batch: DataFrame, batch_id: int) -> None:
        classified = classify_lines(batch, keep=("file", "ts", "value")).persist(StorageLevel.MEMORY_AND_DISK)
        write_batch(classified.where("matched").select("file", "ts", *PARSED_COLUMNS), f"{output}/parsed", batch_id)
        write_batch(classified.where("not matched").select("file", "ts", "value"), f"{output}/rejected", batch_id)
        write_batch(classified.groupBy("file").agg(F.count(F.lit(1)).alias("lines")), f"{output}/files", batch_id)
        classified.unpersist()

    return start(lines.writeStream.foreachBatch(ingest), checkpoint, trigger)


def read_file_accounts(spark: SparkSession, output: str) -> DataFrame:
    """Per file its lines as read, and how many of them each table holds: ``file, lines, parsed, rejected``."""
    none = F.lit(0).cast("long")
    one = F.lit(1).cast("long")
    counts = (
        read_batches(spark, f"{output}/files").select("file", "lines", none.alias("parsed"), none.alias("rejected"))
        .union(read_batches(spark, f"{output}/parsed").select("file", none, one, none))
        .union(read_batches(spark, f"{output}/rejected").select("file", none, none, one))
    )
    return counts.groupBy("file").agg(*[F.sum(c).alias(c) for c in ("lines", "parsed", "rejected")])
