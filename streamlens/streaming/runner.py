"""Starting, feeding and finishing streaming queries.

Checkpoints and stream outputs live under the shared folder the cluster names in
``spark.checkpoint.dir`` (read from the session). Only a local session with no
such folder gets a fresh temporary one, as in tests and single-machine runs.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from .. import schemas
from ..sinks.files import is_file
from ..sources.tables import table_path
from ..storage import shared_root


def run_folders(spark: SparkSession, name: str) -> tuple[str, str]:
    """Fresh ``(output, checkpoint)`` folders for one run of a named stream."""
    base = f"{shared_root(spark)}/streams/{name}-{uuid.uuid4().hex[:12]}"
    return f"{base}/output", f"{base}/checkpoint"


def table_stream(spark: SparkSession, data_dir: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed Parquet table read as a stream, picking up new files as they land.

    A table that is a folder of files is streamed directly. A table that is a
    single file is streamed from its parent folder through a file-name filter
    and spread round-robin over the task slots: one file of few row groups
    would otherwise feed the per-line work (the log grammar) to one task.
    """
    path = table_path(data_dir, table)
    reader = spark.readStream.schema(schemas.TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_file(spark, path):
        single = reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
        return single.repartition(spark.sparkContext.defaultParallelism)
    return reader.parquet(path)


def start(writer: DataStreamWriter, checkpoint: str, trigger: dict | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start a query with its checkpoint; ``trigger`` as for ``DataStreamWriter.trigger``."""
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to consume everything and stop; re-raise its failure."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err
