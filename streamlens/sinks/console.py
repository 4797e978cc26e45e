"""Console output of live results, for watching a job by hand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_console(df: DataFrame, checkpoint: str, num_rows: int = 10, output_mode: str = "append",
                  trigger: dict | None = None) -> StreamingQuery:
    """Print the first ``num_rows`` rows of each micro-batch (or the whole table in complete mode)."""
    writer = (df.writeStream.format("console").option("numRows", num_rows).option("truncate", False)
              .option("checkpointLocation", checkpoint).outputMode(output_mode))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
