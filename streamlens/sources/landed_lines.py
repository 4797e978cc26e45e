"""Landed log lines as a streaming source of the library's own, by Spark's Python data source interface.

    spark.dataSource.register(LandedLines)
    spark.readStream.format("landed_lines").load("/landing/access_lines.parquet")

Lines carry their arrival position, ``seq``, so the source's offset is a single number: the
position of the last line delivered. A query that starts again from its checkpoint asks for what
lies behind it, so each line comes once. Tasks read ranges of positions, and of the Parquet
files only the row groups that hold them. It also shows what a source for another store needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.dataset
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

_COLUMNS = pa.schema([("seq", pa.int64()), ("ts", pa.timestamp("us", "UTC")), ("value", pa.string())])


@dataclass
class Positions(InputPartition):
    """Lines after ``after`` and up to ``last``."""

    after: int
    last: int


class LandedLines(DataSource):
    """Streaming source ``landed_lines``: a folder or file of Parquet with ``seq, ts, value``.

    Lines must land in the order of ``seq``. ``linesPerTask`` (default 1,000,000) is about
    how many lines a range holds, whatever gaps their positions have.
    """

    @classmethod
    def name(cls) -> str:
        return "landed_lines"

    def schema(self) -> str:
        return "seq BIGINT, ts TIMESTAMP, value STRING"

    def streamReader(self, schema) -> LandedLinesReader:
        return LandedLinesReader(self.options["path"], int(self.options.get("linesPerTask", 1_000_000)))


class LandedLinesReader(DataSourceStreamReader):
    """Plans and reads ranges of positions; all state is in the offsets that Spark keeps."""

    def __init__(self, path: str, lines_per_task: int):
        self.path, self.lines_per_task = path, lines_per_task

    def initialOffset(self) -> dict:
        return {"seq": -1}

    def latestOffset(self) -> dict:
        """The last position that has landed, from the files' statistics alone."""
        return {"seq": max((last for _, last, _ in self._row_groups()), default=-1)}

    def partitions(self, start: dict, end: dict) -> list[Positions]:
        """Ranges that together cover all positions, cut by the number of lines in them.

        Positions may have gaps of any width, so their number says nothing of the work.
        """
        ends = []  # of stretches with at most as many lines as a task takes
        for first, last, lines in self._row_groups():
            parts = -(-lines // self.lines_per_task)
            ends += [(first + (last - first) * k // parts, -(-lines // parts)) for k in range(1, parts + 1)]
        bounds, before, held = [start["seq"]], start["seq"], 0
        for last, lines in sorted((min(last, end["seq"]), lines) for last, lines in ends if last > start["seq"]):
            if held + lines > self.lines_per_task and before > bounds[-1]:
                bounds.append(before)
                held = 0
            before, held = last, held + lines
        if end["seq"] > bounds[-1]:
            bounds.append(end["seq"])
        return [Positions(a, b) for a, b in zip(bounds, bounds[1:])]

    def _row_groups(self) -> Iterator[tuple[int, int, int]]:
        """First and last position and number of lines of each row group."""
        for file in pyarrow.dataset.dataset(self.path, format="parquet").get_fragments():
            for group in file.row_groups:
                if group.num_rows:
                    yield group.statistics["seq"]["min"], group.statistics["seq"]["max"], group.num_rows

    def read(self, partition: Positions) -> Iterator[pa.RecordBatch]:
        seq = pyarrow.dataset.field("seq")
        lines = pyarrow.dataset.dataset(self.path, format="parquet")
        for batch in lines.to_batches(columns=_COLUMNS.names, use_threads=False,
                                      filter=(seq > partition.after) & (seq <= partition.last)):
            yield batch.cast(_COLUMNS)
