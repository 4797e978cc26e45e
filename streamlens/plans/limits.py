"""What a rate limit would have done to past traffic, replayed exactly and in parallel.

A visitor's allowance depends on all lines before, so a plain replay would run a busy
address in one task from its first line to its last. Here each stretch of time is first
summed up as a map from the allowance at its start to the one at its end. Such a map has
about as many pieces as the limit has burst, however many lines there are. Following the
maps gives every stretch its true start, and then all stretches are replayed on their own.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..storage import materialise
from .logs import classify_lines

_MICROS = 1_000_000

#: ``(low, slope, offset)``: from allowance ``low`` up to the next piece's, ``a`` becomes ``slope * a + offset``.
Pieces = list[tuple[int, int, int]]


def rate_limit_replay(lines: DataFrame, period_seconds: int = 10, burst: int = 10,
                      stretch_seconds: int = 3600) -> DataFrame:
    """``(ip, requests, refused, first_refused_at)`` under an allowance per address.

    An allowance starts at ``burst``, grows evenly by one per period and never exceeds
    ``burst``. A line takes one if there is a whole one left and is refused otherwise, which takes
    nothing. Lines without an address do not count. Time is reckoned in whole microseconds, and
    the result does not depend on ``stretch_seconds``.
    """
    period, stretch = period_seconds * _MICROS, stretch_seconds * _MICROS
    full = burst * period
    at = F.unix_micros("_clock")
    arrivals = materialise(
        classify_lines(lines).where("matched and ip is not null")
        .groupBy("ip", at.alias("at")).agg(F.count(F.lit(1)).alias("n"))
        .select("ip", (F.col("at") - F.pmod("at", F.lit(stretch))).alias("stretch"), "at", "n"), "arrivals")

    def summed_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for (ip, begin), rows in groupby(_rows(batches), lambda r: r[:2]):
                pieces, now = [(0, 1, 0)], begin
                for _, _, at, n in rows:
                    pieces, now = _after(pieces, at - now, n, period, full), at
                yield ip, begin, *zip(*_after(pieces, begin + stretch - now, 0, period, full), strict=True)
        yield from _batches(found(), maps_schema)

    def followed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for ip, rows in groupby(_rows(batches), lambda r: r[0]):
                held, now = full, None
                for _, begin, lows, slopes, offsets in rows:
                    held = min(full, held + (begin - now if now is not None else 0))
                    yield ip, begin, held
                    i = bisect_right(lows, held) - 1
                    held, now = slopes[i] * held + offsets[i], begin + stretch
        yield from _batches(found(), starts_schema)

    def replayed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found():
            for (ip, begin), rows in groupby(_rows(batches), lambda r: r[:2]):
                held, now, requests, refused, first = None, begin, 0, 0, None
                for _, _, at, n, start in rows:
                    held = min(full, (start if held is None else held) + at - now)
                    passed = min(n, held // period)
                    held, now = held - passed * period, at
                    requests, refused = requests + n, refused + n - passed
                    if first is None and passed < n:
                        first = at
                yield ip, requests, refused, first
        yield from _batches(found(), counts_schema)

    long, longs = pa.int64(), pa.list_(pa.int64())
    maps_schema = pa.schema([("ip", pa.string()), ("stretch", long), ("lows", longs), ("slopes", longs), ("offsets", longs)])
    starts_schema = pa.schema([("ip", pa.string()), ("stretch", long), ("start", long)])
    counts_schema = pa.schema([("ip", pa.string()), ("requests", long), ("refused", long), ("first", long)])

    maps = arrivals.repartition("ip", "stretch").sortWithinPartitions("ip", "stretch", "at").mapInArrow(
        summed_up, "ip string, stretch long, lows array<long>, slopes array<long>, offsets array<long>")
    starts = maps.repartition("ip").sortWithinPartitions("ip", "stretch").mapInArrow(
        followed, "ip string, stretch long, start long")
    counts = arrivals.join(starts, ["ip", "stretch"]).repartition("ip", "stretch").sortWithinPartitions(
        "ip", "stretch", "at").mapInArrow(replayed, "ip string, requests long, refused long, first long")
    return counts.groupBy("ip").agg(F.sum("requests").alias("requests"), F.sum("refused").alias("refused"),
                                    F.timestamp_micros(F.min("first")).alias("first_refused_at"))


def _after(pieces: Pieces, wait: int, n: int, period: int, full: int) -> Pieces:
    """The map after ``wait`` more microseconds and then ``n`` lines at once."""
    found: Pieces = []

    def add(low: int, slope: int, offset: int) -> None:
        if not found or found[-1][1:] != (slope, offset):
            found.append((low, slope, offset))

    for i, (low, slope, offset) in enumerate(pieces):
        end = pieces[i + 1][0] if i + 1 < len(pieces) else full + 1
        offset += wait
        filled = end if not slope and offset < full else max(low, full - offset) if slope else low
        while low < min(filled, end):  # not full yet: a part for each number of lines that pass
            passed = min(n, (slope * low + offset) // period)
            add(low, slope, offset - passed * period)
            low = (passed + 1) * period - offset if slope and passed < n else end
        if filled < end:
            add(filled, 0, full - min(n, full // period) * period)
    return found


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, 4096):
        columns = zip(*some, strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema=schema)
