"""When to wake somebody up: pages for lasting errors and for silence, with a quiet period after each.

Which seconds get a page depends on all pages before them, yet no task goes through the whole
timeline. Each second that deserves a page points to the next such second after the quiet
period. Following the pointers from the first second gives the pages, and by doubling them
(two steps, four, eight) a year takes some fifteen joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.windows import consecutive_runs
from ..storage import materialise

#: Seconds that are searched for the next one together.
_BLOCK = 3600


def alarm_pages(alarm: DataFrame, quiet_seconds: int = 1800) -> DataFrame:
    """Pages sent for the windows of ``plans.logs.error_alarm``, one for each second.

    ``ERRORS`` holds where the state is ``ALARM``, ``SILENCE`` at the seconds between the first and the last
    window that have none. A page of a kind is sent when it holds and the last one of that kind was sent
    ``quiet_seconds`` before or more. Returns ``paged_at, kind, successes, failures``.
    """
    seconds = materialise(alarm.select(F.unix_seconds("window_end").alias("e"), "successes", "failures",
                                       (F.col("state") == "ALARM").alias("alarmed")), "alarm-seconds")
    runs = consecutive_runs(seconds, "e", "failures")
    after = F.lead("first").over(Window.orderBy("first"))  # one row for each silence
    silent = runs.select((F.col("last") + 1).alias("a"), (after - 1).alias("b")).where("b >= a").select(
        F.explode(F.sequence("a", "b")).alias("e"))
    holding = seconds.where("alarmed").select(F.lit("ERRORS").alias("kind"), "e").union(
        silent.select(F.lit("SILENCE"), "e"))
    pages = spaced_apart(holding, ["kind"], "e", quiet_seconds)
    return pages.join(seconds.where("alarmed"), "e", "left").select(
        F.timestamp_seconds("e").alias("paged_at"), "kind",
        *[F.when(F.col("kind") == "ERRORS", F.col(c)).otherwise(0).cast("long").alias(c) for c in ("successes", "failures")])


def spaced_apart(df: DataFrame, keys: list[str], index_col: str, distance: int) -> DataFrame:
    """Of each key's integer indexes the first, then always the next that is ``distance`` further or more."""
    points = df.select(*keys, F.col(index_col).alias("at")).distinct()
    span = points.agg(F.max("at") - F.min("at")).first()[0]
    if span is None:
        return df.select(*keys, index_col)

    # The next point at or after at + distance: in its own block, else the first of a later block.
    block = F.floor(F.col("at") / _BLOCK)
    marked = points.select(*keys, block.alias("block"), "at", F.lit(None).cast("long").alias("of")).union(
        points.select(*keys, F.floor((F.col("at") + distance) / _BLOCK), F.col("at") + distance, "at"))
    here = F.when(F.col("of").isNull(), F.col("at"))
    at_or_after = Window.partitionBy(*keys, "block").orderBy("at").rangeBetween(0, Window.unboundedFollowing)
    blocks = marked.groupBy(*keys, "block").agg(F.min(here).alias("first")).withColumn(
        "later", F.min("first").over(Window.partitionBy(*keys).orderBy("block").rowsBetween(1, Window.unboundedFollowing)))
    jumps = materialise(
        marked.withColumn("to", F.min(here).over(at_or_after)).where("of is not null")
        .join(blocks, [*keys, "block"]).select(*keys, F.col("of").alias("at"), F.coalesce("to", "later").alias("to"))
        .where("to is not null"), "jumps")

    reached = materialise(points.groupBy(*keys).agg(F.min("at").alias("at")), "reached")
    steps = 1
    while True:
        landed = reached.join(jumps, [*keys, "at"]).select(*keys, F.col("to").alias("at"))
        reached = materialise(reached.union(landed), "reached")
        steps *= 2
        if steps * distance > span:
            return reached.withColumnRenamed("at", index_col)
        ahead = jumps.select(*keys, F.col("at").alias("to"), F.col("to").alias("further"))
        jumps = materialise(jumps.join(ahead, [*keys, "to"]).select(*keys, "at", F.col("further").alias("to")), "jumps")
