"""Shards that all hold the same mixture of sources, by proportional stratified interleaving."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one sorting step holds at most, on average.
ROWS_PER_BUCKET = 50_000


def interleaved_shards(rows: DataFrame, shards: int, source_col: str = "source", key_col: str = "doc_id",
                       seed: int = 0) -> DataFrame:
    """All rows and columns of ``rows`` with ``shard`` (from 0) and ``slot``, the gapless position in the shard.

    Each source is shuffled by a seeded hash of the key. Its rows then spread evenly
    over the unit interval, and the interval is cut so that shard sizes differ by one
    row at most. Any stretch of it, so every shard, holds each source in proportion.

    Ranks are found per bucket of the sorting key and shifted by the counts of the
    buckets before, so a source with most of the rows is sorted by many tasks.
    A null source is a source, a null key a key; equal keys are ordered by the other
    columns. Input columns named ``shard`` or ``slot`` are replaced. No rows, no shards.
    """
    total = rows.count()
    bits = max(0, (total // ROWS_PER_BUCKET).bit_length())
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    ties = [F.col(f"row.`{f.name}`") for f in rows.schema
            if f.name in kept and f.dataType.typeName() not in ("map", "variant")]
    turns = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        F.xxhash64(F.lit(seed), F.col(source_col).cast("string")).alias("source_hash"),
        F.xxhash64(F.lit(seed), F.col(key_col).cast("string")).alias("turn"),
    ).withColumn("bucket", F.shiftrightunsigned("turn", 64 - bits) if bits else F.lit(0).cast("long"))

    within = Window.partitionBy("source_hash").orderBy("bucket")
    counts = turns.groupBy("source_hash", "bucket").agg(F.count("*").alias("n"))
    counts = counts.select(
        "source_hash", "bucket", (F.sum("n").over(within) - F.col("n")).alias("before"),
        F.sum("n").over(Window.partitionBy("source_hash")).alias("source_rows"))
    order = Window.partitionBy("source_hash", "bucket").orderBy("turn", *ties)
    start = F.shiftrightunsigned("source_hash", 11) / F.lit(float(1 << 53))
    ranked = turns.withColumn("rank", F.row_number().over(order)).join(counts, ["source_hash", "bucket"]).select(
        "row", "source_hash", "turn",
        ((F.col("before") + F.col("rank") - 1 + start) / F.col("source_rows")).alias("place"))

    ranked = ranked.withColumn("stretch", F.floor(F.col("place") * (1 << bits)))
    stretches = ranked.groupBy("stretch").agg(F.count("*").alias("n"))
    stretches = stretches.select(
        "stretch", (F.sum("n").over(Window.orderBy("stretch")) - F.col("n")).alias("before"))
    order = Window.partitionBy("stretch").orderBy("place", "source_hash", "turn", *ties)
    position = (F.col("before") + F.col("rank") - 1).cast("long")
    return (
        ranked.withColumn("rank", F.row_number().over(order)).join(stretches, "stretch")
        .withColumn("position", position)
        .withColumn("shard", F.expr(f"position * {shards} div {max(total, 1)}").cast("int"))
        .select("row.*", "shard",
                F.expr(f"position - (shard * {total}L + {shards - 1}) div {shards}").alias("slot"))
    )
