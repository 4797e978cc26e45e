"""A keyed table that micro-batches update, kept as a snapshot and the changes since.

A batch writes the rows of the keys it touched, and only those. Every ``merge_every``
batches the table is written whole, so a read takes one snapshot and a bounded number of
changes, however long the stream has run. A retried batch reads the table as it was before it
and replaces its own rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import batch_folder, exists, latest_per_key, subfolders, write_batch


def write_keyed(rows: DataFrame, root: str, batch_id: int, keys: Sequence[str], merge_every: int = 32,
                keep: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Replace all rows of the keys in ``rows``; ``keep`` picks what a new snapshot still needs."""
    write_batch(rows, f"{root}/changes", batch_id)
    if batch_id % merge_every == merge_every - 1:
        whole = read_keyed(rows.sparkSession, root, keys, before=batch_id + 1)
        write_batch(keep(whole) if keep else whole, f"{root}/whole", batch_id)


def read_keyed(spark: SparkSession, root: str, keys: Sequence[str], before: int | None = None) -> DataFrame | None:
    """The table's current rows, or those before a batch id; None if there is no such batch."""
    def batches(part: str) -> list[int]:
        found = subfolders(spark, f"{root}/{part}") if exists(spark, f"{root}/{part}") else []
        numbers = sorted((int(f.rpartition("=")[2]) for f in found), reverse=True)
        return [n for n in numbers if before is None or n < before]

    # The newest snapshot that was written to its end.
    base = next((n for n in batches("whole") if exists(spark, f"{batch_folder(f'{root}/whole', n)}/_SUCCESS")), -1)
    tables = []
    if base >= 0:
        tables.append(spark.read.parquet(batch_folder(f"{root}/whole", base)).withColumn("batch_id", F.lit(base)))
    changes = [batch_folder(f"{root}/changes", n) for n in batches("changes") if n > base]
    if changes:
        tables.append(spark.read.option("basePath", f"{root}/changes").parquet(*changes))
    if not tables:
        return None
    rows = tables[0] if len(tables) == 1 else tables[0].unionByName(tables[1])
    return latest_per_key(rows, keys).drop("batch_id")
