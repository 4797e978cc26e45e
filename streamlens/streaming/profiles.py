"""Visitor profiles kept up to date by micro-batches.

Two tables lie under the output folder. ``visits`` has every line that counted, with the
name of its delivery, in folders by batch and day of arrival. ``profiles`` is keyed by
address. A batch counts only deliveries that no earlier batch has, so a batch that comes
again changes nothing. Copies arrive with the same arrival time, so only the
days that a batch touches are searched.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans import profiles
from ..sinks.files import batch_folder, exists, read_batches, write_batch
from ..sinks.keyed import read_keyed, write_keyed
from .runner import start

log = logging.getLogger(__name__)


def start_profiles(visits: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Merge ``delivered_visits`` of a stream into the stored profiles."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_visits(batch, output, batch_id)

    return start(visits.writeStream.foreachBatch(merge), checkpoint, trigger)


def merge_visits(batch: DataFrame, output: str, batch_id: int) -> int:
    """Merge a batch into the profiles and return the number of profiles written; a retry replaces its own rows."""
    spark, root = batch.sparkSession, f"{output}/visits"
    fresh = batch.dropDuplicates(["delivery"])
    if exists(spark, root):
        days = [r.day for r in batch.select("day").distinct().collect()]
        seen = read_batches(spark, root, profiles.VISITS_SCHEMA).where(
            (F.col("batch_id") < batch_id) & F.col("day").isin(days))
        fresh = fresh.join(seen.select("delivery"), "delivery", "left_anti")
    write_batch(fresh, root, batch_id, partition_by=["day"])

    counted = spark.read.schema(profiles.VISITS_SCHEMA).parquet(batch_folder(root, batch_id))
    changed = profiles.visitor_profiles(counted)
    held = read_keyed(spark, f"{output}/profiles", ["ip"], before=batch_id)
    if held is not None:
        touched = held.join(counted.select("ip").distinct(), "ip", "left_semi")
        changed = profiles.combined_profiles(changed.unionByName(touched))
    write_keyed(changed, f"{output}/profiles", batch_id, ["ip"])
    written = spark.read.parquet(batch_folder(f"{output}/profiles/changes", batch_id)).count()
    log.info("batch %s: %s profiles written", batch_id, written)
    return written


def read_profiles(spark: SparkSession, output: str) -> DataFrame:
    """The profiles after all batches so far."""
    held = read_keyed(spark, f"{output}/profiles", ["ip"])
    if held is None:
        held = profiles.visitor_profiles(spark.createDataFrame([], profiles.VISITS_SCHEMA))
    return profiles.profile_rows(held)
