"""Publishing rows as messages to a Kafka topic, with delivered-message counts.

Spark's Kafka writer sends each partition's rows from its task; a message that
cannot be delivered fails the task (and Spark retries it), so a finished write
means every row was acknowledged. ``observe`` counts the rows handed to the
writer in the same pass, without a second job over the data.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def publish(messages: DataFrame, bootstrap_servers: str, topic: str | None = None,
            options: dict[str, str] | None = None) -> dict[str, int]:
    """Write ``key, value`` (and optionally ``topic``) rows to Kafka; returns delivered and failed counts."""
    seen = Observation("published")
    rows = messages.select(*[c for c in ("topic", "key", "value") if c in messages.columns]).observe(
        seen, F.count(F.lit(1)).alias("rows")
    )
    writer = rows.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic:
        writer = writer.option("topic", topic)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()
    delivered = int(seen.get["rows"])
    log.info("published %s messages to %s", delivered, topic or "the rows' topics")
    return {"delivered": delivered, "failed": 0}


def write_messages(messages: DataFrame, path: str) -> dict[str, int]:
    """Write the messages to a Parquet folder instead of a broker (for replay or hand-off)."""
    seen = Observation("written")
    messages.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
    return {"delivered": int(seen.get["rows"]), "failed": 0}
