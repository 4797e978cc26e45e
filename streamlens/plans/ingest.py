"""Ingestion plans: topic records, relayed events and sharded-stream records to text lines and tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import decode_utf8
from ..functions.logline import url_for_policy
from ..operators.windows import latest_per_key, ranked_sliding_counts
from .logs import PARSED_COLUMNS, access_rows, classify_lines, top_urls


def read_log_topic(records: DataFrame) -> DataFrame:
    """Topic records as text: ``partition, offset, timestamp, key, line`` (nulls and newlines kept)."""
    return records.select("partition", "offset", "timestamp", decode_utf8(F.col("key")).alias("key"),
                          decode_utf8(F.col("value")).alias("line"))


def topic_lines(records: DataFrame, topic: str = "logs") -> DataFrame:
    """Non-tombstone records of a topic as ``ts, value`` lines, plus their position."""
    return records.where((F.col("topic") == topic) & F.col("value").isNotNull()).select(
        "partition", "offset", F.col("timestamp").alias("ts"), decode_utf8(F.col("value")).alias("value")
    )


def top_urls_kafka(records: DataFrame, **kwargs) -> DataFrame:
    """Top URLs over topic records on the record clock; bad requests count as ``[error]``."""
    return top_urls(topic_lines(records), policy="flag_request", **kwargs)


def decode_event_bodies(events: DataFrame) -> DataFrame:
    """Relayed events as ``received_at, host, line`` with invalid bytes replaced; copies kept."""
    return events.select("received_at", F.try_element_at(F.col("headers"), F.lit("host")).alias("host"),
                         decode_utf8(F.col("body")).alias("line"))


def top_urls_with_errors(events: DataFrame, **kwargs) -> DataFrame:
    """Top URLs over relayed events on the receive clock; unmatched lines and bad requests count as ``[error]``."""
    lines = events.select(F.col("received_at").alias("ts"), decode_utf8(F.col("body")).alias("value"))
    return top_urls(lines, policy="flag_all", **kwargs)


def normalize_records(records: DataFrame) -> DataFrame:
    """Sharded-stream records reduced to key, sequence number, arrival time and payload bytes."""
    return records.select("partition_key", "sequence_number", "arrival_time", "data")


def kinesis_top_urls(records: DataFrame, window_seconds: int = 300, slide_seconds: int = 1,
                     k: int = 10) -> DataFrame:
    """Top URLs over sharded-stream records, each (shard, sequence number) counted once.

    Redelivered copies are identical, so each record is first reduced to its
    key, arrival time and URL (a narrow step), and only those small rows are
    shuffled to drop the copies, not the payloads.
    """
    lines = records.select("shard_id", "sequence_number", F.col("arrival_time").alias("ts"),
                           decode_utf8(F.col("data")).alias("value"))
    c = classify_lines(lines, keep=("shard_id", "sequence_number"))
    urls = c.select("shard_id", "sequence_number", F.col("_clock").alias("ts"),
                    url_for_policy(F.col("matched"), F.col("request"), "strict").alias("url"))
    once = urls.dropDuplicates(["shard_id", "sequence_number"]).where(F.col("url").isNotNull())
    return ranked_sliding_counts(once.select("ts", "url"), "ts", "url", window_seconds, slide_seconds, k)


def unified_access_log(lines: DataFrame, records: DataFrame, events: DataFrame, shards: DataFrame,
                       topic: str = "logs") -> DataFrame:
    """Typed log lines of all delivery routes: ``source, arrived_at`` and the nine fields, redeliveries once.

    ``source`` names the landed table: ``access_lines``, ``log_records``, ``flume_events`` or ``kinesis_records``.
    Relayed events are copies if they are equal in all columns, whatever the order of their headers;
    sharded records if they have the same shard and sequence number. Other lines each stand for themselves.
    """
    entries = F.array_sort(F.map_entries("headers"))  # maps cannot be compared, their sorted entries can
    events = events.select("received_at", "body", entries.alias("entries")).distinct()
    shards = shards.groupBy("shard_id", "sequence_number").agg(F.first(F.struct("arrival_time", "data")).alias("r"))
    routes = [
        lines.select(F.lit("access_lines").alias("source"), F.col("ts").alias("arrived_at"), "value"),
        topic_lines(records, topic).select(F.lit("log_records"), "ts", "value"),
        events.select(F.lit("flume_events"), "received_at", decode_utf8(F.col("body"))),
        shards.select(F.lit("kinesis_records"), "r.arrival_time", decode_utf8(F.col("r.data"))),
    ]
    every = reduce(DataFrame.union, routes)
    typed = classify_lines(every, time_col="arrived_at", keep=("source", "arrived_at")).where("matched")
    return typed.select("source", "arrived_at", *PARSED_COLUMNS)


def append_access_log(records: DataFrame, topic: str = "logs") -> DataFrame:
    """Change-log rows: ``partition, offset, ip, url, status, user_agent`` for every non-tombstone record."""
    lines = topic_lines(records, topic)
    return access_rows(lines, keep=("partition", "offset"))


def load_access_table(records: DataFrame, topic: str = "logs", keys: tuple[str, ...] = ("ip",)) -> DataFrame:
    """Final content of the access table keyed by ``keys``: the latest record by (timestamp, partition, offset)."""
    lines = topic_lines(records, topic)
    rows = access_rows(lines, keep=("ts", "partition", "offset"))
    values = [c for c in ("ip", "url", "status", "user_agent") if c not in keys]
    latest = latest_per_key(rows, list(keys), ["ts", "partition", "offset"], values)
    return latest.select("ip", "url", "status", "user_agent")
