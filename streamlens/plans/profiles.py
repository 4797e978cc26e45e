"""One lasting profile per client address, from lines that arrive by several routes, late, twice or out of order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.logline import url_for_policy
from ..functions.text import decode_utf8
from .ingest import topic_lines
from .logs import classify_lines

#: What is kept of every line that counted, by the day of its arrival.
VISITS_SCHEMA = ("delivery string, ip string, event_time timestamp, url string, status int, agent string, "
                 "batch_id int, day int")


def delivered_visits(lines: DataFrame, records: DataFrame, events: DataFrame, shards: DataFrame,
                     topic: str = "logs") -> DataFrame:
    """Well-formed lines with an address from all four routes, each with the name of its ``delivery``.

    Copies of one delivery have the same name, and different deliveries have different ones: the position of a
    landed line, topic record or sharded record, and the whole content of a relayed event, whatever the
    order of its headers. Works on tables and on streams.
    """
    headers = F.array_sort(F.map_entries("headers"))  # maps have no order of their own
    routes = [
        lines.select(_name("line", "seq"), F.col("ts").alias("arrived_at"), "value"),
        topic_lines(records, topic).select(_name("record", "partition", "offset"), "ts", "value"),
        events.select(_name("event", F.unix_micros("received_at").alias("at"), "body", headers.alias("headers")),
                      "received_at", decode_utf8(F.col("body"))),
        shards.select(_name("shard", "shard_id", "sequence_number"), "arrival_time", decode_utf8(F.col("data"))),
    ]
    every = reduce(DataFrame.union, routes)
    typed = classify_lines(every, time_col="arrived_at", keep=("delivery", "arrived_at"))
    return typed.where("matched and ip is not null").select(
        "delivery", "ip", "event_time", url_for_policy(F.lit(True), F.col("request"), "sentinel").alias("url"),
        "status", "agent", F.floor(F.unix_seconds("arrived_at") / 86400).cast("int").alias("day"))


def _name(route: str, *parts: str | Column) -> Column:
    return F.sha2(F.to_json(F.struct(F.lit(route).alias("route"), *parts)), 256).alias("delivery")


def visitor_profiles(visits: DataFrame) -> DataFrame:
    """Profiles of visits that each count: bounds, counts and the ``last`` visit by time, URL, status and agent."""
    return visits.groupBy("ip").agg(
        F.min("event_time").alias("first_seen"), F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status").between(500, 599)).alias("failures"),
        F.max(F.struct("event_time", "url", "status", "agent")).alias("last"))


def combined_profiles(profiles: DataFrame) -> DataFrame:
    """Profiles of separate sets of visits as those of all the visits together."""
    return profiles.groupBy("ip").agg(F.min("first_seen").alias("first_seen"), F.sum("requests").alias("requests"),
                                      F.sum("failures").alias("failures"), F.max("last").alias("last"))


def profile_rows(profiles: DataFrame) -> DataFrame:
    """Profiles as flat rows."""
    return profiles.select("ip", "first_seen", F.col("last.event_time").alias("last_seen"), "requests", "failures",
                           F.col("last.url").alias("last_url"), F.col("last.status").alias("last_status"),
                           F.col("last.agent").alias("last_agent"))
