"""Per-address sessions of the access log and reports built on them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.logline import SENTINEL, url_for_policy
from ..operators.sessions import gap_sessions
from .logs import classify_lines


def session_clicks(lines: DataFrame) -> DataFrame:
    """Every line as a click: ``ip, ts, seq, url``.

    Matched lines are keyed by address (all null addresses are one key) and
    click the second request token (``[error]`` for 0-1 tokens); unmatched lines
    share the key ``error`` and click ``error``.
    """
    c = classify_lines(lines, keep=("seq", "ts"))
    m = F.col("matched")
    return c.select(
        F.when(m, F.col("ip")).otherwise(F.lit(SENTINEL)).alias("ip"),
        "ts",
        "seq",
        url_for_policy(m, F.col("request"), "sentinel").alias("url"),
    )


def sessionize(lines: DataFrame, gap_seconds: int = 1800, max_clicks: int = 10) -> DataFrame:
    """Sessions per address broken by gaps above ``gap_seconds``, with length and first clicks."""
    return gap_sessions(session_clicks(lines), "ip", "ts", "seq", "url", gap_seconds, max_clicks)


def active_sessions(lines: DataFrame, as_of: dt.datetime | str, gap_seconds: int = 1800,
                    max_clicks: int = 10) -> DataFrame:
    """Sessions still live at ``as_of``: built from rows up to ``as_of``, last request within the gap."""
    cut = F.lit(as_of).cast("timestamp")
    sessions = sessionize(lines.where(F.col("ts") <= cut), gap_seconds, max_clicks)
    return sessions.where(F.col("last_seen") >= cut - F.expr(f"INTERVAL {gap_seconds} SECONDS"))


def session_length_histogram(sessions: DataFrame) -> DataFrame:
    """Number of sessions per request count."""
    return sessions.groupBy("session_length").agg(F.count(F.lit(1)).alias("sessions"))


def session_entry_urls(sessions: DataFrame) -> DataFrame:
    """Number of sessions starting on each URL (the first click)."""
    return sessions.groupBy(F.get(F.col("clickstream"), 0).alias("url")).agg(F.count(F.lit(1)).alias("sessions"))


def session_durations_by_hour(sessions: DataFrame) -> DataFrame:
    """Per hour of session start: sessions, mean, median (approximate) and longest duration in seconds.

    Duration is ``last_seen - session_start``; a one-request session lasts 0 s.
    The median comes from ``percentile_approx`` with bounded memory per hour.
    """
    from ..operators.windows import bucket_start

    duration = (F.unix_micros("last_seen") - F.unix_micros("session_start")) / F.lit(1_000_000.0)
    return sessions.select(bucket_start(F.col("session_start"), 3600).alias("window_start"),
                           duration.alias("d")).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("d").alias("mean_duration_s"),
        F.percentile_approx("d", 0.5, 10000).alias("median_duration_s"),
        F.max("d").alias("max_duration_s"),
    )
