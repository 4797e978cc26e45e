"""Rate limits replayed on past traffic and lasting visitor profiles, against plain Python."""

import collections
import random
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from streamlens.plans import ingest, limits, logs, profiles
from streamlens.sinks.keyed import read_keyed
from streamlens.streaming import jobs as live
from streamlens.streaming.profiles import merge_visits, read_profiles

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
ROUTES = ("access_lines", "log_records", "flume_events", "kinesis_records")


def lines_at(spark, arrivals):
    """Made-up log lines of ``(address, seconds after the start)``."""
    rows = [(i, START + timedelta(microseconds=round(s * 1_000_000)),
             f'{ip} - - [02/Mar/2026:00:00:00 +0000] "GET / HTTP/1.1" 200 1 "-" "a"') for i, (ip, s) in enumerate(arrivals)]
    return spark.createDataFrame(rows, "seq long, ts timestamp, value string").repartition(3)


def replayed(lines, period, burst):
    """The limit applied line by line with exact fractions."""
    by_ip = collections.defaultdict(list)
    for r in logs.parse_access_logs(lines).where("ip is not null").select("ip", F.unix_micros("ts").alias("t"), "ts").collect():
        by_ip[r.ip].append((r.t, r.ts))
    result = set()
    for ip, rows in by_ip.items():
        held, last, refused = Fraction(burst), None, []
        for t, ts in sorted(rows):
            held = min(Fraction(burst), held + Fraction(t - (t if last is None else last), period * 1_000_000))
            last = t
            if held >= 1:
                held -= 1
            else:
                refused.append(ts)
        result.add((ip, len(rows), len(refused), refused[0] if refused else None))
    return result


def test_rate_limit_of_a_few_lines(spark):
    lines = lines_at(spark, [("1.1.1.1", s) for s in (0, 1, 2, 10, 11)])
    row = limits.rate_limit_replay(lines, 10, 2).first()
    assert (row.requests, row.refused) == (5, 2)
    assert [tuple(r) for r in limits.rate_limit_replay(lines, 10, 2).select(F.unix_seconds("first_refused_at")).collect()] == [
        (int(START.timestamp()) + 2,)]


@pytest.mark.parametrize("stretch_seconds", [7, 3600])
def test_rate_limit_equals_line_by_line(spark, data_root, stretch_seconds):
    rng = random.Random(stretch_seconds)
    arrivals = []
    for ip, steps in {"1.1.1.1": [0, 0.5, 1, 9.999999, 10], "2.2.2.2": [9, 10, 11, 10.000001], "3.3.3.3": [0, 60, 150]}.items():
        at = rng.random()
        for _ in range(250):
            at += rng.choice(steps)
            arrivals.append((ip, at))
    odd = spark.read.parquet(f"{data_root}/odd/access_lines.parquet")
    for lines in (lines_at(spark, arrivals), odd, odd.limit(0)):
        for period, burst in ((10, 10), (3, 1)):
            got = limits.rate_limit_replay(lines, period, burst, stretch_seconds)
            assert collections.Counter(map(tuple, got.collect())) == collections.Counter(replayed(lines, period, burst))


def expected_profiles(tables):
    """Profiles of the unified log, one row after another."""
    rows = collections.defaultdict(list)
    unified = ingest.unified_access_log(*tables).where("ip is not null")
    url = logs.url_for_policy(F.lit(True), F.col("request"), "sentinel")
    for r in unified.select("ip", "event_time", url.alias("url"), "status", "agent").collect():
        rows[r.ip].append((r.event_time, r.url, -1 if r.status is None else r.status, r.agent))
    found = set()
    for ip, visits in rows.items():
        at, url, status, agent = max(visits)
        found.add((ip, min(visits)[0], at, len(visits), sum(500 <= v[2] <= 599 for v in visits), url,
                   None if status < 0 else status, agent))
    return found


def test_profiles_do_not_depend_on_batches(spark, data_root, scratch_dir):
    tables = [spark.read.parquet(f"{data_root}/odd/{t}.parquet") for t in ROUTES]
    expected = expected_profiles(tables)
    visits = profiles.delivered_visits(*tables).withColumn("part", F.pmod(F.hash("event_time", "ip"), F.lit(3))).cache()
    # Out of order, one part again in another batch, and copies of the rest spread over batches.
    for batch_id, parts in enumerate(([2], [0, 2], [1], [0])):
        written = merge_visits(visits.where(F.col("part").isin(parts)).drop("part"), scratch_dir, batch_id)
    assert written == 0
    merge_visits(visits.where("part = 0").drop("part"), scratch_dir, 3)  # a retry of the last batch
    got = read_profiles(spark, scratch_dir).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
    assert read_keyed(spark, f"{scratch_dir}/profiles", ["ip"], before=1).count() <= len(expected)


def test_live_profiles(spark, data_root):
    folder = f"{data_root}/sf0.001"
    expected = expected_profiles([spark.read.parquet(f"{folder}/{t}.parquet") for t in ROUTES])
    got = live.visitor_profiles(spark, folder).collect()
    assert len(got) == len(expected) and set(map(tuple, got)) == expected
