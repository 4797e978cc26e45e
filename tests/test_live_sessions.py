"""Live sessions, closed sessions and SQL over the live ones, over several landings with restarts."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from streamlens import jobs
from streamlens.operators.sessions import gap_sessions
from streamlens.streaming import jobs as sj
from streamlens.streaming import sessions as live_sessions
from streamlens.streaming.runner import drain
from tests.test_streams import TO_END, land_in_parts, same

SCHEMA = "ip string, ts timestamp, seq long, url string"
START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def made_up_clicks(disorder):
    """Clicks of a few addresses over a day, each up to ``disorder`` seconds late."""
    rng = random.Random(disorder)
    rows = [(rng.choice(["1", "2", "3", "4", None]), START + timedelta(seconds=rng.randint(0, 86_400)), seq, f"/{seq % 7}")
            for seq in range(400)]
    return sorted(rows, key=lambda r: (r[1] + timedelta(seconds=rng.randint(0, disorder)), r[2]))


@pytest.mark.parametrize("disorder", [0, 40_000])
def test_sessions_close_once_and_live_ones_match(spark, scratch_dir, disorder):
    """Rows in order, and later than closed sessions stay at hand."""
    rows = made_up_clicks(disorder)
    seen = []

    def check(live, batch_id):
        seen.append((batch_id, sorted(map(repr, live.collect()))))

    for k in range(0, 400, 50):
        spark.createDataFrame(rows[k : k + 50], SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
    for stop in (1, 2):
        source = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/in")
        drain(live_sessions.start_sessions(source, f"{scratch_dir}/out", f"{scratch_dir}/ck", max_clicks=3,
                                           trigger=TO_END, on_live=check))
        if stop == 1:
            spark.createDataFrame([("9", START + timedelta(days=3), 999, "/end")], SCHEMA).write.mode("append").parquet(
                f"{scratch_dir}/in")
    rows.append(("9", START + timedelta(days=3), 999, "/end"))

    for batch_id, live in seen[2::3]:
        so_far = rows[: 50 * (batch_id + 1)]
        newest = max(r[1] for r in so_far)
        want = gap_sessions(spark.createDataFrame(so_far, SCHEMA), "ip", "ts", "seq", "url", max_clicks=3)
        assert live == sorted(map(repr, want.where(F.col("last_seen") >= newest - timedelta(minutes=30)).collect()))
    every = gap_sessions(spark.createDataFrame(rows, SCHEMA), "ip", "ts", "seq", "url", max_clicks=3)
    same(live_sessions.read_sessions(spark, f"{scratch_dir}/out", max_clicks=3), every)
    closed = live_sessions.read_closed_sessions(spark, f"{scratch_dir}/out").drop("batch_id")
    ended = every.where("ip is null or ip <> '9'")
    assert ended.exceptAll(closed).count() == 0
    if not disorder:
        same(closed, ended)


def test_session_sql_over_landings_equals_the_active_sessions(spark, sf001, scratch_dir):
    for part in range(3):
        land_in_parts(sf001, f"{scratch_dir}/in", "access_lines", part)
        found = sj.stream_session_sql(spark, f"{scratch_dir}/in", folders=(f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    newest = spark.read.parquet(f"{sf001}/access_lines.parquet").agg(F.max("ts")).first()[0]
    same(found, jobs.active_sessions(spark, sf001, newest.astimezone()).select("ip", "session_length", "clickstream"))


def test_session_sql_takes_any_statement(spark, sf001):
    found = sj.stream_session_sql(spark, sf001, "SELECT count(*) AS n, max(session_length) AS most FROM sessionData")
    live = sj.stream_session_sql(spark, sf001)
    assert tuple(found.first()) == tuple(live.agg(F.count("*"), F.max("session_length")).first())


def test_keyed_table_reads_a_snapshot_and_the_changes_since(spark, scratch_dir):
    from streamlens.sinks.files import subfolders
    from streamlens.sinks.keyed import read_keyed, write_keyed

    want = {}
    assert read_keyed(spark, scratch_dir, ["k"]) is None
    for batch in range(8):
        new = {None if batch % 3 == 0 else batch % 4: batch, 9: batch}
        for attempt in range(1 + batch % 2):  # a retry leaves the table as it is
            rows = spark.createDataFrame([(k, v + attempt * 0) for k, v in new.items()], "k int, v int")
            write_keyed(rows, scratch_dir, batch, ["k"], merge_every=3)
        before = dict(want)
        want |= new
        assert {r.k: r.v for r in read_keyed(spark, scratch_dir, ["k"]).collect()} == want
        if before:
            assert {r.k: r.v for r in read_keyed(spark, scratch_dir, ["k"], before=batch).collect()} == before
    assert len(subfolders(spark, f"{scratch_dir}/whole")) == 2
