"""Streams fed in several landings, stopped and restarted from their checkpoints, equal the batch jobs.

The test splits each landed table into three parts by arrival and lands them one
at a time in a fresh folder; every stream is restarted for each landing.
"""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamlens import jobs
from streamlens.plans import ingest, logs, posts
from streamlens.plans.sessions import session_clicks
from streamlens.streaming import jobs as sj
from streamlens.streaming import sessions as live_sessions
from streamlens.streaming import streams
from streamlens.streaming.runner import drain, table_stream

TO_END = {"availableNow": True}
ORDER = {"access_lines": "seq", "log_records": "timestamp", "posts": "ts", "kinesis_records": "arrival_time",
         "flume_events": "received_at"}


def land_in_parts(src_dir: str, dst_dir: str, table: str, part: int, parts: int = 3) -> None:
    """Write the ``part``-th of ``parts`` arrival-ordered slices of a table as a new file."""
    data = pq.read_table(f"{src_dir}/{table}.parquet").sort_by(ORDER[table])
    size = -(-data.num_rows // parts)
    folder = f"{dst_dir}/{table}.parquet"
    os.makedirs(folder, exist_ok=True)
    pq.write_table(data.slice(part * size, size), f"{folder}/part-{part:03d}.parquet")


def same(left, right):
    assert left.columns == right.columns
    assert left.exceptAll(right).count() == 0
    assert right.exceptAll(left).count() == 0


def run_in_landings(spark, src, tmp, table, start):
    """Land the table in three parts, (re)starting the stream after each landing."""
    out, ck = f"{tmp}/out", f"{tmp}/ck"
    for part in range(3):
        land_in_parts(src, f"{tmp}/in", table, part)
        query = start(table_stream(spark, f"{tmp}/in", table, max_files_per_trigger=1), out, ck)
        drain(query)
    return out


@pytest.fixture()
def tmp(scratch_dir):
    return scratch_dir


def test_parse_stream_restarts_without_loss_or_duplicates(spark, sf001, tmp):
    out = run_in_landings(spark, sf001, tmp, "access_lines",
                          lambda s, o, c: streams.start_append(logs.parse_access_logs(s), o, c, TO_END))
    same(streams.read_append(spark, out), jobs.parse_access_logs(spark, sf001))


def test_top_urls_stream_restarts(spark, sf001, tmp):
    def start(s, o, c):
        return streams.start_sliding(logs.policy_urls(s, "strict"), "ts", ["url"], None, streams.ranker("url", 10),
                                     o, c, trigger=TO_END)

    out = run_in_landings(spark, sf001, tmp, "access_lines", start)
    same(streams.read_sliding(spark, out), jobs.top_urls(spark, sf001))


def test_sliding_stream_in_many_small_batches(spark, sf001, tmp):
    parts = 30
    for part in range(parts):
        land_in_parts(sf001, f"{tmp}/in", "access_lines", part, parts)
    lines = table_stream(spark, f"{tmp}/in", "access_lines", max_files_per_trigger=1)
    out, ck = f"{tmp}/out", f"{tmp}/ck"
    drain(streams.start_sliding(logs.policy_urls(lines, "strict"), "ts", ["url"], None, streams.ranker("url", 10),
                                out, ck, trigger=TO_END, prune_to_top_k=10))
    assert spark.read.parquet(f"{out}/panes").select("batch_id").distinct().count() == parts
    same(streams.read_sliding(spark, out), jobs.top_urls(spark, sf001))


def test_referrer_flows_stream_restarts(spark, sf001, tmp):
    def start(s, o, c):
        return streams.start_sliding(logs.referrer_flow_rows(s), "ts", ["flow"], None, streams.ranker("flow", 10),
                                     o, c, trigger=TO_END, prune_to_top_k=10)

    out = run_in_landings(spark, sf001, tmp, "access_lines", start)
    live = streams.read_sliding(spark, out).select("window_end", "flow.referrer_host", "flow.url", "hits", "rank")
    same(live, jobs.referrer_flows_by_window(spark, sf001))


def test_status_by_hour_stream_restarts(spark, sf001, tmp):
    def start(s, o, c):
        agg = logs.parse_access_logs(s).groupBy(
            F.timestamp_seconds(F.floor(F.unix_seconds("event_time") / 3600) * 3600).alias("window_start"), "status"
        ).agg(F.count(F.lit(1)).alias("hits"))
        return streams.start_complete(agg, o, c, TO_END)

    out = run_in_landings(spark, sf001, tmp, "access_lines", start)
    want = jobs.status_by_hour(spark, sf001).select("window_start", "status", "hits")
    same(streams.read_complete(spark, out).select("window_start", "status", "hits"), want)


def test_agent_counts_stream_restarts(spark, sf001, tmp):
    def start(s, o, c):
        agg = (logs.parse_access_logs(s).withWatermark("ts", "10 minutes")
               .groupBy(F.window("ts", "1 second").alias("w"), "agent").agg(F.count(F.lit(1)).alias("total"))
               .select(F.col("w.start").alias("batch_start"), "agent", "total"))
        return streams.start_updates(agg, o, c, TO_END)

    out = run_in_landings(spark, sf001, tmp, "access_lines", start)
    same(streams.read_updates(spark, out, ["batch_start", "agent"]), jobs.agent_counts(spark, sf001))


def test_crawler_share_stream_restarts(spark, sf001, tmp):
    def start(s, o, c):
        return streams.start_updates(sj.live_address_hour_counts(s), o, c, TO_END)

    out = run_in_landings(spark, sf001, tmp, "access_lines", start)
    live = logs.crawler_shares(streams.read_updates(spark, out, ["window_start", "ip"]))
    same(live, jobs.crawler_share_by_hour(spark, sf001))


def test_session_stream_restarts(spark, sf001, tmp):
    out = run_in_landings(spark, sf001, tmp, "access_lines",
                          lambda s, o, c: live_sessions.start_sessions(session_clicks(s), o, c, trigger=TO_END))
    same(live_sessions.read_sessions(spark, out), jobs.sessionize(spark, sf001))


def test_keyed_table_stream_restarts(spark, sf001, tmp):
    out = run_in_landings(spark, sf001, tmp, "log_records",
                          lambda s, o, c: sj.start_load_access_table(s, o, c, trigger=TO_END))
    same(sj.read_access_table(spark, out), jobs.load_access_table(spark, sf001))


def test_preview_stream_restarts(spark, sf001, tmp):
    out = run_in_landings(spark, sf001, tmp, "posts",
                          lambda s, o, c: sj.start_preview_posts(s, o, c, trigger=TO_END))
    same(sj.read_preview_posts(spark, out), jobs.preview_posts(spark, sf001))


def test_archive_stream_keeps_running_total_across_restarts(spark, sf001, tmp):
    out = run_in_landings(spark, sf001, tmp, "posts",
                          lambda s, o, c: sj.start_archive_posts(s, o, c, cap=1000, trigger=TO_END))
    same(sj.read_archive_ledger(spark, out), jobs.archive_posts(spark, sf001))
    archived = spark.read.parquet(f"{out}/archive")
    assert archived.count() == jobs.archive_posts(spark, sf001).agg(F.sum("rows")).first()[0]


def test_trending_hashtags_stream_restarts(spark, sf001, tmp):
    def start(s, o, c):
        return streams.start_sliding(posts.post_tags(s), "ts", ["tag"], None, streams.ranker("tag", 10), o, c,
                                     300, 5, trigger=TO_END)

    out = run_in_landings(spark, sf001, tmp, "posts", start)
    same(streams.read_sliding(spark, out), jobs.trending_hashtags(spark, sf001))


def test_top_authors_stream_restarts(spark, sf001, tmp):
    def start(s, o, c):
        return streams.start_sliding(posts.authored_posts(s), "ts", ["user_id"], None,
                                     streams.ranker("user_id", 10), o, c, 300, 5, trigger=TO_END, prune_to_top_k=10)

    out = run_in_landings(spark, sf001, tmp, "posts", start)
    live = streams.read_sliding(spark, out).select("window_end", "user_id", F.col("hits").alias("posts"), "rank")
    same(live, jobs.top_authors_by_window(spark, sf001))


def test_topic_stream_restarts(spark, sf001, tmp):
    out = run_in_landings(spark, sf001, tmp, "log_records",
                          lambda s, o, c: streams.start_append(ingest.append_access_log(s), o, c, TO_END))
    same(streams.read_append(spark, out), jobs.append_access_log(spark, sf001))


def test_late_rows_count_in_their_windows(spark, tmp):
    """Made-up lines: one arrives after the panes around it have long been left behind."""
    from datetime import datetime

    batches = [[("/a", "09:58:00"), ("/a", "10:02:00")], [("/a", "10:02:30"), ("/b", "10:20:00")],
               [("/a", "09:59:00"), ("/b", "10:20:30")], [("/b", "10:21:00")]]
    schema = "url string, ts timestamp"
    rows = [[(u, datetime.fromisoformat(f"2026-03-02T{t}+00:00")) for u, t in batch] for batch in batches]
    for batch in rows:
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(f"{tmp}/in")
        source = spark.readStream.schema(schema).parquet(f"{tmp}/in")
        drain(streams.start_sliding(source, "ts", ["url"], None, streams.ranker("url", 10), f"{tmp}/out", f"{tmp}/ck",
                                    trigger=TO_END, prune_to_top_k=10))
    from streamlens.operators.windows import ranked_sliding_counts

    every = spark.createDataFrame([r for batch in rows for r in batch], schema)
    same(streams.read_sliding(spark, f"{tmp}/out"), ranked_sliding_counts(every, "ts", "url", 300, 1, 10))


def test_sliding_stream_without_rows_is_empty(spark, tmp):
    schema = "url string, ts timestamp"
    spark.createDataFrame([(None, None)], schema).write.parquet(f"{tmp}/in")
    source = spark.readStream.schema(schema).parquet(f"{tmp}/in")
    drain(streams.start_sliding(source, "ts", ["url"], None, streams.ranker("url", 10), f"{tmp}/out", f"{tmp}/ck",
                                trigger=TO_END, prune_to_top_k=10))
    assert streams.read_sliding(spark, f"{tmp}/out").count() == 0


def test_live_job_resumes_from_the_command_line(spark, sf001, tmp):
    from types import SimpleNamespace

    from streamlens.cli import resume

    for part in range(3):
        land_in_parts(sf001, f"{tmp}/in", "access_lines", part)
        resume(spark, "status_by_hour", SimpleNamespace(data_dir=f"{tmp}/in", output=f"{tmp}/out",
                                                        checkpoint=f"{tmp}/ck", set=[]))
    live = sj.stream_status_by_hour(spark, f"{tmp}/in", folders=(f"{tmp}/out", f"{tmp}/ck"))
    same(live, jobs.status_by_hour(spark, sf001))


@pytest.mark.parametrize("name", ["top_urls", "top_urls_kafka", "top_urls_with_errors", "referrer_flows_by_window",
                                  "trending_hashtags", "top_authors_by_window", "error_alarm"])
def test_whole_live_sliding_job_equals_its_batch_job(spark, sf001, name):
    same(getattr(sj, f"stream_{name}")(spark, sf001), getattr(jobs, name)(spark, sf001))


@pytest.mark.parametrize(("name", "table"), [
    ("agent_counts", "access_lines"), ("crawler_share_by_hour", "access_lines"), ("sessionize", "access_lines"),
    ("posts_by_account_year", "posts")])
def test_rows_that_arrive_last_to_first_all_count(spark, sf001, tmp, name, table):
    """The newest third lands first, so the others are hours behind it."""
    for part in (2, 1, 0):
        land_in_parts(sf001, f"{tmp}/in", table, part)
        live = getattr(sj, f"stream_{name}")(spark, f"{tmp}/in", folders=(f"{tmp}/out", f"{tmp}/ck"))
    same(live, getattr(jobs, name)(spark, sf001))
