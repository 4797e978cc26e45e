"""Stream jobs over a data folder: each reads its table as a stream, runs to the end of the input and
returns what its sink holds.

These run the live queries with ``availableNow``, which consumes everything
present and stops, in as many micro-batches as the source splits it into. The
same ``start_*`` functions run continuously with a processing-time trigger (the
stock intervals are in ``TRIGGERS``) against a live folder or topic.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import decode_utf8, utf16_length
from ..operators.windows import bucket_start, top_k_per_group
from ..plans import ingest, logs, posts, profiles
from ..plans.sessions import session_clicks
from ..sinks.files import batch_folder, exists, read_batches, read_newest, write_batch
from ..sinks.keyed import read_keyed, write_keyed
from ..sources.landed_lines import LandedLines
from ..sources.tables import table_path
from . import profiles as live_profiles
from . import sessions as live_sessions
from .runner import drain, run_folders, start, table_stream
from .streams import (
    ranker,
    read_append,
    read_complete,
    read_counts,
    read_sliding,
    start_append,
    start_complete,
    start_partials,
    start_sliding,
)

log = logging.getLogger(__name__)

# Stock micro-batch intervals of the live jobs.
TRIGGERS = {
    "logs": {"processingTime": "1 second"},
    "posts": {"processingTime": "1 second"},
    "hashtags": {"processingTime": "5 seconds"},
    "records": {"processingTime": "5 seconds"},
    "keyed_table": {"processingTime": "10 seconds"},
}

_TO_END = {"availableNow": True}

#: Output and checkpoint folders. A job given the same ones again goes on where it stopped.
Folders = tuple[str, str]


# ---- stateless streams to tables --------------------------------------------------------------------------------

def stream_parse_access_logs(spark: SparkSession, data_dir: str, folders: Folders | None = None) -> DataFrame:
    """Newly landed log lines parsed into the typed table, exactly once across restarts."""
    out, ck = folders or run_folders(spark, "parse_access_logs")
    drain(start_append(logs.parse_access_logs(table_stream(spark, data_dir, "access_lines")), out, ck, _TO_END))
    return read_append(spark, out)


def stream_normalize_records(spark: SparkSession, data_dir: str, folders: Folders | None = None) -> DataFrame:
    """Sharded-stream records reduced to key, sequence number, arrival time and payload."""
    out, ck = folders or run_folders(spark, "normalize_records")
    drain(start_append(ingest.normalize_records(table_stream(spark, data_dir, "kinesis_records")), out, ck, _TO_END))
    return read_append(spark, out)


def stream_filter_posts(spark: SparkSession, data_dir: str,
                        keywords: Iterable[str] = posts.DEFAULT_KEYWORDS, folders: Folders | None = None) -> DataFrame:
    """Live posts containing a keyword as a whole token, written to a table folder."""
    out, ck = folders or run_folders(spark, "filter_posts")
    drain(start_append(posts.filter_posts(table_stream(spark, data_dir, "posts"), keywords), out, ck, _TO_END))
    return read_append(spark, out)


def stream_sample_posts(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                        folders: Folders | None = None) -> DataFrame:
    """Live hash sample of posts, identical to the batch sample."""
    out, ck = folders or run_folders(spark, "sample_posts")
    drain(start_append(posts.sample_posts(table_stream(spark, data_dir, "posts"), fraction), out, ck, _TO_END))
    return read_append(spark, out)


def read_log_topic(spark: SparkSession, data_dir: str, topic: str = "logs",
                   folders: Folders | None = None) -> DataFrame:
    """The logs topic as text lines with positions; offsets tracked so a restart resumes."""
    out, ck = folders or run_folders(spark, "read_log_topic")
    records = table_stream(spark, data_dir, "log_records").where(F.col("topic") == topic)
    drain(start_append(ingest.read_log_topic(records), out, ck, _TO_END))
    return read_append(spark, out)


def append_access_log(spark: SparkSession, data_dir: str, folders: Folders | None = None) -> DataFrame:
    """Access rows from the logs topic appended to a change-log table; replays add no duplicates."""
    out, ck = folders or run_folders(spark, "append_access_log")
    drain(start_append(ingest.append_access_log(table_stream(spark, data_dir, "log_records")), out, ck, _TO_END))
    return read_append(spark, out)


# ---- aggregates -------------------------------------------------------------------------------------------------

def stream_status_by_hour(spark: SparkSession, data_dir: str, folders: Folders | None = None) -> DataFrame:
    """Live status counts per event-time hour; late lines update old hours; complete table each trigger."""
    parsed = logs.parse_access_logs(table_stream(spark, data_dir, "access_lines"))
    agg = parsed.groupBy(bucket_start(F.col("event_time"), 3600).alias("window_start"), "status").agg(
        F.count(F.lit(1)).alias("hits")
    )
    out, ck = folders or run_folders(spark, "status_by_hour")
    drain(start_complete(agg, out, ck, _TO_END))
    return read_complete(spark, out).select(
        "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "status", "hits"
    ).orderBy("window_start", "status")


def stream_agent_counts(spark: SparkSession, data_dir: str, folders: Folders | None = None) -> DataFrame:
    """Live requests per user agent per one-second arrival batch."""
    parsed = logs.parse_access_logs(table_stream(spark, data_dir, "access_lines"))

    def count(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.window("ts", "1 second").alias("w"), "agent").agg(
            F.count(F.lit(1)).alias("total")).select(F.col("w.start").alias("batch_start"), "agent", "total")

    out, ck = folders or run_folders(spark, "agent_counts")
    drain(start_partials(parsed.select("ts", "agent"), count, out, ck, _TO_END))
    return read_counts(spark, out, ["batch_start", "agent"])


def stream_crawler_share_by_hour(spark: SparkSession, data_dir: str, folders: Folders | None = None) -> DataFrame:
    """Live per-hour share of the busiest address and of declared crawlers, by arrival hour.

    Each micro-batch writes its own counts per (hour, address); the per-hour step runs over their sums when the
    result is read.
    """
    out, ck = folders or run_folders(spark, "crawler_share_by_hour")
    lines = table_stream(spark, data_dir, "access_lines")
    drain(start_partials(lines, live_address_hour_counts, out, ck, _TO_END))
    return logs.crawler_shares(read_counts(spark, out, ["window_start", "ip"]))


def live_address_hour_counts(lines: DataFrame) -> DataFrame:
    """``window_start, ip, n, crawler_n`` counts per (arrival hour, address) of lines."""
    return (
        logs.address_hour_rows(lines)
        .groupBy(F.window("ts", "1 hour").alias("w"), "ip")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("crawler").alias("crawler_n"))
        .select(F.col("w.start").alias("window_start"), "ip", "n", "crawler_n")
    )


def stream_posts_by_account_year(spark: SparkSession, data_dir: str, limit: int = 30,
                                 folders: Folders | None = None) -> DataFrame:
    """Live posts per account-creation year in ten-second tumbling windows; the smallest 30 years."""
    from ..functions.text import utc_year

    def count(batch: DataFrame) -> DataFrame:
        return batch.groupBy(F.window("ts", "10 seconds").alias("w"), "year").agg(
            F.count(F.lit(1)).alias("posts")).select(F.col("w.end").alias("window_end"), "year", "posts")

    rows = table_stream(spark, data_dir, "posts").select("ts", utc_year(F.col("user.created_at")).alias("year"))
    out, ck = folders or run_folders(spark, "posts_by_account_year")
    drain(start_partials(rows, count, out, ck, _TO_END))
    current = read_counts(spark, out, ["window_end", "year"])
    ranked = top_k_per_group(current, ["window_end"], [F.col("year").asc_nulls_last()], limit, "_n")
    return ranked.select("window_end", "year", "posts")


def stream_post_length(spark: SparkSession, data_dir: str, folders: Folders | None = None) -> DataFrame:
    """Live running post count, UTF-16 characters and truncated mean, kept across restarts."""
    s = table_stream(spark, data_dir, "posts")
    agg = s.agg(F.count(F.lit(1)).alias("total_posts"),
                F.coalesce(F.sum(utf16_length(F.col("text"))), F.lit(0)).alias("total_chars"))
    out, ck = folders or run_folders(spark, "post_length")
    drain(start_complete(agg, out, ck, _TO_END))
    return read_complete(spark, out).select(
        "total_posts", "total_chars", (F.col("total_chars") / F.col("total_posts")).cast("bigint").alias("average")
    )


# ---- sliding windows --------------------------------------------------------------------------------------------

def _sliding(folders: Folders | None, name: str, rows: DataFrame, key: str, window_seconds: int = 300,
             slide_seconds: int = 1, k: int = 10) -> DataFrame:
    spark = rows.sparkSession
    out, ck = folders or run_folders(spark, name)
    drain(start_sliding(rows, "ts", [key], None, ranker(key, k), out, ck, window_seconds, slide_seconds,
                        trigger=_TO_END, prune_to_top_k=k))
    return read_sliding(spark, out)


def stream_top_urls(spark: SparkSession, data_dir: str, folders: Folders | None = None) -> DataFrame:
    """Live ten most requested URLs per 300 s window sliding by 1 s."""
    urls = logs.policy_urls(table_stream(spark, data_dir, "access_lines"), "strict")
    return _sliding(folders, "top_urls", urls, "url")


def stream_top_urls_own_source(spark: SparkSession, data_dir: str, folders: Folders | None = None) -> DataFrame:
    """Live top URLs of lines from the library's own streaming source; bad lines and requests as ``[error]``."""
    spark.dataSource.register(LandedLines)
    lines = spark.readStream.format(LandedLines.name()).load(table_path(data_dir, "access_lines"))
    return _sliding(folders, "top_urls_own_source", logs.policy_urls(lines, "flag_all"), "url")


def stream_referrer_flows_by_window(spark: SparkSession, data_dir: str, folders: Folders | None = None) -> DataFrame:
    """Live ten busiest (referring host, URL) pairs per 300 s window sliding by 1 s."""
    flows = logs.referrer_flow_rows(table_stream(spark, data_dir, "access_lines"))
    ranked = _sliding(folders, "referrer_flows", flows, "flow")
    return ranked.select("window_end", "flow.referrer_host", "flow.url", "hits", "rank")


def stream_top_urls_kafka(spark: SparkSession, data_dir: str, folders: Folders | None = None) -> DataFrame:
    """Live top URLs from the logs topic; bad requests as ``[error]``."""
    lines = ingest.topic_lines(table_stream(spark, data_dir, "log_records"))
    return _sliding(folders, "top_urls_kafka", logs.policy_urls(lines, "flag_request"), "url")


def stream_top_urls_with_errors(spark: SparkSession, data_dir: str, folders: Folders | None = None) -> DataFrame:
    """Live top URLs from relayed events; bad lines and requests as ``[error]``."""
    events = table_stream(spark, data_dir, "flume_events")
    lines = events.select(F.col("received_at").alias("ts"), decode_utf8(F.col("body")).alias("value"))
    return _sliding(folders, "top_urls_with_errors", logs.policy_urls(lines, "flag_all"), "url")


def stream_trending_hashtags(spark: SparkSession, data_dir: str, folders: Folders | None = None) -> DataFrame:
    """Live ten most used hashtags per 300 s window sliding by 5 s."""
    tags = posts.post_tags(table_stream(spark, data_dir, "posts"))
    return _sliding(folders, "trending_hashtags", tags, "tag", 300, 5, 10)


def stream_top_authors_by_window(spark: SparkSession, data_dir: str, folders: Folders | None = None) -> DataFrame:
    """Live ten most active accounts per 300 s window sliding by 5 s."""
    authored = posts.authored_posts(table_stream(spark, data_dir, "posts"))
    ranked = _sliding(folders, "top_authors", authored, "user_id", 300, 5, 10)
    return ranked.select("window_end", "user_id", F.col("hits").alias("posts"), "rank")


def stream_error_alarm(spark: SparkSession, data_dir: str, min_events: int = 100,
                       threshold: float = 0.5, folders: Folders | None = None) -> DataFrame:
    """Live 2xx/5xx totals and alarm state per 300 s window sliding by 1 s."""
    c = logs.classify_lines(table_stream(spark, data_dir, "access_lines"))
    rows = c.select(F.col("_clock").alias("ts"), "matched", "status")
    measures = {
        "successes": (F.col("matched") & F.col("status").between(200, 299)).cast("int"),
        "failures": (F.col("matched") & F.col("status").between(500, 599)).cast("int"),
    }

    def judge(windows: DataFrame) -> DataFrame:
        s, f = F.col("successes"), F.col("failures")
        return windows.select(
            "window_end", s.alias("successes"), f.alias("failures"),
            F.try_divide(f.cast("double"), F.nullif(s, F.lit(0)).cast("double")).alias("ratio"),
            logs.alarm_state(s, f, min_events, threshold).alias("state"),
        )

    out, ck = folders or run_folders(spark, "error_alarm")
    drain(start_sliding(rows, "ts", [], measures, judge, out, ck, trigger=_TO_END))
    return read_sliding(spark, out)


# ---- keyed table ------------------------------------------------------------------------------------------------

def start_load_access_table(records: DataFrame, output: str, checkpoint: str, topic: str = "logs",
                            trigger: dict | None = None, store_format: str | None = None,
                            store_options: dict[str, str] | None = None) -> StreamingQuery:
    """Upsert each micro-batch of topic records into the address-keyed access table.

    A batch contributes only its latest record per address by (timestamp, partition,
    offset), and only where the table does not hold a newer one already, so neither the
    table nor the store goes backwards. A replayed batch replaces its own rows.
    With ``store_format`` (for example a key-value store's Spark connector and
    its keyspace and table options), the batch's rows are also written there;
    such stores upsert on their primary key, so a replay rewrites the same rows.
    """
    rows = logs.access_rows(ingest.topic_lines(records, topic), keep=("ts", "partition", "offset"))
    version = ("ts", "partition", "offset")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy("ip").agg(
            F.max_by(F.struct("url", "status", "user_agent", *version), F.struct(*version)).alias("r")
        ).select("ip", "r.*")
        held = read_keyed(batch.sparkSession, output, ["ip"], before=batch_id)
        if held is not None:
            held = held.select(F.col("ip").alias("_ip"), F.struct(*version).alias("_version"))
            latest = latest.join(held, F.col("ip").eqNullSafe(F.col("_ip")), "left").where(
                F.col("_version").isNull() | (F.struct(*version) > F.col("_version"))).drop("_ip", "_version")
        write_keyed(latest, output, batch_id, ["ip"])
        written = batch.sparkSession.read.parquet(batch_folder(f"{output}/changes", batch_id))
        if store_format:
            (written.select("ip", "url", "status", "user_agent").write.format(store_format)
             .options(**(store_options or {})).mode("append").save())
        log.info("batch %s: %s access rows upserted", batch_id, written.count())

    return start(rows.writeStream.foreachBatch(upsert), checkpoint, trigger)


def read_access_table(spark: SparkSession, output: str) -> DataFrame:
    """Current content of the keyed access table."""
    return read_keyed(spark, output, ["ip"]).select("ip", "url", "status", "user_agent")


def stream_load_access_table(spark: SparkSession, data_dir: str, folders: Folders | None = None) -> DataFrame:
    """Continuously upsert access rows from the logs topic into the address-keyed table."""
    out, ck = folders or run_folders(spark, "load_access_table")
    drain(start_load_access_table(table_stream(spark, data_dir, "log_records"), out, ck, trigger=_TO_END))
    return read_access_table(spark, out)


def visitor_profiles(spark: SparkSession, data_dir: str, folders: Folders | None = None) -> DataFrame:
    """One lasting profile per client address over all four delivery routes, each delivery counted once."""
    out, ck = folders or run_folders(spark, "visitor_profiles")
    routes = [table_stream(spark, data_dir, t) for t in ("access_lines", "log_records", "flume_events", "kinesis_records")]
    drain(live_profiles.start_profiles(profiles.delivered_visits(*routes), out, ck, _TO_END))
    return live_profiles.read_profiles(spark, out)


# ---- sessions ---------------------------------------------------------------------------------------------------

def stream_sessionize(spark: SparkSession, data_dir: str, folders: Folders | None = None) -> DataFrame:
    """Live per-address sessions with a 30-minute gap; open sessions at the end are included."""
    clicks = session_clicks(table_stream(spark, data_dir, "access_lines"))
    out, ck = folders or run_folders(spark, "sessionize")
    drain(live_sessions.start_sessions(clicks, out, ck, trigger=_TO_END))
    return live_sessions.read_sessions(spark, out)


#: The stock statement over the live sessions.
SESSIONS_SQL = "SELECT * FROM sessionData"


def start_session_sql(clicks: DataFrame, sql: str, output: str, checkpoint: str, view: str = "sessionData",
                      gap_seconds: int = 1800, trigger: dict | None = None) -> StreamingQuery:
    """Run ``sql`` over the live sessions after each micro-batch with rows; results per batch id.

    The sessions are the temporary view ``view`` with ``ip, session_length, clickstream``, one row per address.
    """
    def query(live: DataFrame, batch_id: int) -> None:
        live.select("ip", "session_length", "clickstream").createOrReplaceTempView(view)
        write_batch(live.sparkSession.sql(sql), f"{output}/results", batch_id)

    return live_sessions.start_sessions(clicks, f"{output}/sessions", checkpoint, gap_seconds, trigger=trigger,
                                        on_live=query)


def stream_session_sql(spark: SparkSession, data_dir: str, sql: str = SESSIONS_SQL,
                       folders: Folders | None = None) -> DataFrame:
    """What a SQL statement says of the sessions live after the newest micro-batch."""
    out, ck = folders or run_folders(spark, "session_sql")
    drain(start_session_sql(session_clicks(table_stream(spark, data_dir, "access_lines")), sql, out, ck, trigger=_TO_END))
    return read_newest(spark, f"{out}/results")


# ---- posts: previews and the capped archive ---------------------------------------------------------------------

def start_preview_posts(stream: DataFrame, output: str, checkpoint: str, batch_seconds: int = 1, n: int = 10,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep each micro-batch's first ``n`` posts per arrival second as candidates.

    The first ``n`` of a second overall are among the union of the per-batch
    candidates, so a second split over micro-batches still comes out right.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.select(bucket_start(F.col("ts"), batch_seconds).alias("batch_start"), "ts", "post_id", "text")
        firsts = top_k_per_group(stamped, ["batch_start"], [F.col("ts"), F.col("post_id")], n, "_n").drop("_n")
        write_batch(firsts, output, batch_id)

    return start(stream.writeStream.foreachBatch(emit), checkpoint, trigger)


def read_preview_posts(spark: SparkSession, output: str, n: int = 10) -> DataFrame:
    """The first ``n`` posts per arrival second among all candidates."""
    candidates = read_batches(spark, output)
    ranked = top_k_per_group(candidates, ["batch_start"], [F.col("ts"), F.col("post_id")], n, "position")
    return ranked.select("batch_start", F.col("position").cast("int").alias("position"), "post_id", "text")


def stream_preview_posts(spark: SparkSession, data_dir: str, folders: Folders | None = None) -> DataFrame:
    """Live preview of the first ten post texts per one-second arrival batch."""
    out, ck = folders or run_folders(spark, "preview_posts")
    drain(start_preview_posts(table_stream(spark, data_dir, "posts"), out, ck, trigger=_TO_END))
    return read_preview_posts(spark, out)


def start_archive_posts(stream: DataFrame, output: str, checkpoint: str, batch_seconds: int = 1, cap: int = 1000,
                        trigger: dict | None = None, fmt: str = "parquet", disorder_seconds: int = 60) -> StreamingQuery:
    """Archive posts one folder per arrival second until more than ``cap`` posts are saved.

    Each micro-batch writes its rows per second to a ledger and stages its texts. A second goes to the archive,
    whole, once a post ``disorder_seconds`` newer has been seen, so posts that late still count in their second
    and can push later ones beyond the cap. Later ones than that join their second if it was archived. The texts
    lie under ``archive/batch_id=<n>/batch_ms=<epoch ms>``. ``fmt="text"`` writes plain text files (a text with
    a newline then spans several lines); Parquet keeps every text whole.
    """
    def emit(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stamped = batch.select(bucket_start(F.col("ts"), batch_seconds).alias("batch_start"), "text")
        counts = stamped.groupBy("batch_start").agg(F.count(F.lit(1)).alias("rows")).withColumn("cap", F.lit(cap))
        write_batch(counts, f"{output}/ledger", batch_id)
        ledger = read_batches(spark, f"{output}/ledger").where(F.col("batch_id") <= batch_id)
        before, newest = ledger.agg(F.max(F.when(F.col("batch_id") < batch_id, F.unix_seconds("batch_start"))),
                                    F.max(F.unix_seconds("batch_start"))).first()
        # Kept seconds come before all others, and later posts can only take some away again.
        last = _archive_plan(ledger, cap).agg(F.max("batch_start")).first()[0]
        write_batch(stamped.where(F.col("batch_start") <= F.lit(last)), f"{output}/staged", batch_id)

        start_s = F.unix_seconds("batch_start")
        settled = start_s < F.lit(newest) - disorder_seconds
        earlier = F.coalesce(start_s < F.lit(before).cast("long") - disorder_seconds, F.lit(False))
        ready = read_batches(spark, f"{output}/staged").where(
            (F.col("batch_id") <= batch_id) & (F.col("batch_start") <= F.lit(last)) & settled
            & (~earlier | (F.col("batch_id") == batch_id)))
        write_batch(ready.select((start_s * 1000).alias("batch_ms"), "text"), f"{output}/archive", batch_id, fmt=fmt,
                    partition_by=("batch_ms",))

    return start(stream.writeStream.foreachBatch(emit), checkpoint, trigger)


def _archive_plan(ledger: DataFrame, cap: int) -> DataFrame:
    return posts.archive_plan_from_counts(ledger.groupBy("batch_start").agg(F.sum("rows").alias("rows")), cap)


def read_archive_ledger(spark: SparkSession, output: str) -> DataFrame:
    """The seconds that the archive keeps, with their rows and running totals; the newest may not be written yet."""
    ledger = read_batches(spark, f"{output}/ledger")
    return _archive_plan(ledger, ledger.agg(F.max("cap")).first()[0])


def archive_passed_cap(spark: SparkSession, output: str, cap: int = 1000, disorder_seconds: int = 60) -> bool:
    """True once seconds that no longer change hold more than ``cap`` posts (the stream should stop)."""
    if not exists(spark, f"{output}/ledger"):
        return False
    ledger = read_batches(spark, f"{output}/ledger")
    newest = ledger.agg(F.max(F.unix_seconds("batch_start"))).first()[0]
    settled = ledger.where(F.unix_seconds("batch_start") < F.lit(newest) - disorder_seconds)
    return bool((settled.agg(F.sum("rows")).first()[0] or 0) > cap)


def stream_archive_posts(spark: SparkSession, data_dir: str, cap: int = 1000,
                         folders: Folders | None = None) -> DataFrame:
    """Archive live posts per second until more than ``cap`` are saved, then stop the stream."""
    out, ck = folders or run_folders(spark, "archive_posts")
    query = start_archive_posts(table_stream(spark, data_dir, "posts"), out, ck, cap=cap, trigger=_TO_END)
    while query.isActive:
        query.awaitTermination(1)
        if not query.status["isTriggerActive"] and archive_passed_cap(spark, out, cap):
            query.stop()
    if query.exception() is not None:
        raise query.exception()
    return read_archive_ledger(spark, out)


# ---- SQL per micro-batch ----------------------------------------------------------------------------------------

def start_batch_sql(requests: DataFrame, sql: str, output: str, checkpoint: str, view: str = "requests",
                    trigger: dict | None = None) -> StreamingQuery:
    """Run ``sql`` over each micro-batch exposed as the temporary view ``view``; results per batch id."""
    def emit(batch: DataFrame, batch_id: int) -> None:
        batch.createOrReplaceTempView(view)
        write_batch(batch.sparkSession.sql(sql), output, batch_id)

    return start(requests.writeStream.foreachBatch(emit), checkpoint, trigger)


# The stock statement: how each micro-batch's requests were answered.
ANSWERS_SQL = "SELECT status, count(*) AS requests, count(DISTINCT url) AS urls FROM requests GROUP BY status"


def batch_sql(spark: SparkSession, data_dir: str, sql: str = ANSWERS_SQL,
              folders: Folders | None = None) -> DataFrame:
    """Per-batch results of a SQL statement over parsed request rows (``batch_id`` marks the batch)."""
    out, ck = folders or run_folders(spark, "batch_sql")
    requests = logs.request_rows(table_stream(spark, data_dir, "access_lines"))
    drain(start_batch_sql(requests, sql, out, ck, trigger=_TO_END))
    return read_batches(spark, out)
