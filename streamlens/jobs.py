"""Batch jobs over a data folder of landed tables, one function per job.

Each function takes ``(spark, data_dir)`` plus the job's parameters (defaulted
to the stock settings), reads the tables it needs from ``data_dir`` and returns
the result DataFrame without collecting it. ``streamlens.cli`` runs any of them
as a stand-alone job that writes its result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from .plans import ingest, journeys, limits, logs, pages, paging, posts, sessions, visitors, words
from .sources.tables import access_lines, read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_lines(spark, data_dir)


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


# ---- access log -------------------------------------------------------------------------------------------------

def parse_access_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed nine-field access-log table; lines failing the grammar are dropped."""
    return logs.parse_access_logs(_lines(spark, data_dir))


def rejected_access_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines failing the grammar, unchanged, for quarantine."""
    return logs.rejected_access_lines(_lines(spark, data_dir))


def request_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched lines as ``seq, ts, url, status, agent``."""
    return logs.request_rows(_lines(spark, data_dir))


def url_by_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL under each of the five bad-input policies for every line."""
    return logs.url_by_policy(_lines(spark, data_dir))


def top_urls(spark: SparkSession, data_dir: str, window_seconds: int = 300, slide_seconds: int = 1,
             k: int = 10) -> DataFrame:
    """Ten most requested URLs per 300 s window sliding by 1 s on arrival time; bad input dropped."""
    return logs.top_urls(_lines(spark, data_dir), "strict", window_seconds=window_seconds,
                         slide_seconds=slide_seconds, k=k)


def top_urls_backfill(spark: SparkSession, data_dir: str, window_seconds: int = 300, slide_seconds: int = 1,
                      k: int = 10) -> DataFrame:
    """Top URLs per sliding window on the lines' own dates."""
    return logs.top_urls_backfill(_lines(spark, data_dir), window_seconds, slide_seconds, k)


def top_urls_kafka(spark: SparkSession, data_dir: str, window_seconds: int = 300, slide_seconds: int = 1,
                   k: int = 10) -> DataFrame:
    """Top URLs per sliding window over the logs topic; bad requests as ``[error]``."""
    return ingest.top_urls_kafka(read_table(spark, data_dir, "log_records"), window_seconds=window_seconds,
                                 slide_seconds=slide_seconds, k=k)


def top_urls_with_errors(spark: SparkSession, data_dir: str, window_seconds: int = 300, slide_seconds: int = 1,
                         k: int = 10) -> DataFrame:
    """Top URLs per sliding window over relayed events; bad lines and requests as ``[error]``."""
    return ingest.top_urls_with_errors(read_table(spark, data_dir, "flume_events"), window_seconds=window_seconds,
                                       slide_seconds=slide_seconds, k=k)


def kinesis_top_urls(spark: SparkSession, data_dir: str, window_seconds: int = 300, slide_seconds: int = 1,
                     k: int = 10) -> DataFrame:
    """Top URLs per sliding window over sharded-stream records, each record once."""
    return ingest.kinesis_top_urls(read_table(spark, data_dir, "kinesis_records"), window_seconds=window_seconds,
                                   slide_seconds=slide_seconds, k=k)


def error_alarm(spark: SparkSession, data_dir: str, window_seconds: int = 300, slide_seconds: int = 1,
                min_events: int = 100, threshold: float = 0.5) -> DataFrame:
    """2xx/5xx totals and alarm state per 300 s window sliding by 1 s."""
    return logs.error_alarm(_lines(spark, data_dir), window_seconds, slide_seconds, min_events, threshold)


def alarm_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive alarmed windows merged into incidents."""
    return logs.alarm_incidents(error_alarm(spark, data_dir))


def alarm_incident_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten URLs with most 5xx inside each alarm incident."""
    return logs.alarm_incident_urls(_lines(spark, data_dir))


def status_class_counts(spark: SparkSession, data_dir: str, window_seconds: int = 300,
                        slide_seconds: int = 1) -> DataFrame:
    """Lines per response class per sliding window."""
    return logs.status_class_counts(_lines(spark, data_dir), window_seconds, slide_seconds)


def status_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per status per event-time hour."""
    return logs.status_by_hour(_lines(spark, data_dir))


def agent_counts(spark: SparkSession, data_dir: str, batch_seconds: int = 1) -> DataFrame:
    """Requests per user agent per one-second arrival batch."""
    return logs.agent_counts(_lines(spark, data_dir), batch_seconds)


def url_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact requests per URL."""
    return logs.url_hit_counts(_lines(spark, data_dir))


def url_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests, 2xx, 5xx and failure ratio per URL."""
    return logs.url_error_rates(_lines(spark, data_dir))


def hourly_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, distinct addresses, bytes and 5xx per event-time hour."""
    return logs.hourly_traffic_summary(_lines(spark, data_dir))


def late_lines_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival lateness of log lines per arrival hour."""
    return logs.late_lines_by_hour(_lines(spark, data_dir))


def error_urls_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten URLs with most 5xx per sliding window."""
    return logs.error_urls_by_window(_lines(spark, data_dir))


def top_ips_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten busiest client addresses per sliding window."""
    return logs.top_ips_by_window(_lines(spark, data_dir))


def referrer_flows_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten busiest (referring host, URL) pairs per sliding window."""
    return logs.referrer_flows_by_window(_lines(spark, data_dir))


def crawler_share_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival hour, the busiest address's and declared crawlers' share of lines."""
    return logs.crawler_share_by_hour(_lines(spark, data_dir))


def top_agents_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent user agents per sliding window."""
    return logs.top_agents_by_window(_lines(spark, data_dir))


def approx_top_urls(spark: SparkSession, data_dir: str, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Heavy-hitter URLs with bounded count error."""
    return logs.approx_top_urls(_lines(spark, data_dir), support, error)


def approx_distinct_ips_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct client addresses per five-minute arrival window."""
    return logs.approx_distinct_ips_by_window(_lines(spark, data_dir))


def sample_access_lines(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """Deterministic one-percent sample of lines by the MD5 of their position."""
    return logs.sample_access_lines(_lines(spark, data_dir), fraction)


def publish_lines(spark: SparkSession, data_dir: str, topic: str = "logs") -> DataFrame:
    """Every line as a keyed message for the logs topic."""
    return logs.publish_lines(_lines(spark, data_dir), topic)


def alarm_pages(spark: SparkSession, data_dir: str, quiet_seconds: int = 1800) -> DataFrame:
    """Pages for lasting errors and for silence, at most one per kind every half hour."""
    return paging.alarm_pages(error_alarm(spark, data_dir), quiet_seconds)


def rate_limit_replay(spark: SparkSession, data_dir: str, period_seconds: int = 10, burst: int = 10) -> DataFrame:
    """Requests and refusals per address, had a rate limit been in force."""
    return limits.rate_limit_replay(_lines(spark, data_dir), period_seconds, burst)


def url_outages(spark: SparkSession, data_dir: str, slot_seconds: int = 300, threshold: float = 0.5) -> DataFrame:
    """When each URL was down, until when, and how many visitors it hit."""
    return pages.url_outages(_lines(spark, data_dir), slot_seconds, threshold)


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links that lead to missing pages, with the page they stand on."""
    return pages.broken_links(_lines(spark, data_dir))


def busy_networks(spark: SparkSession, data_dir: str, percent: float = 1.0) -> DataFrame:
    """Address ranges with one percent of the traffic or more, no line counted twice."""
    return visitors.busy_networks(_lines(spark, data_dir), percent)


def checkout_attribution(spark: SparkSession, data_dir: str, own_host: str = "shop.example.com",
                         goal: str = "/checkout") -> DataFrame:
    """Outside links and landing pages by the visits to the checkout that they bring."""
    return visitors.goal_attribution(_lines(spark, data_dir), own_host, goal)


# ---- sessions ---------------------------------------------------------------------------------------------------

def sessionize(spark: SparkSession, data_dir: str, gap_seconds: int = 1800, max_clicks: int = 10) -> DataFrame:
    """Per-address sessions broken by gaps over 30 minutes."""
    return sessions.sessionize(_lines(spark, data_dir), gap_seconds, max_clicks)


def active_sessions(spark: SparkSession, data_dir: str,
                    as_of: dt.datetime | str = "2026-03-02 06:00:00+00:00") -> DataFrame:
    """Sessions live at ``as_of`` (a request within the last 30 minutes)."""
    return sessions.active_sessions(_lines(spark, data_dir), as_of)


def session_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per request count."""
    return sessions.session_length_histogram(sessionize(spark, data_dir))


def session_durations_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and their duration statistics per hour of session start."""
    return sessions.session_durations_by_hour(sessionize(spark, data_dir))


def session_entry_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per entry URL."""
    return sessions.session_entry_urls(sessionize(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each URL is followed by each other one in a session, or by leaving."""
    return journeys.page_transitions(_lines(spark, data_dir))


def session_funnel(spark: SparkSession, data_dir: str,
                   steps: tuple[str, ...] = ("/p/", "/cart", "/checkout")) -> DataFrame:
    """Sessions that get through each step of a path of URL prefixes."""
    return journeys.session_funnel(_lines(spark, data_dir), steps)


# ---- topic, relay and sharded-stream records --------------------------------------------------------------------

def read_log_topic(spark: SparkSession, data_dir: str, topic: str = "logs") -> DataFrame:
    """Topic records with keys and values decoded to text."""
    from .sources.tables import topic_records

    return ingest.read_log_topic(topic_records(spark, data_dir, topic))


def load_access_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final content of the address-keyed access table loaded from the logs topic."""
    return ingest.load_access_table(read_table(spark, data_dir, "log_records"))


def unified_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed access log from all four delivery routes, redeliveries counted once."""
    return ingest.unified_access_log(*(read_table(spark, data_dir, t) for t in (
        "access_lines", "log_records", "flume_events", "kinesis_records")))


def append_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every access row from the logs topic as a change-log row."""
    return ingest.append_access_log(read_table(spark, data_dir, "log_records"))


def decode_event_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relayed event bodies as text lines."""
    return ingest.decode_event_bodies(read_table(spark, data_dir, "flume_events"))


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sharded-stream records reduced to key, sequence number, arrival time and payload."""
    return ingest.normalize_records(read_table(spark, data_dir, "kinesis_records"))


# ---- posts and words --------------------------------------------------------------------------------------------

def preview_posts(spark: SparkSession, data_dir: str, batch_seconds: int = 1, n: int = 10) -> DataFrame:
    """First ten post texts per one-second arrival batch."""
    return posts.preview_posts(_posts(spark, data_dir), batch_seconds, n)


def archive_posts(spark: SparkSession, data_dir: str, batch_seconds: int = 1, cap: int = 1000) -> DataFrame:
    """Batches the capped archive keeps: ``batch_start, rows, running_total``."""
    return posts.archive_plan(_posts(spark, data_dir), batch_seconds, cap)


def running_post_length(spark: SparkSession, data_dir: str, batch_seconds: int = 1) -> DataFrame:
    """Cumulative post count, UTF-16 characters and truncated mean per batch."""
    return posts.running_post_length(_posts(spark, data_dir), batch_seconds)


def batch_post_stats(spark: SparkSession, data_dir: str, batch_seconds: int = 1) -> DataFrame:
    """Posts and characters per arrival batch."""
    return posts.batch_post_stats(_posts(spark, data_dir), batch_seconds)


def trending_hashtags(spark: SparkSession, data_dir: str, window_seconds: int = 300, slide_seconds: int = 5,
                      k: int = 10) -> DataFrame:
    """Ten most used hashtags per 300 s window sliding by 5 s."""
    return posts.trending_hashtags(_posts(spark, data_dir), window_seconds, slide_seconds, k)


def related_hashtags(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten hashtags most often used in the same posts as each hashtag."""
    return posts.related_hashtags(_posts(spark, data_dir), k)


def hashtag_breakouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stretch of time in which each hashtag was used most beyond its usual share."""
    return posts.hashtag_breakouts(_posts(spark, data_dir))


def top_authors_by_window(spark: SparkSession, data_dir: str, window_seconds: int = 300, slide_seconds: int = 5,
                          k: int = 10) -> DataFrame:
    """Ten accounts with most posts per 300 s window sliding by 5 s."""
    return posts.top_authors_by_window(_posts(spark, data_dir), window_seconds, slide_seconds, k)


def top_hashtags_overall(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Twenty most used hashtags over the whole feed."""
    return posts.top_hashtags_overall(_posts(spark, data_dir), k)


def posts_by_account_year(spark: SparkSession, data_dir: str, window_seconds: int = 10,
                          limit: int = 30) -> DataFrame:
    """Posts per account-creation year per ten-second window."""
    return posts.posts_by_account_year(_posts(spark, data_dir), window_seconds, limit)


def filter_posts(spark: SparkSession, data_dir: str,
                 keywords: Iterable[str] = posts.DEFAULT_KEYWORDS) -> DataFrame:
    """Posts containing any keyword as a whole token, ignoring case."""
    return posts.filter_posts(_posts(spark, data_dir), keywords)


def sample_posts(spark: SparkSession, data_dir: str, fraction: float = 0.01) -> DataFrame:
    """Deterministic sample of posts by the MD5 of the post id."""
    return posts.sample_posts(_posts(spark, data_dir), fraction)


def land_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The post feed with redelivered copies dropped."""
    return posts.land_posts(_posts(spark, data_dir))


def word_count_posts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Twenty most frequent words of post texts."""
    return posts.word_count_posts(_posts(spark, data_dir), k)


def word_count(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Twenty most frequent words of the book lines."""
    return words.word_count(read_table(spark, data_dir, "book_lines"), k)


def approx_word_count(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Twenty most frequent book words from a bounded-memory summary."""
    return words.approx_word_count(read_table(spark, data_dir, "book_lines"), k)
