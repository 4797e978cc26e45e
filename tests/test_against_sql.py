"""Each batch job equals its reference SQL, run in DuckDB over the same landed tables."""

import pytest

from streamlens import jobs
from streamlens.plans import ingest_sql, logs_sql, posts_sql, sessions_sql

from .compare import assert_same, duck, duck_rows, spark_rows

CASES = {
    "parse_access_logs": (jobs.parse_access_logs, logs_sql.PARSE_ACCESS_LOGS_SQL),
    "rejected_access_lines": (jobs.rejected_access_lines, logs_sql.REJECTED_ACCESS_LINES_SQL),
    "request_rows": (jobs.request_rows, logs_sql.REQUEST_ROWS_SQL),
    "url_by_policy": (jobs.url_by_policy, logs_sql.URL_BY_POLICY_SQL),
    "top_urls": (jobs.top_urls, logs_sql.TOP_URLS_SQL),
    "top_urls_backfill": (jobs.top_urls_backfill, logs_sql.TOP_URLS_BACKFILL_SQL),
    "status_class_counts": (jobs.status_class_counts, logs_sql.STATUS_CLASS_COUNTS_SQL),
    "error_alarm": (jobs.error_alarm, logs_sql.ERROR_ALARM_SQL),
    "alarm_incidents": (jobs.alarm_incidents, logs_sql.ALARM_INCIDENTS_SQL),
    "alarm_incident_urls": (jobs.alarm_incident_urls, logs_sql.ALARM_INCIDENT_URLS_SQL),
    "status_by_hour": (jobs.status_by_hour, logs_sql.STATUS_BY_HOUR_SQL),
    "agent_counts": (jobs.agent_counts, logs_sql.AGENT_COUNTS_SQL),
    "url_hit_counts": (jobs.url_hit_counts, logs_sql.URL_HIT_COUNTS_SQL),
    "url_error_rates": (jobs.url_error_rates, logs_sql.URL_ERROR_RATES_SQL),
    "hourly_traffic_summary": (jobs.hourly_traffic_summary, logs_sql.HOURLY_TRAFFIC_SUMMARY_SQL),
    "late_lines_by_hour": (jobs.late_lines_by_hour, logs_sql.LATE_LINES_BY_HOUR_SQL),
    "error_urls_by_window": (jobs.error_urls_by_window, logs_sql.ERROR_URLS_BY_WINDOW_SQL),
    "top_ips_by_window": (jobs.top_ips_by_window, logs_sql.TOP_IPS_BY_WINDOW_SQL),
    "top_agents_by_window": (jobs.top_agents_by_window, logs_sql.TOP_AGENTS_BY_WINDOW_SQL),
    "referrer_flows_by_window": (jobs.referrer_flows_by_window, logs_sql.REFERRER_FLOWS_BY_WINDOW_SQL),
    "crawler_share_by_hour": (jobs.crawler_share_by_hour, logs_sql.CRAWLER_SHARE_BY_HOUR_SQL),
    "sample_access_lines": (jobs.sample_access_lines, logs_sql.SAMPLE_ACCESS_LINES_SQL),
    "publish_lines": (jobs.publish_lines, logs_sql.PUBLISH_LINES_SQL),
    "sessionize": (jobs.sessionize, sessions_sql.SESSIONIZE_SQL),
    "active_sessions": (jobs.active_sessions, sessions_sql.ACTIVE_SESSIONS_SQL),
    "session_length_histogram": (jobs.session_length_histogram, sessions_sql.SESSION_LENGTH_HISTOGRAM_SQL),
    "session_entry_urls": (jobs.session_entry_urls, sessions_sql.SESSION_ENTRY_URLS_SQL),
    "preview_posts": (jobs.preview_posts, posts_sql.PREVIEW_POSTS_SQL),
    "batch_post_stats": (jobs.batch_post_stats, posts_sql.BATCH_POST_STATS_SQL),
    "running_post_length": (jobs.running_post_length, posts_sql.RUNNING_POST_LENGTH_SQL),
    "archive_posts": (jobs.archive_posts, posts_sql.ARCHIVE_POSTS_SQL),
    "trending_hashtags": (jobs.trending_hashtags, posts_sql.TRENDING_HASHTAGS_SQL),
    "top_hashtags_overall": (jobs.top_hashtags_overall, posts_sql.TOP_HASHTAGS_OVERALL_SQL),
    "top_authors_by_window": (jobs.top_authors_by_window, posts_sql.TOP_AUTHORS_BY_WINDOW_SQL),
    "posts_by_account_year": (jobs.posts_by_account_year, posts_sql.POSTS_BY_ACCOUNT_YEAR_SQL),
    "filter_posts": (jobs.filter_posts, posts_sql.FILTER_POSTS_SQL),
    "sample_posts": (jobs.sample_posts, posts_sql.SAMPLE_POSTS_SQL),
    "land_posts": (jobs.land_posts, posts_sql.LAND_POSTS_SQL),
    "normalize_records": (jobs.normalize_records, ingest_sql.NORMALIZE_RECORDS_SQL),
}

# Jobs over byte payloads: DuckDB reads views whose payloads the test decoded with replacement.
DECODED_CASES = {
    "top_urls_kafka": (jobs.top_urls_kafka, logs_sql.TOP_URLS_KAFKA_SQL),
    "top_urls_with_errors": (jobs.top_urls_with_errors, logs_sql.TOP_URLS_WITH_ERRORS_SQL),
    "kinesis_top_urls": (jobs.kinesis_top_urls, logs_sql.KINESIS_TOP_URLS_SQL),
    "append_access_log": (jobs.append_access_log, ingest_sql.APPEND_ACCESS_LOG_SQL),
    "load_access_table": (jobs.load_access_table, ingest_sql.LOAD_ACCESS_TABLE_SQL),
}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, request, folder, name):
    if name == "land_posts" and folder == "odd":
        pytest.skip("copies tie on ts and differ here; either may be kept (see test_brute_force)")
    data_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    assert_same(spark_rows(job(spark, data_dir)), duck_rows(duck(data_dir), sql))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(DECODED_CASES))
def test_byte_payload_job_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    job, sql = DECODED_CASES[name]
    assert_same(spark_rows(job(spark, data_dir)), duck_rows(duck(data_dir, decode_binary=True), sql))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_session_durations_by_hour(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = jobs.session_durations_by_hour(spark, data_dir)
    exact = got.select("window_start", "sessions", "mean_duration_s", "max_duration_s")
    assert_same(spark_rows(exact), duck_rows(duck(data_dir), sessions_sql.SESSION_DURATIONS_BY_HOUR_SQL))
    for row in got.collect():
        assert 0 <= row.median_duration_s <= row.max_duration_s
