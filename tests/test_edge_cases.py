"""Hand-written edge cases for the parsing, URL, window, alarm, session, tag, length, archive and hash rules.

Every log line, post and record below is made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from streamlens.functions.logline import POLICIES
from streamlens.functions.text import java_string_hash, utf16_length
from streamlens.operators.sessions import gap_sessions
from streamlens.operators.windows import sliding_window_sums
from streamlens.plans import ingest, logs, posts, sessions, words

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
SAMPLE = '10.0.0.8 - - [01/Jan/2024:00:00:00 +0000] "GET /error/4 HTTP/1.1" 500 - "-" "agent/1 (test)"'


def line(ip="10.0.0.8", date="[01/Jan/2024:00:00:00 +0000]", request="GET /a HTTP/1.1", status="200",
         tail=' "-" "agent/1 (test)"'):
    return f'{ip} - - {date} "{request}" {status} 123{tail}'


def lines_df(spark, values, start=T0, step=1):
    rows = [(i, start + dt.timedelta(seconds=i * step), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "seq BIGINT, ts TIMESTAMP, value STRING")


def test_grammar_rejects_hosts_ipv6_missing_agent_and_trailing_space(spark):
    bad = [line(ip="example.org"), line(ip="::1"), line(tail=""), line() + " ", line() + "\r", ""]
    good = [line(ip=""), line(ip="999.999.999.999"), SAMPLE]
    parsed = logs.parse_access_logs(lines_df(spark, bad + good)).orderBy("seq").collect()
    assert [r.seq for r in parsed] == [6, 7, 8]
    assert parsed[0].ip is None and parsed[0].client == "-"
    assert parsed[1].ip == "999.999.999.999"
    assert parsed[2].status == 500 and parsed[2].bytes == "-" and parsed[2].agent == "agent/1 (test)"
    rejected = logs.rejected_access_lines(lines_df(spark, bad + good)).collect()
    assert sorted(r.seq for r in rejected) == list(range(6))


def test_dates_apply_offsets_and_fall_back_to_arrival_time(spark):
    values = [line(date="[29/Nov/2015:03:50:05 -0700]"), line(date="[31/Nov/2015:03:50:05 +0000]"),
              line(date="[02/March/2026:03:34:45 +0000]")]
    got = {r.seq: r.event_time for r in logs.parse_access_logs(lines_df(spark, values)).collect()}
    assert got[0].astimezone(dt.timezone.utc) == dt.datetime(2015, 11, 29, 10, 50, 5, tzinfo=dt.timezone.utc)
    assert got[1].astimezone(dt.timezone.utc) == T0 + dt.timedelta(seconds=1)
    assert got[2].astimezone(dt.timezone.utc) == T0 + dt.timedelta(seconds=2)


@pytest.mark.parametrize(
    "request_text, expected",
    [
        ("GET /a", {"strict": None, "flag_request": "[error]", "flag_all": "[error]", "lenient": "/a",
                    "sentinel": "/a"}),
        ("GET /a b HTTP/1.1", {"strict": None, "flag_request": "[error]", "flag_all": "[error]", "lenient": "/a",
                               "sentinel": "/a"}),
        ("-", {"strict": None, "flag_request": "[error]", "flag_all": "[error]", "lenient": "[error]",
               "sentinel": "[error]"}),
        ("", {"strict": None, "flag_request": "[error]", "flag_all": "[error]", "lenient": "[error]",
              "sentinel": "[error]"}),
        ("GET /a HTTP/1.1 ", {p: "/a" for p in POLICIES}),
        ("GET  /a", {"strict": "", "flag_request": "", "flag_all": "", "lenient": "", "sentinel": ""}),
        ("GET /A/?q=1 HTTP/1.1", {p: "/A/?q=1" for p in POLICIES}),
    ],
)
def test_url_policies(spark, request_text, expected):
    got = logs.url_by_policy(lines_df(spark, [line(request=request_text)])).first().asDict()
    assert {p: got[f"url_{p}"] for p in POLICIES} == expected


def test_unmatched_line_under_each_policy(spark):
    got = logs.url_by_policy(lines_df(spark, ["free text"])).first().asDict()
    assert got == {"seq": 0, "url_strict": None, "url_flag_request": None, "url_flag_all": "[error]",
                   "url_lenient": None, "url_sentinel": "error"}


def test_words_follow_jvm_split(spark):
    df = spark.createDataFrame([("A  a ",), ("",), ("  ",), ("ΟΔΟΣ",)], "value STRING")
    got = sorted((r.word, r.hits) for r in words.word_count(df).collect())
    assert got == [("", 2), ("a", 2), ("οδος", 1)]


def test_one_row_fills_300_windows_and_no_zero_rows(spark):
    df = lines_df(spark, [SAMPLE])
    got = sliding_window_sums(df, "ts", (), None, 300, 1).orderBy("window_end").collect()
    assert len(got) == 300
    assert got[0].window_end.astimezone(dt.timezone.utc) == T0 + dt.timedelta(seconds=1)
    assert got[-1].window_end.astimezone(dt.timezone.utc) == T0 + dt.timedelta(seconds=300)
    assert {r.rows for r in got} == {1}


@pytest.mark.parametrize("successes, failures, state, ratio", [
    (0, 100, "INSUFFICIENT", None), (68, 34, "OK", 0.5), (67, 34, "ALARM", 34 / 67), (0, 101, "ALARM", None),
])
def test_alarm_gate_and_ratio(spark, successes, failures, state, ratio):
    values = [line(status="200")] * successes + [line(status="503")] * failures + ["junk"] * 5
    df = lines_df(spark, values, step=0)
    got = logs.error_alarm(df).orderBy("window_end").first()
    assert (got.successes, got.failures, got.state) == (successes, failures, state)
    assert got.ratio == pytest.approx(ratio) if ratio is not None else got.ratio is None


def test_session_counts_all_requests_but_keeps_first_ten_clicks(spark):
    values = [line(request=f"GET /{i} HTTP/1.1") for i in range(1, 13)]
    got = sessions.sessionize(lines_df(spark, values)).collect()
    assert len(got) == 1
    assert got[0].session_length == 12 and got[0].clickstream == [f"/{i}" for i in range(1, 11)]


def test_session_gap_of_exactly_thirty_minutes_continues(spark):
    rows = [(0, T0, SAMPLE), (1, T0 + dt.timedelta(seconds=1800), SAMPLE),
            (2, T0 + dt.timedelta(seconds=3601), SAMPLE), (3, T0, "junk")]
    df = spark.createDataFrame(rows, "seq BIGINT, ts TIMESTAMP, value STRING")
    got = sorted((r.ip, r.session_length) for r in sessions.sessionize(df).collect())
    assert got == [("10.0.0.8", 1), ("10.0.0.8", 2), ("error", 1)]


@pytest.mark.parametrize("bucket_seconds", [1, 7, 60, 900, 1799, 1800])
def test_sessions_do_not_depend_on_bucket_size(spark, bucket_seconds):
    times = [0, 5, 59, 61, 200, 2100, 2101, 4000, 4001, 4002, 9000, 9001, 9002, 9003]
    rows = [(k, i, T0 + dt.timedelta(seconds=t), f"/{i}") for k in ("a", None) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "key STRING, seq BIGINT, ts TIMESTAMP, url STRING")
    got = gap_sessions(df, "key", "ts", "seq", "url", gap_seconds=1800, max_clicks=3, bucket_seconds=bucket_seconds)
    result = sorted((r.key or "", r.session_length, tuple(r.clickstream)) for r in got.collect())
    expected = [(5, ("/0", "/1", "/2")), (2, ("/5", "/6")), (3, ("/7", "/8", "/9")), (4, ("/10", "/11", "/12"))]
    want = [(k, n, c) for k in ("", "a") for n, c in expected]
    assert result == sorted(want)


def test_session_buckets_longer_than_the_gap_are_refused(spark):
    df = spark.createDataFrame([("a", 0, T0, "/")], "key STRING, seq BIGINT, ts TIMESTAMP, url STRING")
    with pytest.raises(ValueError):
        gap_sessions(df, "key", "ts", "seq", "url", gap_seconds=1800, bucket_seconds=3600)


def test_hashtag_rules(spark):
    df = spark.createDataFrame([Row(ts=T0, text="#a #A #a, # ##a x#y #a", hashtag_entities=["a"])],
                               "ts TIMESTAMP, text STRING, hashtag_entities ARRAY<STRING>")
    got = sorted((r.tag, r.hits) for r in posts.top_hashtags_overall(df).collect())
    assert got == [("", 1), ("#a", 1), ("A", 1), ("a", 2), ("a,", 1)]


def test_utf16_lengths_and_truncated_mean(spark):
    df = spark.createDataFrame([(1, T0, "a😀"), (2, T0, "ab"), (3, T0 + dt.timedelta(seconds=1), "")],
                               "post_id BIGINT, ts TIMESTAMP, text STRING")
    got = posts.running_post_length(df).orderBy("batch_start").collect()
    assert [(r.total_posts, r.total_chars, r.average) for r in got] == [(2, 5, 2), (3, 5, 1)]
    assert df.select(utf16_length(F.col("text")).alias("n")).collect()[0].n == 3


def test_archive_keeps_the_batch_that_passes_the_cap_and_nothing_after(spark):
    sizes = [600, 0, 400, 5, 7]
    rows = [(i, T0 + dt.timedelta(seconds=s), "x") for s, n in enumerate(sizes) for i in range(n)]
    df = spark.createDataFrame(rows, "post_id BIGINT, ts TIMESTAMP, text STRING")
    got = posts.archive_plan(df, 1, 1000).orderBy("batch_start").collect()
    assert [(r.rows, r.running_total) for r in got] == [(600, 600), (400, 1000), (5, 1005)]


def test_keyed_table_keeps_latest_record_and_one_error_row(spark):
    records = [
        (line(request="GET /old HTTP/1.1"), 0, 1, T0),
        (line(request="GET /new HTTP/1.1", status="404"), 0, 2, T0 + dt.timedelta(seconds=5)),
        ("junk one", 1, 1, T0), ("junk two", 1, 2, T0 + dt.timedelta(seconds=1)),
        (None, 1, 3, T0 + dt.timedelta(seconds=9)),
    ]
    df = spark.createDataFrame(
        [(None, v.encode() if v is not None else None, "logs", p, o, t, 0) for v, p, o, t in records],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
        "timestampType INT",
    )
    got = sorted(tuple(r) for r in ingest.load_access_table(df).collect())
    assert got == [("10.0.0.8", "/new", 404, "agent/1 (test)"), ("error", "error", 0, "error")]


def test_java_string_hash_examples(spark):
    words_in = ["hello", "", "Aa", "BB", "polygenelubricants", "😀"]
    df = spark.createDataFrame([(w,) for w in words_in], "s STRING")
    got = [r.h for r in df.select(java_string_hash(F.col("s")).alias("h")).collect()]
    assert got == ["99162322", "0", "2112", "2112", "-2147483648", "1772899"]


def test_invalid_utf8_is_replaced_per_maximal_subsequence(spark):
    payloads = [b"ab\xff\xfecd\xe2\x82", b"\xe2\x82\xac\xed\xa0\x80x\xf0\x9f\x98", b"", b"line\n"]
    df = spark.createDataFrame([(p, {"host": "h1"} if i else None, T0) for i, p in enumerate(payloads)],
                               "body BINARY, headers MAP<STRING,STRING>, received_at TIMESTAMP")
    got = [(r.host, r.line) for r in ingest.decode_event_bodies(df).collect()]
    assert got == [(None, payloads[0].decode("utf-8", "replace"))] + [
        ("h1", p.decode("utf-8", "replace")) for p in payloads[1:]
    ]


@pytest.mark.parametrize("block", [1, 2, 5, 3600])
def test_consecutive_runs_cross_block_borders(spark, block):
    from streamlens.operators.windows import consecutive_runs

    idx = [0, 1, 2, 3, 4, 5, 6, 9, 10, 14, 20, 21, 22, 23, 24, 25, 26, 27, 28, 29, 30]
    df = spark.createDataFrame([(i, i * 10) for i in idx], "i BIGINT, v BIGINT")
    got = sorted(tuple(r) for r in consecutive_runs(df, "i", "v", block).collect())
    assert got == [(0, 6, 7, 60), (9, 10, 2, 100), (14, 14, 1, 140), (20, 30, 11, 300)]


def test_crawler_share_ties_null_addresses_and_agents(spark):
    crawler = ' "-" "ExampleBot/2.1"'
    linked = ' "-" "Mozilla/5.0 (compatible; Lark/1.0; +http://lark.example)"'
    first_hour = [line(ip="10.0.0.9"), line(ip="10.0.0.2", tail=crawler), line(ip="10.0.0.9"),
                  line(ip="10.0.0.2", tail=linked), line(ip=""), line(ip=""), line(ip=""), "not a log line"]
    df = lines_df(spark, first_hour).unionByName(
        lines_df(spark, [line(ip=""), line(ip="", tail=' "-" "SPIDER"')], start=T0 + dt.timedelta(hours=1)))
    got = {r.window_start.astimezone(dt.timezone.utc): r for r in logs.crawler_share_by_hour(df).collect()}
    first = got[T0]
    # Two addresses tie at two lines; the smaller one wins. Null addresses never qualify.
    assert (first.lines, first.top_ip, first.top_ip_lines, first.crawler_lines) == (7, "10.0.0.2", 2, 2)
    assert first.top_ip_share == pytest.approx(2 / 7) and first.crawler_share == pytest.approx(2 / 7)
    second = got[T0 + dt.timedelta(hours=1)]
    assert (second.lines, second.top_ip, second.top_ip_lines, second.crawler_lines) == (2, None, 0, 1)


def test_referrer_flows_group_by_host_and_keep_direct_traffic(spark):
    # Ties go to the smaller host, and "-" (no usable referrer) sorts before letters.
    search = ' "https://search.example.org/?q=a" "agent/1"'
    search_other = ' "HTTPS://search.example.org:8443/x" "agent/1"'
    values = [line(tail=search), line(tail=search_other), line(tail=' "-" "agent/1"'),
              line(tail=' "not a url" "agent/1"'), line(request="GET /b HTTP/1.1", tail=search)]
    got = logs.referrer_flows_by_window(lines_df(spark, values, step=0), k=3)
    first = got.where(F.col("window_end") == F.lit(T0 + dt.timedelta(seconds=1))).orderBy("rank").collect()
    assert [(r.referrer_host, r.url, r.hits, r.rank) for r in first] == [
        ("-", "/a", 2, 1), ("search.example.org", "/a", 2, 2), ("search.example.org", "/b", 1, 3)]
    assert got.select("window_end").distinct().count() == 300


def test_top_authors_break_ties_by_id_and_skip_posts_without_author(spark):
    rows = [(1, T0, 7), (2, T0, 3), (3, T0, None), (4, T0 + dt.timedelta(seconds=2), 7), (4, T0, 3)]
    df = spark.createDataFrame(rows, "post_id BIGINT, ts TIMESTAMP, user_id BIGINT")
    got = posts.top_authors_by_window(df)
    first = got.where(F.col("window_end") == F.lit(T0 + dt.timedelta(seconds=5))).orderBy("rank").collect()
    # Account 3 has two deliveries (one a redelivered post, which counts), account 7 two posts: the smaller id wins.
    assert [(r.user_id, r.posts, r.rank) for r in first] == [(3, 2, 1), (7, 2, 2)]
    assert got.where(F.col("user_id").isNull()).count() == 0
    assert got.select("window_end").distinct().count() == 60
