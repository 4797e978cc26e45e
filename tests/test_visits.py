"""Paths through sessions, pages with a quiet period, tags used together and the unified log, against plain Python."""

import collections
import random
from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from streamlens import jobs
from streamlens.plans import ingest, journeys, paging, posts
from streamlens.plans.sessions import session_clicks

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def made_up_lines(spark, seed=4):
    """Lines of a few addresses, one of them very busy, with gaps of exactly and just over half an hour."""
    rng = random.Random(seed)
    rows, seq = [], 0
    for ip in ("1.1.1.1", "2.2.2.2", "3.3.3.3", ""):
        at = START
        for _ in range(300 if ip == "1.1.1.1" else 60):
            at += rng.choice([timedelta(0), timedelta(seconds=1), timedelta(seconds=70), timedelta(seconds=1800),
                              timedelta(seconds=1800, microseconds=1)])
            url = rng.choice(["/p/1", "/p/2", "/cart", "/Cart", "/checkout", "/", "/cart/x"])
            request = rng.choice([f"GET {url} HTTP/1.1"] * 9 + ["-"])
            rows.append((seq, at, f'{ip} - - [02/Mar/2026:00:00:00 +0000] "{request}" 200 1 "-" "a"'))
            seq += 1
    rows += [(seq, START, "not a log line"), (seq + 1, START, "")]
    return spark.createDataFrame(rows, "seq long, ts timestamp, value string").repartition(4)


def sessions_of(lines):
    """URLs of each session in order, from clicks ordered one by one."""
    clicks = collections.defaultdict(list)
    for r in session_clicks(lines).collect():
        if r.ip not in (None, "error"):
            clicks[r.ip].append((r.ts, r.seq, r.url))
    sessions = []
    for rows in clicks.values():
        last = None
        for ts, _, url in sorted(rows):
            if last is None or ts - last > timedelta(minutes=30):
                sessions.append([])
            sessions[-1].append(url)
            last = ts
    return sessions


@pytest.fixture(scope="module")
def line_sets(spark, data_root):
    made, odd = made_up_lines(spark), spark.read.parquet(f"{data_root}/odd/access_lines.parquet")
    return [(lines, sessions_of(lines)) for lines in (made, odd, made.limit(0))]


@pytest.mark.parametrize("bucket_seconds", [7, 1800])
def test_page_transitions(line_sets, bucket_seconds):
    for lines, sessions in line_sets:
        moves = collections.Counter((a, b) for s in sessions for a, b in zip(s, [*s[1:], None], strict=True))
        total = collections.Counter(url for s in sessions for url in s)
        found = journeys.page_transitions(lines, bucket_seconds=bucket_seconds).collect()
        assert {(r.url, r.next_url): r.moves for r in found} == moves
        assert all(r.share == r.moves / total[r.url] for r in found) and len(found) == len(moves)


@pytest.mark.parametrize("bucket_seconds", [7, 1800])
@pytest.mark.parametrize("steps", [("/p/", "/cart", "/checkout"), ("/", "/", "/p/", "/none")])
def test_session_funnel(line_sets, steps, bucket_seconds):
    for lines, sessions in line_sets:
        reached = collections.Counter()
        for urls in sessions:
            k = 0
            for url in urls:
                if k < len(steps) and url.startswith(steps[k]):
                    k += 1
            reached.update(range(1, k + 1))
        found = journeys.session_funnel(lines, steps, bucket_seconds=bucket_seconds).collect()
        assert [tuple(r) for r in found] == [(k, p, reached[k]) for k, p in enumerate(steps, 1)]


def test_alarm_pages_leave_the_quiet_period(spark):
    rng = random.Random(2)
    present, at = {}, 0
    for _ in range(40):
        at += rng.choice([1, 1, 1, 400, 4000, 9000])
        state = rng.choice(["ALARM", "OK"])
        for _ in range(rng.choice([1, 50, 1800, 1801, 4000])):
            present[at] = (rng.randint(0, 9), rng.randint(0, 9), state)
            at += 1
    alarm = spark.createDataFrame([(START + timedelta(seconds=e), *v) for e, v in present.items()],
                                  "window_end timestamp, successes long, failures long, state string")
    want, last = set(), {}
    for e in range(min(present), max(present) + 1):
        s, f, state = present.get(e, (0, 0, "SILENT"))
        kind = {"ALARM": "ERRORS", "SILENT": "SILENCE"}.get(state)
        if kind and e - last.get(kind, -10_000) >= 1800:
            last[kind] = e
            want.add((START + timedelta(seconds=e), kind, s, f))
    assert {(r[0].astimezone(timezone.utc), *r[1:]) for r in paging.alarm_pages(alarm).collect()} == want
    assert paging.alarm_pages(alarm.where("state = 'none'")).count() == 0


def test_related_hashtags(spark, data_root):
    for folder in ("odd", "sf0.001"):
        feed = spark.read.parquet(f"{data_root}/{folder}/posts.parquet")
        tags = collections.defaultdict(set)
        for r in feed.select("post_id", "hashtag_entities", "text").collect():
            words = [*(r.hashtag_entities or []), *(r.text or "").split(" ")]
            tags[r.post_id] |= {w[1:] for w in words if w and w.startswith("#")}
        pairs = collections.Counter((a, b) for found in tags.values() for a in found for b in found if a != b)
        ranked = collections.defaultdict(list)
        for (a, b), n in pairs.items():
            ranked[a].append((-n, b.encode("utf-8"), b))
        want = {(a, b, -n, k) for a, found in ranked.items() for k, (n, _, b) in enumerate(sorted(found)[:10], 1)}
        assert {tuple(r) for r in posts.related_hashtags(feed).collect()} == want


def test_unified_log_counts_redeliveries_once(spark, data_root):
    """Made-up copies with their headers in another order are added to the landed events."""
    odd = f"{data_root}/odd"
    tables = [spark.read.parquet(f"{odd}/{t}.parquet") for t in
              ("access_lines", "log_records", "flume_events", "kinesis_records")]
    turned = F.map_from_entries(F.reverse(F.map_entries("headers")))
    tables[2] = tables[2].unionByName(tables[2].withColumn("headers", turned))
    found = ingest.unified_access_log(*tables)
    got = collections.Counter(r.source for r in found.select("source").collect())

    from streamlens.functions.logline import LOG_PATTERN
    import re

    grammar = re.compile(LOG_PATTERN.replace(r"\z", r"\Z").replace(r"\d", "[0-9]").replace(r"\S", r"[^ \t\n\x0b\f\r]")
                         .replace(".*?", r"[^\n\r\u0085  ]*?").replace(".+?", r"[^\n\r\u0085  ]+?"))

    def matching(values):
        return sum(v is not None and bool(grammar.match(v if isinstance(v, str) else v.decode("utf-8", "replace")))
                   for v in values)

    rows = {t: pq.read_table(f"{odd}/{t}.parquet").to_pylist() for t in
            ("access_lines", "log_records", "flume_events", "kinesis_records")}
    events = {(e["body"], e["received_at"], None if e["headers"] is None else tuple(sorted(e["headers"])))
              for e in rows["flume_events"]}
    shards = {(r["shard_id"], r["sequence_number"]): r["data"] for r in rows["kinesis_records"]}
    want = {"access_lines": matching(r["value"] for r in rows["access_lines"]),
            "log_records": matching(r["value"] for r in rows["log_records"] if r["topic"] == "logs"),
            "flume_events": matching(e[0] for e in events), "kinesis_records": matching(shards.values())}
    assert got == collections.Counter({k: n for k, n in want.items() if n})
    parsed = jobs.parse_access_logs(spark, odd).withColumnRenamed("ts", "arrived_at").drop("seq")
    lines = found.where("source = 'access_lines'").drop("source")
    assert parsed.select(lines.columns).exceptAll(lines).count() == 0
