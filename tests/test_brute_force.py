"""Queries without a SQL statement of their result, checked against plain-Python recomputation."""

import collections

import pyarrow.parquet as pq
import pytest

from streamlens import jobs


def _words(line: str) -> list[str]:
    if line == "":
        return [""]
    trimmed = line.lower().rstrip(" ")
    return [] if trimmed == "" else trimmed.split(" ")


def _top(counter: collections.Counter, k: int) -> list[tuple[str, int]]:
    return sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:k]


def _column(data_dir: str, table: str, column: str) -> list:
    return pq.read_table(f"{data_dir}/{table}.parquet", columns=[column]).column(column).to_pylist()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_word_count_matches_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = collections.Counter(w for v in _column(data_dir, "book_lines", "value") for w in _words(v))
    got = [(r.word, r.hits) for r in jobs.word_count(spark, data_dir).collect()]
    assert sorted(got, key=lambda kv: (-kv[1], kv[0])) == _top(counts, 20)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_word_count_posts_matches_python(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = collections.Counter(w for v in _column(data_dir, "posts", "text") for w in _words(v))
    got = [(r.word, r.hits) for r in jobs.word_count_posts(spark, data_dir).collect()]
    assert sorted(got, key=lambda kv: (-kv[1], kv[0])) == _top(counts, 20)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_word_count_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    counts = collections.Counter(w for v in _column(data_dir, "book_lines", "value") for w in _words(v))
    n = sum(counts.values())
    twentieth = _top(counts, 20)[-1][1]
    got = {r.word: r.hits for r in jobs.approx_word_count(spark, data_dir).collect()}
    assert len(got) <= 20
    for word, hits in got.items():
        assert abs(hits - counts[word]) <= 0.0005 * n
    for word, c in counts.items():
        if c > twentieth + 0.001 * n:
            assert word in got


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_top_urls_bounds(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {r.url: r.hits for r in jobs.url_hit_counts(spark, data_dir).collect()}
    n = sum(exact.values())
    got = {r.url: r.hits for r in jobs.approx_top_urls(spark, data_dir).collect()}
    for url, c in exact.items():
        if c >= 0.001 * n:
            assert url in got
    for url, hits in got.items():
        assert exact[url] >= 0.0005 * n
        assert abs(hits - exact[url]) <= 0.0005 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_distinct_ips_error(spark, request, folder):
    from pyspark.sql import functions as F

    from streamlens.operators.windows import bucket_start

    data_dir = request.getfixturevalue(folder)
    parsed = jobs.parse_access_logs(spark, data_dir).where("ip is not null")
    exact = {r.w: r.n for r in parsed.groupBy(bucket_start(F.col("ts"), 300).alias("w"))
             .agg(F.count_distinct("ip").alias("n")).collect()}
    got = {r.window_start: r.distinct_ips for r in jobs.approx_distinct_ips_by_window(spark, data_dir).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[w] - exact[w]) / exact[w] for w in exact]
    assert max(errors) <= 0.10
    assert sum(errors) / len(errors) <= 0.03


def test_read_log_topic_decodes_like_python(spark, sf001):
    records = pq.read_table(f"{sf001}/log_records.parquet").to_pylist()
    want = collections.Counter(
        (r["partition"], r["offset"], None if r["key"] is None else r["key"].decode("utf-8", "replace"),
         None if r["value"] is None else r["value"].decode("utf-8", "replace"))
        for r in records if r["topic"] == "logs"
    )
    got = collections.Counter((r.partition, r.offset, r.key, r.line) for r in jobs.read_log_topic(spark, sf001).collect())
    assert got == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_land_posts_keeps_one_earliest_copy(spark, request, folder):
    import pandas as pd

    def micros(v):
        return None if v is None or v is pd.NaT else pd.Timestamp(v).value // 1000

    def record(post_id, ts, created_at, user_id, text, tags, lang):
        tags = None if tags is None else tuple(tags)
        return (post_id, micros(ts), micros(created_at), user_id, text, tags, lang)

    data_dir = request.getfixturevalue(folder)
    cols = ["post_id", "ts", "created_at", "user_id", "text", "hashtag_entities", "lang"]
    rows = [record(*(r[c] for c in cols)) for r in pq.read_table(f"{data_dir}/posts.parquet", columns=cols).to_pylist()]
    earliest = {}
    for r in rows:
        earliest[r[0]] = min(earliest.get(r[0], r[1]), r[1])
    allowed = collections.defaultdict(set)
    for r in rows:
        if r[1] == earliest[r[0]]:
            allowed[r[0]].add(r)
    got = [record(*(r[c] for c in cols)) for r in jobs.land_posts(spark, data_dir).collect()]
    assert len(got) == len(earliest) == len({r[0] for r in got})
    for r in got:
        assert r in allowed[r[0]], r
