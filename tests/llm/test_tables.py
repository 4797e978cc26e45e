"""Vector search, URL templates and revisits on small made-up rows."""

from datetime import datetime

import numpy as np
import pytest

from streamlens.llm import revisits, url_templates, vector_search


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "PART_ROWS", 90)
    monkeypatch.setattr(vector_search, "QUERY_ROWS", 7)
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 8)
    vectors = np.random.default_rng(1).integers(-3, 4, (300, 6)) / 4.0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [1.0, None]), (902, [float("nan")] * 6), (903, [float("inf")] * 6), (None, [1.0] * 6)]
    table = vector_search.quantised(spark.createDataFrame(rows + odd, "i long, v array<double>"), "i", "v", 4)
    assert table.count() == 300
    got = {}
    for r in vector_search.top_k(table, table.where("id % 20 = 0"), 5).collect():
        got[r.query_id, r["rank"]] = (r.vec_id, r.score)
    whole = np.floor(vectors * 4).astype(int)
    want = {}
    for q in range(0, 300, 20):
        scores = whole @ whole[q]
        best = sorted((-scores[i], i) for i in range(300) if i != q)[:5]
        want |= {(q, k + 1): (i, -s) for k, (s, i) in enumerate(best)}
    assert got == want
    assert vector_search.top_k(table.limit(0), table, 5).count() == 0


def test_search_with_large_numbers_and_few_candidates(spark):
    table = spark.createDataFrame([(1, [2**40, 1]), (2, [2**20, 3]), (3, [-(2**62), 0])], "id long, vector array<long>")
    got = [(r.vec_id, r.score) for r in vector_search.top_k(table, table.where("id = 1"), 9).orderBy("rank").collect()]
    assert got == [(2, 2**60 + 3), (3, -(2**63))]


def test_urls_are_judged_by_rule_or_template(spark):
    rules = {"net/": "block", "good.net/en/": "allow", "org/x/": "block"}
    urls = ["http://a.NET/p?q", "https://www.good.net/en/1#t", "http://good.net", "no url", None, "http://notnet/p",
            *[f"http://site.org/x/{k}" for k in range(20)], *[f"http://site.org/y/{k}" for k in range(20)]]
    rows = url_templates.judged_urls(spark.createDataFrame(enumerate(urls), "page_id long, url string"), rules).collect()
    got = {r.page_id: r for r in rows}
    assert len(rows) == len(urls)
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("a.net", "/p", "net/", "block")
    assert (got[1].rule, got[1].verdict) == ("good.net/en/", "allow")
    assert (got[2].path, got[2].rule) == ("", None)
    assert (got[3].host, got[3].path, got[4].host, got[4].path) == ("", "", "", "")
    assert got[5].rule is None
    assert {got[k].verdict for k in range(6, 26)} == {"block"} and {got[k].verdict for k in range(26, 46)} == {"allow"}


@pytest.mark.parametrize("pages", [3, 60])
def test_urls_without_a_rule_are_judged_alike_on_small_and_large_hosts(spark, pages):
    """Made-up hosts: a branch that is blocked on others, one that is allowed there, and one told apart far down."""
    rules = {"net/": "block", "net/en/": "allow", "net/a/b/c/d/good/": "allow"}
    parts = ["en", "es", "a/b/c/d/good", "a/b/c/d/bad"]
    urls = [(host, part, f"http://{host}/{part}/{k}") for host in [*[f"h{k}.net" for k in range(12)], "x.com"]
            for part in parts for k in range(pages)]
    table = spark.createDataFrame([(k, u[2]) for k, u in enumerate(urls)], "page_id long, url string")
    got = {(urls[r.page_id][1], r.verdict) for r in url_templates.judged_urls(table, rules).collect() if r.rule is None}
    assert got == {("en", "allow"), ("es", "block"), ("a/b/c/d/good", "allow"), ("a/b/c/d/bad", "block")}


def test_one_blocked_page_does_not_block_its_host(spark):
    urls = [f"http://small.com/{part}/1" for part in ("de", "en", "fr")]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_templates.judged_urls(table, {"small.com/de/": "block"}).collect()
    assert {r.page_id: r.verdict for r in rows} == {0: "block", 1: "allow", 2: "allow"}


def test_urls_of_a_thousand_segments(spark):
    """Also repeated rows, and paths that differ in their last segment only."""
    deep = "http://a.com/" + "x/" * 1000
    urls = [deep + "1", deep + "1", deep + "2", "http://a.com/x", "http://a.com/" + "x/" * 8]
    table = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = url_templates.judged_urls(table, {"b.com/": "block"}).collect()
    assert sorted((r.page_id, r.path, r.verdict) for r in rows) == [
        (k, u.removeprefix("http://a.com"), "allow") for k, u in enumerate(urls)]
    assert url_templates.judged_urls(table.limit(0), {}).count() == 0


@pytest.mark.parametrize("stretch", [3600, 10])
def test_revisits_take_the_latest_earlier_response(spark, monkeypatch, stretch):
    monkeypatch.setattr(revisits, "STRETCH_SECONDS", stretch)

    def at(second):
        return datetime.fromtimestamp(1_700_000_000 + second)

    rows = [
        (1, "http://a.com/x", at(0), 200, {"etag": '"1"', "content-type": "text/html", "date": "d0"}),
        (2, "https://www.A.com/x/", at(50), 200, {"etag": 'W/"2"', "content-type": "text/plain", "date": "d1"}),
        (3, "http://a.com:80/x#f", at(40), 304, {"etag": '"1"', "date": "d2", "content-type": "bad"}),
        (4, "http://a.com/x", at(60), 304, {"etag": '"2"'}),
        (5, "http://a.com/x", at(70), 304, {"etag": '"3"'}),
        (6, "http://b.com/", at(70), 304, None),
        (7, None, at(70), 304, None),
        (8, "http://a.com/x", at(80), 304, None),
        (9, "http://a.com/x", at(80), 500, None),
    ]
    table = spark.createDataFrame(rows, "record_id long, url string, captured_at timestamp, status int, "
                                        "headers map<string,string>")
    got = {r.record_id: r for r in revisits.resolved_revisits(table).collect()}
    assert {k: (r.refers_to, r.outcome) for k, r in got.items()} == {
        3: (1, "resolved"), 4: (2, "resolved"), 5: (None, "changed"), 6: (None, "missing"), 7: (None, "missing"),
        8: (2, "resolved")}
    assert got[3].headers == {"etag": '"1"', "content-type": "text/html", "date": "d2"}
