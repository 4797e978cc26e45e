"""Outages, broken links, busy networks, attribution and breakouts of tags, against plain Python."""

import collections
import random
import re
from datetime import datetime, timedelta, timezone
from fractions import Fraction

import pytest

from streamlens.plans import logs, pages, posts, visitors

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def line_sets(spark, data_root):
    """Made-up lines with many ties, the odd landed ones, and none; each with its parsed rows."""
    rng = random.Random(8)
    rows = []
    for seq in range(1500):
        ip = rng.choice(["10.0.0.1"] * 4 + ["10.0.0.2", "10.0.9.9", "10.7.7.7", "9.9.9.9", ""])
        url = rng.choice(["/", "/a", "/b", "/checkout", "/checkout/done", "/Checkout"])
        request = rng.choice([f"GET {url} HTTP/1.1"] * 9 + ["-", f"GET {url}"])
        link = rng.choice(["-", "", "http://Ads.example/x?y", "HTTPS://ads.example", "https://shop.example.com/a",
                           "http://other.example:80#t", "ftp://ads.example/"])
        at = START + timedelta(seconds=rng.randrange(6 * 3600))
        date = (at - timedelta(seconds=rng.choice([0, 0, 4000]))).strftime("%d/Mar/2026:%H:%M:%S +0000")
        status = rng.choice([200, 200, 302, 404, 404, 500, 503])
        rows.append((seq, at, f'{ip} - - [{date}] "{request}" {status} 1 "{link}" "a"'))
    rows.append((1500, START, "not a log line"))
    made = spark.createDataFrame(rows, "seq long, ts timestamp, value string").repartition(4)
    odd = spark.read.parquet(f"{data_root}/odd/access_lines.parquet")
    return [(lines, [r.asDict() for r in logs.parse_access_logs(lines).collect()])
            for lines in (made, odd, made.limit(0))]


def by_url(rows):
    """Rows of well-formed requests per URL, by their own time."""
    found = collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r["event_time"], r["seq"])):
        tokens = r["request"].rstrip(" ").split(" ")
        if len(tokens) == 3:
            found[tokens[1]].append(r)
    return found


def same_rows(df, want):
    got = [tuple(r) for r in df.collect()]
    assert len(got) == len(want) and set(got) == set(want)


def test_url_outages(line_sets):
    for lines, parsed in line_sets:
        want = []
        for url, rows in by_url(parsed).items():
            slots = collections.defaultdict(list)
            for r in rows:
                if r["status"] // 100 in (2, 5):
                    slots[int(r["event_time"].timestamp() // 300)].append(r)
            outage = []
            for slot in [*sorted(slots), None]:
                failed = sum(r["status"] >= 500 for r in slots[slot]) if slot is not None else 0
                if slot is not None and 2 * failed > len(slots[slot]) - failed:
                    outage.append(slot)
                elif outage:
                    hit = [r for s in outage for r in slots[s]]
                    bad = [r for r in hit if r["status"] >= 500]
                    start, end = (s if s is None else datetime.fromtimestamp(s * 300) for s in (outage[0], slot))
                    want.append((url, start, end, len(bad), len(hit) - len(bad), len({r["ip"] for r in bad} - {None})))
                    outage = []
        same_rows(pages.url_outages(lines), want)


def test_broken_links(line_sets):
    for lines, parsed in line_sets:
        want = []
        for url, rows in by_url(parsed).items():
            run = []
            for r in rows:
                if r["status"] < 500 or r["status"] > 599:
                    run = [*run, r] if r["status"] == 404 else []
            links = collections.defaultdict(list)
            for r in run:
                links[r["referrer"]].append(r["ip"])
            want += [(link, url, len(ips), len(set(ips) - {None}), run[0]["event_time"])
                     for link, ips in links.items() if link not in ("", "-")]
        same_rows(pages.broken_links(lines), want)


@pytest.mark.parametrize("percent", [1, 20, 12.5])
def test_busy_networks(line_sets, percent):
    for lines, parsed in line_sets:
        ips = [r["ip"].split(".") for r in parsed if r["ip"] is not None]
        left, want = list(ips), []
        for depth in (4, 3, 2, 1):
            every, own = (collections.Counter(tuple(ip[:depth]) for ip in some) for some in (ips, left))
            busy = {n for n in every if 100 * own[n] >= percent * len(ips)}
            want += [(".".join(n), depth, every[n], own[n]) for n in busy]
            left = [ip for ip in left if tuple(ip[:depth]) not in busy]
        same_rows(visitors.busy_networks(lines, percent), want)
        assert sum(w[3] for w in want) <= len(ips)


@pytest.mark.parametrize("bucket_seconds", [7, 3600])
def test_goal_attribution(line_sets, bucket_seconds):
    for lines, parsed in line_sets:
        arrivals, goals, latest = collections.Counter(), collections.Counter(), {}
        for r in sorted(parsed, key=lambda r: (r["ts"], r["seq"])):
            if r["ip"] is None:
                continue
            tokens = r["request"].rstrip(" ").split(" ")
            url = tokens[1] if len(tokens) > 1 else "[error]"
            link = re.match(r"https?://([^/?#]*)", r["referrer"], re.IGNORECASE)
            if link and link[1].lower() != "shop.example.com":
                latest[r["ip"]] = (link[1].lower(), url)
                arrivals[latest[r["ip"]]] += 1
            if 200 <= r["status"] <= 299 and url.startswith("/checkout"):
                goals[latest.get(r["ip"], (None, None))] += 1
        want = [(*k, arrivals[k], goals[k]) for k in arrivals.keys() | goals.keys()]
        same_rows(visitors.goal_attribution(lines, "shop.example.com", "/checkout", bucket_seconds), want)


def test_hashtag_breakouts(spark, data_root):
    rng = random.Random(1)
    made = spark.createDataFrame(
        [(START + timedelta(seconds=rng.randrange(2400)), None, " ".join(rng.choices(["#a", "#b", "#c", "x"], k=2)))
         for _ in range(150)], "ts timestamp, hashtag_entities array<string>, text string")
    for feed in (made, spark.read.parquet(f"{data_root}/odd/posts.parquet"), made.limit(0)):
        posted, uses = collections.Counter(), collections.defaultdict(collections.Counter)
        for r in feed.select("ts", "hashtag_entities", "text").collect():
            minute = int(r.ts.timestamp() // 60)
            posted[minute] += 1
            for word in [*(r.hashtag_entities or []), *r.text.split(" ")]:
                if word and word.startswith("#"):
                    uses[word[1:]][minute] += 1
        minutes, want = sorted(posted), {}
        for tag, used in uses.items():
            usual, best = Fraction(used.total(), posted.total()), None
            for first in used:
                surplus = Fraction(0)
                for m in minutes[minutes.index(first):]:
                    surplus += used[m] - usual * posted[m]
                    if used[m] and (best is None or (surplus, first - m, -first) > best[:3]):
                        best = (surplus, first - m, -first, m)
            first, last = -best[2], best[3]
            want[tag] = (used.total(), datetime.fromtimestamp(first * 60), datetime.fromtimestamp(last * 60 + 60),
                         sum(n for m, n in used.items() if first <= m <= last), pytest.approx(float(best[0]), abs=1e-9))
        got = {r.tag: tuple(r)[1:] for r in posts.hashtag_breakouts(feed).collect()}
        assert got == want
