"""Access-log jobs as ``DataFrame -> DataFrame`` plans.

Input ``lines`` carry at least a raw line column (``value``) and a clock
column (``ts``); most also carry ``seq``, the arrival position. Every plan is
pure Spark SQL expressions, so Catalyst prunes columns, pushes filters to the
scan and keeps the per-row work inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.logline import (
    POLICIES,
    SENTINEL,
    declared_crawler,
    log_date,
    log_match,
    matches_grammar,
    packed_fields,
    referrer_host,
    status_class,
    url_for_policy,
)
from ..functions.text import java_string_hash, md5_sample
from ..operators.sketches import heavy_hitters
from ..operators.windows import (
    bucket_start,
    consecutive_runs,
    ranked_sliding_counts,
    sliding_window_sums,
    top_k_per_group,
)

PARSED_COLUMNS = ("ip", "client", "user", "event_time", "request", "status", "bytes", "referrer", "agent")


def classify_lines(lines: DataFrame, value_col: str = "value", time_col: str | None = "ts",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Every line with ``matched`` and the nine typed fields (null where the line does not match).

    ``date_ok`` tells whether the line's own date parsed; ``event_time`` falls
    back to ``time_col`` when it did not. The grammar regex runs once per line.
    The typed fields come out of a one-row generator: filters on them stay
    above it instead of being pushed below with a copy of the regex.
    """
    clock = F.col(time_col) if time_col else F.lit(None).cast("timestamp")
    line = F.col(value_col)
    packed = lines.select(*keep, clock.alias("_clock"), line.alias("_line"), packed_fields(line).alias("_packed"))
    staged = packed.select(*keep, "_clock", log_match(F.col("_line"), F.col("_packed")).alias("_m"))
    matched = F.coalesce(F.col("_m.matched"), F.lit(False))
    g = [F.when(matched, F.get(F.col("_m.groups"), i)) for i in range(9)]
    fields = staged.select(
        *keep,
        "_clock",
        matched.alias("matched"),
        F.nullif(g[0], F.lit("")).alias("ip"),
        g[1].alias("client"),
        g[2].alias("user"),
        log_date(g[3]).alias("_date"),
        g[4].alias("request"),
        g[5].try_cast("int").alias("status"),
        g[6].alias("bytes"),
        g[7].alias("referrer"),
        g[8].alias("agent"),
    )
    record = F.struct(
        "matched", "ip", "client", "user",
        F.col("_date").isNotNull().alias("date_ok"),
        F.coalesce(F.col("_date"), F.col("_clock")).alias("event_time"),
        "request", "status", "bytes", "referrer", "agent",
    )
    return fields.select(*keep, "_clock", F.inline(F.array(record)))


def parse_access_logs(lines: DataFrame) -> DataFrame:
    """Typed nine-field table of the lines that match the log grammar; other lines are dropped.

    ``seq`` and ``ts`` are copied; ``ip`` is null for a line that starts with a
    space; ``event_time`` is the line's date in UTC, or ``ts`` when it does not
    parse; ``bytes`` stays text. Lines of sources without positions have no ``seq``.
    """
    kept = tuple(c for c in ("seq", "ts") if c in lines.columns)
    return classify_lines(lines, keep=kept).where("matched").select(*kept, *PARSED_COLUMNS)


def rejected_access_lines(lines: DataFrame) -> DataFrame:
    """The lines that fail the grammar, unchanged, for inspection and replay."""
    return lines.where(~F.coalesce(matches_grammar(F.col("value")), F.lit(False))).select("seq", "ts", "value")


def request_rows(lines: DataFrame) -> DataFrame:
    """Matched lines reduced to ``seq, ts, url, status, agent``; unusable requests give ``[error]``."""
    c = classify_lines(lines, keep=("seq", "ts")).where("matched")
    return c.select("seq", "ts", url_for_policy(F.lit(True), F.col("request"), "lenient").alias("url"),
                    "status", "agent")


def url_by_policy(lines: DataFrame) -> DataFrame:
    """For every line, the URL each of the five bad-input policies gives it (null = dropped)."""
    c = classify_lines(lines, keep=("seq",))
    return c.select("seq", *[url_for_policy(F.col("matched"), F.col("request"), p).alias(f"url_{p}")
                             for p in POLICIES])


def policy_urls(lines: DataFrame, policy: str, value_col: str = "value", time_col: str = "ts") -> DataFrame:
    """``ts, url`` for each line the policy keeps, with ``ts`` taken from ``time_col``."""
    c = classify_lines(lines, value_col=value_col, time_col=time_col)
    url = url_for_policy(F.col("matched"), F.col("request"), policy)
    return c.select(F.col("_clock").alias("ts"), url.alias("url")).where(F.col("url").isNotNull())


def top_urls(lines: DataFrame, policy: str = "strict", value_col: str = "value", time_col: str = "ts",
             window_seconds: int = 300, slide_seconds: int = 1, k: int = 10) -> DataFrame:
    """Ten most requested URLs per sliding window: ``window_end, url, hits, rank``.

    The policy decides what happens to unmatched lines and odd requests (see
    ``url_for_policy``). Ties are broken by URL in code-point order.
    """
    urls = policy_urls(lines, policy, value_col, time_col)
    return ranked_sliding_counts(urls, "ts", "url", window_seconds, slide_seconds, k)


def top_urls_backfill(lines: DataFrame, window_seconds: int = 300, slide_seconds: int = 1, k: int = 10) -> DataFrame:
    """``top_urls`` on the lines' own dates (``ts`` when a date does not parse), for replays."""
    c = classify_lines(lines).where("matched")
    urls = c.select(F.col("event_time").alias("ts"),
                    url_for_policy(F.lit(True), F.col("request"), "strict").alias("url")).where("url is not null")
    return ranked_sliding_counts(urls, "ts", "url", window_seconds, slide_seconds, k)


def _classes(lines: DataFrame) -> DataFrame:
    c = classify_lines(lines)
    return c.select(F.col("_clock").alias("ts"), status_class(F.col("matched"), F.col("status")).alias("status_class"))


def status_class_counts(lines: DataFrame, window_seconds: int = 300, slide_seconds: int = 1) -> DataFrame:
    """Lines per response class (SUCCESS, FAILURE, OTHER) per sliding window."""
    counts = sliding_window_sums(_classes(lines), "ts", ["status_class"], None, window_seconds, slide_seconds)
    return counts.select("window_end", "status_class", F.col("rows").alias("hits"))


def alarm_state(successes: Column, failures: Column, min_events: int, threshold: float) -> Column:
    """``INSUFFICIENT`` up to ``min_events`` events, else ``ALARM`` when failures exceed threshold x successes."""
    return (
        F.when(successes + failures <= F.lit(min_events), F.lit("INSUFFICIENT"))
        .when(failures > F.lit(threshold) * successes, F.lit("ALARM"))
        .otherwise(F.lit("OK"))
    )


def error_alarm(lines: DataFrame, window_seconds: int = 300, slide_seconds: int = 1, min_events: int = 100,
                threshold: float = 0.5) -> DataFrame:
    """2xx and 5xx totals per sliding window with a verdict.

    Every line makes its window present; only matched 2xx and 5xx lines are
    counted. ``ratio`` is failures over successes (null without successes).
    """
    classes = _classes(lines)
    sums = sliding_window_sums(
        classes,
        "ts",
        (),
        {
            "successes": (F.col("status_class") == "SUCCESS").cast("int"),
            "failures": (F.col("status_class") == "FAILURE").cast("int"),
        },
        window_seconds,
        slide_seconds,
    )
    s, f = F.col("successes"), F.col("failures")
    return sums.select(
        "window_end",
        s.alias("successes"),
        f.alias("failures"),
        F.try_divide(f.cast("double"), F.nullif(s, F.lit(0)).cast("double")).alias("ratio"),
        alarm_state(s, f, min_events, threshold).alias("state"),
    )


def alarm_incidents(alarm: DataFrame, slide_seconds: int = 1) -> DataFrame:
    """Merge runs of ALARM windows whose ends are one slide apart into incidents."""
    alarmed = alarm.where(F.col("state") == "ALARM").select(
        (F.unix_seconds("window_end") / slide_seconds).cast("bigint").alias("_i"), "failures"
    )
    runs = consecutive_runs(alarmed, "_i", "failures", block=max(1, 3600 // slide_seconds))
    return runs.select(
        F.timestamp_seconds(F.col("first") * slide_seconds).alias("first_window_end"),
        F.timestamp_seconds(F.col("last") * slide_seconds).alias("last_window_end"),
        F.col("n").alias("windows"),
        F.col("peak").alias("peak_failures"),
    )


def alarm_incident_urls(lines: DataFrame, window_seconds: int = 300, slide_seconds: int = 1, k: int = 10,
                        min_events: int = 100, threshold: float = 0.5) -> DataFrame:
    """For each alarm incident, the ``k`` URLs with most 5xx responses inside it.

    An incident covers the lines of all its windows: ``first_window_end -
    window`` up to ``last_window_end``. 5xx lines are first reduced to counts per
    (second, URL), so the range join that follows works on those counts; it
    joins through the hours an incident spans. Ranked by hits descending, then
    URL. Returns ``first_window_end, url, hits, rank``.
    """
    incidents = alarm_incidents(error_alarm(lines, window_seconds, slide_seconds, min_events, threshold),
                                slide_seconds)
    spans = incidents.select(
        "first_window_end",
        (F.unix_seconds("first_window_end") - window_seconds).alias("_from"),
        F.unix_seconds("last_window_end").alias("_to"),
    ).withColumn("_hour", F.explode(F.sequence(F.floor(F.col("_from") / 3600), F.floor((F.col("_to") - 1) / 3600))))
    errors = (
        _strict_urls(lines).where(F.col("status").between(500, 599))
        .groupBy(F.unix_seconds(bucket_start(F.col("_clock"), 1)).alias("_s"), "url")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_hour", F.floor(F.col("_s") / 3600))
    )
    hits = (
        errors.join(spans, "_hour")
        .where((F.col("_s") >= F.col("_from")) & (F.col("_s") < F.col("_to")))
        .groupBy("first_window_end", "url")
        .agg(F.sum("n").alias("hits"))
    )
    ranked = top_k_per_group(hits, ["first_window_end"], [F.col("hits").desc(), F.col("url").asc()], k)
    return ranked.select("first_window_end", "url", "hits", F.col("rank").cast("int").alias("rank"))


def status_by_hour(lines: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Requests per status per event-time hour, ordered by hour then status."""
    parsed = parse_access_logs(lines)
    start = bucket_start(F.col("event_time"), window_seconds)
    return (
        parsed.groupBy(start.alias("window_start"), "status")
        .agg(F.count(F.lit(1)).alias("hits"))
        .select(
            "window_start",
            (F.col("window_start") + F.expr(f"INTERVAL {window_seconds} SECONDS")).alias("window_end"),
            "status",
            "hits",
        )
        .orderBy("window_start", "status")
    )


def agent_counts(lines: DataFrame, batch_seconds: int = 1) -> DataFrame:
    """Requests per user agent in each arrival batch (not cumulative)."""
    parsed = parse_access_logs(lines)
    return parsed.groupBy(bucket_start(F.col("ts"), batch_seconds).alias("batch_start"), "agent").agg(
        F.count(F.lit(1)).alias("total")
    )


def _strict_urls(lines: DataFrame) -> DataFrame:
    c = classify_lines(lines).where("matched")
    return c.select("*", url_for_policy(F.lit(True), F.col("request"), "strict").alias("url")).where(
        "url is not null"
    )


def url_hit_counts(lines: DataFrame) -> DataFrame:
    """Exact requests per URL over the whole log (three-token requests only)."""
    return _strict_urls(lines).groupBy("url").agg(F.count(F.lit(1)).alias("hits"))


def url_error_rates(lines: DataFrame) -> DataFrame:
    """Per URL: requests, 2xx, 5xx and failures over successes."""
    u = _strict_urls(lines)
    agg = u.groupBy("url").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(F.col("status").between(200, 299)).alias("successes"),
        F.count_if(F.col("status").between(500, 599)).alias("failures"),
    )
    return agg.withColumn(
        "ratio", F.try_divide(F.col("failures").cast("double"), F.nullif(F.col("successes"), F.lit(0)).cast("double"))
    )


def hourly_traffic_summary(lines: DataFrame) -> DataFrame:
    """Per event-time hour: lines, distinct addresses, bytes sent (numeric only) and 5xx."""
    parsed = parse_access_logs(lines)
    numeric_bytes = F.when(F.col("bytes").rlike(r"\A[0-9]+\z"), F.col("bytes").try_cast("bigint"))
    return parsed.groupBy(bucket_start(F.col("event_time"), 3600).alias("window_start")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("ip").alias("distinct_ips"),
        F.coalesce(F.sum(numeric_bytes), F.lit(0)).cast("bigint").alias("bytes_total"),
        F.count_if(F.col("status").between(500, 599)).alias("failures"),
    )


def late_lines_by_hour(lines: DataFrame, late_after_seconds: int = 300) -> DataFrame:
    """Per arrival hour: lines with a parsable date, lines later than the window, and the worst lateness."""
    c = classify_lines(lines).where(F.col("matched") & F.col("date_ok"))
    diff = F.unix_micros(F.col("_clock")) - F.unix_micros(F.col("event_time"))
    step = F.lit(1_000_000)
    lateness = ((diff - F.pmod(diff, step)) / step).cast("bigint")
    return (
        c.select(F.col("_clock").alias("ts"), lateness.alias("lateness"))
        .groupBy(bucket_start(F.col("ts"), 3600).alias("window_start"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("lateness") > late_after_seconds).alias("late_lines"),
            F.max("lateness").alias("max_lateness_s"),
        )
    )


def error_urls_by_window(lines: DataFrame, window_seconds: int = 300, slide_seconds: int = 1,
                         k: int = 10) -> DataFrame:
    """Ten URLs with most 5xx per sliding window, for incident triage."""
    u = _strict_urls(lines).where(F.col("status").between(500, 599)).select(F.col("_clock").alias("ts"), "url")
    return ranked_sliding_counts(u, "ts", "url", window_seconds, slide_seconds, k)


def top_ips_by_window(lines: DataFrame, window_seconds: int = 300, slide_seconds: int = 1, k: int = 10) -> DataFrame:
    """Ten busiest client addresses per sliding window (null addresses dropped)."""
    c = classify_lines(lines).where(F.col("matched") & F.col("ip").isNotNull())
    return ranked_sliding_counts(c.select(F.col("_clock").alias("ts"), "ip"), "ts", "ip", window_seconds,
                                 slide_seconds, k)


def top_agents_by_window(lines: DataFrame, window_seconds: int = 300, slide_seconds: int = 1,
                         k: int = 10) -> DataFrame:
    """Ten most frequent user agents per sliding window."""
    c = classify_lines(lines).where("matched")
    return ranked_sliding_counts(c.select(F.col("_clock").alias("ts"), "agent"), "ts", "agent", window_seconds,
                                 slide_seconds, k)


def referrer_flows_by_window(lines: DataFrame, window_seconds: int = 300, slide_seconds: int = 1,
                             k: int = 10) -> DataFrame:
    """Ten busiest (referring host, URL) pairs per sliding window: ``window_end, referrer_host, url, hits, rank``.

    Shows where the traffic of a spike comes from. Lines without a usable
    referrer count under ``-``. The pair travels as one struct key, so the
    pane counts, pruning and ranking of ``ranked_sliding_counts`` apply as for
    a single column; ties are broken by host, then URL.
    """
    ranked = ranked_sliding_counts(referrer_flow_rows(lines), "ts", "flow", window_seconds, slide_seconds, k)
    return ranked.select("window_end", "flow.referrer_host", "flow.url", "hits", "rank")


def referrer_flow_rows(lines: DataFrame) -> DataFrame:
    """``ts, flow`` per three-token request, ``flow`` being ``struct<referrer_host, url>``."""
    return _strict_urls(lines).select(
        F.col("_clock").alias("ts"),
        F.struct(referrer_host(F.col("referrer")).alias("referrer_host"), F.col("url").alias("url")).alias("flow"),
    )


def crawler_share_by_hour(lines: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Per arrival hour, how much of the traffic is one address and how much declared crawlers.

    Returns ``window_start, lines, top_ip, top_ip_lines, top_ip_share,
    crawler_lines, crawler_share`` over the matched lines of the hour. The
    busiest address is the one with most lines (null addresses never qualify;
    ties go to the smallest address). Lines are first counted per (hour,
    address), a partial aggregate that folds a hot address map-side; the
    per-hour step then sees one row per address.
    """
    return crawler_shares(address_hour_counts(lines, window_seconds))


def address_hour_rows(lines: DataFrame) -> DataFrame:
    """``ts, ip, crawler`` per matched line: arrival time, address and whether the agent is a declared crawler."""
    c = classify_lines(lines).where("matched")
    return c.select(F.col("_clock").alias("ts"), "ip", declared_crawler(F.col("agent")).alias("crawler"))


def address_hour_counts(lines: DataFrame, window_seconds: int = 3600) -> DataFrame:
    """Matched lines and declared-crawler lines per (arrival hour, address): ``window_start, ip, n, crawler_n``."""
    rows = address_hour_rows(lines)
    return rows.groupBy(bucket_start(F.col("ts"), window_seconds).alias("window_start"), "ip").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("crawler").alias("crawler_n")
    )


def crawler_shares(per_ip: DataFrame) -> DataFrame:
    """The per-hour step of ``crawler_share_by_hour`` over ``window_start, ip, n, crawler_n`` counts."""
    # Smallest (-lines, address) = most lines, then the smallest address.
    best = F.min(F.when(F.col("ip").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("ip").alias("ip"))))
    hourly = per_ip.groupBy("window_start").agg(
        F.sum("n").alias("lines"), F.sum("crawler_n").alias("crawler_lines"), best.alias("_best")
    )
    total = F.col("lines").cast("double")
    return hourly.select(
        "window_start",
        "lines",
        F.col("_best.ip").alias("top_ip"),
        F.coalesce(-F.col("_best.neg"), F.lit(0)).cast("bigint").alias("top_ip_lines"),
        (F.coalesce(-F.col("_best.neg"), F.lit(0)) / total).alias("top_ip_share"),
        F.col("crawler_lines").cast("bigint").alias("crawler_lines"),
        (F.col("crawler_lines") / total).alias("crawler_share"),
    )


def approx_top_urls(lines: DataFrame, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Heavy-hitter URLs in one pass with bounded memory and count error ``error * N``."""
    return heavy_hitters(_strict_urls(lines).select("url"), "url", support, error)


def approx_distinct_ips_by_window(lines: DataFrame, window_seconds: int = 300, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct client addresses per tumbling arrival window."""
    c = classify_lines(lines).where(F.col("matched") & F.col("ip").isNotNull())
    return c.groupBy(bucket_start(F.col("_clock"), window_seconds).alias("window_start")).agg(
        F.approx_count_distinct("ip", rsd).alias("distinct_ips")
    )


def sample_access_lines(lines: DataFrame, fraction: float = 0.01) -> DataFrame:
    """Deterministic sample by the MD5 of ``seq``; reproducible in any engine."""
    return lines.where(md5_sample(F.col("seq"), fraction)).select("seq", "ts", "value")


def access_rows(records: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows for the keyed access table: ``ip, url, status, user_agent`` per line.

    A matched line gives its address (null possible), the second request token
    (``[error]`` for 0-1 tokens), status and agent; an unmatched line gives the
    ``error`` sentinel in ip, url and user_agent and status 0.
    """
    c = classify_lines(records, value_col=value_col, time_col=None, keep=keep)
    m = F.col("matched")
    sentinel = F.lit(SENTINEL)
    return c.select(
        *keep,
        F.when(m, F.col("ip")).otherwise(sentinel).alias("ip"),
        url_for_policy(m, F.col("request"), "sentinel").alias("url"),
        F.when(m, F.col("status")).otherwise(F.lit(0)).alias("status"),
        F.when(m, F.col("agent")).otherwise(sentinel).alias("user_agent"),
    )


def publish_lines(lines: DataFrame, topic: str = "logs") -> DataFrame:
    """Messages for the log topic: every line keyed by its JVM string hash in decimal."""
    return lines.select("seq", F.lit(topic).alias("topic"), java_string_hash(F.col("value")).alias("key"),
                        F.col("value"))
