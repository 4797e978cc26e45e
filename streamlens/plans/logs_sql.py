"""Reference SQL (DuckDB dialect) stating what the access-log jobs return.

Each constant is one statement over the landed tables registered as views under
their own names (``access_lines``, ``log_records``, ``flume_events``,
``kinesis_records``). The tests run them in DuckDB and compare with the Spark
plans. Time buckets use epoch arithmetic, so no time-zone setting is needed.
"""

from __future__ import annotations

from ..functions.logline import DECLARED_CRAWLER_PATTERN, LOG_PATTERN, REFERRER_HOST_PATTERN

_PAT = f"'{LOG_PATTERN}'"
_GROUPS = "['ip', 'client', 'usr', 'date', 'request', 'status', 'bytes', 'referrer', 'agent']"


def _classified(source: str, value: str = "value", clock: str = "ts", extra: str = "") -> str:
    """CTE body: every line with ``matched``, the typed fields and the parsed date."""
    return f"""
    SELECT {extra} {clock} AS ts, coalesce(regexp_matches({value}, {_PAT}), false) AS matched,
           nullif(g.ip, '') AS ip, g.client AS client, g.usr AS "user", g.request AS request,
           TRY_CAST(g.status AS INTEGER) AS status, g.bytes AS bytes, g.referrer AS referrer, g.agent AS agent,
           try_strptime(substr(g.date, 2, length(g.date) - 2), '%d/%b/%Y:%H:%M:%S %z') AS dt,
           string_split(rtrim(g.request, ' '), ' ') AS tok
    FROM (SELECT *, regexp_extract({value}, {_PAT}, {_GROUPS}) AS g FROM {source})"""


def _sliding_top(keyed: str, key: str, window: int = 300, slide: int = 1, k: int = 10) -> str:
    """Top-k keys per sliding window by brute force: every row copied into each of its windows."""
    span = window // slide
    return f"""
    ends AS (
      SELECT {key} AS key, unnest(range(epoch_us(ts) // {slide * 1_000_000} + 1,
                                        epoch_us(ts) // {slide * 1_000_000} + {span + 1})) AS e
      FROM ({keyed})
    ),
    counted AS (SELECT e, key, count(*) AS hits FROM ends GROUP BY e, key),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY hits DESC, key ASC) AS rnk FROM counted)
    SELECT to_timestamp(e * {slide}) AS window_end, key AS {key}, hits, CAST(rnk AS INTEGER) AS rank
    FROM ranked WHERE rnk <= {k}"""


PARSE_ACCESS_LOGS_SQL = f"""
WITH c AS ({_classified("access_lines", extra="seq,")})
SELECT seq, ts, ip, client, "user", coalesce(dt, ts) AS event_time, request, status, bytes, referrer, agent
FROM c WHERE matched
"""

REJECTED_ACCESS_LINES_SQL = f"""
SELECT seq, ts, value FROM access_lines WHERE NOT coalesce(regexp_matches(value, {_PAT}), false)
"""

REQUEST_ROWS_SQL = f"""
WITH c AS ({_classified("access_lines", extra="seq,")})
SELECT seq, ts, CASE WHEN len(tok) >= 2 THEN tok[2] ELSE '[error]' END AS url, status, agent
FROM c WHERE matched
"""

URL_BY_POLICY_SQL = f"""
WITH c AS ({_classified("access_lines", extra="seq,")})
SELECT seq,
  CASE WHEN matched AND len(tok) = 3 THEN tok[2] END AS url_strict,
  CASE WHEN matched THEN CASE WHEN len(tok) = 3 THEN tok[2] ELSE '[error]' END END AS url_flag_request,
  CASE WHEN matched THEN CASE WHEN len(tok) = 3 THEN tok[2] ELSE '[error]' END ELSE '[error]' END AS url_flag_all,
  CASE WHEN matched THEN CASE WHEN len(tok) >= 2 THEN tok[2] ELSE '[error]' END END AS url_lenient,
  CASE WHEN matched THEN CASE WHEN len(tok) >= 2 THEN tok[2] ELSE '[error]' END ELSE 'error' END AS url_sentinel
FROM c
"""

TOP_URLS_SQL = f"""
WITH c AS ({_classified("access_lines")}),
{_sliding_top("SELECT ts, tok[2] AS url FROM c WHERE matched AND len(tok) = 3", "url")}
"""

TOP_URLS_BACKFILL_SQL = f"""
WITH c AS ({_classified("access_lines")}),
{_sliding_top("SELECT coalesce(dt, ts) AS ts, tok[2] AS url FROM c WHERE matched AND len(tok) = 3", "url")}
"""

TOP_URLS_KAFKA_SQL = f"""
WITH r AS (
  SELECT timestamp AS rts, CAST(value AS VARCHAR) AS line FROM log_records
  WHERE topic = 'logs' AND value IS NOT NULL
),
c AS ({_classified("r", value="line", clock="rts")}),
{_sliding_top("SELECT ts, CASE WHEN len(tok) = 3 THEN tok[2] ELSE '[error]' END AS url FROM c WHERE matched", "url")}
"""

TOP_URLS_WITH_ERRORS_SQL = f"""
WITH r AS (SELECT received_at AS rts, CAST(body AS VARCHAR) AS line FROM flume_events),
c AS ({_classified("r", value="line", clock="rts")}),
{_sliding_top("SELECT ts, CASE WHEN matched AND len(tok) = 3 THEN tok[2] ELSE '[error]' END AS url FROM c", "url")}
"""

KINESIS_TOP_URLS_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (shard_id, sequence_number) arrival_time AS rts, CAST(data AS VARCHAR) AS line
  FROM kinesis_records
),
c AS ({_classified("r", value="line", clock="rts")}),
{_sliding_top("SELECT ts, tok[2] AS url FROM c WHERE matched AND len(tok) = 3", "url")}
"""

_CLASSES = f"""
    SELECT ts, CASE WHEN matched AND status BETWEEN 200 AND 299 THEN 'SUCCESS'
                    WHEN matched AND status BETWEEN 500 AND 599 THEN 'FAILURE' ELSE 'OTHER' END AS status_class
    FROM ({_classified("access_lines")})"""

STATUS_CLASS_COUNTS_SQL = f"""
WITH s AS ({_CLASSES}),
ends AS (SELECT status_class, unnest(range(epoch_us(ts) // 1000000 + 1, epoch_us(ts) // 1000000 + 301)) AS e FROM s)
SELECT to_timestamp(e) AS window_end, status_class, count(*) AS hits FROM ends GROUP BY e, status_class
"""

ERROR_ALARM_SQL = f"""
WITH s AS ({_CLASSES}),
ends AS (SELECT status_class, unnest(range(epoch_us(ts) // 1000000 + 1, epoch_us(ts) // 1000000 + 301)) AS e FROM s),
w AS (
  SELECT e, count(*) FILTER (WHERE status_class = 'SUCCESS') AS successes,
            count(*) FILTER (WHERE status_class = 'FAILURE') AS failures
  FROM ends GROUP BY e
)
SELECT to_timestamp(e) AS window_end, successes, failures,
       CASE WHEN successes > 0 THEN failures::DOUBLE / successes END AS ratio,
       CASE WHEN successes + failures <= 100 THEN 'INSUFFICIENT'
            WHEN failures > 0.5 * successes THEN 'ALARM' ELSE 'OK' END AS state
FROM w
"""

ALARM_INCIDENTS_SQL = f"""
WITH a AS ({ERROR_ALARM_SQL}),
al AS (SELECT window_end, failures, epoch(window_end)::BIGINT AS i FROM a WHERE state = 'ALARM'),
runs AS (SELECT *, i - row_number() OVER (ORDER BY i) AS run FROM al)
SELECT min(window_end) AS first_window_end, max(window_end) AS last_window_end, count(*) AS windows,
       max(failures) AS peak_failures
FROM runs GROUP BY run
"""

ALARM_INCIDENT_URLS_SQL = f"""
WITH inc AS ({ALARM_INCIDENTS_SQL}),
c AS ({_classified("access_lines")}),
e AS (SELECT ts, tok[2] AS url FROM c WHERE matched AND len(tok) = 3 AND status BETWEEN 500 AND 599),
h AS (
  SELECT inc.first_window_end, e.url, count(*) AS hits
  FROM inc JOIN e ON epoch_us(e.ts) // 1000000 >= epoch(inc.first_window_end)::BIGINT - 300
                 AND epoch_us(e.ts) // 1000000 < epoch(inc.last_window_end)::BIGINT
  GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY first_window_end ORDER BY hits DESC, url ASC) AS rnk FROM h)
SELECT first_window_end, url, hits, CAST(rnk AS INTEGER) AS rank FROM r WHERE rnk <= 10
"""

STATUS_BY_HOUR_SQL = f"""
WITH c AS ({_classified("access_lines")}),
p AS (SELECT epoch_us(coalesce(dt, ts)) // 3600000000 AS h, status FROM c WHERE matched)
SELECT to_timestamp(h * 3600) AS window_start, to_timestamp(h * 3600 + 3600) AS window_end, status, count(*) AS hits
FROM p GROUP BY h, status ORDER BY window_start, status
"""

AGENT_COUNTS_SQL = f"""
WITH c AS ({_classified("access_lines")})
SELECT to_timestamp(epoch_us(ts) // 1000000) AS batch_start, agent, count(*) AS total
FROM c WHERE matched GROUP BY ALL
"""

URL_HIT_COUNTS_SQL = f"""
WITH c AS ({_classified("access_lines")})
SELECT tok[2] AS url, count(*) AS hits FROM c WHERE matched AND len(tok) = 3 GROUP BY 1
"""

URL_ERROR_RATES_SQL = f"""
WITH c AS ({_classified("access_lines")}),
u AS (
  SELECT tok[2] AS url, count(*) AS hits, count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS successes,
         count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS failures
  FROM c WHERE matched AND len(tok) = 3 GROUP BY 1
)
SELECT url, hits, successes, failures, CASE WHEN successes > 0 THEN failures::DOUBLE / successes END AS ratio FROM u
"""

HOURLY_TRAFFIC_SUMMARY_SQL = f"""
WITH c AS ({_classified("access_lines")})
SELECT to_timestamp((epoch_us(coalesce(dt, ts)) // 3600000000) * 3600) AS window_start, count(*) AS lines,
       count(DISTINCT ip) AS distinct_ips,
       coalesce(sum(CASE WHEN regexp_full_match(bytes, '[0-9]+') THEN TRY_CAST(bytes AS BIGINT) END), 0)::BIGINT
         AS bytes_total,
       count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS failures
FROM c WHERE matched GROUP BY 1
"""

LATE_LINES_BY_HOUR_SQL = f"""
WITH c AS ({_classified("access_lines")}),
l AS (
  SELECT ts, CAST(floor((epoch_us(ts) - epoch_us(dt)) / 1000000.0) AS BIGINT) AS lateness
  FROM c WHERE matched AND dt IS NOT NULL
)
SELECT to_timestamp((epoch_us(ts) // 3600000000) * 3600) AS window_start, count(*) AS lines,
       count(*) FILTER (WHERE lateness > 300) AS late_lines, max(lateness) AS max_lateness_s
FROM l GROUP BY 1
"""

ERROR_URLS_BY_WINDOW_SQL = f"""
WITH c AS ({_classified("access_lines")}),
{_sliding_top("SELECT ts, tok[2] AS url FROM c WHERE matched AND len(tok) = 3 AND status BETWEEN 500 AND 599", "url")}
"""

TOP_IPS_BY_WINDOW_SQL = f"""
WITH c AS ({_classified("access_lines")}),
{_sliding_top("SELECT ts, ip FROM c WHERE matched AND ip IS NOT NULL", "ip")}
"""

TOP_AGENTS_BY_WINDOW_SQL = f"""
WITH c AS ({_classified("access_lines")}),
{_sliding_top("SELECT ts, agent FROM c WHERE matched", "agent")}
"""

REFERRER_FLOWS_BY_WINDOW_SQL = f"""
WITH c AS ({_classified("access_lines")}),
flows AS (
  SELECT ts, coalesce(nullif(regexp_extract(referrer, '{REFERRER_HOST_PATTERN}', 1), ''), '-') AS host,
         tok[2] AS url
  FROM c WHERE matched AND len(tok) = 3
),
ends AS (
  SELECT host, url, unnest(range(epoch_us(ts) // 1000000 + 1, epoch_us(ts) // 1000000 + 301)) AS e FROM flows
),
counted AS (SELECT e, host, url, count(*) AS hits FROM ends GROUP BY e, host, url),
ranked AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY hits DESC, host ASC, url ASC) AS rnk FROM counted)
SELECT to_timestamp(e) AS window_end, host AS referrer_host, url, hits, CAST(rnk AS INTEGER) AS rank
FROM ranked WHERE rnk <= 10
"""

CRAWLER_SHARE_BY_HOUR_SQL = f"""
WITH c AS ({_classified("access_lines")}),
m AS (
  SELECT (epoch_us(ts) // 3600000000) * 3600 AS h, ip,
         coalesce(regexp_matches(agent, '{DECLARED_CRAWLER_PATTERN}'), false) AS crawler
  FROM c WHERE matched
),
per_ip AS (SELECT h, ip, count(*) AS n FROM m WHERE ip IS NOT NULL GROUP BY h, ip),
best AS (
  SELECT h, ip, n FROM (SELECT *, row_number() OVER (PARTITION BY h ORDER BY n DESC, ip ASC) AS r FROM per_ip)
  WHERE r = 1
),
hourly AS (SELECT h, count(*) AS lines, count(*) FILTER (WHERE crawler) AS crawler_lines FROM m GROUP BY h)
SELECT to_timestamp(hourly.h) AS window_start, lines, best.ip AS top_ip, coalesce(best.n, 0) AS top_ip_lines,
       coalesce(best.n, 0) / lines AS top_ip_share, crawler_lines, crawler_lines / lines AS crawler_share
FROM hourly LEFT JOIN best ON hourly.h = best.h
"""

SAMPLE_ACCESS_LINES_SQL = """
SELECT seq, ts, value FROM access_lines
WHERE ('0x' || substr(md5(CAST(seq AS VARCHAR)), 1, 8))::UBIGINT < 0.01 * 4294967296
"""

PUBLISH_LINES_SQL = """
WITH units AS (
  SELECT seq, value, flatten(list_transform(CASE WHEN value = '' THEN [] ELSE string_split(value, '') END, lambda ch:
           CASE WHEN ord(ch) >= 65536 THEN [55296 + ((ord(ch) - 65536) >> 10), 56320 + ((ord(ch) - 65536) & 1023)]
                ELSE [ord(ch)] END)) AS u
  FROM access_lines
),
h AS (SELECT seq, value, list_reduce([0::BIGINT] || u, lambda acc, x: (31 * acc + x) % 4294967296) AS h FROM units)
SELECT seq, 'logs' AS topic, CAST(CASE WHEN h >= 2147483648 THEN h - 4294967296 ELSE h END AS VARCHAR) AS key, value
FROM h
"""
