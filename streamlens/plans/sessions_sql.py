"""Reference SQL (DuckDB dialect) stating what the session jobs return, over the view ``access_lines``."""

from __future__ import annotations

from .logs_sql import _classified

_CLICKS = f"""
    SELECT CASE WHEN matched THEN ip ELSE 'error' END AS ip, ts, seq,
           CASE WHEN NOT matched THEN 'error' WHEN len(tok) >= 2 THEN tok[2] ELSE '[error]' END AS url
    FROM ({_classified("access_lines", extra="seq,")})"""


def _sessions(where: str = "") -> str:
    return f"""
    clicks AS ({_CLICKS} {where}),
    marked AS (
      SELECT *, CASE WHEN lag(ts) OVER w IS NULL OR epoch_us(ts) - epoch_us(lag(ts) OVER w) > 1800000000
                     THEN 1 ELSE 0 END AS new
      FROM clicks WINDOW w AS (PARTITION BY ip ORDER BY ts, seq)
    ),
    numbered AS (
      SELECT *, sum(new) OVER (PARTITION BY ip ORDER BY ts, seq ROWS UNBOUNDED PRECEDING) AS sid FROM marked
    ),
    sessions AS (
      SELECT ip, min(ts) AS session_start, max(ts) AS last_seen, count(*) AS session_length,
             list(url ORDER BY ts, seq)[1:10] AS clickstream
      FROM numbered GROUP BY ip, sid
    )"""


SESSIONIZE_SQL = f"""
WITH {_sessions()}
SELECT * FROM sessions
"""

ACTIVE_SESSIONS_SQL = f"""
WITH {_sessions("WHERE ts <= TIMESTAMPTZ '2026-03-02 06:00:00+00'")}
SELECT * FROM sessions WHERE last_seen >= TIMESTAMPTZ '2026-03-02 05:30:00+00'
"""

SESSION_LENGTH_HISTOGRAM_SQL = f"""
WITH {_sessions()}
SELECT session_length, count(*) AS sessions FROM sessions GROUP BY 1
"""

SESSION_ENTRY_URLS_SQL = f"""
WITH {_sessions()}
SELECT clickstream[1] AS url, count(*) AS sessions FROM sessions GROUP BY 1
"""

SESSION_DURATIONS_BY_HOUR_SQL = f"""
WITH {_sessions()}
SELECT to_timestamp((epoch_us(session_start) // 3600000000) * 3600) AS window_start, count(*) AS sessions,
       avg((epoch_us(last_seen) - epoch_us(session_start)) / 1000000.0) AS mean_duration_s,
       max((epoch_us(last_seen) - epoch_us(session_start)) / 1000000.0) AS max_duration_s
FROM sessions GROUP BY 1
"""
