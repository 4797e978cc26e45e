"""Reference SQL (DuckDB dialect) for the ingestion jobs.

Statements over ``log_records`` read ``value`` as text with ``CAST(value AS
VARCHAR)``. DuckDB has no decoder that replaces invalid UTF-8, so these hold for
the raw tables only where every payload is valid; tests run them over views
whose payloads were decoded with replacement beforehand.
"""

from __future__ import annotations

from .logs_sql import _classified

_ROWS = f"""
    SELECT partition, "offset", rts, CASE WHEN matched THEN ip ELSE 'error' END AS ip,
           CASE WHEN NOT matched THEN 'error' WHEN len(tok) >= 2 THEN tok[2] ELSE '[error]' END AS url,
           CASE WHEN matched THEN status ELSE 0 END AS status,
           CASE WHEN matched THEN agent ELSE 'error' END AS user_agent
    FROM ({_classified("(SELECT *, timestamp AS rts, CAST(value AS VARCHAR) AS line FROM log_records "
                       "WHERE topic = 'logs' AND value IS NOT NULL)", value="line", clock="rts",
                       extra='partition, "offset", rts,')})"""

APPEND_ACCESS_LOG_SQL = f"""
SELECT partition, "offset", ip, url, status, user_agent FROM ({_ROWS})
"""

LOAD_ACCESS_TABLE_SQL = f"""
SELECT DISTINCT ON (ip) ip, url, status, user_agent FROM ({_ROWS})
ORDER BY ip, rts DESC, partition DESC, "offset" DESC
"""

NORMALIZE_RECORDS_SQL = """
SELECT partition_key, sequence_number, arrival_time, data FROM kinesis_records
"""
