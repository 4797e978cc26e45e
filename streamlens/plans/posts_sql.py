"""Reference SQL (DuckDB dialect) stating what the post jobs return, over the view ``posts``."""

from __future__ import annotations

_UTF16 = r"(length(text) + length(regexp_replace(text, '[^\x{10000}-\x{10FFFF}]', '', 'g')))"
_TAGS = """
    SELECT ts, substr(t, 2) AS tag
    FROM (SELECT ts, unnest(list_concat(coalesce(hashtag_entities, []), string_split(text, ' '))) AS t FROM posts)
    WHERE starts_with(t, '#')"""

PREVIEW_POSTS_SQL = """
WITH b AS (
  SELECT to_timestamp(epoch_us(ts) // 1000000) AS batch_start, post_id, text,
         row_number() OVER (PARTITION BY epoch_us(ts) // 1000000 ORDER BY ts, post_id) AS position
  FROM posts
)
SELECT batch_start, CAST(position AS INTEGER) AS position, post_id, text FROM b WHERE position <= 10
"""

BATCH_POST_STATS_SQL = f"""
SELECT to_timestamp(epoch_us(ts) // 1000000) AS batch_start, count(*) AS posts, sum({_UTF16})::BIGINT AS chars
FROM posts GROUP BY 1
"""

RUNNING_POST_LENGTH_SQL = f"""
WITH b AS ({BATCH_POST_STATS_SQL}),
r AS (
  SELECT batch_start, sum(posts) OVER (ORDER BY batch_start) AS total_posts,
         sum(chars) OVER (ORDER BY batch_start) AS total_chars
  FROM b
)
SELECT batch_start, total_posts::BIGINT AS total_posts, total_chars::BIGINT AS total_chars,
       (total_chars // total_posts)::BIGINT AS average
FROM r
"""

ARCHIVE_POSTS_SQL = """
WITH b AS (SELECT to_timestamp(epoch_us(ts) // 1000000) AS batch_start, count(*) AS rows FROM posts GROUP BY 1),
r AS (SELECT batch_start, rows, sum(rows) OVER (ORDER BY batch_start) AS running_total FROM b)
SELECT batch_start, rows, running_total::BIGINT AS running_total FROM r WHERE running_total - rows <= 1000
"""

TRENDING_HASHTAGS_SQL = f"""
WITH t AS ({_TAGS}),
ends AS (SELECT tag, unnest(range(epoch_us(ts) // 5000000 + 1, epoch_us(ts) // 5000000 + 61)) AS e FROM t),
counted AS (SELECT e, tag, count(*) AS hits FROM ends GROUP BY e, tag),
ranked AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY hits DESC, tag ASC) AS rnk FROM counted)
SELECT to_timestamp(e * 5) AS window_end, tag, hits, CAST(rnk AS INTEGER) AS rank FROM ranked WHERE rnk <= 10
"""

TOP_AUTHORS_BY_WINDOW_SQL = """
WITH ends AS (
  SELECT user_id, unnest(range(epoch_us(ts) // 5000000 + 1, epoch_us(ts) // 5000000 + 61)) AS e
  FROM posts WHERE user_id IS NOT NULL
),
counted AS (SELECT e, user_id, count(*) AS posts FROM ends GROUP BY e, user_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY e ORDER BY posts DESC, user_id ASC) AS rnk FROM counted)
SELECT to_timestamp(e * 5) AS window_end, user_id, posts, CAST(rnk AS INTEGER) AS rank FROM ranked WHERE rnk <= 10
"""

TOP_HASHTAGS_OVERALL_SQL = f"""
WITH t AS ({_TAGS})
SELECT tag, count(*) AS hits FROM t GROUP BY tag ORDER BY hits DESC, tag ASC LIMIT 20
"""

POSTS_BY_ACCOUNT_YEAR_SQL = """
WITH c AS (
  SELECT to_timestamp((epoch_us(ts) // 10000000 + 1) * 10) AS window_end,
         CAST(year("user".created_at AT TIME ZONE 'UTC') AS INTEGER) AS year, count(*) AS posts
  FROM posts GROUP BY 1, 2
),
r AS (SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY year ASC NULLS LAST) AS n FROM c)
SELECT window_end, year, posts FROM r WHERE n <= 30
"""

FILTER_POSTS_SQL = """
SELECT post_id, ts, text FROM posts
WHERE list_has_any(list_transform(string_split(text, ' '), lambda w: lower(w)), ['#glimmerfest', 'kalo'])
"""

SAMPLE_POSTS_SQL = """
SELECT post_id, ts, text FROM posts
WHERE ('0x' || substr(md5(CAST(post_id AS VARCHAR)), 1, 8))::UBIGINT < 0.01 * 4294967296
"""

LAND_POSTS_SQL = """
SELECT DISTINCT ON (post_id) post_id, ts, created_at, user_id, text, hashtag_entities, lang
FROM posts ORDER BY post_id, ts
"""
