"""Fixed schemas (DDL strings) of the raw inputs and of the records the jobs produce."""

from __future__ import annotations

TEXT_LINE = ("value STRING")

ACCESS_LINES = ("seq BIGINT, ts TIMESTAMP, value STRING")

LOG_RECORDS = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, timestampType INT"
)

FLUME_EVENTS = ("body BINARY, headers MAP<STRING, STRING>, received_at TIMESTAMP")

KINESIS_RECORDS = (
    "partition_key STRING, sequence_number STRING, shard_id STRING, arrival_time TIMESTAMP, data BINARY"
)

POSTS = (
    "post_id BIGINT, ts TIMESTAMP, created_at TIMESTAMP, user_id BIGINT, text STRING, "
    "hashtag_entities ARRAY<STRING>, lang STRING, "
    "user STRUCT<screen_name: STRING, created_at: TIMESTAMP, followers_count: INT>"
)

BOOK_LINES = ("line_id BIGINT, book_id BIGINT, line_no INT, value STRING")

TABLES = {
    "access_lines": ACCESS_LINES,
    "log_records": LOG_RECORDS,
    "flume_events": FLUME_EVENTS,
    "kinesis_records": KINESIS_RECORDS,
    "posts": POSTS,
    "book_lines": BOOK_LINES,
}
