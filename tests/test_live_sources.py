"""Log files, the library's own source, the capped archive and the keyed table, with restarts and late rows."""

import os
from datetime import datetime, timedelta, timezone

from streamlens import jobs
from streamlens.plans import logs, posts
from streamlens.streaming import files, streams
from streamlens.streaming import jobs as sj
from streamlens.streaming.runner import drain
from tests.test_streams import TO_END, land_in_parts, same

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
GOOD = '1.2.3.4 - - [02/Mar/2026:00:00:00 +0000] "GET /a HTTP/1.1" 200 5 "-" "x"'


def test_every_line_of_every_file_is_accounted_for(spark, scratch_dir):
    """Made-up files: repeated, empty and broken lines, a carriage return, and no line feed at the end."""
    texts = {"a.log": [GOOD, GOOD, "", "junk", GOOD + "\r"], "b.log": [GOOD], "c.log": ["", "", "x\ry"], "d.log": [GOOD] * 9}
    os.makedirs(f"{scratch_dir}/in")
    for names in (("a.log", "b.log"), ("c.log", "d.log"), ()):
        for name in names:
            with open(f"{scratch_dir}/in/{name}", "w", newline="") as file:
                file.write("\n".join(texts[name]) + "\n" * (name != "b.log"))
        lines = files.file_lines(spark, f"{scratch_dir}/in", max_files_per_trigger=1)
        drain(files.start_ingest_log_files(lines, f"{scratch_dir}/out", f"{scratch_dir}/ck", TO_END))
    found = files.read_file_accounts(spark, f"{scratch_dir}/out").collect()
    assert {os.path.basename(r.file): tuple(r)[1:] for r in found} == {
        name: (len(t), t.count(GOOD), len(t) - t.count(GOOD)) for name, t in texts.items()}
    rejected = spark.read.parquet(f"{scratch_dir}/out/rejected")
    assert sorted(r.value for r in rejected.collect()) == sorted(x for t in texts.values() for x in t if x != GOOD)


def test_text_folder_is_a_stream_of_lines_for_the_parser(spark, scratch_dir):
    from streamlens.sources.landed import line_stream

    os.makedirs(f"{scratch_dir}/in")
    with open(f"{scratch_dir}/in/a.log", "w") as file:
        file.write(f"{GOOD}\nbad\n")
    lines = line_stream(spark, "text", path=f"{scratch_dir}/in")
    drain(streams.start_append(logs.parse_access_logs(lines), f"{scratch_dir}/out", f"{scratch_dir}/ck", TO_END))
    assert [r.request for r in spark.read.parquet(f"{scratch_dir}/out").collect()] == ["GET /a HTTP/1.1"]


def test_own_source_delivers_each_line_once_over_restarts(spark, data_root, scratch_dir):
    src = f"{data_root}/sf0.001"
    for part in range(3):
        land_in_parts(src, f"{scratch_dir}/in", "access_lines", part)
        found = sj.stream_top_urls_own_source(spark, f"{scratch_dir}/in", (f"{scratch_dir}/out", f"{scratch_dir}/ck"))
    same(found, logs.top_urls(spark.read.parquet(f"{src}/access_lines.parquet"), "flag_all"))


def test_own_source_reads_ranges_of_positions(spark, data_root):
    from streamlens.sources.landed_lines import LandedLinesReader

    reader = LandedLinesReader(f"{data_root}/odd/access_lines.parquet", 7)
    want = [r.seq for r in spark.read.parquet(f"{data_root}/odd/access_lines.parquet").select("seq").orderBy("seq").collect()]
    parts = reader.partitions({"seq": 20}, reader.latestOffset())
    assert sorted(s for p in parts for b in reader.read(p) for s in b["seq"].to_pylist()) == [s for s in want if s > 20]
    assert reader.partitions(reader.latestOffset(), reader.latestOffset()) == []


def test_own_source_plans_by_lines_whatever_their_positions(scratch_dir):
    """Made-up lines whose positions leap by a million millions, also within a file."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    from streamlens.sources.landed_lines import LandedLinesReader

    seqs = [k * 10**12 + i for k in range(10) for i in range(100)]
    for k in range(0, 1000, 250):
        lines = {"seq": seqs[k:k + 250], "ts": [START] * 250, "value": [GOOD] * 250}
        pq.write_table(pa.table(lines), f"{scratch_dir}/{k}.parquet", row_group_size=125)
    for size, most in ((50, 24), (300, 4), (10_000, 1)):
        reader = LandedLinesReader(scratch_dir, size)
        parts = reader.partitions({"seq": 42}, reader.latestOffset())
        assert len(parts) <= most
        assert sorted(s for p in parts for b in reader.read(p) for s in b["seq"].to_pylist()) == [s for s in seqs if s > 42]
    assert [(p.after, p.last) for p in reader.partitions({"seq": 42}, {"seq": 99})] == [(42, 99)]


def test_late_posts_count_in_their_second_before_it_is_archived(spark, scratch_dir):
    """Made-up posts: two arrive for a second after a later one has been seen, and one second comes in two parts."""
    batches = [[0, 0, 0, 2], [1, 1, 2], [3, 200]]
    schema, rows = "ts timestamp, post_id long, text string", []
    for k, seconds in enumerate(batches):
        new = [(START + timedelta(seconds=s), 10 * k + i, f"post {k} {i}") for i, s in enumerate(seconds)]
        rows += new
        spark.createDataFrame(new, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        source = spark.readStream.schema(schema).parquet(f"{scratch_dir}/in")
        drain(sj.start_archive_posts(source, f"{scratch_dir}/out", f"{scratch_dir}/ck", cap=4, trigger=TO_END))
        assert sj.archive_passed_cap(spark, f"{scratch_dir}/out", 4) == (k == 2)
        same(sj.read_archive_ledger(spark, f"{scratch_dir}/out"), posts.archive_plan(spark.createDataFrame(rows, schema), cap=4))
    archived = spark.read.parquet(f"{scratch_dir}/out/archive").collect()
    assert {(r.batch_ms - int(START.timestamp() * 1000), r.text) for r in archived} == {
        (1000 * int((ts - START).total_seconds()), text) for ts, _, text in rows if ts < START + timedelta(seconds=2)}


def test_an_old_record_never_replaces_a_newer_one(spark, data_root, scratch_dir):
    """The newest third of the topic lands first."""
    src = f"{data_root}/sf0.001"
    sent = []
    for part in (2, 0, 1):
        land_in_parts(src, f"{scratch_dir}/in", "log_records", part)
        sent.append(sj.stream_load_access_table(spark, f"{scratch_dir}/in", (f"{scratch_dir}/out", f"{scratch_dir}/ck")).count())
    table = sj.read_access_table(spark, f"{scratch_dir}/out")
    same(table, jobs.load_access_table(spark, src))
    changes = spark.read.parquet(f"{scratch_dir}/out/changes")
    newest = {r.ip: r.ts for r in changes.where("batch_id = 0").collect()}
    assert all(r.ts >= newest[r.ip] for r in changes.where("batch_id > 0").collect() if r.ip in newest)
