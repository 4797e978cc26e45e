"""JSON landings decode to the same rows as the Parquet tables."""

from pyspark.sql import functions as F

from streamlens.sources import landed

MICROS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def same(a, b):
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_sharded_records_from_json_with_base64_payloads(spark, odd, scratch_dir):
    src = spark.read.parquet(f"{odd}/kinesis_records.parquet")
    src.withColumn("data", F.base64("data")).write.options(**MICROS).json(f"{scratch_dir}/k")
    same(landed.kinesis_json(spark, f"{scratch_dir}/k"), src)


def test_posts_from_json_lines_and_from_a_text_column(spark, odd, scratch_dir):
    posts = spark.read.parquet(f"{odd}/posts.parquet")
    posts.write.options(**MICROS).json(f"{scratch_dir}/p")
    same(landed.posts_json(spark, f"{scratch_dir}/p"), posts)
    as_text = posts.select(F.to_json(F.struct(*posts.columns), MICROS).alias("value"))
    same(landed.posts_from_json_column(as_text), posts)


def test_posts_json_stream(spark, sf001, scratch_dir):
    posts = spark.read.parquet(f"{sf001}/posts.parquet")
    posts.write.options(**MICROS).json(f"{scratch_dir}/p")
    stream = landed.posts_json(spark, f"{scratch_dir}/p", stream=True)
    query = (stream.writeStream.format("parquet").option("path", f"{scratch_dir}/out")
             .option("checkpointLocation", f"{scratch_dir}/ck").trigger(availableNow=True).start())
    query.awaitTermination()
    same(spark.read.parquet(f"{scratch_dir}/out"), posts)


def test_console_preview_and_text_archive_run(spark, sf001, scratch_dir):
    from streamlens.sinks.console import start_console
    from streamlens.streaming import jobs as live
    from streamlens.streaming.runner import drain, table_stream

    stream = table_stream(spark, sf001, "posts")
    drain(start_console(stream.select("ts", "post_id", "text"), f"{scratch_dir}/ck1", 10,
                        trigger={"availableNow": True}))
    out = f"{scratch_dir}/archive"
    drain(live.start_archive_posts(table_stream(spark, sf001, "posts"), out, f"{scratch_dir}/ck2", cap=100,
                                   trigger={"availableNow": True}, fmt="text"))
    kept = live.read_archive_ledger(spark, out)
    assert kept.agg(F.max("running_total")).first()[0] > 100
    assert spark.read.text(f"{out}/archive").count() >= kept.agg(F.sum("rows")).first()[0]
