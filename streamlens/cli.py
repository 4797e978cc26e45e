"""Run any job as a stand-alone Spark application.

    spark-submit -m streamlens.cli top_urls --data-dir /landing --output /results/top_urls
    python -m streamlens.cli word_count --data-dir /landing --output /results/words --set k=50

Batch jobs take their stock parameters unless ``--set name=value`` overrides
them, and write their result to ``--output`` (Parquet by default). A few jobs
do more than write a table:

* ``parse_access_logs`` and ``rejected_access_lines`` can read raw log files
  (``--lines <folder> --lines-format text``) with the fixed one-column schema;
  the rejected lines go to the quarantine folder given as ``--output``.
* ``archive_posts`` writes the kept batches' texts under ``--output`` in one
  folder per batch (``batch_ms=<epoch ms>``); a rerun replaces the same folders.
* ``publish_lines`` sends the keyed lines to a Kafka topic with
  ``--kafka-bootstrap``, or writes them to ``--output``.
* ``stream:<name>`` runs a live job (``start_*`` in ``streamlens.streaming``)
  with its checkpoint under ``--checkpoint``; see ``--help``.
"""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys

from pyspark.sql import SparkSession

from . import jobs
from .plans import logs, posts
from .sinks.topic import publish, write_messages
from .sources.tables import kafka_stream, log_lines, read_table

log = logging.getLogger("streamlens")


def _coerce(value: str, default):
    if isinstance(default, bool):
        return value.lower() in ("1", "true", "yes")
    if isinstance(default, int):
        return int(value)
    if isinstance(default, float):
        return float(value)
    if isinstance(default, tuple):
        return tuple(v for v in value.split(",") if v)
    return value


def _params(func, pairs: list[str]) -> dict:
    sig = inspect.signature(func)
    out = {}
    for pair in pairs:
        name, _, value = pair.partition("=")
        if name not in sig.parameters:
            raise SystemExit(f"{func.__name__} has no parameter {name!r}")
        out[name] = _coerce(value, sig.parameters[name].default)
    return out


def batch_jobs() -> dict:
    """All jobs taking ``(spark, data_dir)`` by name: the stream jobs that drain what has landed
    (``stream_*``, ``batch_sql``) and the batch jobs, which win where both forms share a name."""
    from .streaming import jobs as stream_jobs

    found = {}
    for module in (stream_jobs, jobs):
        for n, f in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(f).parameters)
            if f.__module__ == module.__name__ and not n.startswith(("_", "start_", "read_")) \
                    and params[:2] == ["spark", "data_dir"]:
                found[n] = f
    return found


def resume(spark: SparkSession, name: str, args) -> None:
    """Bring any live job up to what has landed since its last run, in its own output and checkpoint folders."""
    from .streaming import jobs as sj

    job = getattr(sj, f"stream_{name}", None) or getattr(sj, name, None)
    if job is None or "folders" not in inspect.signature(job).parameters:
        raise SystemExit(f"no live form of {name!r}")
    result = job(spark, args.data_dir, folders=(args.output, args.checkpoint), **_params(job, args.set))
    log.info("%s holds %s rows", args.output, result.count())


def run_stream(spark: SparkSession, name: str, args) -> None:
    """Run a live job until stopped: source folder (or Kafka topic) to its sink, restartable."""
    from .streaming import jobs as sj
    from .streaming import streams
    from .streaming.runner import table_stream

    trigger = {"processingTime": args.trigger} if args.trigger else sj.TRIGGERS["logs"]
    if name == "parse_access_logs":
        source = table_stream(spark, args.data_dir, "access_lines")
        query = streams.start_append(logs.parse_access_logs(source), args.output, args.checkpoint, trigger)
    elif name == "top_urls":
        source = table_stream(spark, args.data_dir, "access_lines")
        query = streams.start_sliding(logs.policy_urls(source, "strict"), "ts", ["url"], None,
                                      streams.ranker("url", 10), args.output, args.checkpoint, trigger=trigger,
                                      prune_to_top_k=10)
    elif name == "load_access_table":
        if args.kafka_bootstrap:
            source = kafka_stream(spark, args.kafka_bootstrap, "logs")
        else:
            source = table_stream(spark, args.data_dir, "log_records")
        query = sj.start_load_access_table(source, args.output, args.checkpoint,
                                           trigger=sj.TRIGGERS["keyed_table"])
    elif name == "preview_posts":
        from .sinks.console import start_console

        source = table_stream(spark, args.data_dir, "posts")
        query = start_console(source.select("ts", "post_id", "text"), args.checkpoint, 10, trigger=trigger)
    else:
        raise SystemExit(f"{name!r} runs up to what has landed; start it again as resume:{name}")
    query.awaitTermination()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="streamlens", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, stream:<name> for a live job, or resume:<name> to catch up")
    parser.add_argument("--data-dir", help="folder of landed tables (<table>.parquet)")
    parser.add_argument("--output", required=True, help="result folder")
    parser.add_argument("--format", default="parquet", help="output format of batch results")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="job parameter")
    parser.add_argument("--lines", help="folder of raw log lines (parse/reject jobs)")
    parser.add_argument("--lines-format", default="parquet", choices=["parquet", "text"])
    parser.add_argument("--kafka-bootstrap", help="Kafka servers for topic jobs")
    parser.add_argument("--checkpoint", help="checkpoint folder of a live job (shared storage)")
    parser.add_argument("--trigger", help="processing-time trigger of a live job, e.g. '1 second'")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO)

    spark = SparkSession.builder.appName(f"streamlens-{args.job}").getOrCreate()
    if args.job.startswith("stream:"):
        run_stream(spark, args.job.split(":", 1)[1], args)
        return 0
    if args.job.startswith("resume:"):
        resume(spark, args.job.split(":", 1)[1], args)
        return 0

    if args.job in ("parse_access_logs", "rejected_access_lines") and args.lines:
        source = log_lines(spark, args.lines, args.lines_format)
        result = getattr(logs, args.job)(source)
    elif args.job == "archive_posts":
        feed = read_table(spark, args.data_dir, "posts")
        params = _params(posts.archive_plan, args.set)
        plan = posts.archive_plan(feed, **params)
        texts = posts.archived_posts(feed, plan, params.get("batch_seconds", 1))
        (texts.select("batch_ms", "text").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_ms").text(args.output))
        log.info("archived batches: %s", plan.count())
        return 0
    elif args.job == "publish_lines":
        messages = jobs.publish_lines(spark, args.data_dir, **_params(jobs.publish_lines, args.set))
        counts = (publish(messages, args.kafka_bootstrap) if args.kafka_bootstrap
                  else write_messages(messages, args.output))
        print(json.dumps(counts))
        return 0
    else:
        available = batch_jobs()
        if args.job not in available:
            raise SystemExit(f"unknown job {args.job!r}; choose from {', '.join(sorted(available))}")
        func = available[args.job]
        result = func(spark, args.data_dir, **_params(func, args.set))
    result.write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
