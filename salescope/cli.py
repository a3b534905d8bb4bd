"""Command line for the jobs: ``python -m salescope <job> [options]``.

Jobs:

* ``batch`` - check, total, upsert and (with ``--timing``) log a run over CSV
  exports or Parquet sales tables.
* ``stream`` - run the streaming totals job over a Kafka topic or a folder
  topic: drain it, or refresh every ``--interval`` until ``--time-limit``.
* ``publish`` - publish sales rows as JSON messages to a topic.
* ``report`` - print the streaming-versus-batch report from a result store.
* ``benchmark`` - time a streaming drain and a batch run, log both and print
  streaming minus batch seconds.

The session comes from ``SparkSession.builder.getOrCreate()``, so cluster
settings are taken from ``spark-submit``.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import DataFrame, SparkSession

from salescope.plans.batch_job import read_sales, run_batch_job
from salescope.plans.benchmark import run_benchmark
from salescope.plans.report import build_report
from salescope.sinks.messages import publish_messages
from salescope.sinks.store import KNOWN_TABLES, ResultStore
from salescope.sources.messages import Topic
from salescope.streaming.totals import StreamTotalsJob


def _topic(args: argparse.Namespace) -> Topic:
    if args.topic_folder:
        return Topic(folder=args.topic_folder, max_per_trigger=args.max_per_trigger)
    return Topic(servers=args.servers, name=args.topic, max_per_trigger=args.max_per_trigger)


def _add_topic(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--servers", help="Kafka bootstrap servers")
    parser.add_argument("--topic", help="Kafka topic name")
    parser.add_argument("--topic-folder", help="folder topic instead of Kafka")
    parser.add_argument("--max-per-trigger", type=int, help="files or offsets per micro-batch")


def _add_format(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--format", default="csv", help="csv (default) or a Spark source such as parquet")
    parser.add_argument(
        "--single-line", action="store_true", help="no CSV field holds a line break, so large files can be split"
    )


def _sales(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return read_sales(spark, args.input, args.format, multi_line=not args.single_line)


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="salescope", description=__doc__.splitlines()[0])
    jobs = p.add_subparsers(dest="job", required=True)

    batch = jobs.add_parser("batch", help="batch totals into a result store")
    batch.add_argument("--input", required=True, nargs="+", help="sales CSV exports or tables")
    _add_format(batch)
    batch.add_argument("--store", required=True, help="result store folder")
    batch.add_argument("--seed", help="folder of <table>.parquet files holding earlier results")
    batch.add_argument("--timing", action="store_true", help="log the run time")

    stream = jobs.add_parser("stream", help="streaming totals into a result store")
    _add_topic(stream)
    stream.add_argument("--store", required=True)
    stream.add_argument("--seed")
    stream.add_argument("--checkpoint", required=True)
    stream.add_argument("--interval", default=None, help="trigger interval, e.g. '30 seconds'")
    stream.add_argument("--time-limit", type=float, default=None, help="stop after this many seconds")
    stream.add_argument("--timing", action="store_true")
    stream.add_argument("--rocksdb", action="store_true", help="keep streaming state in RocksDB")
    stream.add_argument("--state-partitions", type=int, help="state partitions of a new checkpoint")

    publish = jobs.add_parser("publish", help="publish sales rows as messages")
    publish.add_argument("--input", required=True, nargs="+")
    _add_format(publish)
    _add_topic(publish)

    report = jobs.add_parser("report", help="print the report of a result store")
    report.add_argument("--store", required=True)
    report.add_argument("--seed")
    report.add_argument("--input", required=True, nargs="+", help="sales rows for the category and state parts")
    _add_format(report)

    bench = jobs.add_parser("benchmark", help="time a streaming and a batch run")
    _add_topic(bench)
    bench.add_argument("--input", required=True, nargs="+")
    _add_format(bench)
    bench.add_argument("--store", required=True)
    bench.add_argument("--seed")
    bench.add_argument("--checkpoint", required=True)
    bench.add_argument("--state-partitions", type=int, help="state partitions of a new checkpoint")
    return p


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    args = parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    spark = spark or SparkSession.builder.appName(f"salescope-{args.job}").enableHiveSupport().getOrCreate()
    if args.job == "batch":
        store = ResultStore(spark, args.store, args.seed)
        run = run_batch_job(_sales(spark, args), store, timing=args.timing)
        print(f"batch run: {run.record_count} rows in {run.seconds:.2f} s")
    elif args.job == "stream":
        store = ResultStore(spark, args.store, args.seed)
        job = StreamTotalsJob(
            spark, _topic(args), store, args.checkpoint,
            rocksdb_state=args.rocksdb, state_partitions=args.state_partitions,
        )
        seconds = job.run(timing=args.timing, trigger_interval=args.interval, time_limit=args.time_limit)
        print(f"streaming run: {job.record_count().first()[0]} messages in {seconds:.2f} s")
    elif args.job == "publish":
        count = publish_messages(_sales(spark, args), _topic(args))
        print(f"published {count} messages")
    elif args.job == "report":
        store = ResultStore(spark, args.store, args.seed)
        store.ensure("performance_metrics", KNOWN_TABLES["performance_metrics"])
        parts = build_report(
            store.read("streaming_top_revenue"),
            store.read("batch_top_revenue"),
            store.read("performance_metrics"),
            _sales(spark, args),
        )
        for name, df in parts.items():
            print(f"== {name}")
            df.show(20, truncate=False)
    elif args.job == "benchmark":
        store = ResultStore(spark, args.store, args.seed)
        job = StreamTotalsJob(spark, _topic(args), store, args.checkpoint, state_partitions=args.state_partitions)
        row = run_benchmark(job, _sales(spark, args), store).first()
        print(f"streaming {row['streaming_time']:.2f} s, batch {row['batch_time']:.2f} s, "
              f"difference {row['difference']:.2f} s")
    return 0


if __name__ == "__main__":
    sys.exit(main())
