"""The full run: publish the export as messages, drain them as a stream into
the streaming result tables, run the batch job, then build the report. Each
step is a run of its own, sharing only the topic and the result store.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from salescope.plans.batch_job import run_batch_job
from salescope.plans.report import build_report
from salescope.sinks.messages import publish_messages
from salescope.sinks.store import KNOWN_TABLES, ResultStore
from salescope.sources.messages import Topic
from salescope.streaming.totals import StreamTotalsJob


@dataclass
class FullRun:
    published: int
    stream_seconds: float
    batch_seconds: float
    report: dict[str, DataFrame]


def run_end_to_end(
    spark: SparkSession,
    sales: DataFrame,
    topic: Topic,
    store: ResultStore,
    checkpoint: str,
    timing: bool = True,
    state_partitions: int | None = None,
) -> FullRun:
    """Publish ``sales`` to ``topic``, stream it into ``store``, run batch, report."""
    published = publish_messages(sales, topic)
    stream_job = StreamTotalsJob(spark, topic, store, checkpoint, state_partitions=state_partitions)
    stream_seconds = stream_job.run(timing=timing)
    batch = run_batch_job(sales, store, timing=timing)
    store.ensure("performance_metrics", KNOWN_TABLES["performance_metrics"])
    report = build_report(
        store.read("streaming_top_revenue"),
        store.read("batch_top_revenue"),
        store.read("performance_metrics"),
        sales,
    )
    return FullRun(published, stream_seconds, batch.seconds, report)
