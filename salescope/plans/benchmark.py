"""Streaming-versus-batch benchmark: time one streaming run and one batch run
over the same sales, log both durations and report streaming minus batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from salescope.operators.runlog import runtime_difference
from salescope.plans.batch_job import run_batch_job
from salescope.sinks.store import ResultStore
from salescope.streaming.totals import StreamTotalsJob


def run_benchmark(stream_job: StreamTotalsJob, sales: DataFrame, store: ResultStore) -> DataFrame:
    """Drain the stream, run the batch job, log both and return their difference.

    Both runs log into ``store``'s ``performance_metrics``; the result is
    one row ``streaming_time, batch_time, difference`` taken from the log's
    latest run of each mode.
    """
    stream_job.run(timing=True)
    run_batch_job(sales, store, timing=True)
    return runtime_difference(store.read("performance_metrics"))
