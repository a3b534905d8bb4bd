"""The batch sales job: check the export's columns, compute the four totals,
store them in result tables and log the run time.

The four totals are computed once and written as the ``batch_totals`` table;
the row count is the sum of the state counts. Every result table is then
merged from that small written table, so the export is never re-read for
them and a lost executor only costs its own tasks.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators.columns import canonical_sales
from salescope.operators.totals import RESULTS, four_totals, result_frame
from salescope.sinks.store import ResultStore, append_run_metric
from salescope.sources.csv import read_sales_csv

log = logging.getLogger(__name__)

# Per-SKU result tables the batch job keeps by upsert. Category totals and
# state counts are stored once, in the all-totals table below.
BATCH_TABLES = {
    "qty_by_sku": "batch_top_qty",
    "revenue_by_sku": "batch_top_revenue",
}

# All totals of the latest batch run in one result table: (result, group_key, total).
BATCH_TOTALS_TABLE = "batch_totals"


@dataclass
class BatchRun:
    totals: DataFrame
    record_count: int
    seconds: float


def read_sales(
    spark: SparkSession, location: str | list[str], fmt: str = "csv", multi_line: bool = True
) -> DataFrame:
    """Sales rows from CSV exports (see ``read_sales_csv``) or from tables of another format."""
    if fmt == "csv":
        return read_sales_csv(spark, location, multi_line)
    return spark.read.format(fmt).load(location)


def run_batch_job(
    sales: DataFrame,
    store: ResultStore,
    timing: bool = False,
    tables: dict[str, str] = BATCH_TABLES,
) -> BatchRun:
    """Run the batch job over ``sales`` and store its results in ``store``.

    Fails with ``MissingColumnsError`` before any write when category,
    amount or the shipping state is missing. SKU units and revenue are
    upserted by SKU (NULL SKU included); category totals and state counts
    are stored with them in ``batch_totals``. With ``timing`` one ``('batch', seconds)`` row is appended to
    ``performance_metrics``.
    """
    started = time.monotonic()
    canonical = canonical_sales(sales)
    store.replace(BATCH_TOTALS_TABLE, four_totals(canonical))
    totals = store.read(BATCH_TOTALS_TABLE)
    count = totals.where(F.col("result") == "orders_by_state").agg(F.sum("total")).first()[0]
    record_count = int(count or 0)
    log.info("batch job read %d sales rows", record_count)
    store.upsert_many(
        {table: (result_frame(totals, result), [RESULTS[result][0]]) for result, table in tables.items()}
    )
    seconds = time.monotonic() - started
    if timing:
        append_run_metric(store, "batch", seconds)
    return BatchRun(totals=totals, record_count=record_count, seconds=seconds)


def run_batch_job_at(
    spark: SparkSession, location: str | list[str], store: ResultStore, timing: bool = False, fmt: str = "csv"
) -> BatchRun:
    """The batch job with its input location and timing switch as run parameters."""
    return run_batch_job(read_sales(spark, location, fmt), store, timing)
