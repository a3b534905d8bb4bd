"""One-pass approximate summaries of the sales export.

``approx_distinct_skus`` uses Spark's HyperLogLog++ aggregate.

``approx_top_skus_by_revenue`` finds the highest-revenue SKUs with a
mergeable heavy-hitter summary (the weighted Misra-Gries summary). Each task
keeps at most ``m = ceil(1/e)`` counters for positive and for negative
amounts while it reads its rows; whenever a summary grows past ``2m``
counters it is cut back by subtracting its ``(m+1)``-th largest counter.
Every cut removes at least ``m+1`` times its size from the summary, so the
counters of a task underestimate each SKU's weight by at most
``W_task / (m+1)``, ``W`` being the task's total absolute amount. The task
summaries are then added up per SKU by an ordinary distributed aggregate,
so the estimate of every SKU is within ``e * T`` of its exact total, ``T``
being the sum of absolute usable amounts. Memory per task and shuffle size
are bounded by ``m`` per task, whatever the data size or skew.

With ``R`` the exact k-th largest total, the k largest estimates then
satisfy: every returned SKU's total is at least ``R - 2eT`` and every SKU
whose total exceeds ``R + 2eT`` is returned.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.values import finite

# The summary code runs in Python workers, which need not have this package
# installed; ship this module's functions by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def approx_distinct_skus(sales: DataFrame, rsd: float = 0.02) -> DataFrame:
    """One row: the estimated number of distinct non-NULL SKU values.

    HyperLogLog++ with relative standard deviation ``rsd``; repeated rows do
    not change the estimate. The empty string counts as a value. The default
    (4096 registers, standard error about 1.6%) keeps the estimate within 5%
    of the truth with over 99% probability; halving ``rsd`` quadruples the
    per-task sketch that every task builds and ships.
    """
    return sales.agg(F.approx_count_distinct("sku", rsd).alias("distinct_skus"))


_SUMMARY_SCHEMA = "sku STRING, pos DOUBLE, neg DOUBLE"


def _cut(table: pa.Table, column: str, m: int, least: int = 0) -> pa.Table:
    """Weighted Misra-Gries reduction of one side to at most ``m`` counters.

    At least ``least`` keys stay if there are as many, with counter 0 if need be.
    """
    if not least:
        table = table.filter(pc.greater(table.column(column), 0))
    kept = table.select(["sku", column])
    if kept.num_rows > m:
        top = pc.select_k_unstable(kept, k=m + 1, sort_keys=[(column, "descending")])
        threshold = pc.min(pc.take(kept.column(column), top))
        first = kept.take(top.slice(0, least))
        kept = kept.filter(pc.greater(kept.column(column), threshold))
        kept = first if kept.num_rows < least else kept
        kept = kept.set_column(1, column, pc.subtract(kept.column(column), threshold))
    return kept


def _fold(parts: list[pa.Table], m: int, k: int) -> pa.Table:
    """Add up per-key weights and cut each side back; rows are ``sku, pos, neg``."""
    merged = pa.concat_tables(parts).group_by("sku").aggregate([("pos", "sum"), ("neg", "sum")])
    merged = pa.table({"sku": merged.column("sku"), "pos": merged.column("pos_sum"), "neg": merged.column("neg_sum")})
    pos, neg = _cut(merged, "pos", m, k), _cut(merged, "neg", m)
    no_pos = pa.array([0.0] * neg.num_rows, pa.float64())
    no_neg = pa.array([0.0] * pos.num_rows, pa.float64())
    return pa.concat_tables(
        [
            pa.table({"sku": pos.column("sku"), "pos": pos.column("pos"), "neg": no_neg}),
            pa.table({"sku": neg.column("sku"), "pos": no_pos, "neg": neg.column("neg")}),
        ]
    )


def _summarise(m: int, k: int):
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each Arrow batch is aggregated once in Arrow's C++ hash aggregate;
        # the buffered batch aggregates are folded into the summary only when
        # they outgrow a few times m, so no Python object is made per row.
        pending, pending_rows = [], 0
        for batch in batches:
            if batch.num_rows == 0:
                continue
            amount = batch.column("amount")
            weights = pa.table(
                {
                    "sku": batch.column("sku"),
                    "pos": pc.max_element_wise(amount, 0.0),
                    "neg": pc.max_element_wise(pc.negate(amount), 0.0),
                }
            )
            part = weights.group_by("sku").aggregate([("pos", "sum"), ("neg", "sum")])
            part = pa.table({"sku": part.column("sku"), "pos": part.column("pos_sum"), "neg": part.column("neg_sum")})
            pending.append(part)
            pending_rows += part.num_rows
            if pending_rows > 4 * m:
                pending = [_fold(pending, m, k)]
                pending_rows = pending[0].num_rows
        if pending:
            yield from _fold(pending, m, k).to_batches()

    return summarise


def approx_top_skus_by_revenue(sales: DataFrame, k: int = 10, e: float = 0.0001) -> DataFrame:
    """Estimated ``k`` highest-revenue SKUs, each estimate within ``e * T`` of the truth.

    SKUs without a finite amount never enter a summary, so they are never
    returned. Rows are listed by ``est_revenue`` descending, SKU ascending.
    """
    m = max(k, math.ceil(1.0 / e))
    usable = sales.select("sku", finite(F.col("amount").cast("double")).alias("amount")).where("amount IS NOT NULL")
    summaries = usable.mapInArrow(_summarise(m, k), _SUMMARY_SCHEMA)
    merged = summaries.groupBy("sku").agg((F.sum("pos") - F.sum("neg")).alias("est_revenue"))
    return merged.orderBy(F.desc("est_revenue"), F.asc_nulls_last("sku")).limit(k)
