"""Streaming-versus-batch reconciliation of SKU revenue, and the check that
streaming totals equal batch totals.

The stored tables hold one row per SKU. Comparing top-k lists joins at most
2k rows; comparing whole tables is a shuffle join on the SKU, which scales
with the number of SKUs and never pairs more than one row per side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.totals import FOUR_TOTALS_TEMPLATE, ranked, top_k
from salescope.sources.messages import PARSE_SALES_MESSAGES_SQL


def top_stored(tables: dict[str, DataFrame], k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue rows of each stored revenue table, tagged by table.

    Ties are broken by SKU ascending and NULL revenue ranks last.
    """
    parts = [
        top_k(df.select("sku", "total_revenue"), "total_revenue", "sku", k).select(
            F.lit(name).alias("result_table"), "sku", "total_revenue"
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def side_by_side(
    streaming: DataFrame, batch: DataFrame, k: int | None = 10, zero_fill: bool = False
) -> DataFrame:
    """Match each side's ``k`` highest-revenue SKUs on exact SKU text.

    ``k=None`` compares every SKU. A side that lacks a SKU, or stores NULL
    for it, shows NULL, or 0 with ``zero_fill`` (so a 0 can also mean
    "outside that side's top k").
    """
    s = top_k(streaming.select("sku", "total_revenue"), "total_revenue", "sku", k)
    b = top_k(batch.select("sku", "total_revenue"), "total_revenue", "sku", k)
    s = s.select(F.col("sku").alias("s_sku"), F.col("total_revenue").alias("total_revenue_streaming"))
    b = b.select(F.col("sku").alias("b_sku"), F.col("total_revenue").alias("total_revenue_batch"))
    joined = s.join(b, s["s_sku"].eqNullSafe(b["b_sku"]), "full_outer").select(
        F.coalesce("s_sku", "b_sku").alias("sku"), "total_revenue_streaming", "total_revenue_batch"
    )
    if zero_fill:
        joined = joined.fillna(0.0, subset=["total_revenue_streaming", "total_revenue_batch"])
    return joined


def revenue_reconciliation(streaming: DataFrame, batch: DataFrame, k: int = 10) -> DataFrame:
    """Top-k lists side by side; NULL where a side lacks the SKU."""
    return side_by_side(streaming, batch, k, zero_fill=False)


def top_reconciled_skus(streaming: DataFrame, batch: DataFrame, k: int = 10) -> DataFrame:
    """The zero-filled comparison's ``k`` rows with the highest streaming revenue."""
    compared = side_by_side(streaming, batch, k, zero_fill=True)
    return top_k(compared, "total_revenue_streaming", "sku", k)


def full_revenue_reconciliation(streaming: DataFrame, batch: DataFrame) -> DataFrame:
    """Every stored SKU of either table, zero-filled, by streaming revenue."""
    return ranked(side_by_side(streaming, batch, None, zero_fill=True), "total_revenue_streaming", "sku")


def full_qty_reconciliation(streaming: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored streaming and batch units for every SKU of either table, 0 where absent or NULL.

    Ranked by streaming units descending, then SKU ascending.
    """
    s = streaming.select(F.col("sku").alias("s_sku"), F.col("total_qty").cast("long").alias("total_qty_streaming"))
    b = batch.select(F.col("sku").alias("b_sku"), F.col("total_qty").cast("long").alias("total_qty_batch"))
    joined = s.join(b, s["s_sku"].eqNullSafe(b["b_sku"]), "full_outer").select(
        F.coalesce("s_sku", "b_sku").alias("sku"), "total_qty_streaming", "total_qty_batch"
    )
    filled = joined.fillna(0, subset=["total_qty_streaming", "total_qty_batch"])
    return ranked(filled, "total_qty_streaming", "sku")


def totals_drift(check: DataFrame) -> DataFrame:
    """Summarise a :func:`totals_check` per result.

    One row per result: keys on either side, keys only in batch, keys only
    in the stream, keys on both sides whose totals differ (NULL-safe), and
    the largest absolute difference among those.
    """
    both = F.col("in_batch") & F.col("in_stream")
    differs = both & ~F.col("batch_total").eqNullSafe(F.col("stream_total"))
    return check.groupBy("result").agg(
        F.count(F.lit(1)).alias("keys"),
        F.count(F.when(~F.col("in_stream"), 1)).alias("only_batch"),
        F.count(F.when(~F.col("in_batch"), 1)).alias("only_stream"),
        F.count(F.when(differs, 1)).alias("differing"),
        F.max(F.when(differs, F.abs(F.col("batch_total") - F.col("stream_total")))).alias("max_abs_difference"),
    )


def totals_check(batch_totals: DataFrame, stream_totals: DataFrame) -> DataFrame:
    """Compare two sets of ``(result, group_key, total)`` rows key by key.

    One row per ``(result, group_key)`` on either side; NULL keys match.
    ``in_batch`` and ``in_stream`` tell whether a side has the key, and
    ``batch_total`` / ``stream_total`` are its totals (NULL where absent).
    """
    b = batch_totals.select(
        F.col("result").alias("b_result"),
        F.col("group_key").alias("b_key"),
        F.col("total").alias("batch_total"),
        F.lit(True).alias("in_batch"),
    )
    s = stream_totals.select(
        F.col("result").alias("s_result"),
        F.col("group_key").alias("s_key"),
        F.col("total").alias("stream_total"),
        F.lit(True).alias("in_stream"),
    )
    condition = (b["b_result"] == s["s_result"]) & b["b_key"].eqNullSafe(s["s_key"])
    return b.join(s, condition, "full_outer").select(
        F.coalesce("b_result", "s_result").alias("result"),
        F.when(F.col("b_result").isNotNull(), F.col("b_key")).otherwise(F.col("s_key")).alias("group_key"),
        F.coalesce("in_batch", F.lit(False)).alias("in_batch"),
        F.coalesce("in_stream", F.lit(False)).alias("in_stream"),
        "batch_total",
        "stream_total",
    )


# Reference SQL (DuckDB) over the stored revenue tables.
_TOP_SIDE = """
  SELECT sku, total_revenue FROM {table}
  ORDER BY total_revenue DESC NULLS LAST, sku ASC NULLS LAST LIMIT 10
"""

STORED_TOP_REVENUE_SQL = f"""
SELECT 'streaming_top_revenue' AS result_table, * FROM ({_TOP_SIDE.format(table='streaming_top_revenue')})
UNION ALL
SELECT 'batch_top_revenue', * FROM ({_TOP_SIDE.format(table='batch_top_revenue')})
"""

REVENUE_RECONCILIATION_SQL = f"""
WITH s AS ({_TOP_SIDE.format(table='streaming_top_revenue')}),
     b AS ({_TOP_SIDE.format(table='batch_top_revenue')})
SELECT COALESCE(s.sku, b.sku) AS sku,
       s.total_revenue AS total_revenue_streaming,
       b.total_revenue AS total_revenue_batch
FROM s FULL OUTER JOIN b ON s.sku = b.sku
"""

TOP_RECONCILED_SKUS_SQL = f"""
SELECT sku,
       COALESCE(total_revenue_streaming, 0) AS total_revenue_streaming,
       COALESCE(total_revenue_batch, 0) AS total_revenue_batch
FROM ({REVENUE_RECONCILIATION_SQL})
ORDER BY total_revenue_streaming DESC, sku ASC
LIMIT 10
"""

SALES_REPORT_SQL = f"""
SELECT sku,
       COALESCE(total_revenue_streaming, 0) AS total_revenue_streaming,
       COALESCE(total_revenue_batch, 0) AS total_revenue_batch
FROM ({REVENUE_RECONCILIATION_SQL})
"""

FULL_QTY_RECONCILIATION_SQL = """
SELECT COALESCE(s.sku, b.sku) AS sku,
       COALESCE(s.total_qty, 0)::BIGINT AS total_qty_streaming,
       COALESCE(b.total_qty, 0)::BIGINT AS total_qty_batch
FROM streaming_top_qty s FULL OUTER JOIN batch_top_qty b ON s.sku = b.sku
ORDER BY total_qty_streaming DESC, sku ASC
"""

FULL_REVENUE_RECONCILIATION_SQL = """
SELECT COALESCE(s.sku, b.sku) AS sku,
       COALESCE(s.total_revenue, 0) AS total_revenue_streaming,
       COALESCE(b.total_revenue, 0) AS total_revenue_batch
FROM streaming_top_revenue s FULL OUTER JOIN batch_top_revenue b ON s.sku = b.sku
ORDER BY total_revenue_streaming DESC, sku ASC
"""

STREAM_BATCH_TOTALS_CHECK_SQL = f"""
WITH parsed AS ({PARSE_SALES_MESSAGES_SQL}),
b AS ({FOUR_TOTALS_TEMPLATE.format(source="order_lines")}),
s AS ({FOUR_TOTALS_TEMPLATE.format(source="parsed")})
SELECT COALESCE(b.result, s.result) AS result,
       CASE WHEN b.result IS NOT NULL THEN b.group_key ELSE s.group_key END AS group_key,
       b.result IS NOT NULL AS in_batch,
       s.result IS NOT NULL AS in_stream,
       b.total AS batch_total,
       s.total AS stream_total
FROM b FULL OUTER JOIN s
  ON b.result = s.result AND b.group_key IS NOT DISTINCT FROM s.group_key
"""
