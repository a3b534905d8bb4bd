"""Ranked totals over sales rows: units and revenue per SKU, revenue per
category, rows per shipping state, and the row count.

Every total is a plain ``groupBy`` over the canonical sales row, so Spark
plans a partial aggregate before the shuffle and a final one after it. A hot
key (one SKU holding a third of all rows) therefore costs one buffer row per
map task, not a skewed reduce task. Keys are exact text: case and spaces
matter, the empty string is a key of its own and NULL is one group.

``four_totals`` computes all four for the batch job; ``grouped_totals``
computes them in one grouping-sets aggregate, which the streaming job uses
so that each micro-batch reads the topic once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.values import money_sum

# Result names of the four totals, with the key column and measure of each.
RESULTS = {
    "qty_by_sku": ("sku", "total_qty"),
    "revenue_by_sku": ("sku", "total_revenue"),
    "sales_by_category": ("category", "total_sales"),
    "orders_by_state": ("ship_state", "order_count"),
}

# grouping_id() of each grouping set over (sku, category, ship_state): a set
# bit marks a column that is rolled up.
_GID_SKU, _GID_CATEGORY, _GID_STATE, _GID_ALL = 3, 5, 6, 7


def ranked(df: DataFrame, measure: str, key: str) -> DataFrame:
    """Sort by ``measure`` descending and then ``key`` ascending, NULLs last."""
    return df.orderBy(F.desc_nulls_last(measure), F.asc_nulls_last(key))


def top_k(df: DataFrame, measure: str, key: str, k: int | None = 10) -> DataFrame:
    """The ``k`` first rows of :func:`ranked`; all of them when ``k`` is None.

    Spark plans the sort and the limit together as one top-k operator, so no
    full sort of the input happens.
    """
    out = ranked(df, measure, key)
    return out if k is None else out.limit(k)


def qty_totals(sales: DataFrame) -> DataFrame:
    """Units per SKU: the sum of non-NULL qty, NULL if the SKU has none."""
    return sales.groupBy("sku").agg(F.sum("qty").alias("total_qty"))


def revenue_totals(sales: DataFrame) -> DataFrame:
    """Revenue per SKU: the exact sum of usable amounts (amount is the line total)."""
    return sales.groupBy("sku").agg(
        money_sum("amount").alias("total_revenue")
    )


def category_totals(sales: DataFrame) -> DataFrame:
    """Revenue per category, exact, NULL if the category has no usable amount."""
    return sales.groupBy("category").agg(
        money_sum("amount").alias("total_sales")
    )


def state_counts(sales: DataFrame) -> DataFrame:
    """Rows per shipping state (rows, not distinct orders)."""
    return sales.groupBy("ship_state").agg(F.count(F.lit(1)).alias("order_count"))


def qty_by_sku(sales: DataFrame) -> DataFrame:
    return ranked(qty_totals(sales), "total_qty", "sku")


def revenue_by_sku(sales: DataFrame) -> DataFrame:
    return ranked(revenue_totals(sales), "total_revenue", "sku")


def sales_by_category(sales: DataFrame) -> DataFrame:
    return ranked(category_totals(sales), "total_sales", "category")


def orders_by_state(sales: DataFrame) -> DataFrame:
    return ranked(state_counts(sales), "order_count", "ship_state")


def record_count(rows: DataFrame) -> DataFrame:
    """One row: the number of input rows, NULL fields and repeats included."""
    return rows.agg(F.count(F.lit(1)).alias("record_count"))


def top_skus_by_revenue(sales: DataFrame, k: int | None = 10) -> DataFrame:
    return top_k(revenue_totals(sales), "total_revenue", "sku", k)


def top_categories(sales: DataFrame, k: int | None = 10) -> DataFrame:
    return top_k(category_totals(sales), "total_sales", "category", k)


def best_category(sales: DataFrame) -> DataFrame:
    """At most one row: the category with the highest revenue."""
    return top_k(category_totals(sales), "total_sales", "category", 1)


def top_states(sales: DataFrame, k: int | None = 10) -> DataFrame:
    return top_k(state_counts(sales), "order_count", "ship_state", k)


def grouped_totals(sales: DataFrame) -> DataFrame:
    """All four totals and the row count from one pass, by grouping sets.

    One row per SKU, per category, per shipping state, plus one grand-total
    row, each tagged by ``gid`` (the grouping id). The measures are
    ``qty`` (sum of qty), ``revenue`` (sum of usable amounts) and ``rows`` (row count). A real NULL key is told apart from a
    rolled-up column by ``gid``. Works on batch and streaming frames alike.
    """
    return sales.groupingSets(
        [[F.col("sku")], [F.col("category")], [F.col("ship_state")], []],
        "sku",
        "category",
        "ship_state",
    ).agg(
        F.grouping_id().alias("gid"),
        F.sum("qty").alias("qty"),
        money_sum("amount").alias("revenue"),
        F.count(F.lit(1)).alias("rows"),
    )


def _entry(result: str, key: Column, total: Column) -> Column:
    return F.struct(
        F.lit(result).alias("result"),
        key.cast("string").alias("group_key"),
        total.cast("double").alias("total"),
    )


def long_totals(grouped: DataFrame) -> DataFrame:
    """Turn :func:`grouped_totals` rows into ``(result, group_key, total)`` rows.

    A SKU row yields its units and its revenue; the grand-total row yields
    nothing here (see :func:`grand_count`). No shuffle: each input row maps
    to its output rows in place.
    """
    gid = F.col("gid")
    revenue = F.col("revenue")
    entries = (
        F.when(
            gid == _GID_SKU,
            F.array(
                _entry("qty_by_sku", F.col("sku"), F.col("qty")),
                _entry("revenue_by_sku", F.col("sku"), revenue),
            ),
        )
        .when(gid == _GID_CATEGORY, F.array(_entry("sales_by_category", F.col("category"), revenue)))
        .when(gid == _GID_STATE, F.array(_entry("orders_by_state", F.col("ship_state"), F.col("rows"))))
    )
    return grouped.select(F.inline(entries))


def grand_count(grouped: DataFrame) -> DataFrame:
    """The row count carried by the grand-total row of :func:`grouped_totals`."""
    return grouped.where(F.col("gid") == _GID_ALL).select(F.col("rows").alias("record_count"))


def four_totals(sales: DataFrame) -> DataFrame:
    """The four totals of a batch sales frame as ``(result, group_key, total)`` rows.

    One aggregate per key column: units and revenue per SKU share one, then
    revenue per category and rows per state. Each reads only its columns. On
    a batch this beats one grouping-sets aggregate, which expands every row
    four ways and hashes four-column keys. Where producing the rows costs more than aggregating
    them, as for parsed messages, use :func:`grouped_totals` instead, which
    reads its input once.
    """
    by_sku = sales.groupBy("sku").agg(F.sum("qty").alias("qty"), money_sum("amount").alias("revenue"))
    sku_rows = by_sku.select(
        F.inline(
            F.array(
                _entry("qty_by_sku", F.col("sku"), F.col("qty")),
                _entry("revenue_by_sku", F.col("sku"), F.col("revenue")),
            )
        )
    )
    category_rows = category_totals(sales).select(
        _entry("sales_by_category", F.col("category"), F.col("total_sales")).alias("e")
    ).select("e.*")
    state_rows = state_counts(sales).select(
        _entry("orders_by_state", F.col("ship_state"), F.col("order_count")).alias("e")
    ).select("e.*")
    return sku_rows.unionByName(category_rows).unionByName(state_rows)


def result_frame(long: DataFrame, result: str) -> DataFrame:
    """One total out of ``(result, group_key, total)`` rows, with its own column names and types."""
    key, measure = RESULTS[result]
    total = F.col("total")
    if measure in ("total_qty", "order_count"):
        total = total.cast("long")
    return long.where(F.col("result") == result).select(
        F.col("group_key").alias(key), total.alias(measure)
    )


# Reference SQL (DuckDB) for each total, as templates over a relation
# ``{source}`` of sales rows; the constants read the export, order_lines.
_USABLE = "CASE WHEN NOT isnan(amount) THEN amount::DECIMAL(18, 2) END"

QTY_BY_SKU_TEMPLATE = """
SELECT sku, SUM(qty)::BIGINT AS total_qty
FROM {source} GROUP BY sku
ORDER BY total_qty DESC NULLS LAST, sku ASC NULLS LAST
"""

REVENUE_BY_SKU_TEMPLATE = f"""
SELECT sku, SUM({_USABLE})::DOUBLE AS total_revenue
FROM {{source}} GROUP BY sku
ORDER BY total_revenue DESC NULLS LAST, sku ASC NULLS LAST
"""

SALES_BY_CATEGORY_TEMPLATE = f"""
SELECT category, SUM({_USABLE})::DOUBLE AS total_sales
FROM {{source}} GROUP BY category
ORDER BY total_sales DESC NULLS LAST, category ASC NULLS LAST
"""

ORDERS_BY_STATE_TEMPLATE = """
SELECT ship_state, COUNT(*)::BIGINT AS order_count
FROM {source} GROUP BY ship_state
ORDER BY order_count DESC, ship_state ASC NULLS LAST
"""

FOUR_TOTALS_TEMPLATE = f"""
SELECT 'qty_by_sku' AS result, sku AS group_key, SUM(qty)::DOUBLE AS total
FROM {{source}} GROUP BY sku
UNION ALL
SELECT 'revenue_by_sku', sku, SUM({_USABLE})::DOUBLE FROM {{source}} GROUP BY sku
UNION ALL
SELECT 'sales_by_category', category, SUM({_USABLE})::DOUBLE FROM {{source}} GROUP BY category
UNION ALL
SELECT 'orders_by_state', ship_state, COUNT(*)::DOUBLE FROM {{source}} GROUP BY ship_state
"""

QTY_BY_SKU_SQL = QTY_BY_SKU_TEMPLATE.format(source="order_lines")
REVENUE_BY_SKU_SQL = REVENUE_BY_SKU_TEMPLATE.format(source="order_lines")
SALES_BY_CATEGORY_SQL = SALES_BY_CATEGORY_TEMPLATE.format(source="order_lines")
ORDERS_BY_STATE_SQL = ORDERS_BY_STATE_TEMPLATE.format(source="order_lines")
FOUR_TOTALS_SQL = FOUR_TOTALS_TEMPLATE.format(source="order_lines")
RECORD_COUNT_SQL = "SELECT COUNT(*)::BIGINT AS record_count FROM order_lines"
TOP_SKUS_BY_REVENUE_SQL = REVENUE_BY_SKU_SQL + "LIMIT 10\n"
TOP_CATEGORIES_SQL = SALES_BY_CATEGORY_SQL + "LIMIT 10\n"
BEST_CATEGORY_SQL = SALES_BY_CATEGORY_SQL + "LIMIT 1\n"
TOP_STATES_SQL = ORDERS_BY_STATE_SQL + "LIMIT 10\n"
