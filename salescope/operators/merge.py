"""Keyed merge (upsert) of DataFrames.

``merge_by_key`` is what ``MERGE INTO ... WHEN MATCHED UPDATE WHEN NOT MATCHED
INSERT`` does, written with a null-safe anti join and a union so it runs on
any table format. Both sides are shuffled on the key once; Spark's adaptive
execution turns the join into a broadcast join at run time when the
measured updates are small (the common case for a streaming micro-batch).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_by_key(target: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key matches no update, plus every update row.

    Keys compare null-safely (NULL matches NULL) and as exact values. A
    matched target row is replaced, never added to, and no target row is
    deleted. The result has the columns and types of ``updates``; target
    columns are cast to them (an INT total becomes BIGINT). ``updates`` must
    hold at most one row per key, as aggregates do; then the result holds
    exactly one row per key and merging the same updates again changes
    nothing. ``updates`` is read twice (keys for the join, rows for the
    union), so pass a written table or a checkpointed frame rather than an
    expensive lazy plan.
    """
    types = {f.name: f.dataType for f in updates.schema.fields}
    aligned = target.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in updates.columns])
    probe = updates.select(*[F.col(f"`{k}`").alias(f"__key_{i}") for i, k in enumerate(keys)])
    condition = reduce(
        lambda a, b: a & b,
        [aligned[f"`{k}`"].eqNullSafe(probe[f"__key_{i}"]) for i, k in enumerate(keys)],
    )
    kept = aligned.join(probe, condition, "left_anti")
    return kept.unionByName(updates)


def keep_lowest(target: DataFrame, updates: DataFrame, keys: list[str], lowest: list[str]) -> DataFrame:
    """Of all rows with the same ``keys`` in either frame the one that is lowest in ``lowest``.

    So the result doesn't depend on which rows came first, and merging the same
    updates again changes nothing. Both frames have the same columns.
    """
    row = F.min_by(F.struct("*"), F.struct(*lowest)).alias("row")
    return target.unionByName(updates).groupBy(*keys).agg(row).select("row.*")


# Reference SQL (DuckDB): a stored per-SKU table after merging fresh totals
# over a relation ``{source}`` of sales rows into table ``{target}``.
UPSERT_REVENUE_TEMPLATE = """
SELECT sku,
       SUM(CASE WHEN NOT isnan(amount) THEN amount::DECIMAL(18, 2) END)::DOUBLE AS total_revenue
FROM {source} GROUP BY sku
UNION ALL
SELECT t.sku, t.total_revenue FROM {target} t
WHERE NOT EXISTS (SELECT 1 FROM {source} u WHERE u.sku IS NOT DISTINCT FROM t.sku)
"""

UPSERT_QTY_TEMPLATE = """
SELECT sku, SUM(qty)::BIGINT AS total_qty FROM {source} GROUP BY sku
UNION ALL
SELECT t.sku, t.total_qty::BIGINT FROM {target} t
WHERE NOT EXISTS (SELECT 1 FROM {source} u WHERE u.sku IS NOT DISTINCT FROM t.sku)
"""

UPSERT_REVENUE_SQL = UPSERT_REVENUE_TEMPLATE.format(source="order_lines", target="batch_top_revenue")
UPSERT_QTY_SQL = UPSERT_QTY_TEMPLATE.format(source="order_lines", target="batch_top_qty")
