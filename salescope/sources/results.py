"""Stored per-SKU result tables, read together for reporting."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The stored per-SKU tables and the measure column of each.
SKU_RESULT_TABLES = {
    "streaming_top_qty": "total_qty",
    "batch_top_qty": "total_qty",
    "streaming_top_revenue": "total_revenue",
    "batch_top_revenue": "total_revenue",
}


def stored_results(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per stored row: ``result_table, sku, value`` (the measure as a double).

    ``tables`` maps a table name to its frame; NULL values are kept.
    """
    parts = [
        df.select(
            F.lit(name).alias("result_table"),
            F.col("sku"),
            F.col(SKU_RESULT_TABLES[name]).cast("double").alias("value"),
        )
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


READ_STORED_RESULTS_SQL = """
SELECT 'streaming_top_qty' AS result_table, sku, total_qty::DOUBLE AS value FROM streaming_top_qty
UNION ALL SELECT 'batch_top_qty', sku, total_qty::DOUBLE FROM batch_top_qty
UNION ALL SELECT 'streaming_top_revenue', sku, total_revenue FROM streaming_top_revenue
UNION ALL SELECT 'batch_top_revenue', sku, total_revenue FROM batch_top_revenue
"""
