"""ABC classes: which products make up most of the revenue."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.values import money_sum
from salescope.session import new_run_dir


def abc_classes(sales: DataFrame, a_share: float = 0.80, b_share: float = 0.95) -> DataFrame:
    """Every SKU with its revenue, rank and class, as ``sku, revenue, position, cumulative_share, abc_class``.

    SKUs rank by revenue, highest first and NULL last, ties by SKU. Class A are
    those that start below ``a_share`` of all revenue, class B those below
    ``b_share``. Negative and missing revenue adds nothing; if nothing was earned
    at all, every SKU is in class C and has no share.

    One range-partitioned sort ranks all SKUs. Positions and sums run within a
    sort partition and start at the totals of the partitions before it, so no
    task sees all SKUs. Sums are exact decimals.
    """
    path = new_run_dir(sales.sparkSession, "ranked-skus")
    totals = sales.where(F.col("sku").isNotNull()).groupBy("sku").agg(F.round(money_sum("amount"), 2).alias("revenue"))
    ordered = totals.orderBy(F.col("revenue").desc_nulls_last(), "sku")
    ordered.withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    earned = F.greatest(F.coalesce("revenue", F.lit(0.0)), F.lit(0.0)).cast("decimal(28,2)")
    placed = sales.sparkSession.read.parquet(path).select(
        "sku", "revenue", "place", F.shiftright("place", 33).alias("part"), earned.alias("earned")
    )
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per sort partition
    starts = placed.groupBy("part").agg(F.count("*").alias("rows"), F.sum("earned").alias("sum")).select(
        "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.coalesce(F.sum("sum").over(earlier), F.lit(0)).cast("decimal(38,2)").alias("earned_before"),
    )
    inside = Window.partitionBy("part").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = placed.join(starts, "part").select(
        "sku", "revenue", (F.col("rows_before") + F.row_number().over(Window.partitionBy("part").orderBy("place"))).alias("position"),
        (F.col("earned_before") + F.sum("earned").over(inside)).alias("upto"), "earned",
        placed.agg(F.sum("earned")).scalar().alias("total"),
    )
    before = F.col("upto") - F.col("earned")
    below = lambda share: (F.col("total") > 0) & (before < F.col("total") * F.lit(Decimal(str(share))))
    return summed.select(
        "sku", "revenue", "position",
        F.when(F.col("total") > 0, F.col("upto").cast("double") / F.col("total").cast("double")).alias("cumulative_share"),
        F.when(below(a_share), "A").when(below(b_share), "B").otherwise("C").alias("abc_class"),
    )


SKU_ABC_CLASSES_SQL = """
WITH totals AS (
  SELECT sku, SUM(CASE WHEN NOT isnan(amount) THEN amount::DECIMAL(18, 2) END) AS revenue
  FROM order_lines WHERE sku IS NOT NULL GROUP BY sku
),
ranked AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, sku) AS position,
         GREATEST(COALESCE(revenue, 0), 0) AS earned
  FROM totals
),
summed AS (
  SELECT *, SUM(earned) OVER (ORDER BY position) AS upto, SUM(earned) OVER () AS total FROM ranked
)
SELECT sku, revenue::DOUBLE AS revenue, position, CASE WHEN total > 0 THEN upto::DOUBLE / total::DOUBLE END AS cumulative_share,
       CASE WHEN total > 0 AND upto - earned < 0.80 * total THEN 'A'
            WHEN total > 0 AND upto - earned < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM summed
"""
