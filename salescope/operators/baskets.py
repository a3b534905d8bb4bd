"""Products that customers buy in the same order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bought_together(sales: DataFrame, block: int = 1000) -> DataFrame:
    """Pairs of SKUs that share an order, with how much more often than chance they do.

    ``sales`` has ``order_id, sku``. An order holds each of its SKUs once,
    whatever the status or units of its lines; lines without a SKU only count
    as part of their order. ``sku_a`` comes before ``sku_b``.

    Returns ``sku_a, sku_b, orders_together, lift``. ``lift`` compares the orders
    with both to what independent buying would give; it is above 1 for SKUs that
    go together.

    An order with more than ``block`` SKUs is cut into blocks, and every two of
    its blocks are paired in a task of their own, so no order is ever handled
    whole in one place.
    """
    held = sales.select("order_id", "sku").where(F.col("sku").isNotNull()).distinct()
    orders = sales.agg(F.count_distinct("order_id")).scalar()
    popular = held.groupBy("sku").agg(F.count("*").alias("orders"))
    sizes = held.groupBy("order_id").agg(F.count("*").alias("skus")).where("skus > 1")
    blocks = F.ceil(F.col("skus") / block)
    lines = held.join(sizes, "order_id").join(popular, "sku").select(
        "order_id", "sku", "orders", blocks.alias("blocks"), F.pmod(F.xxhash64("sku"), blocks).alias("own")
    )
    # Each pair of blocks, the lower number first; a block also pairs with itself.
    left = lines.select("order_id", F.col("own").alias("low"), F.explode(F.sequence("own", F.col("blocks") - 1)).alias("high"),
                        F.col("sku").alias("one"), F.col("orders").alias("one_orders"))
    right = lines.select("order_id", F.explode(F.sequence(F.lit(0).cast("long"), "own")).alias("low"), F.col("own").alias("high"),
                         F.col("sku").alias("other"), F.col("orders").alias("other_orders"))
    first = F.struct(F.col("one").alias("sku"), F.col("one_orders").alias("orders"))
    second = F.struct(F.col("other").alias("sku"), F.col("other_orders").alias("orders"))
    return (
        left.join(right, ["order_id", "low", "high"]).where("low < high or one < other")
        .select(F.least(first, second).alias("a"), F.greatest(first, second).alias("b"))
        .groupBy("a", "b").agg(F.count("*").alias("orders_together"))
        .select(
            F.col("a.sku").alias("sku_a"), F.col("b.sku").alias("sku_b"), "orders_together",
            (F.col("orders_together").cast("double") * orders / (F.col("a.orders").cast("double") * F.col("b.orders"))).alias("lift"),
        )
    )


BOUGHT_TOGETHER_SQL = """
WITH held AS (SELECT DISTINCT order_id, sku FROM order_lines WHERE sku IS NOT NULL),
popular AS (SELECT sku, COUNT(*) AS orders FROM held GROUP BY sku),
pairs AS (
  SELECT a.sku AS sku_a, b.sku AS sku_b, COUNT(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.sku < b.sku GROUP BY ALL
)
SELECT sku_a, sku_b, orders_together,
       orders_together::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM order_lines) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN popular a ON a.sku = sku_a JOIN popular b ON b.sku = sku_b
"""
