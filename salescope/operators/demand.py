"""Demand per product over time: a sales forecast and the trend of each category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.functions.values import money_sum


def _typical(periods: list[Column], partly: Column, days: Column, horizon: int) -> Column:
    """Median of the periods that history covers, or the mean daily units if it covers none."""
    known = F.floor(days / horizon).cast("int")
    ranked = F.sort_array(F.slice(F.array(*periods), F.lit(1), F.greatest(F.least(known, F.lit(len(periods))), F.lit(0))))
    size = F.size(ranked)
    middle = (F.get(ranked, F.floor((size - 1) / 2).cast("int")) + F.get(ranked, F.floor(size / 2).cast("int"))) / 2
    mean = F.when(days > 0, partly * horizon / days).otherwise(0.0)
    return F.greatest(F.when(known > 0, middle).otherwise(mean), F.lit(0.0)).cast("double")


def demand_forecast(sales: DataFrame, horizon: int = 14, periods: int = 6) -> DataFrame:
    """Units that each SKU will probably sell in the ``horizon`` days after the last one.

    ``sales`` has ``sku, order_date, qty``. The forecast is the median of the
    SKU's units over up to ``periods`` spans of ``horizon`` days before, days
    without sales included, and never below 0. A median isn't moved by a single
    bulk order, which a mean spreads over all days to come. If the sales go back
    less than one span, the mean daily units are carried on instead.

    Returns ``sku, actual_units`` (of the last ``horizon`` days), ``backtest_units``
    (what the method forecasts for them from earlier days alone) and
    ``next_units``. Lines without a SKU are left out, missing units count as 0.

    One aggregate adds up all spans of a SKU at once, before the shuffle.
    """
    ends = sales.agg(F.max("order_date").alias("last"), F.datediff(F.max("order_date"), F.min("order_date")).alias("days"))
    last, days = ends.select("last").scalar(), ends.select("days").scalar() + 1
    dated = sales.where(F.col("sku").isNotNull()).select(
        "sku", "qty", F.floor(F.datediff(last, "order_date") / horizon).alias("ago")
    )
    units = lambda chosen: F.coalesce(F.sum(F.when(chosen, F.col("qty").cast("long"))), F.lit(0).cast("long"))
    spans = [f"span_{i}" for i in range(periods + 1)]
    totals = dated.groupBy("sku").agg(
        *[units(F.col("ago") == i).alias(name) for i, name in enumerate(spans)],
        units(F.col("ago") >= 0).alias("all_units"), units(F.col("ago") >= 1).alias("earlier_units"),
    )
    columns = [F.col(name) for name in spans]
    return totals.select(
        "sku", F.col("span_0").alias("actual_units"),
        _typical(columns[1:], F.col("earlier_units"), days - horizon, horizon).alias("backtest_units"),
        _typical(columns[:-1], F.col("all_units"), days, horizon).alias("next_units"),
    )


def daily_trend(sales: DataFrame, days: int = 7) -> DataFrame:
    """Revenue of every category on every day, with its mean over the last ``days`` days.

    ``sales`` has ``category, order_date, amount``. Every category, also the
    missing one, gets every calendar day from the first to the last order date
    of all sales; a day without sales has a revenue of 0. At the start the mean
    covers the days there are.

    Returns ``category, order_date, revenue, avg_7_days`` (named for the default
    ``days``).
    """
    ends = sales.agg(F.min("order_date").alias("first"), F.max("order_date").alias("last"))
    every = sales.groupBy("category").agg(F.lit(1).alias("found")).select(
        "category", F.explode(F.sequence(ends.select("first").scalar(), ends.select("last").scalar())).alias("order_date")
    ).select("category", "order_date", F.lit(0.0).alias("revenue"))
    sold = sales.groupBy("category", "order_date").agg(money_sum("amount").alias("revenue"))
    recent = Window.partitionBy("category").orderBy("order_date").rowsBetween(1 - days, 0)
    return (
        sold.unionByName(every).groupBy("category", "order_date")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"))
        .withColumn(f"avg_{days}_days", F.avg("revenue").over(recent))
    )


DAILY_SALES_TREND_SQL = """
WITH days AS (
  SELECT UNNEST(generate_series(MIN(order_date), MAX(order_date), INTERVAL 1 DAY))::DATE AS order_date FROM order_lines
),
sold AS (
  SELECT category, order_date, SUM(amount::DECIMAL(18, 2))::DOUBLE AS revenue
  FROM order_lines WHERE amount IS NOT NULL AND NOT isnan(amount) GROUP BY ALL
),
filled AS (
  SELECT c.category, d.order_date, COALESCE(s.revenue, 0) AS revenue
  FROM (SELECT DISTINCT category FROM order_lines) c CROSS JOIN days d
  LEFT JOIN sold s ON s.category IS NOT DISTINCT FROM c.category AND s.order_date = d.order_date
)
SELECT *, AVG(revenue) OVER (PARTITION BY category ORDER BY order_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7_days
FROM filled
"""
