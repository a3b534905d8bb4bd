"""Baskets, forecasts and trends against plain versions on rows made up for these tests."""

from __future__ import annotations

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from salescope.operators.baskets import bought_together
from salescope.operators.demand import daily_trend, demand_forecast


@pytest.mark.parametrize("block", [1000, 3])
def test_pairs_match_a_plain_count(spark, block):
    rng = random.Random(1)
    skus = [None, "", "a", "A", "a ", "b", "é", "z"] + [f"s{i}" for i in range(30)]
    rows = [(f"o{rng.randint(0, 40)}", rng.choice(skus[:9])) for _ in range(150)] + [("large", sku) for sku in skus] + [("none", None)]
    orders = defaultdict(set)
    for order, sku in rows:
        orders[order] |= {sku} - {None}
    single = Counter(sku for held in orders.values() for sku in held)
    pairs = Counter(pair for held in orders.values() for pair in combinations(sorted(held), 2))
    expected = {(a, b): (n, n * len(orders) / (single[a] * single[b])) for (a, b), n in pairs.items()}
    found = bought_together(spark.createDataFrame(rows, "order_id string, sku string"), block).collect()
    assert len(found) == len(expected)
    for a, b, together, lift in found:
        assert (together, pytest.approx(lift)) == expected[a, b]


def forecast(days, start, end, horizon=14, periods=6):
    """Plain version for one SKU: units by day, from ``start`` up to but not with ``end``."""
    length = (end - start).days
    spans = [sum(days.get(end - timedelta(1 + i + horizon * k), 0) for i in range(horizon)) for k in range(min(periods, length // horizon))]
    if spans:
        return max(0.0, float(statistics.median(spans)))
    return max(0.0, sum(n for day, n in days.items() if day < end) * horizon / length) if length > 0 else 0.0


@pytest.mark.parametrize("length", [5, 14, 20, 33, 100])
def test_forecasts_match_a_plain_version(spark, length):
    rng, first = random.Random(length), date(2026, 1, 1)
    rows = [(rng.choice(["a", "b", "", None]), first + timedelta(rng.randrange(length)), rng.choice([None, 0, 1, 2, 3, -1, 50])) for _ in range(200)]
    rows += [("a", first, 1), ("b", first + timedelta(length - 1), 2), ("only nulls", first, None), ("returned", first, -9)]
    units = defaultdict(lambda: defaultdict(int))
    for sku, day, qty in rows:
        units[sku][day] += qty or 0
    end = first + timedelta(length)
    cut = end - timedelta(14)
    found = {row.sku: tuple(row)[1:] for row in demand_forecast(spark.createDataFrame(rows, "sku string, order_date date, qty int")).collect()}
    assert found == {
        sku: (sum(n for day, n in days.items() if day >= cut), pytest.approx(forecast(days, first, cut)), pytest.approx(forecast(days, first, end)))
        for sku, days in units.items() if sku is not None
    }


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_forecasts_beat_the_mean(spark, request, folder):
    sales = spark.read.parquet(f"{request.getfixturevalue(folder)}/order_lines.parquet")
    first, last = sales.agg(F.min("order_date"), F.max("order_date")).first()
    known = (last - first).days - 13
    cut = F.lit(last - timedelta(14))
    mean = sales.where(F.col("order_date") <= cut).groupBy("sku").agg((F.sum("qty") * 14 / known).alias("mean"))
    rows = demand_forecast(sales).join(mean, "sku", "left").fillna(0.0, ["mean"]).select("actual_units", "backtest_units", "mean").collect()
    error = lambda column, power: sum(abs(row[column] - row.actual_units) ** power for row in rows)
    assert error("backtest_units", 1) <= 0.97 * error("mean", 1)
    assert error("backtest_units", 2) <= 1.05 * error("mean", 2)
    later = sales.withColumn("qty", F.when(F.col("order_date") > cut, F.lit(7)).otherwise(F.col("qty")))
    assert not demand_forecast(sales).select("sku", "backtest_units").exceptAll(demand_forecast(later).select("sku", "backtest_units")).count()


def test_trend_fills_days_without_sales(spark):
    rows = [("a", date(2026, 2, 27), 7.0), ("a", date(2026, 3, 1), float("nan")), (None, date(2026, 3, 8), -1.5), ("b", date(2026, 3, 1), None)]
    found = daily_trend(spark.createDataFrame(rows, "category string, order_date date, amount double")).collect()
    assert len(found) == 30
    trend = {(row.category, row.order_date.isoformat()): (row.revenue, row.avg_7_days) for row in found}
    assert trend["a", "2026-02-27"] == (7.0, 7.0) and trend["a", "2026-02-28"] == (0.0, 3.5)
    assert trend["a", "2026-03-05"] == (0.0, 1.0) and trend["a", "2026-03-06"] == (0.0, 0.0)
    assert trend[None, "2026-03-08"] == (-1.5, pytest.approx(-1.5 / 7)) and trend["b", "2026-03-01"] == (0.0, 0.0)
