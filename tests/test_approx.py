"""Approximate summaries against brute force."""

from __future__ import annotations

from pyspark.sql import functions as F

from salescope.operators.approx import approx_distinct_skus, approx_top_skus_by_revenue
from salescope.operators.columns import canonical_sales
from salescope.operators.totals import revenue_totals


def check_bounds(sales, k, e):
    exact = {r["sku"]: r["total_revenue"] for r in revenue_totals(sales).collect()}
    usable = {s: v for s, v in exact.items() if v is not None}
    T = sales.agg(F.sum(F.abs(F.when(~F.isnan("amount"), F.col("amount"))))).first()[0]
    got = approx_top_skus_by_revenue(sales, k=k, e=e).collect()
    assert len(got) == min(k, len(usable))
    ests = [r["est_revenue"] for r in got]
    assert ests == sorted(ests, reverse=True)
    R = sorted(usable.values(), reverse=True)[k - 1]
    returned = {r["sku"] for r in got}
    for r in got:
        assert r["sku"] in usable
        assert abs(r["est_revenue"] - usable[r["sku"]]) <= e * T + 1e-6
        assert usable[r["sku"]] >= R - 2 * e * T - 1e-6
    for sku, total in usable.items():
        if total > R + 2 * e * T:
            assert sku in returned


def test_bounds_on_export(spark, sf001):
    sales = canonical_sales(spark.read.parquet(f"{sf001}/order_lines.parquet"))
    check_bounds(sales, 10, 0.0001)


def test_bounds_hold_when_summaries_are_cut(spark):
    # Many small SKUs, a few heavy ones, refunds and a NULL key, spread over
    # several tasks so that each task summary is cut back many times.
    rows = []
    for i in range(6000):
        rows.append((f"s{i % 1500}", float((i * 37) % 101) - 20.0))
    for i in range(400):
        rows.append((f"hot{i % 4}", 500.0 + i))
        rows.append((None, 50.0))
    sales = spark.createDataFrame(rows, "sku STRING, amount DOUBLE").repartition(5)
    check_bounds(sales, 5, 0.01)


def test_distinct_estimate(spark, sf001):
    sales = spark.read.parquet(f"{sf001}/order_lines.parquet")
    exact = sales.where(F.col("sku").isNotNull()).select("sku").distinct().count()
    est = approx_distinct_skus(sales).first()[0]
    assert abs(est - exact) <= 0.05 * exact
    doubled = sales.unionAll(sales)
    assert approx_distinct_skus(doubled).first()[0] == est
