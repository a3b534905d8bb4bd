"""Totals over hand-written dirty sales rows, read from a CSV export."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salescope.operators import totals
from salescope.operators.columns import MissingColumnsError, canonical_sales
from salescope.sources.csv import read_sales_csv

DIRTY_CSV = """SKU,Category,Qty,Amount,ship-state,Note
A-1,Tops,2,10.50,North,plain
A-1,Tops,1.0,4.50,North,"says ""hi"", twice"
B-2,Shoes,3,15.00,north,ties with A-1
007,Shoes,2.9,NaN,South,leading zeros
C-3,Hats,abc,,South,no usable measure
,Tops,1,2.00,,no key
D-4,Tops,-1,-3.25,North,refund
"""


@pytest.fixture()
def dirty(spark, tmp_path):
    path = tmp_path / "dirty.csv"
    path.write_text(DIRTY_CSV)
    return read_sales_csv(spark, str(path))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_units_per_sku_ranked(dirty):
    assert rows(totals.qty_by_sku(dirty)) == [
        ("A-1", 3), ("B-2", 3), ("007", 2), (None, 1), ("D-4", -1), ("C-3", None)
    ]


def test_revenue_per_sku_ranked(dirty):
    assert rows(totals.revenue_by_sku(dirty)) == [
        ("A-1", 15.0), ("B-2", 15.0), (None, 2.0), ("D-4", -3.25), ("007", None), ("C-3", None)
    ]


def test_revenue_per_category_ranked(dirty):
    assert rows(totals.sales_by_category(dirty)) == [("Shoes", 15.0), ("Tops", 13.75), ("Hats", None)]


def test_rows_per_state_ranked(dirty):
    assert rows(totals.orders_by_state(dirty)) == [("North", 3), ("South", 2), ("north", 1), (None, 1)]


def test_record_count(dirty):
    assert rows(totals.record_count(dirty)) == [(7,)]


def test_top_k_below_number_of_groups(dirty):
    assert rows(totals.top_categories(dirty, 2)) == [("Shoes", 15.0), ("Tops", 13.75)]
    assert rows(totals.best_category(dirty)) == [("Shoes", 15.0)]
    assert rows(totals.top_states(dirty, 1)) == [("North", 3)]
    assert rows(totals.top_skus_by_revenue(dirty, 3)) == [("A-1", 15.0), ("B-2", 15.0), (None, 2.0)]


def test_shipping_state_header_reads_the_same(spark, tmp_path, dirty):
    path = tmp_path / "renamed.csv"
    path.write_text(DIRTY_CSV.replace("ship-state", "Shipping State", 1))
    renamed = read_sales_csv(spark, str(path))
    assert rows(totals.orders_by_state(renamed)) == rows(totals.orders_by_state(dirty))


def test_missing_amount_raises(spark, tmp_path):
    path = tmp_path / "no_amount.csv"
    path.write_text("SKU,Category,Qty,ship-state\nA-1,Tops,1,North\n")
    with pytest.raises(MissingColumnsError, match="amount"):
        read_sales_csv(spark, str(path))


def test_header_only_file_gives_empty_totals(spark, tmp_path):
    path = tmp_path / "empty.csv"
    path.write_text("SKU,Category,Qty,Amount,ship-state\n")
    sales = read_sales_csv(spark, str(path))
    assert rows(totals.revenue_by_sku(sales)) == []
    assert rows(totals.record_count(sales)) == [(0,)]
    assert rows(totals.best_category(sales)) == []


def test_four_totals_in_one_pass_match_single_totals(dirty):
    long = totals.four_totals(dirty)
    for result, single in [
        ("qty_by_sku", totals.qty_totals(dirty)),
        ("revenue_by_sku", totals.revenue_totals(dirty)),
        ("sales_by_category", totals.category_totals(dirty)),
        ("orders_by_state", totals.state_counts(dirty)),
    ]:
        got = sorted(rows(totals.result_frame(long, result)), key=str)
        assert got == sorted(rows(single), key=str), result


def test_laws_on_export(spark, sf001):
    sales = canonical_sales(spark.read.parquet(f"{sf001}/order_lines.parquet"))
    rev = totals.revenue_totals(sales).agg(F.sum("total_revenue")).first()[0]
    cat = totals.category_totals(sales).agg(F.sum("total_sales")).first()[0]
    assert rev == pytest.approx(cat, rel=1e-12)
    states = totals.state_counts(sales).agg(F.sum("order_count")).first()[0]
    assert states == sales.count()
    qty = totals.qty_totals(sales).agg(F.sum("total_qty")).first()[0]
    assert qty == sales.agg(F.sum("qty")).first()[0]


def test_totals_do_not_depend_on_partitioning(spark, sf001):
    sales = canonical_sales(spark.read.parquet(f"{sf001}/order_lines.parquet"))
    shuffled = sales.repartition(7, F.rand(seed=3))
    assert sorted(rows(totals.revenue_totals(sales)), key=str) == sorted(
        rows(totals.revenue_totals(shuffled)), key=str
    )
