"""Physical plans: column pruning, partial aggregation, shuffle counts."""

from __future__ import annotations

import contextlib
import io
import re

from salescope import runs
from salescope.operators.columns import canonical_sales
from salescope.operators.totals import grouped_totals


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def read_schemas(text: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^>]*>)", text)


def test_revenue_reads_two_columns_and_aggregates_partially(spark, sf001):
    text = plan(runs.revenue_by_sku(spark, sf001))
    assert read_schemas(text) == ["struct<sku:string,amount:double>"]
    assert "partial_sum" in text


def test_top_k_is_one_operator_without_a_full_sort(spark, sf001):
    text = plan(runs.top_skus_by_revenue(spark, sf001))
    assert "TakeOrderedAndProject" in text
    assert "rangepartitioning" not in text
    assert len(re.findall(r"\(\d+\) Exchange", text)) == 1


def test_state_counts_read_one_column(spark, sf001):
    assert read_schemas(plan(runs.orders_by_state(spark, sf001))) == ["struct<ship_state:string>"]


def test_one_pass_totals_shuffle_once(spark, sf001):
    sales = canonical_sales(spark.read.parquet(f"{sf001}/order_lines.parquet"))
    text = plan(grouped_totals(sales))
    assert "Expand" in text
    assert len(read_schemas(text)) == 1
    assert len(re.findall(r"\(\d+\) Exchange", text)) == 1


def test_message_parsing_reads_only_payload_and_position(spark, sf001):
    schemas = read_schemas(plan(runs.parse_sales_messages(spark, sf001)))
    assert schemas == ["struct<msg_partition:int,msg_offset:bigint,payload:binary>"]
