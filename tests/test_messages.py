"""Parsing and encoding of sales messages."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from salescope.functions.json import encode_sales_json
from salescope.operators.columns import canonical_sales
from salescope.sources.messages import parse_messages


def parse(spark, payloads):
    df = spark.createDataFrame(
        [(0, i, p.encode("utf-8") if p is not None else None) for i, p in enumerate(payloads)],
        "msg_partition INT, msg_offset BIGINT, payload BINARY",
    )
    return [tuple(r)[2:] for r in parse_messages(df).orderBy("msg_offset").collect()]


def test_dirty_payloads(spark):
    # Made-up messages in the shape a pandas-based producer writes.
    got = parse(
        spark,
        [
            '{"SKU":"A-1","Qty":2,"Amount":10.5}',
            '{"SKU":"A-1","Qty":2.0,"Amount":NaN}',
            '{"SKU":NaN,"Qty":"3","Amount":"1.25"}',
            '{"sku":"A-1","Qty":1,"Extra":true}',
            "{broken",
            '{"SKU":"x","Qty":"2.9","Amount":"Infinity","Shipping State":"North"}',
            '{"SKU":" x ","Qty":-2.9,"Amount":1e400,"ship-state":""}',
            '{"SKU":"000012345","Category":"Top","Qty":"1","Amount":"-5.5","ship-state":"South"}',
            '{"Order ID": "SO-1", "SKU": "TN-1", "Category": "Tunic", "Si',
        ],
    )
    assert got == [
        ("A-1", None, 2, 10.5, None),
        ("A-1", None, 2, None, None),
        (None, None, 3, 1.25, None),
        (None, None, 1, None, None),
        (None, None, None, None, None),
        ("x", None, 2, None, "North"),
        (" x ", None, -2, None, ""),
        ("000012345", "Top", 1, -5.5, "South"),
        (None, None, None, None, None),
    ]


def test_encode_then_parse_returns_the_rows(spark, sf0001):
    lines = spark.read.parquet(f"{sf0001}/order_lines.parquet")
    messages = encode_sales_json(lines).select(
        F.lit(0).alias("msg_partition"), F.lit(0).cast("bigint").alias("msg_offset"),
        F.col("value").alias("payload"),
    )
    back = parse_messages(messages, keep_position=False)
    expected = canonical_sales(lines)
    assert Counter(map(tuple, back.collect())) == Counter(map(tuple, expected.collect()))


def test_encoded_fields(spark):
    df = spark.createDataFrame(
        [("SO-1", 1, "007", 2, float("nan"), True, None)],
        "order_id STRING, line_no INT, sku STRING, qty INT, amount DOUBLE, b2b BOOLEAN, category STRING",
    )
    text = encode_sales_json(df).select(F.col("value").cast("string")).first()[0]
    assert text == (
        '{"Order ID":"SO-1","line_no":1,"SKU":"007","Qty":2,"Amount":null,"B2B":true,"Category":null}'
    )


def test_published_export_checks_equal_on_every_key(spark, odd, tmp_path):
    from salescope.operators.reconcile import totals_check, totals_drift
    from salescope.operators.totals import four_totals, grouped_totals, long_totals
    from salescope.sinks.messages import publish_messages
    from salescope.sources.messages import Topic, read_topic_batch

    lines = spark.read.parquet(f"{odd}/order_lines.parquet")
    topic = Topic(folder=str(tmp_path / "topic"))
    assert publish_messages(lines, topic) == lines.count()
    parsed = canonical_sales(parse_messages(read_topic_batch(spark, topic), keep_position=False))
    check = totals_check(four_totals(canonical_sales(lines)), long_totals(grouped_totals(parsed)))
    drift = {r["result"]: (r["only_batch"], r["only_stream"], r["differing"]) for r in totals_drift(check).collect()}
    assert drift == {r: (0, 0, 0) for r in ["qty_by_sku", "revenue_by_sku", "sales_by_category", "orders_by_state"]}
