"""Classes, spellings, estimates, topic repair and order status, on rows made up for these tests."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from salescope.operators.amounts import completed_lines, estimate_quality, estimated_amounts
from salescope.operators.exported import unpublished_lines
from salescope.operators.spelling import preferred_spellings, respelled
from salescope.operators.stock import abc_classes
from salescope.operators.topic_quality import field_profile
from salescope.plans.repair import REPAIR_TABLE, repair_topic
from salescope.sinks.store import ResultStore
from salescope.sources.messages import MESSAGE_SCHEMA, Topic, read_topic_batch

LINES = "export_id long, order_id string, line_no int, order_date date, status string, sku string, category string, qty int, amount double, ship_state string"
HEADERS = "msg_partition int, msg_offset long, export_id long"


def test_classes_follow_the_share_sold_before(spark):
    sold = [("a", 50.0), ("b", 30.0), ("c", 15.0), ("d", 5.0), ("e", -9.0), ("", 5.0), ("f", None), ("g", float("nan")), (None, 99.0)]
    found = abc_classes(spark.createDataFrame(sold, "sku string, amount double").repartition(4)).orderBy("position").collect()
    assert [(row.sku, row.position, row.cumulative_share, row.abc_class) for row in found] == [
        ("a", 1, pytest.approx(50 / 105), "A"), ("b", 2, pytest.approx(80 / 105), "A"), ("c", 3, pytest.approx(95 / 105), "A"),
        ("", 4, pytest.approx(100 / 105), "B"), ("d", 5, 1.0, "C"), ("e", 6, 1.0, "C"), ("f", 7, 1.0, "C"), ("g", 8, 1.0, "C"),
    ]
    unsold = abc_classes(spark.createDataFrame([("x", -1.0), ("y", None)], "sku string, amount double")).collect()
    assert {(row.sku, row.cumulative_share, row.abc_class) for row in unsold} == {("x", None, "C"), ("y", None, "C")}
    assert abc_classes(spark.createDataFrame([], "sku string, amount double")).count() == 0


def test_spellings_merge_once_and_for_all(spark):
    rows = [(" Ab", "É", "x  y"), ("ab", "é", "x y"), ("AB ", None, "  "), ("AB", "É ", ""), (None, "É", None)]
    sales = spark.createDataFrame([(*row, number) for number, row in enumerate(rows)], "sku string, category string, ship_state string, n int")
    found = preferred_spellings(sales)
    assert {(row.field, row.spelling, row.preferred) for row in found.collect()} == {
        ("sku", " Ab", "AB"), ("sku", "ab", "AB"), ("sku", "AB ", "AB"), ("sku", "AB", "AB"),
        ("category", "É", "É"), ("category", "É ", "É"), ("category", "é", "é"),
        ("ship_state", "x  y", "x  y"), ("ship_state", "x y", "x y"), ("ship_state", "  ", ""), ("ship_state", "", ""),
    }
    clean = respelled(sales, found)
    assert clean.columns == sales.columns
    assert [tuple(row)[:3] for row in clean.orderBy("n").collect()] == [
        ("AB", "É", "x  y"), ("AB", "é", "x y"), ("AB", None, ""), ("AB", "É", ""), (None, "É", None),
    ]
    assert preferred_spellings(clean).where("spelling <> preferred").count() == 0


def test_estimates_never_use_their_own_group(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        sku, qty, status = rng.choice("pqr"), rng.choice([0, 1, 2, 5, None]), rng.choice(["shipped", "returned"])
        amount = {"p": 100.0, "q": 250.0, "r": 40.0}[sku] * max(qty or 1, 1) * rng.choice([1, 0.9]) * (-1 if status == "returned" else 1)
        rows.append((i, "o", 1, None, status, sku, "c", qty, rng.choice([amount, amount, amount, None, float("nan")]), None))
    rows += [(1000, "o", 1, None, None, None, None, None, float("inf"), None), (1001, "o", 1, None, "new", "unseen", "c", 2, None, None)]
    lines = spark.createDataFrame(rows, LINES)
    found = {row.export_id: row for row in estimated_amounts(lines).collect()}
    assert len(found) == len(rows)
    known = [row for row in found.values() if row.amount is not None and row.export_id < 1000]
    assert all(abs(row.estimate - row.amount) <= 0.2 * abs(row.amount) for row in known)
    hidden = lines.withColumn("amount", F.when(F.col("export_id") % 5 != 2, F.col("amount")))
    again = {row.export_id: row.estimate for row in estimated_amounts(hidden).collect()}
    assert all(again[i] == found[i].estimate for i in found if i % 5 == 2)
    filled = completed_lines(estimated_amounts(lines))
    assert filled.where("amount is null or isnan(amount)").count() == 0
    assert filled.where("amount_estimated").count() == sum(row[8] is None or row[8] != row[8] for row in rows)
    quality = estimate_quality(estimated_amounts(lines)).first()
    assert quality.known_amounts == len(known) + 1 and quality.within_tolerance > 0.99
    alone = estimated_amounts(spark.createDataFrame([rows[0][:8] + (5.0, None), (5, *rows[0][1:8], None, None), (6, *rows[0][1:8], None, None)], LINES))
    assert [row.estimate is None for row in alone.orderBy("export_id").collect()] == [True, True, False]


def test_fields_of_messages(spark):
    """Invented payloads with every kind of value, and broken ones."""
    payloads = [
        b'{"a": 1, "b": 2.0, "c": "3", "d": true, "e": null, "f": NaN, "g": {"h": 1}, "i": [1]}', b'{"a": 1e3, "a": 2, "a": 4, "\\u0061b": "NaN"}',
        b'{"a": 1', b'[{"a": 1}]', b'"a"', b'{"a": Infinity}', b'{"a": "\xff"}', b'{"a": 1} {}', None, b"", b"{}", b' {"A": -12345678901234567890} ',
    ]
    rows = [(0, i, datetime(2026, 1, 1 + i), payload) for i, payload in enumerate(payloads)]
    found = {(row.field, row.kind): tuple(row)[2:] for row in field_profile(spark.createDataFrame(rows, MESSAGE_SCHEMA).repartition(3)).collect()}
    first, second, last = (datetime(2026, 1, day) for day in (1, 2, 12))
    assert found == {
        ("a", "integer"): (2, first, second), ("a", "decimal"): (1, second, second), ("ab", "text"): (1, second, second),
        ("b", "decimal"): (1, first, first), ("c", "text"): (1, first, first), ("d", "boolean"): (1, first, first),
        ("e", "missing"): (1, first, first), ("f", "missing"): (1, first, first), ("g", "object"): (1, first, first),
        ("i", "array"): (1, first, first), ("A", "integer"): (1, last, last),
    }


def test_a_repaired_topic_needs_no_repair(spark, scratch):
    day, nan = date(2026, 4, 1), float("nan")
    lines = spark.createDataFrame([
        (1, "o1", 1, day, "shipped", "a", "c", 2, 9.5, "s"), (2, "o1", 2, day, "shipped", "a ", None, None, nan, "é"),
        (3, "o2", 1, day, "shipped", "a", "c", 2, 9.5, "s"), (4, "o3", 1, day, "shipped", None, None, None, None, None),
        (5, "o4", 1, day, "shipped", "b", "c", 0, float("inf"), ""),
    ], LINES)
    sent = {
        (0, 0): (1, b'{"SKU":"a","Category":"c","Qty":"2.0","Amount":9.50,"ship-state":"s"}'), (0, 1): (1, b'{"SKU"'),
        (0, 2): (2, b'{"SKU":"a","Amount":NaN,"ship-state":"\\u00e9"}'), (0, 3): (2, b"{"), (0, 4): (4, b"{"), (0, 5): (4, b"{"), (0, 6): (77, b"{}"),
    }
    messages = spark.createDataFrame([(*at, datetime(2026, 4, 2), payload) for at, (_, payload) in sent.items()], MESSAGE_SCHEMA)
    headers = spark.createDataFrame([(*at, export_id) for at, (export_id, _) in sent.items()], HEADERS)
    topic, store = Topic(folder=f"{scratch}/topic"), ResultStore(spark, f"{scratch}/store")
    found = repair_topic(lines, messages, headers, topic, store)
    assert {row.export_id: row.reason for row in found.collect()} == {2: "altered", 3: "missing", 4: "unreadable", 5: "missing"}
    both = messages.unionByName(read_topic_batch(spark, topic))
    named = headers.unionByName(store.read(REPAIR_TABLE).select(headers.columns))
    assert both.count() == 11 and unpublished_lines(lines, both, named).count() == 0
