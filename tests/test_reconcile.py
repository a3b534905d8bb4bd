"""Streaming-versus-batch comparison, run-log analytics and report lines."""

from __future__ import annotations

import datetime as dt

from salescope.operators import reconcile, runlog

REV = "sku STRING, total_revenue DOUBLE"


def sides(spark):
    streaming = spark.createDataFrame([("a", 30.0), ("b", 20.0), ("c", 10.0)], REV)
    batch = spark.createDataFrame([("a", 30.0), ("b", 20.0), ("c", 25.0)], REV)
    return streaming, batch


def test_zero_filled_comparison_of_top_k(spark):
    s, b = sides(spark)
    got = sorted(tuple(r) for r in reconcile.side_by_side(s, b, 2, zero_fill=True).collect())
    assert got == [("a", 30.0, 30.0), ("b", 20.0, 0.0), ("c", 0.0, 25.0)]
    got = sorted(tuple(r) for r in reconcile.side_by_side(s, b, None, zero_fill=True).collect())
    assert got == [("a", 30.0, 30.0), ("b", 20.0, 20.0), ("c", 10.0, 25.0)]


def test_comparison_keeps_nulls_and_ranks(spark):
    s = spark.createDataFrame([("a", None), ("b", 5.0), ("B", 5.0)], REV)
    b = spark.createDataFrame([("a", 1.0)], REV)
    got = sorted((tuple(r) for r in reconcile.revenue_reconciliation(s, b, 10).collect()), key=str)
    assert got == sorted([("a", None, 1.0), ("b", 5.0, None), ("B", 5.0, None)], key=str)
    top = [tuple(r) for r in reconcile.top_reconciled_skus(s, b, 2).collect()]
    assert top == [("B", 5.0, 0.0), ("b", 5.0, 0.0)]


def test_top_stored_per_table(spark):
    s, b = sides(spark)
    got = [tuple(r) for r in reconcile.top_stored({"s": s, "b": b}, 1).collect()]
    assert sorted(got) == [("b", "a", 30.0), ("s", "a", 30.0)]


def test_totals_check_matches_null_keys(spark):
    schema = "result STRING, group_key STRING, total DOUBLE"
    batch = spark.createDataFrame([("r", None, 1.0), ("r", "x", 2.0)], schema)
    stream = spark.createDataFrame([("r", None, 1.0), ("r", "y", None)], schema)
    got = sorted((tuple(r) for r in reconcile.totals_check(batch, stream).collect()), key=str)
    assert got == sorted(
        [("r", None, True, True, 1.0, 1.0), ("r", "x", True, False, 2.0, None), ("r", "y", False, True, None, None)],
        key=str,
    )


LOG = "id BIGINT, processing_type STRING, execution_time DOUBLE, recorded_at TIMESTAMP_NTZ"


def test_runtime_difference_picks_latest(spark):
    t = dt.datetime
    runs = spark.createDataFrame(
        [
            (1, "streaming", 120.0, t(2026, 5, 1)),
            (2, "streaming", 130.0, None),
            (3, "streaming", 125.0, t(2026, 5, 1)),
            (4, "batch", 20.0, None),
            (5, "batch", 30.0, None),
            (6, "Batch", 99.0, t(2027, 1, 1)),
            (7, "batch ", 98.0, t(2027, 1, 1)),
        ],
        LOG,
    )
    assert tuple(runlog.runtime_difference(runs).first()) == (125.0, 30.0, 95.0)


def test_runtime_difference_without_a_mode(spark):
    runs = spark.createDataFrame([(1, "batch", None, None)], LOG)
    assert tuple(runlog.runtime_difference(runs).first()) == (None, None, None)


def test_labels_and_averages(spark):
    runs = spark.createDataFrame(
        [
            (1, "batch", 10.0, None),
            (2, "batch", 12.5, None),
            (3, "batch ", 1.234, None),
            (4, "STREAMING", 120.0, None),
            (5, None, 5.0, None),
            (6, "idle", None, None),
        ],
        LOG,
    )
    avg = dict(tuple(r) for r in runlog.avg_runtime_by_mode(runs).collect())
    assert avg == {"batch": 11.25, "batch ": 1.234, "STREAMING": 120.0, None: 5.0, "idle": None}
    labels = dict(tuple(r) for r in runlog.runtime_labels(runs).collect())
    assert labels == {
        "batch": "Batch processing: 11.25 seconds",
        "batch ": "Batch  processing: 1.23 seconds",
        "STREAMING": "Streaming processing: 120.00 seconds",
        None: None,
        "idle": None,
    }


def test_drift_summary(spark):
    schema = "result STRING, group_key STRING, total DOUBLE"
    batch = spark.createDataFrame([("r", None, 1.0), ("r", "x", 2.0), ("r", "z", None)], schema)
    stream = spark.createDataFrame([("r", None, 1.0), ("r", "x", 2.5), ("r", "y", 3.0), ("r", "z", None)], schema)
    got = reconcile.totals_drift(reconcile.totals_check(batch, stream)).collect()
    assert [tuple(r) for r in got] == [("r", 4, 0, 1, 1, 0.5)]


def test_units_comparison_fills_zero(spark):
    qty = "sku STRING, total_qty INT"
    s = spark.createDataFrame([("a", 3), ("b", None)], qty)
    b = spark.createDataFrame([("a", 1), ("c", 7)], qty)
    got = [tuple(r) for r in reconcile.full_qty_reconciliation(s, b).collect()]
    assert got == [("a", 3, 1), ("b", 0, 0), ("c", 0, 7)]


def test_redeliveries(spark):
    from salescope.operators.topic_quality import redeliveries

    rows = [(0, 0, b"{a}"), (0, 1, b"{b}"), (1, 0, b"{a}"), (1, 1, b"{a}"), (1, 2, None)]
    messages = spark.createDataFrame(rows, "msg_partition INT, msg_offset BIGINT, payload BINARY")
    assert tuple(redeliveries(messages).first()) == (5, 2, 2)
