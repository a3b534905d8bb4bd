"""Amounts, payloads, files and stores at their edges, on rows made up for these tests."""

from __future__ import annotations

import json
import os
import time

import pytest
from pyspark.sql import functions as F

from salescope import runs
from salescope.operators.approx import approx_top_skus_by_revenue
from salescope.operators.topic_quality import late_messages
from salescope.operators.totals import four_totals, revenue_totals
from salescope.sinks.store import ResultStore, append_run_metric
from salescope.sources.csv import read_sales_csv
from salescope.sources.messages import MESSAGE_SCHEMA, Topic, parse_messages
from salescope.streaming.totals import StreamTotalsJob


def test_revenue_counts_every_amount(spark):
    rows = [("a", 12.345)] * 3 + [("b", 1e300), ("b", 1.0), ("c", float("inf")), ("d", float("nan")), ("e", 0.1), ("e", 0.2)]
    sales = spark.createDataFrame(rows, "sku string, amount double")
    found = {row.sku: row.total_revenue for row in revenue_totals(sales).collect()}
    assert found == {"a": 37.035, "b": 1e300, "c": float("inf"), "d": None, "e": 0.3}


def write_messages(spark, folder, payloads, start=0):
    rows = [(0, start + i, None, payload.encode()) for i, payload in enumerate(payloads)]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_only_whole_objects_and_plain_numbers_are_parsed(spark, scratch):
    good = '{"SKU":"a","Qty":"2.0","Amount":1.5}'
    bad = ['{"SKU":"a"} trailing', '{"SKU":"a"}{"SKU":"b"}', "{'SKU':'a'}", '{"SKU":"a"', "[]", "", '{"SKU":"a"},{"SKU":"b"}']
    bad += ['{"SKU":"a"},{}]', '{"SKU":"a"},{}] x', '{"SKU":"a"}]', '{"SKU":"a"},{"end":""}]', "{}]", "1", '"a"', "null"]
    odd = [json.dumps({"SKU": "n", "Qty": "5d", "Amount": text}) for text in ("7f", "0x1p3", "1e", "")]
    write_messages(spark, f"{scratch}/t", [good, *bad, *odd, '{"SKU":"m","Amount":NaN}'])
    rows = parse_messages(spark.read.parquet(f"{scratch}/t")).orderBy("msg_offset").collect()
    assert tuple(rows[0])[2:] == ("a", None, 2, 1.5, None)
    assert all(tuple(row)[2:] == (None,) * 5 for row in rows[1 : 1 + len(bad)])
    assert all((row.qty, row.amount) == (None, None) for row in rows[1 + len(bad) :])
    assert rows[-1].sku == "m"


def test_stream_counts_old_files_and_huge_amounts(spark, scratch):
    folder = f"{scratch}/topic"
    write_messages(spark, folder, ['{"SKU":"a","Amount":1}'] * 3)
    job = StreamTotalsJob(spark, Topic(folder=folder), ResultStore(spark, f"{scratch}/s"), f"{scratch}/c", state_partitions=2)
    job.drain()
    before = set(os.listdir(folder))
    write_messages(spark, folder, ['{"SKU":"a","Amount":1e300}'] * 5, start=3)
    for name in set(os.listdir(folder)) - before:
        os.utime(f"{folder}/{name}", (time.time() - 10 * 86_400,) * 2)
    job.drain()
    assert job.record_count().first()[0] == 8
    assert job.result("revenue_by_sku").first()["total_revenue"] == pytest.approx(5e300)


def test_approximate_top_keeps_k_rows(spark):
    flat = spark.range(30_000).select(F.col("id").cast("string").alias("sku"), F.lit(5.0).alias("amount")).coalesce(1)
    assert approx_top_skus_by_revenue(flat, 10).count() == 10
    few = spark.createDataFrame([("a", 0.0), ("b", 2.0), ("c", None), ("d", -1.0)], "sku string, amount double")
    assert [tuple(row) for row in approx_top_skus_by_revenue(few, 3).collect()] == [("b", 2.0), ("a", 0.0), ("d", -1.0)]


def test_exports_with_other_column_order_fail_or_match(spark, scratch):
    header = ["SKU", "Category", "Qty", "Amount", "ship-state"]
    for name, order in (("a", header), ("b", header[::-1])):
        with open(f"{scratch}/{name}.csv", "w") as file:
            file.write(",".join(order) + "\n" + ",".join({"Qty": "1", "Amount": "2"}.get(c, c.lower()) for c in order) + "\n")
    assert read_sales_csv(spark, f"{scratch}/b.csv").first().sku == "sku"
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_sales_csv(spark, [f"{scratch}/a.csv", f"{scratch}/b.csv"]).collect()


def test_two_open_stores_lose_no_run(spark, scratch):
    first = ResultStore(spark, f"{scratch}/runs")
    assert not os.path.exists(f"{scratch}/runs")
    append_run_metric(first, "batch", 1.0)
    second = ResultStore(spark, f"{scratch}/runs")
    append_run_metric(second, "streaming", 2.0)
    append_run_metric(first, "batch", 3.0)
    append_run_metric(second, "batch", 4.0)
    found = sorted(tuple(row)[:3] for row in ResultStore(spark, f"{scratch}/runs").read("performance_metrics").collect())
    assert found == [(1, "batch", 1.0), (2, "streaming", 2.0), (3, "batch", 3.0), (4, "batch", 4.0)]


def test_report_job_stores_every_part(spark, sf0001, monkeypatch):
    stores = []
    monkeypatch.setattr(runs, "ResultStore", lambda *args: stores.append(ResultStore(*args)) or stores[-1])
    runs.sales_report_job(spark, sf0001)
    parts = ("comparison", "avg_runtime", "runtime_labels", "best_category", "top_categories", "top_states")
    assert all(stores[-1].read(f"report_{part}").count() > 0 for part in parts)


def test_totals_do_not_depend_on_partitions(spark, sf0001):
    sales = runs._sales(spark, sf0001)
    once = sorted(map(str, four_totals(sales.coalesce(1)).collect()))
    assert once == sorted(map(str, four_totals(sales.repartition(7)).collect()))


def test_delays_do_not_follow_a_zones_clock_change(spark):
    rows = spark.sql("""
        SELECT 0 AS msg_partition, 1L AS msg_offset, TIMESTAMP_NTZ '2026-03-08 03:10:00' AS published_at
        UNION ALL SELECT 0, 2L, TIMESTAMP_NTZ '2026-03-08 02:30:00'
    """)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [row.held_back_us for row in late_messages(rows).collect()] == [2_400_000_000]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_the_round_trip_takes_several_micro_batches(spark, sf0001, monkeypatch):
    jobs = []
    monkeypatch.setattr(runs, "StreamTotalsJob", lambda *args, **named: jobs.append(StreamTotalsJob(*args, **named)) or jobs[-1])
    runs.publish_stream_roundtrip(spark, sf0001)
    assert len(jobs[0].epochs) >= 3
