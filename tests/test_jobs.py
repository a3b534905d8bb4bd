"""The batch job, the report and the full run over hand-written rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salescope.operators.columns import MissingColumnsError
from salescope.operators.totals import four_totals
from salescope.plans.batch_job import run_batch_job_at
from salescope.plans.end_to_end import run_end_to_end
from salescope.sinks.store import ResultStore
from salescope.sources.csv import read_sales_csv
from salescope.sources.messages import Topic

# Made-up export rows with NULLs, NaN, junk, ties, case variants and a refund.
EXPORT = """Order ID,SKU,Category,Qty,Amount,ship-state
SO-1,A-1,Tops,2,10.50,North
SO-2,A-1,Tops,1.0,4.50,North
SO-3,B-2,Shoes,3,15.00,north
SO-4,007,Shoes,2.9,NaN,South
SO-5,C-3,Hats,abc,,South
SO-6,,Tops,1,2.00,
SO-7,D-4,Tops,-1,-3.25,North
SO-7,D-4,Tops,-1,-3.25,North
"""


@pytest.fixture()
def export(tmp_path):
    path = tmp_path / "export.csv"
    path.write_text(EXPORT)
    return str(path)


def totals_of(df):
    return {(r["result"], r["group_key"], r["total"]) for r in df.collect()}


def test_batch_job_stores_every_total_and_logs(spark, scratch, export):
    store = ResultStore(spark, scratch)
    run = run_batch_job_at(spark, export, store, timing=True)
    assert run.record_count == 8
    got = totals_of(run.totals)
    assert ("revenue_by_sku", "D-4", -6.5) in got
    assert ("qty_by_sku", "C-3", None) in got
    assert ("orders_by_state", None, 1.0) in got
    assert got == totals_of(four_totals(read_sales_csv(spark, export)))
    qty = {r["sku"]: r["total_qty"] for r in store.read("batch_top_qty").collect()}
    assert qty == {"A-1": 3, "B-2": 3, "007": 2, "C-3": None, None: 1, "D-4": -2}
    from salescope.operators.totals import result_frame

    states = {r["ship_state"]: r["order_count"] for r in result_frame(store.read("batch_totals"), "orders_by_state").collect()}
    assert states == {"North": 4, "north": 1, "South": 2, None: 1}
    runs = store.read("performance_metrics").collect()
    assert [r["processing_type"] for r in runs] == ["batch"] and runs[0]["execution_time"] > 0


def test_batch_job_fails_before_any_write(spark, scratch, tmp_path):
    path = tmp_path / "no_state.csv"
    path.write_text("SKU,Category,Qty,Amount\nA-1,Tops,1,2.0\n")
    store = ResultStore(spark, scratch)
    with pytest.raises(MissingColumnsError, match="ship_state"):
        run_batch_job_at(spark, str(path), store, timing=True)
    fresh = ResultStore(spark, scratch)
    assert not any(fresh.exists(n) for n in ["batch_totals", "batch_top_qty", "performance_metrics"])


def test_full_run_stream_equals_batch(spark, scratch, export):
    store = ResultStore(spark, f"{scratch}/store")
    sales = read_sales_csv(spark, export)
    run = run_end_to_end(spark, sales, Topic(folder=f"{scratch}/topic"), store, f"{scratch}/checkpoint")
    assert run.published == 8
    stream = totals_of(store.read("streaming_totals").where(F.col("result") != "record_count"))
    assert stream == totals_of(four_totals(sales))
    comparison = {r["sku"]: (r["total_revenue_streaming"], r["total_revenue_batch"]) for r in run.report["comparison"].collect()}
    assert comparison["A-1"] == (15.0, 15.0)
    assert comparison["C-3"] == (0.0, 0.0)
    assert [tuple(r) for r in run.report["best_category"].collect()] == [("Shoes", 15.0)]
    modes = {r["processing_type"] for r in run.report["avg_runtime"].collect()}
    assert modes == {"streaming", "batch"}
