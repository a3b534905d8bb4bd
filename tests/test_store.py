"""The versioned result store: keyed upsert, atomic versions, run log, table creation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from salescope.operators.merge import merge_by_key
from salescope.sinks.store import ResultStore, append_run_metric, ensure_result_tables

SCHEMA = "sku STRING, total_qty BIGINT"


def as_dict(df):
    return {r["sku"]: r["total_qty"] for r in df.collect()}


def test_merge_replaces_and_keeps(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 7)], "sku STRING, total_qty INT")
    updates = spark.createDataFrame([("b", 5), ("c", 3), (None, 9)], SCHEMA)
    merged = merge_by_key(target, updates, ["sku"])
    assert dict(merged.dtypes)["total_qty"] == "bigint"
    assert sorted(merged.collect(), key=str) == sorted(
        [("a", 1), ("b", 5), ("c", 3), (None, 9)], key=str
    )


def test_upsert_is_idempotent_and_keeps_old_versions(spark, scratch):
    store = ResultStore(spark, scratch)
    store.replace("t", spark.createDataFrame([("a", 1), ("b", 2), (None, 7)], SCHEMA))
    old = store.read("t")
    updates = spark.createDataFrame([("b", 5), ("c", 3), (None, 9)], SCHEMA)
    store.upsert("t", updates, ["sku"])
    expected = {"a": 1, "b": 5, "c": 3, None: 9}
    assert as_dict(store.read("t")) == expected
    store.upsert("t", updates, ["sku"])
    assert as_dict(store.read("t")) == expected
    store.upsert("t", spark.createDataFrame([], SCHEMA), ["sku"])
    assert as_dict(store.read("t")) == expected
    assert store.read("t").count() == 4
    # A reader holding the old version still sees it whole.
    assert as_dict(old) == {"a": 1, "b": 2, None: 7}
    # Another reader of the same folder resolves the latest committed version.
    assert as_dict(ResultStore(spark, scratch).read("t")) == expected


def test_failed_write_leaves_the_old_version(spark, scratch):
    store = ResultStore(spark, scratch)
    store.replace("t", spark.createDataFrame([("a", 1)], SCHEMA))
    failing = spark.createDataFrame([("b", 2)], SCHEMA).select(
        "sku", F.assert_true(F.col("total_qty") < 0).cast("bigint").alias("total_qty")
    )
    with pytest.raises(Exception):
        store.replace("t", failing)
    assert as_dict(ResultStore(spark, scratch).read("t")) == {"a": 1}


def test_seeded_tables_and_ensure(spark, scratch, sf0001):
    store = ResultStore(spark, scratch, sf0001)
    listed = {(r[0], r[1]): r[2] for r in ensure_result_tables(store).collect()}
    assert listed[("batch_top_qty", "total_qty")] == "INT"
    assert listed[("performance_metrics", "recorded_at")] == "TIMESTAMP_NTZ"
    assert len(listed) == 12
    again = {(r[0], r[1]): r[2] for r in ensure_result_tables(store).collect()}
    assert again == listed


def test_ensure_creates_missing_tables(spark, scratch):
    listed = {(r[0], r[1]): r[2] for r in ensure_result_tables(ResultStore(spark, scratch)).collect()}
    assert listed[("streaming_top_qty", "total_qty")] == "BIGINT"
    assert listed[("performance_metrics", "recorded_at")] == "TIMESTAMP_NTZ"
    assert ResultStore(spark, scratch).read("batch_top_revenue").count() == 0


def test_append_run_metric(spark, scratch, sf0001):
    store = ResultStore(spark, scratch, sf0001)
    before = store.read("performance_metrics")
    n, top = before.count(), before.agg(F.max("id")).first()[0]
    log = append_run_metric(store, "batch", 12.5)
    log = append_run_metric(store, "streaming", 130.0)
    assert log.count() == n + 2
    new = log.where(F.col("id") > top).orderBy("id").collect()
    assert [(r["id"], r["processing_type"], r["execution_time"]) for r in new] == [
        (top + 1, "batch", 12.5), (top + 2, "streaming", 130.0)
    ]
    assert all(r["recorded_at"] is not None for r in new)
    assert dict(log.dtypes)["recorded_at"] == "timestamp_ntz"
    assert before.exceptAll(log).count() == 0


def test_scale_settings():
    from salescope.session import scale_settings

    small = scale_settings(expected_keys=50_000)
    assert small["spark.sql.shuffle.partitions"] == "200"
    assert small["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")
    large = scale_settings(expected_keys=2_000_000_000, executor_cores=8)
    assert large["spark.sql.shuffle.partitions"] == "2000"
    assert large["spark.sql.streaming.stateStore.providerClass"].endswith("RocksDBStateStoreProvider")


def test_run_log_entry_point_times_and_appends(spark, sf0001):
    from salescope import runs

    stored = spark.read.parquet(f"{sf0001}/performance_metrics.parquet")
    log = runs.append_run_metric(spark, sf0001)
    assert log.count() == stored.count() + 1
    newest = log.orderBy(F.desc("id")).first()
    assert newest["id"] == stored.agg(F.max("id")).first()[0] + 1
    assert newest["processing_type"] == "batch" and newest["execution_time"] > 0


def test_appends_at_the_same_moment_are_all_kept(spark, scratch):
    first, second = ResultStore(spark, scratch), ResultStore(spark, scratch)
    first.replace("t", spark.createDataFrame([(0,)], "x int"))
    sources = second._sources

    def sources_while_another_appends(name):
        found = sources(name)
        first.append("t", spark.createDataFrame([(1,)], "x int"))
        return found

    second._sources = sources_while_another_appends
    second.append("t", spark.createDataFrame([(2,)], "x int"))
    assert sorted(row.x for row in first.read("t").collect()) == [0, 1, 2]
    first.replace("t", spark.createDataFrame([(3,)], "x int"))
    assert [row.x for row in ResultStore(spark, scratch).read("t").collect()] == [3]


def test_runs_logged_at_the_same_moment_get_different_ids(spark, scratch):
    first, second = ResultStore(spark, scratch), ResultStore(spark, scratch)
    append_run_metric(first, "batch", 1.0)
    append, meanwhile = second.append, [2.0]

    def append_after_another(*args, **named):
        if meanwhile:
            append_run_metric(first, "batch", meanwhile.pop())
        append(*args, **named)

    second.append = append_after_another
    log = append_run_metric(second, "streaming", 3.0)
    assert sorted((row.id, row.execution_time) for row in log.collect()) == [(1, 1.0), (2, 2.0), (3, 3.0)]


def test_upserts_rewrite_only_parts_with_changed_keys(spark, scratch):
    store = ResultStore(spark, scratch, parts=8)
    rows = spark.range(1000).selectExpr("cast(id as string) sku", "id total_qty")
    store.upsert("t", rows, ["sku"])
    (before,) = store._sources("t")
    store.upsert("t", spark.createDataFrame([("7", -1), ("new", 5)], SCHEMA), ["sku"])
    after = store._sources("t")
    assert len(after) == 2 and 6 <= len(after[before]) <= 7
    written = spark.table([table for table in after if table != before][0]).count()
    assert written < 400
    expected = {str(i): i for i in range(1000)} | {"7": -1, "new": 5}
    assert as_dict(store.read("t")) == expected and store.read("t").count() == 1001


def test_the_lowest_row_stays_whichever_comes_first(spark, scratch):
    store = ResultStore(spark, scratch)
    ddl = "k long, place int, value string"
    store.upsert("t", spark.createDataFrame([(1, 5, "five"), (2, 1, "one")], ddl), ["k"], lowest=["place"])
    store.upsert("t", spark.createDataFrame([(1, 3, "three"), (2, 9, "nine"), (3, 4, None)], ddl), ["k"], lowest=["place"])
    assert sorted(tuple(row) for row in store.read("t").collect()) == [(1, 3, "three"), (2, 1, "one"), (3, 4, None)]
