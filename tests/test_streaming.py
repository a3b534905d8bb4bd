"""The streaming totals job: stream equals batch, restarts, upserts, recovery."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from salescope.operators.columns import canonical_sales
from salescope.operators.totals import four_totals
from salescope.sinks.store import ResultStore
from salescope.sources.messages import MESSAGE_SCHEMA, Topic, parse_messages
from salescope.streaming.totals import StreamTotalsJob, watch

def as_set(df):
    return {(r["result"], r["group_key"], r["total"]) for r in df.collect()}


def write_shares(messages, folder, shares):
    order = Window.partitionBy("msg_partition").orderBy("msg_offset")
    cut = messages.withColumn("share", F.ntile(shares).over(order))
    for i in range(1, shares + 1):
        cut.where(F.col("share") == i).drop("share").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(scope="module")
def messages(spark, sf001):
    return spark.read.parquet(f"{sf001}/order_messages.parquet")


def batch_totals(messages):
    return four_totals(canonical_sales(parse_messages(messages, keep_position=False)))


def test_stream_equals_batch_over_several_micro_batches(spark, scratch, messages):
    topic = Topic(folder=f"{scratch}/topic", max_per_trigger=1)
    write_shares(messages, topic.folder, 3)
    store = ResultStore(spark, f"{scratch}/store")
    job = StreamTotalsJob(spark, topic, store, f"{scratch}/checkpoint")
    job.drain()
    assert len(job.epochs) == 3
    assert as_set(job.totals()) == as_set(batch_totals(messages))
    assert job.record_count().first()[0] == messages.count()
    # The per-result tables hold the same numbers.
    qty = {(r["sku"], r["total_qty"]) for r in store.read("streaming_top_qty").collect()}
    expected = {(k, None if t is None else int(t)) for res, k, t in as_set(job.totals()) if res == "qty_by_sku"}
    assert qty == expected


def test_restart_resumes_and_emits_only_changed_keys(spark, scratch, messages):
    topic = Topic(folder=f"{scratch}/topic")
    store = ResultStore(spark, f"{scratch}/store")
    checkpoint = f"{scratch}/checkpoint"
    write_shares(messages, topic.folder, 1)
    StreamTotalsJob(spark, topic, store, checkpoint).drain()
    # A made-up sale of one more unit of an existing SKU arrives after the stop.
    extra = spark.createDataFrame(
        [(99, 0, b'{"SKU":"TN-C0101-M","Category":"Tunic","Qty":1,"Amount":1.0,"ship-state":"Zz"}')],
        "msg_partition INT, msg_offset BIGINT, payload BINARY",
    ).withColumn("published_at", F.localtimestamp())
    extra.select("msg_partition", "msg_offset", "published_at", "payload").write.mode("append").parquet(topic.folder)
    job = StreamTotalsJob(spark, topic, ResultStore(spark, f"{scratch}/store"), checkpoint)
    job.drain()
    assert len(job.epochs) == 1
    changed = spark.read.parquet(f"{store.root}/_changes/epoch={job.epochs[0]}")
    # Only the SKU, its category, the new state and the grand total changed.
    assert changed.count() == 4
    everything = messages.unionByName(
        extra.select("msg_partition", "msg_offset", "published_at", "payload"), allowMissingColumns=True
    )
    assert as_set(job.totals()) == as_set(batch_totals(everything))


def test_upserts_keep_stored_keys(spark, scratch, messages, sf001):
    topic = Topic(folder=f"{scratch}/topic")
    write_shares(messages, topic.folder, 2)
    store = ResultStore(spark, f"{scratch}/store", sf001)
    before = {r["sku"]: r["total_revenue"] for r in store.read("streaming_top_revenue").collect()}
    job = StreamTotalsJob(spark, topic, store, f"{scratch}/checkpoint")
    job.drain()
    after = {r["sku"]: r["total_revenue"] for r in store.read("streaming_top_revenue").collect()}
    streamed = {k: t for res, k, t in as_set(job.totals()) if res == "revenue_by_sku"}
    assert set(after) == set(before) | set(streamed)
    for key, value in after.items():
        assert value == (streamed[key] if key in streamed else before[key])


def test_failed_micro_batch_is_not_committed(spark, scratch, messages):
    topic = Topic(folder=f"{scratch}/topic")
    write_shares(messages, topic.folder, 1)
    store = ResultStore(spark, f"{scratch}/store")
    checkpoint = f"{scratch}/checkpoint"
    failing = StreamTotalsJob(spark, topic, store, checkpoint)

    def broken_sink(batch, epoch_id):
        raise RuntimeError("result table unavailable")

    failing._sink = broken_sink
    with pytest.raises(RuntimeError):
        failing.drain()
    job = StreamTotalsJob(spark, topic, ResultStore(spark, f"{scratch}/store"), checkpoint)
    job.drain()
    assert as_set(job.totals()) == as_set(batch_totals(messages))


def test_watch_stops_every_query_at_the_time_limit(spark, scratch):
    topic = Topic(folder=f"{scratch}/topic")
    spark.createDataFrame([], "msg_partition INT, msg_offset BIGINT, published_at TIMESTAMP_NTZ, payload BINARY").write.parquet(topic.folder)
    jobs = [
        StreamTotalsJob(spark, topic, ResultStore(spark, f"{scratch}/s{i}"), f"{scratch}/c{i}") for i in range(2)
    ]
    queries = [j.start(trigger_interval="1 second") for j in jobs]
    watch(queries, timeout=3)
    assert not any(q.isActive for q in queries)


def test_rocksdb_state_gives_the_same_totals(spark, scratch, messages):
    topic = Topic(folder=f"{scratch}/topic", max_per_trigger=1)
    write_shares(messages, topic.folder, 2)
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass")
    try:
        job = StreamTotalsJob(
            spark, topic, ResultStore(spark, f"{scratch}/store"), f"{scratch}/checkpoint", rocksdb_state=True
        )
        job.drain()
    finally:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", provider)
    assert as_set(job.totals()) == as_set(batch_totals(messages))


def test_replaying_a_micro_batch_changes_nothing(spark, scratch, messages):
    from salescope.streaming.totals import write_changes

    topic = Topic(folder=f"{scratch}/topic", max_per_trigger=1)
    write_shares(messages, topic.folder, 2)
    store = ResultStore(spark, f"{scratch}/store")
    job = StreamTotalsJob(spark, topic, store, f"{scratch}/checkpoint")
    job.drain()
    tables = ["streaming_totals", "streaming_top_qty", "streaming_top_revenue"]
    before = {t: sorted(map(tuple, store.read(t).collect()), key=str) for t in tables}
    # Apply the last micro-batch's changes once more, as a restart after a lost commit would.
    write_changes(store, spark.read.parquet(f"{store.root}/_changes/epoch={job.epochs[-1]}"))
    after = {t: sorted(map(tuple, ResultStore(spark, store.root).read(t).collect()), key=str) for t in tables}
    assert after == before


def test_empty_topic_gives_empty_totals(spark, scratch):
    topic = Topic(folder=f"{scratch}/topic")
    spark.createDataFrame([], "msg_partition INT, msg_offset BIGINT, published_at TIMESTAMP_NTZ, payload BINARY").write.parquet(topic.folder)
    job = StreamTotalsJob(spark, topic, ResultStore(spark, f"{scratch}/store"), f"{scratch}/checkpoint")
    job.drain()
    assert job.epochs == []
    assert job.totals().count() == 0
    assert job.record_count().first()[0] == 0


def test_state_partitions_are_set_for_the_query_only(spark, scratch, messages):
    topic = Topic(folder=f"{scratch}/topic")
    write_shares(messages, topic.folder, 1)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    job = StreamTotalsJob(
        spark, topic, ResultStore(spark, f"{scratch}/store"), f"{scratch}/checkpoint", state_partitions=3
    )
    query = job.start(available_now=True)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    watch([query], timeout=None)
    assert [op["numShufflePartitions"] for op in query.lastProgress["stateOperators"]] == [3]
    assert as_set(job.totals()) == as_set(batch_totals(messages))


def test_a_forgetful_catalog_is_filled_again(spark, scratch):
    """Made-up messages in two runs; the second one finds none of the first one's tables."""
    topic = Topic(folder=f"{scratch}/topic")
    for run in range(2):
        rows = [(0, 2 * run + i, None, f'{{"SKU":"{sku}","Qty":{run + 1}}}'.encode()) for i, sku in enumerate(("a", f"only {run}"))]
        spark.createDataFrame(rows, MESSAGE_SCHEMA).write.mode("append").parquet(topic.folder)
        store = ResultStore(spark, f"{scratch}/store")
        store.database += f"_{run}"
        job = StreamTotalsJob(spark, topic, store, f"{scratch}/checkpoint", state_partitions=2)
        job.drain()
    assert {row.sku: row.total_qty for row in job.result("qty_by_sku").collect()} == {"a": 3, "only 0": 1, "only 1": 2}
    assert job.record_count().first()[0] == 4
