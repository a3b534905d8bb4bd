"""Ranked snapshots after each micro-batch of a small topic."""

from __future__ import annotations

from pyspark.sql import functions as F

from salescope.sinks.store import ResultStore
from salescope.sources.messages import Topic, read_topic_batch
from salescope.streaming.refresh import RankedRefreshJob, ranked_snapshot
from salescope.streaming.totals import running_totals


def publish(spark, folder, *payloads):
    """Add made-up messages to a folder topic."""
    rows = [(0, i, payload.encode()) for i, payload in enumerate(payloads)]
    messages = spark.createDataFrame(rows, "msg_partition INT, msg_offset BIGINT, payload BINARY")
    messages.withColumn("published_at", F.localtimestamp()).coalesce(1).write.mode("append").parquet(folder)


def test_positions_over_many_sort_partitions(spark):
    rows = [(result, f"k{i:04}", float(i % 50)) for result in ("a", "b") for i in range(2000)]
    rows += [("a", None, None), ("a", "z", None), ("b", None, 49.001)]
    found = ranked_snapshot(spark.createDataFrame(rows, "result string, group_key string, total double")).collect()
    for result in ("a", "b"):
        own = [(key, total) for r, key, total in rows if r == result]
        own.sort(key=lambda row: (row[1] is None, -round(row[1] or 0, 2), row[0] is None, row[0] or ""))
        assert sorted((r.position, r.group_key) for r in found if r.result == result) == [
            (place, key) for place, (key, _) in enumerate(own, 1)
        ]


def test_a_refresh_covers_all_messages_so_far(spark, scratch):
    topic = Topic(folder=f"{scratch}/topic")
    job = RankedRefreshJob(spark, topic, ResultStore(spark, f"{scratch}/store"), f"{scratch}/checkpoint")
    publish(spark, topic.folder, '{"SKU":"a","Qty":1}', '{"SKU":"b","Qty":2}', "broken")
    job.drain()
    publish(spark, topic.folder)  # a micro-batch without messages
    job.drain()
    publish(spark, topic.folder, '{"SKU":"a","Qty":4}')
    job.drain()

    def units():
        rows = job.refreshes().where("result = 'qty_by_sku'").orderBy("refresh", "position").collect()
        return [(r.refresh, r.position, r.group_key, r.total) for r in rows]

    expected = [(1, 1, "b", 2), (1, 2, "a", 1), (1, 3, None, None), (3, 1, "a", 5), (3, 2, "b", 2), (3, 3, None, None)]
    assert units() == expected
    # The last micro-batch again, as after a failure between its commit and the checkpoint's.
    job._sink(running_totals(read_topic_batch(spark, topic)), 2)
    assert units() == expected
