"""Landing a topic and hourly sales over several runs, on messages made up for these tests."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from salescope.sinks.store import ResultStore
from salescope.sources.messages import MESSAGE_SCHEMA, Topic
from salescope.streaming.hourly import HourlySalesJob
from salescope.streaming.landing import QUARANTINE_TABLE, LandingJob

HEADERS = "msg_partition int, msg_offset long, export_id long"


def deliver(spark, topic, rows):
    """Add one file of (partition, offset, time, payload text) to a folder topic."""
    rows = [(p, o, at, None if text is None else text.encode()) for p, o, at, text in rows]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(topic.folder)


def test_the_lowest_position_counts_even_if_it_arrives_later(spark, scratch):
    topic = Topic(folder=f"{scratch}/topic")
    headers = spark.createDataFrame([(1, 5, 100), (0, 9, 100), (0, 8, 100), (1, 6, 2_000_100), (1, 7, 300), (0, 7, 300)], HEADERS)
    job = LandingJob(spark, topic, headers, ResultStore(spark, f"{scratch}/store"), f"{scratch}/checkpoint")
    deliver(spark, topic, [(1, 5, None, '{"SKU":"late"}'), (1, 6, None, "{}"), (1, 7, None, '{"SKU":"cut'), (1, 8, None, '{"SKU":"no header"}')])
    job.drain()
    assert {tuple(row) for row in job.landed().collect()} == {(100, "late", None, None, None, None), (2_000_100, *[None] * 5)}
    deliver(spark, topic, [(0, 9, None, '{"SKU":"later","Qty":2}'), (0, 7, None, '{"SKU":"whole"}')])
    deliver(spark, topic, [(0, 8, None, '{"SKU":"first","Qty":1}'), (1, 5, None, '{"SKU":"late"}')])
    again = LandingJob(spark, topic, headers, ResultStore(spark, f"{scratch}/store"), f"{scratch}/checkpoint")
    again.drain()
    expected = {(100, "first", None, 1, None, None), (2_000_100, *[None] * 5), (300, "whole", None, None, None, None)}
    assert sorted(tuple(row) for row in again.landed().collect()) == sorted(expected)
    kept = again.store.read(QUARANTINE_TABLE)
    assert kept.columns == MESSAGE_SCHEMA.names
    assert sorted((row.msg_offset, bytes(row.payload)) for row in kept.collect()) == [(7, b'{"SKU":"cut'), (8, b'{"SKU":"no header"}')]
    again._sink(spark.read.schema(MESSAGE_SCHEMA).parquet(topic.folder), 0)  # a replay of everything
    assert sorted(tuple(row) for row in again.landed().collect()) == sorted(expected)
    assert again.store.read(QUARANTINE_TABLE).count() == 2


def test_every_message_is_landed_or_quarantined(spark, scratch, odd):
    headers = spark.read.parquet(f"{odd}/message_headers.parquet")
    topic = Topic(folder=odd, file_glob="order_messages.parquet")
    job = LandingJob(spark, topic, headers, ResultStore(spark, f"{scratch}/store"), f"{scratch}/checkpoint", block=50)
    job.drain()
    messages = spark.read.parquet(f"{odd}/order_messages.parquet").select("msg_partition", "msg_offset")
    landed = headers.join(job.landed(), "export_id", "left_semi").select("msg_partition", "msg_offset")
    left = messages.subtract(landed).subtract(job.store.read(QUARANTINE_TABLE).select("msg_partition", "msg_offset"))
    assert left.count() == 0 and job.landed().count() == job.landed().select("export_id").distinct().count()


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_late_messages_correct_their_hour_in_any_time_zone(spark, scratch, zone):
    """Invented messages around the night in which New York's clocks skip an hour."""
    rng, start = random.Random(2), datetime(2026, 3, 8, 0, 30)
    rows = [(0, i, start + timedelta(minutes=rng.randint(0, 400)), f'{{"Qty":{i % 5},"Amount":"{i / 4}"}}' if i % 9 else "{") for i in range(300)]
    topic, before = Topic(folder=f"{scratch}/topic"), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for at in range(0, 300, 100):
            deliver(spark, topic, rows[at : at + 100])
            job = HourlySalesJob(spark, topic, ResultStore(spark, f"{scratch}/store"), f"{scratch}/checkpoint")
            job.drain()
        found = {row[0]: tuple(row)[1:] for row in job.hours().select(F.col("hour_start").cast("string"), "messages", "units", "revenue").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = {}
    for _, i, at, text in rows:
        hour = expected.setdefault(str(at.replace(minute=0)), [0, None, None])
        hour[0] += 1
        if text != "{":
            hour[1:] = [(hour[1] or 0) + i % 5, (hour[2] or 0) + i / 4]
    assert found == {hour: tuple(values) for hour, values in expected.items()}
