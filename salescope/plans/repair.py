"""Publishing again what a sales topic lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.operators.exported import unpublished_lines
from salescope.sinks.store import ResultStore
from salescope.sources.messages import Topic

REPAIR_TABLE = "republished_messages"


def repair_topic(exported: DataFrame, messages: DataFrame, headers: DataFrame, topic: Topic, store: ResultStore) -> DataFrame:
    """Write a new message to ``topic`` for every exported row without a good one; return ``export_id, reason, value``.

    In Kafka each new message carries its ``export_id`` as a header. In a folder
    topic the new messages get a topic partition of their own, and the table
    ``republished_messages`` of ``store`` has their positions and rows: add it
    to ``headers`` before the next repair.
    """
    last = headers.agg(F.max("msg_partition")).first()[0]
    found = unpublished_lines(exported, messages, headers)
    store.replace(REPAIR_TABLE, found.select(
        F.lit(0 if last is None else last + 1).alias("msg_partition"), F.monotonically_increasing_id().alias("msg_offset"), "*"
    ))
    sent = store.read(REPAIR_TABLE)
    if topic.is_kafka:
        header = F.struct(F.lit("export_id").alias("key"), F.encode(F.col("export_id").cast("string"), "UTF-8").alias("value"))
        writer = sent.select("value", F.array(header).alias("headers")).write.format("kafka")
        writer.option("kafka.bootstrap.servers", topic.servers).option("topic", topic.name).options(**topic.options).save()
    else:
        sent.select(
            "msg_partition", "msg_offset", F.localtimestamp().alias("published_at"), F.col("value").alias("payload")
        ).write.mode("append").parquet(topic.folder)
    return sent.select("export_id", "reason", "value")
