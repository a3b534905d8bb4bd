"""Hourly sales over a message topic, by the time at which each message was created."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.json import typed_sales
from salescope.functions.values import money_sum
from salescope.session import new_run_dir, session_settings
from salescope.sinks.store import ResultStore
from salescope.sources.messages import PARSE_SALES_MESSAGES_SQL, Topic, read_topic_stream, with_records
from salescope.streaming.totals import watch

HOURLY_TABLE = "hourly_sales"


def hourly_sales(messages: DataFrame) -> DataFrame:
    """Messages, units and revenue of each hour of ``published_at``.

    Neither the create time nor the hour has a time zone. Broken and redelivered
    messages count as messages; units and revenue are NULL in an hour without any.
    """
    sales = typed_sales(with_records(messages), "published_at")
    return sales.groupBy(F.window("published_at", "1 hour").alias("hour")).agg(
        F.count("*").alias("messages"), F.sum("qty").alias("units"), money_sum("amount").alias("revenue")
    ).select(F.col("hour.start").alias("hour_start"), "messages", "units", "revenue")


@dataclass
class HourlySalesJob:
    """Keeps the table ``hourly_sales`` of a store current while messages arrive.

    A late message corrects the hour in which it was created: no watermark drops
    it, and the state holds one row for each hour since the topic began. Each
    micro-batch upserts the hours that it changed. Keep a checkpoint with its
    store; a replayed micro-batch writes the same hours again.
    """

    spark: SparkSession
    topic: Topic
    store: ResultStore
    checkpoint: str
    state_partitions: int = 4

    def _sink(self, batch: DataFrame, epoch_id: int) -> None:
        path = new_run_dir(self.spark, "hours")
        batch.write.parquet(path)
        self.store.upsert(HOURLY_TABLE, self.spark.read.schema(batch.schema).parquet(path), ["hour_start"])

    def drain(self) -> None:
        """Process every message the topic holds now, then stop."""
        hours = hourly_sales(read_topic_stream(self.spark, self.topic))
        writer = hours.writeStream.outputMode("update").option("checkpointLocation", self.checkpoint)
        with session_settings(self.spark, {"spark.sql.shuffle.partitions": str(self.state_partitions)}):
            query = writer.foreachBatch(self._sink).trigger(availableNow=True).start()
        watch([query], timeout=None)

    def hours(self) -> DataFrame:
        """``hour_start, messages, units, revenue`` of every hour so far."""
        if not self.store.exists(HOURLY_TABLE):
            return self.spark.createDataFrame([], "hour_start TIMESTAMP_NTZ, messages BIGINT, units BIGINT, revenue DOUBLE")
        return self.store.read(HOURLY_TABLE)


STREAM_HOURLY_SALES_SQL = f"""
SELECT date_trunc('hour', m.published_at)::TIMESTAMP AS hour_start, COUNT(*) AS messages,
       SUM(qty)::BIGINT AS units, SUM(amount::DECIMAL(18, 2))::DOUBLE AS revenue
FROM order_messages m JOIN ({PARSE_SALES_MESSAGES_SQL}) USING (msg_partition, msg_offset)
GROUP BY 1
"""
