"""The ranked snapshot of every running total after each micro-batch, as a dashboard reads it."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salescope.operators.totals import grand_count, long_totals
from salescope.session import new_run_dir
from salescope.sinks.store import ResultStore
from salescope.sources.messages import Topic, read_topic_stream
from salescope.streaming.totals import running_totals, watch

REFRESH_TABLE = "ranked_refreshes"
_MESSAGES = "record_count"
_COLUMNS = "refresh INT, result STRING, position BIGINT, group_key STRING, total DOUBLE"


def ranked_snapshot(totals: DataFrame) -> DataFrame:
    """``result, position, group_key, total``: the place of every group within its result.

    Totals rank by their value rounded to two decimals, highest first and NULL
    last; ties by key, NULL last. One range-partitioned sort ranks all groups.
    A window over each result would rank all its groups in a single task, so
    positions are places within a sort partition plus the rows before it.
    """
    path = new_run_dir(totals.sparkSession, "ranked")
    order = ["result", F.round("total", 2).desc_nulls_last(), F.col("group_key").asc_nulls_last()]
    totals.orderBy(*order).withColumn("place", F.monotonically_increasing_id()).write.parquet(path)
    placed = totals.sparkSession.read.parquet(path).withColumn("part", F.shiftright("place", 33))
    # One row per sort partition and result.
    before = Window.partitionBy("result").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("result", "part").agg(F.count("*").alias("rows"), F.min("place").alias("first")).select(
        F.col("result").alias("of"), F.col("part").alias("within"), "first",
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"),
    )
    return placed.join(parts, (F.col("result") == F.col("of")) & (F.col("part") == F.col("within"))).select(
        "result", (F.col("place") - F.col("first") + F.col("before") + 1).alias("position"), "group_key", "total"
    )


@dataclass
class RankedRefreshJob:
    """Keeps the complete ranking of all groups after every micro-batch of a topic.

    Refresh ``n`` follows micro-batch ``n`` of the checkpoint, from 1. A
    micro-batch without messages gives no refresh, and one that is replayed
    after a failure adds no row. Keep a checkpoint with its store.
    """

    spark: SparkSession
    topic: Topic
    store: ResultStore
    checkpoint: str

    def _sink(self, batch: DataFrame, epoch_id: int) -> None:
        path = new_run_dir(self.spark, "totals")
        batch.write.parquet(path)
        grouped = self.spark.read.schema(batch.schema).parquet(path)
        messages = grand_count(grouped).first()
        if messages is None:
            return
        refresh = F.lit(epoch_id + 1).cast("int").alias("refresh")
        if self.store.exists(REFRESH_TABLE):
            kept = self.store.read(REFRESH_TABLE).where(F.col("result") == _MESSAGES)
            last = kept.agg(F.max("refresh").alias("refresh"), F.max("total").alias("messages")).first()
            if last.refresh > epoch_id or last.messages == messages.record_count:
                return
        count = self.spark.createDataFrame(
            [(_MESSAGES, 1, None, float(messages.record_count))],
            "result STRING, position BIGINT, group_key STRING, total DOUBLE",
        )
        ranking = ranked_snapshot(long_totals(grouped)).unionByName(count)
        self.store.append(REFRESH_TABLE, ranking.select(refresh, "*"))

    def drain(self) -> None:
        """Process every message the topic holds now, then stop."""
        grouped = running_totals(read_topic_stream(self.spark, self.topic))
        query = (
            grouped.writeStream.outputMode("complete").option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._sink).trigger(availableNow=True).start()
        )
        watch([query], timeout=None)

    def refreshes(self) -> DataFrame:
        """``refresh, result, position, group_key, total`` of every refresh so far."""
        if not self.store.exists(REFRESH_TABLE):
            return self.spark.createDataFrame([], _COLUMNS)
        return self.store.read(REFRESH_TABLE).where(F.col("result") != _MESSAGES)
