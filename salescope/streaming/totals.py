"""Running totals over a message topic with Structured Streaming.

One streaming query computes all four totals (units and revenue per SKU,
revenue per category, messages per state) and the message count from a
single read of the topic, using grouping sets; a real NULL key stays apart
from a rolled-up column through the grouping id. The query runs in update
mode: each micro-batch emits only the groups whose running totals changed,
and a ``foreachBatch`` sink upserts them into result tables.

Guarantees:

* The checkpoint records the consumed offsets (or files) and the running
  state, so a restart resumes where the last committed micro-batch ended:
  nothing is lost and nothing is counted twice.
* A micro-batch's changes are first written to their own epoch folder, then
  merged into the tables. A failed write fails the micro-batch, which is
  then not committed and runs again on restart; since totals are running
  totals, re-applying a micro-batch leaves the same tables.
* Sums are exact (decimals), so the final totals do not depend on
  where micro-batches begin or end.

There is no event time here and a total covers the whole history, so no
watermark applies and the state keeps one row per key. For many keys use
the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass, field

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salescope.operators.columns import canonical_sales
from salescope.operators.merge import UPSERT_QTY_TEMPLATE, UPSERT_REVENUE_TEMPLATE
from salescope.operators.totals import (
    FOUR_TOTALS_TEMPLATE,
    ORDERS_BY_STATE_TEMPLATE,
    QTY_BY_SKU_TEMPLATE,
    RESULTS,
    REVENUE_BY_SKU_TEMPLATE,
    SALES_BY_CATEGORY_TEMPLATE,
    grand_count,
    grouped_totals,
    long_totals,
    result_frame,
)
from salescope.session import session_settings
from salescope.sinks.store import ResultStore, append_run_metric
from salescope.sources.messages import PARSE_SALES_MESSAGES_SQL, Topic, parse_messages, read_topic_stream

log = logging.getLogger(__name__)

# Per-SKU result tables the streaming job keeps by upsert. Category totals
# and state counts are stored once, in the all-totals table below.
STREAM_TABLES = {
    "qty_by_sku": "streaming_top_qty",
    "revenue_by_sku": "streaming_top_revenue",
}

# All running totals in one result table: (result, group_key, total),
# including the message count under result 'record_count'.
STREAM_TOTALS_TABLE = "streaming_totals"

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def running_totals(messages: DataFrame) -> DataFrame:
    """Grouped running totals of parsed messages (see ``grouped_totals``)."""
    sales = canonical_sales(parse_messages(messages, keep_position=False))
    return grouped_totals(sales)


def write_changes(store: ResultStore, changes: DataFrame, tables: dict[str, str] = STREAM_TABLES) -> None:
    """Upsert a set of changed grouped totals into the result tables."""
    long = long_totals(changes)
    count = grand_count(changes).select(
        F.lit("record_count").alias("result"),
        F.lit(None).cast("string").alias("group_key"),
        F.col("record_count").cast("double").alias("total"),
    )
    merges = {STREAM_TOTALS_TABLE: (long.unionByName(count), ["result", "group_key"])}
    for result, table in tables.items():
        merges[table] = (result_frame(long, result), [RESULTS[result][0]])
    store.upsert_many(merges)


@dataclass
class StreamTotalsJob:
    """The streaming totals job over one topic, one result store and one checkpoint.

    Keep a checkpoint together with its result store: a fresh checkpoint on
    an old store would leave totals of keys the new run has not seen yet.
    """

    spark: SparkSession
    topic: Topic
    store: ResultStore
    checkpoint: str
    tables: dict[str, str] = field(default_factory=lambda: dict(STREAM_TABLES))
    query_name: str | None = None
    rocksdb_state: bool = False
    state_partitions: int | None = None
    epochs: list[int] = field(default_factory=list)

    def _sink(self, batch: DataFrame, epoch_id: int) -> None:
        path = f"{self.store.root}/_changes/epoch={epoch_id}"
        observed = Observation(f"changes-{epoch_id}")
        batch.observe(observed, F.count(F.lit(1)).alias("groups")).write.mode("overwrite").parquet(path)
        if observed.get["groups"] == 0:
            return
        if epoch_id and not self.store.exists(STREAM_TOTALS_TABLE):
            self._restore(epoch_id)
        write_changes(self.store, self.spark.read.parquet(path), self.tables)
        self.epochs.append(epoch_id)
        log.info("micro-batch %d: committed changed totals to %s", epoch_id, self.store.root)

    def _restore(self, epoch_id: int) -> None:
        """Apply the changes of all earlier micro-batches again, for a catalog that has forgotten the tables."""
        changes = self.spark.read.parquet(f"{self.store.root}/_changes").where(F.col("epoch") < epoch_id)
        for (epoch,) in changes.select("epoch").distinct().orderBy("epoch").collect():
            write_changes(self.store, changes.where(F.col("epoch") == epoch).drop("epoch"), self.tables)

    def start(self, trigger_interval: str | None = "30 seconds", available_now: bool = False) -> StreamingQuery:
        """Start the query; ``available_now`` drains what the topic holds, then stops.

        With ``rocksdb_state`` the running totals live in RocksDB on the
        executors' local disks instead of executor memory, which suits many
        keys; the choice must stay the same for the life of a checkpoint.
        ``state_partitions`` sets how many partitions hold the state. A new
        checkpoint takes it from the session's shuffle partition count at
        its first start and keeps it for life; adaptive execution cannot
        coalesce stateful partitions, so a count far above the key count
        only adds per-partition work to every micro-batch.
        """
        grouped = running_totals(read_topic_stream(self.spark, self.topic))
        writer = (
            grouped.writeStream.outputMode("update")
            .option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._sink)
        )
        if self.query_name:
            writer = writer.queryName(self.query_name)
        if available_now:
            writer = writer.trigger(availableNow=True)
        elif trigger_interval:
            writer = writer.trigger(processingTime=trigger_interval)
        settings = {}
        if self.rocksdb_state:
            settings["spark.sql.streaming.stateStore.providerClass"] = ROCKSDB_PROVIDER
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        with session_settings(self.spark, settings):
            return writer.start()

    def drain(self) -> None:
        """Process every message the topic holds now, then stop."""
        query = self.start(available_now=True)
        watch([query], timeout=None)

    def bounded_run(self, trigger_interval: str = "30 seconds", time_limit: float | None = 120.0) -> None:
        """Refresh every ``trigger_interval``; stop after ``time_limit`` seconds (None: run until stopped)."""
        query = self.start(trigger_interval=trigger_interval)
        watch([query], timeout=time_limit)

    def _all_totals(self) -> DataFrame:
        if self.store.exists(STREAM_TOTALS_TABLE):
            return self.store.read(STREAM_TOTALS_TABLE)
        return self.spark.createDataFrame([], "result STRING, group_key STRING, total DOUBLE")

    def totals(self) -> DataFrame:
        """The four running totals as ``(result, group_key, total)`` rows (none before any message)."""
        return self._all_totals().where(F.col("result") != "record_count")

    def result(self, result: str) -> DataFrame:
        """One running total with its own columns, e.g. ``category, total_sales``."""
        return result_frame(self.totals(), result)

    def record_count(self) -> DataFrame:
        """One row: the number of messages consumed so far."""
        rows = self._all_totals().where(F.col("result") == "record_count")
        return rows.select(F.col("total").cast("long").alias("record_count")).unionByName(
            self.spark.createDataFrame([(0,)], "record_count BIGINT")
        ).agg(F.max("record_count").alias("record_count"))

    def run(self, timing: bool = False, trigger_interval: str | None = None, time_limit: float | None = None) -> float:
        """Run the job and optionally log its duration.

        Without a trigger interval or time limit it drains the topic and
        stops. Otherwise it refreshes every ``trigger_interval`` (30 seconds
        by default) until ``time_limit`` seconds have passed, or until it is
        stopped when there is no limit.
        """
        started = time.monotonic()
        if trigger_interval is None and time_limit is None:
            self.drain()
        else:
            self.bounded_run(trigger_interval or "30 seconds", time_limit)
        seconds = time.monotonic() - started
        if timing:
            append_run_metric(self.store, "streaming", seconds)
        return seconds


class StreamFailedError(RuntimeError):
    """A streaming query stopped with an error; its failed micro-batch was not committed."""


def watch(queries: list[StreamingQuery], timeout: float | None) -> None:
    """Wait for every query; stop all of them at the time limit or on the first failure.

    Raises :class:`StreamFailedError` with the first failure, so a failed
    micro-batch is reported rather than mistaken for success.
    """
    deadline = None if timeout is None else time.monotonic() + timeout
    failure = None
    try:
        while failure is None and any(q.isActive for q in queries):
            remaining = None if deadline is None else deadline - time.monotonic()
            if remaining is not None and remaining <= 0:
                break
            for q in queries:
                try:
                    if q.isActive:
                        q.awaitTermination(1 if remaining is None else min(1, max(remaining, 0.001)))
                except StreamingQueryException as exc:
                    failure = exc
                    break
                if q.exception() is not None:
                    failure = q.exception()
                    break
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    if failure is None:
        failure = next((q.exception() for q in queries if q.exception() is not None), None)
    if failure is not None:
        raise StreamFailedError(f"streaming query failed: {failure}") from None


# Reference SQL (DuckDB): what the streaming job holds once it has drained
# order_messages, as batch queries over the parsed messages.
_PARSED = f"WITH parsed AS ({PARSE_SALES_MESSAGES_SQL})\n"

STREAM_QTY_BY_SKU_SQL = _PARSED + QTY_BY_SKU_TEMPLATE.format(source="parsed")
STREAM_REVENUE_BY_SKU_SQL = _PARSED + REVENUE_BY_SKU_TEMPLATE.format(source="parsed")
STREAM_SALES_BY_CATEGORY_SQL = _PARSED + SALES_BY_CATEGORY_TEMPLATE.format(source="parsed")
STREAM_ORDERS_BY_STATE_SQL = _PARSED + ORDERS_BY_STATE_TEMPLATE.format(source="parsed")
STREAM_FOUR_TOTALS_SQL = _PARSED + FOUR_TOTALS_TEMPLATE.format(source="parsed")
STREAM_RECORD_COUNT_SQL = "SELECT COUNT(*)::BIGINT AS record_count FROM order_messages"
STREAM_UPSERT_REVENUE_SQL = _PARSED + UPSERT_REVENUE_TEMPLATE.format(
    source="parsed", target="streaming_top_revenue"
)
STREAM_UPSERT_QTY_SQL = _PARSED + UPSERT_QTY_TEMPLATE.format(source="parsed", target="streaming_top_qty")
