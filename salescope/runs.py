"""Every job of the library as a function of ``(spark, data_dir)``.

``data_dir`` is a folder of Parquet tables: ``order_lines`` (the sales
export), ``order_messages`` (the sales topic as delivered), the four stored
per-SKU result tables and ``performance_metrics`` (the run log). Each
function returns a lazy DataFrame. Jobs that write (upserts, streams, the
run log, published messages) write into a fresh folder below the session's
shared checkpoint folder and never into ``data_dir``; the stored tables in
``data_dir`` are the starting versions of their result store.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.operators import (
    amounts, approx, baskets, demand, exported, reconcile, runlog, spelling, stock, topic_quality, totals,
)
from salescope.operators.columns import canonical_sales
from salescope.operators.totals import (
    RESULTS,
    four_totals,
    grouped_totals,
    long_totals,
    ranked,
    result_frame,
)
from salescope.plans.batch_job import run_batch_job
from salescope.plans.benchmark import run_benchmark
from salescope.plans.end_to_end import run_end_to_end
from salescope.plans.repair import repair_topic
from salescope.plans.report import build_report, store_report
from salescope.session import new_run_dir
from salescope.sinks.messages import publish_messages
from salescope.sinks.store import ResultStore
from salescope.sinks.store import append_run_metric as append_run
from salescope.sinks.store import ensure_result_tables as ensure_tables
from salescope.sources.messages import Topic, parse_messages, read_topic_batch
from salescope.sources.results import stored_results
from salescope.sources.tables import read_table, table_path
from salescope.streaming.hourly import HourlySalesJob
from salescope.streaming.landing import LandingJob
from salescope.streaming.status import OrderStatusJob
from salescope.streaming.totals import StreamTotalsJob

_STORED = ["streaming_top_qty", "batch_top_qty", "streaming_top_revenue", "batch_top_revenue"]


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return canonical_sales(read_table(spark, data_dir, "order_lines"))


def _store(spark: SparkSession, data_dir: str, label: str, seeded: bool = True) -> ResultStore:
    return ResultStore(spark, new_run_dir(spark, label), data_dir if seeded else None)


def _message_topic(spark: SparkSession, data_dir: str) -> Topic:
    """The delivered topic ``order_messages`` of ``data_dir`` as a folder topic.

    A folder of part files is the topic folder itself; a single Parquet file
    is picked out of ``data_dir`` by its name.
    """
    path = table_path(data_dir, "order_messages")
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/order_messages.parquet"):
        return Topic(folder=data_dir, file_glob="order_messages.parquet")
    return Topic(folder=path)


def _state_partitions(spark: SparkSession) -> int:
    """State partitions for a new checkpoint: one per core of the cluster."""
    return spark.sparkContext.defaultParallelism


def _stream_job(spark: SparkSession, data_dir: str, label: str, seeded: bool) -> StreamTotalsJob:
    store = _store(spark, data_dir, label, seeded)
    return StreamTotalsJob(
        spark,
        _message_topic(spark, data_dir),
        store,
        f"{store.root}/_checkpoint",
        state_partitions=_state_partitions(spark),
    )


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages created before one already seen in their topic partition."""
    return topic_quality.late_messages(read_table(spark, data_dir, "order_messages"))


def topic_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that topic messages carry, with their kinds of value and since when."""
    return topic_quality.field_profile(read_table(spark, data_dir, "order_messages"))


# -- totals over the sales export ----------------------------------------------


def qty_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units sold per SKU over the whole export, ranked."""
    return totals.qty_by_sku(_sales(spark, data_dir))


def revenue_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per SKU over the whole export, ranked."""
    return totals.revenue_by_sku(_sales(spark, data_dir))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per product category, ranked."""
    return totals.sales_by_category(_sales(spark, data_dir))


def orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows per shipping state, ranked."""
    return totals.orders_by_state(_sales(spark, data_dir))


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of rows in the sales export."""
    return totals.record_count(read_table(spark, data_dir, "order_lines"))


def top_skus_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-revenue SKUs."""
    return totals.top_skus_by_revenue(_sales(spark, data_dir), 10)


def best_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single highest-revenue category."""
    return totals.best_category(_sales(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-revenue categories."""
    return totals.top_categories(_sales(spark, data_dir), 10)


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten shipping states with the most sales rows."""
    return totals.top_states(_sales(spark, data_dir), 10)


def approx_top_skus_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-revenue SKUs from a one-pass summary (error at most 0.0001 of volume)."""
    return approx.approx_top_skus_by_revenue(_sales(spark, data_dir), k=10, e=0.0001)


def approx_distinct_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct SKU codes."""
    return approx.approx_distinct_skus(_sales(spark, data_dir))


def validate_sales_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows, let through only when the columns the totals need exist."""
    return _sales(spark, data_dir)


def bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of SKUs that customers buy in one order, and how much more often than chance."""
    return baskets.bought_together(read_table(spark, data_dir, "order_lines"))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category and day with its seven-day average."""
    return demand.daily_trend(read_table(spark, data_dir, "order_lines"))


def sku_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every SKU's class by the share of revenue that the best sellers make up."""
    return stock.abc_classes(read_table(spark, data_dir, "order_lines"))


def harmonise_sales_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the export with one spelling for each SKU, category and state; return all spellings."""
    store, sales = _store(spark, data_dir, "spelling", seeded=False), read_table(spark, data_dir, "order_lines")
    store.replace("sales_spellings", spelling.preferred_spellings(sales))
    spellings = store.read("sales_spellings")
    store.replace("cleaned_order_lines", spelling.respelled(sales, spellings))
    return spellings


def fill_missing_amounts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the export with an estimate for each missing amount, and how good estimates are; return them."""
    store = _store(spark, data_dir, "amounts", seeded=False)
    store.replace("amount_estimates", amounts.estimated_amounts(read_table(spark, data_dir, "export_lines")))
    estimated = store.read("amount_estimates")
    store.replace("completed_export_lines", amounts.completed_lines(estimated))
    store.replace("amount_estimate_quality", amounts.estimate_quality(estimated))
    return estimated.select("export_id", "amount", "estimate")


def demand_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units each SKU will probably sell in the next 14 days, tested on the last 14; stored for restocking."""
    store = _store(spark, data_dir, "forecast", seeded=False)
    store.replace("demand_forecast", demand.demand_forecast(read_table(spark, data_dir, "order_lines")))
    return store.read("demand_forecast")


def current_order_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest exported state of every order line."""
    store = _store(spark, data_dir, "current-lines", seeded=False)
    store.replace("current_order_lines", exported.current_order_lines(read_table(spark, data_dir, "export_lines")))
    return store.read("current_order_lines")


def stream_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many exported rows the topic doesn't have yet."""
    return exported.publication_lag(
        read_table(spark, data_dir, "export_lines"), read_table(spark, data_dir, "message_headers")
    )


def repair_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to a fresh folder topic every exported row that the topic lacks or has only broken or altered."""
    store = _store(spark, data_dir, "repair", seeded=False)
    lines, messages, headers = (read_table(spark, data_dir, name) for name in ("export_lines", "order_messages", "message_headers"))
    return repair_topic(lines, messages, headers, Topic(folder=f"{store.root}/_topic"), store)


# -- messages ------------------------------------------------------------------


def parse_sales_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every topic message as a typed sales row; broken ones as empty rows."""
    return parse_messages(read_topic_batch(spark, _message_topic(spark, data_dir)))


def publish_sales_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every export row as a JSON message to a fresh folder topic; return the messages."""
    topic = Topic(folder=new_run_dir(spark, "topic"))
    publish_messages(read_table(spark, data_dir, "order_lines"), topic)
    return read_topic_batch(spark, topic).select(F.col("payload").alias("value"))


def stream_batch_totals_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four totals from the topic against those from the export, key by key."""
    batch = four_totals(_sales(spark, data_dir))
    messages = parse_messages(read_topic_batch(spark, _message_topic(spark, data_dir)), keep_position=False)
    # Parsing dominates on the message side, so its totals come from one pass.
    stream = long_totals(grouped_totals(canonical_sales(messages)))
    return reconcile.totals_check(batch, stream)


def stream_batch_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per total, how many keys the topic and the export disagree on, and by how much."""
    return reconcile.totals_drift(stream_batch_totals_check(spark, data_dir))


def topic_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages in the topic, distinct payloads, and copies delivered more than once."""
    return topic_quality.redeliveries(read_topic_batch(spark, _message_topic(spark, data_dir)))


# -- stored results --------------------------------------------------------------


def _stored(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, data_dir, name) for name in names}


def read_stored_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four stored per-SKU result tables in one frame."""
    return stored_results(_stored(spark, data_dir, _STORED))


def stored_top_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-revenue SKUs of each stored revenue table."""
    return reconcile.top_stored(_stored(spark, data_dir, ["streaming_top_revenue", "batch_top_revenue"]), 10)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored streaming and batch top-ten revenue lists side by side."""
    s = _stored(spark, data_dir, ["streaming_top_revenue", "batch_top_revenue"])
    return reconcile.revenue_reconciliation(s["streaming_top_revenue"], s["batch_top_revenue"], 10)


def top_reconciled_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The zero-filled comparison's ten rows with the highest streaming revenue."""
    s = _stored(spark, data_dir, ["streaming_top_revenue", "batch_top_revenue"])
    return reconcile.top_reconciled_skus(s["streaming_top_revenue"], s["batch_top_revenue"], 10)


def full_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored streaming and batch revenue for every SKU of either table."""
    s = _stored(spark, data_dir, ["streaming_top_revenue", "batch_top_revenue"])
    return reconcile.full_revenue_reconciliation(s["streaming_top_revenue"], s["batch_top_revenue"])


def full_qty_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored streaming and batch units for every SKU of either table."""
    s = _stored(spark, data_dir, ["streaming_top_qty", "batch_top_qty"])
    return reconcile.full_qty_reconciliation(s["streaming_top_qty"], s["batch_top_qty"])


def upsert_revenue_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fresh per-SKU revenue into the stored batch revenue table."""
    store = _store(spark, data_dir, "upsert-revenue")
    updates = totals.revenue_totals(_sales(spark, data_dir)).checkpoint()
    store.upsert("batch_top_revenue", updates, ["sku"])
    return store.read("batch_top_revenue")


def upsert_qty_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge fresh per-SKU units into the stored batch units table."""
    store = _store(spark, data_dir, "upsert-qty")
    updates = totals.qty_totals(_sales(spark, data_dir)).checkpoint()
    store.upsert("batch_top_qty", updates, ["sku"])
    return store.read("batch_top_qty")


def ensure_result_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create missing known result tables; list the columns of all five."""
    return ensure_tables(_store(spark, data_dir, "ensure-tables"))


# -- run log ---------------------------------------------------------------------


def avg_runtime_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean run duration per processing type."""
    return runlog.avg_runtime_by_mode(read_table(spark, data_dir, "performance_metrics"))


def runtime_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest streaming and batch run times and their difference."""
    return runlog.runtime_difference(read_table(spark, data_dir, "performance_metrics"))


def runtime_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines with the average run time per processing type."""
    return runlog.runtime_labels(read_table(spark, data_dir, "performance_metrics"))


def append_run_metric(
    spark: SparkSession,
    data_dir: str,
    processing_type: str = "batch",
    execution_time: float | None = None,
) -> DataFrame:
    """Append one timed run to the run log and return the log.

    Without an ``execution_time`` the run timed is a count of the export.
    """
    if execution_time is None:
        started = time.monotonic()
        read_table(spark, data_dir, "order_lines").count()
        execution_time = time.monotonic() - started
    return append_run(_store(spark, data_dir, "run-log"), processing_type, execution_time)


# -- jobs ------------------------------------------------------------------------


def batch_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch job over the export, timed; returns its four totals."""
    store = _store(spark, data_dir, "batch-job")
    return run_batch_job(read_table(spark, data_dir, "order_lines"), store, timing=True).totals


def stream_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming job drained over the topic, timed; returns its four totals."""
    job = _stream_job(spark, data_dir, "stream-job", seeded=True)
    job.run(timing=True)
    return job.totals()


def _stream_result(spark: SparkSession, data_dir: str, result: str) -> DataFrame:
    job = _stream_job(spark, data_dir, f"stream-{result}", seeded=False)
    job.drain()
    key, measure = RESULTS[result]
    return ranked(result_frame(job.totals(), result), measure, key)


def stream_qty_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running units per SKU over the topic, after draining it."""
    return _stream_result(spark, data_dir, "qty_by_sku")


def stream_revenue_by_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running revenue per SKU over the topic, after draining it."""
    return _stream_result(spark, data_dir, "revenue_by_sku")


def stream_sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running revenue per category over the topic, after draining it."""
    return _stream_result(spark, data_dir, "sales_by_category")


def stream_orders_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running message count per shipping state over the topic, after draining it."""
    return _stream_result(spark, data_dir, "orders_by_state")


def stream_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of messages the streaming job consumed."""
    job = _stream_job(spark, data_dir, "stream-count", seeded=False)
    job.drain()
    return job.record_count()


def stream_upsert_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored streaming revenue table after the stream's upserts."""
    job = _stream_job(spark, data_dir, "stream-upsert-revenue", seeded=True)
    job.drain()
    return job.store.read("streaming_top_revenue")


def stream_upsert_qty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored streaming units table after the stream's upserts."""
    job = _stream_job(spark, data_dir, "stream-upsert-qty", seeded=True)
    job.drain()
    return job.store.read("streaming_top_qty")


def stream_hourly_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per hour of creation after draining the topic; late messages correct their hour."""
    store = _store(spark, data_dir, "hourly", seeded=False)
    job = HourlySalesJob(spark, _message_topic(spark, data_dir), store, f"{store.root}/_checkpoint")
    job.drain()
    return job.hours()


def land_sales_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported row in the topic once, as a typed table; unreadable messages are quarantined."""
    store = _store(spark, data_dir, "landing", seeded=False)
    headers = read_table(spark, data_dir, "message_headers")
    job = LandingJob(spark, _message_topic(spark, data_dir), headers, store, f"{store.root}/_checkpoint")
    job.drain()
    return job.landed()


def stream_order_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines and revenue per order day and current status, after draining the topic."""
    store = _store(spark, data_dir, "order-status", seeded=False)
    headers, lines = (read_table(spark, data_dir, name) for name in ("message_headers", "export_lines"))
    job = OrderStatusJob(spark, _message_topic(spark, data_dir), headers, lines, store, f"{store.root}/_checkpoint")
    job.drain()
    return job.statuses()


def stream_bounded_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh every 30 seconds and stop every query after 120 seconds; returns the totals."""
    job = _stream_job(spark, data_dir, "stream-bounded", seeded=True)
    job.run(trigger_interval="30 seconds", time_limit=120.0)
    return job.totals()


def publish_stream_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export, stream it back in about four micro-batches, return the totals."""
    sales = read_table(spark, data_dir, "order_lines")
    store = _store(spark, data_dir, "roundtrip", seeded=False)
    topic = Topic(folder=f"{store.root}/_topic")
    publish_messages(sales, topic, records_per_file=max(1, min(1_000_000, sales.count() // 4)))
    files = read_topic_batch(spark, topic).select(F.input_file_name()).distinct().count()
    topic.max_per_trigger = max(1, -(-files // 4))
    job = StreamTotalsJob(
        spark, topic, store, f"{store.root}/_checkpoint", state_partitions=_state_partitions(spark)
    )
    job.drain()
    return job.totals()


def sales_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all parts of the report; returns stored streaming versus batch top-ten SKU revenue."""
    s = _stored(spark, data_dir, ["streaming_top_revenue", "batch_top_revenue"])
    report = build_report(
        s["streaming_top_revenue"],
        s["batch_top_revenue"],
        read_table(spark, data_dir, "performance_metrics"),
        read_table(spark, data_dir, "order_lines"),
    )
    return store_report(_store(spark, data_dir, "report", seeded=False), report)


def benchmark_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time a streaming run and a batch run, log both, return streaming minus batch."""
    job = _stream_job(spark, data_dir, "benchmark", seeded=True)
    return run_benchmark(job, read_table(spark, data_dir, "order_lines"), job.store)


def end_to_end_sales_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, stream, batch and report in turn; returns the report's comparison."""
    store = _store(spark, data_dir, "full-run")
    run = run_end_to_end(
        spark,
        read_table(spark, data_dir, "order_lines"),
        Topic(folder=f"{store.root}/_topic"),
        store,
        f"{store.root}/_checkpoint",
        state_partitions=_state_partitions(spark),
    )
    return store_report(store, run.report)
