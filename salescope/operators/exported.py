"""Exported rows by their identity: the current state of order lines, and what the topic still lacks."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.json import encode_sales_json, typed_sales
from salescope.functions.values import finite, without_nan
from salescope.sources.messages import with_records

_SENT = ["sku", "category", "qty", "amount", "ship_state"]
_STATE = ["status", "sku", "category", "qty", "amount", "ship_state"]


def current_order_lines(exported: DataFrame) -> DataFrame:
    """The latest exported state of every order line, and how often it was exported.

    ``exported`` has ``export_id, order_id, line_no`` and the line's values. All
    values come from the row with the greatest ``export_id``, missing ones
    included; a NaN amount counts as missing. The latest row of a line is chosen
    before the shuffle within each task, so a line exported very often costs one
    row per task.
    """
    latest = F.max_by(F.struct(*_STATE), "export_id")
    return (
        exported.groupBy("order_id", "line_no").agg(latest.alias("line"), F.count("*").alias("times_exported"))
        .select(
            "order_id", "line_no",
            *[(without_nan(F.col("line.amount")) if name == "amount" else F.col(f"line.{name}")).alias(name) for name in _STATE],
            "times_exported",
        )
    )


def publication_lag(exported: DataFrame, headers: DataFrame) -> DataFrame:
    """One row: how many exported rows the topic has, how many it lacks, and the first of those.

    ``headers`` names the ``export_id`` that each message carries. Messages
    delivered again and those of unknown rows change nothing.
    """
    published = headers.select(F.col("export_id").alias("published_id")).distinct()
    rows = exported.select("export_id").join(published, F.col("export_id") == F.col("published_id"), "left")
    pending = F.col("published_id").isNull()
    return rows.agg(
        F.count("*").alias("exported_rows"), F.count("published_id").alias("published_rows"),
        F.count(F.when(pending, 1)).alias("pending_rows"), F.min(F.when(pending, F.col("export_id"))).alias("first_pending_id"),
    )


def unpublished_lines(exported: DataFrame, messages: DataFrame, headers: DataFrame) -> DataFrame:
    """Exported rows that no good message carries, with a new message for each, as ``export_id, reason, value``.

    ``headers`` names the ``export_id`` that each message carries. A message is
    good if it is readable and has the row's SKU, category, units, amount and
    state. ``reason`` is ``missing`` for a row without messages, ``unreadable``
    if none of them can be read, else ``altered``.

    Redelivered copies are dropped before rows and messages are compared, so a
    row that was delivered very often costs no more than others.
    """
    position = ["msg_partition", "msg_offset"]
    records = with_records(messages).withColumn("readable", F.col("record").isNotNull())
    sent = typed_sales(records, *position, "readable").join(headers.select(*position, "export_id"), position)
    sent = sent.select("export_id", "readable", F.struct(*_SENT).alias("sent")).distinct()
    rows = exported.select("export_id", F.struct(*[
        (finite(F.col(name)) if name == "amount" else F.col(name)).alias(name) for name in _SENT
    ]).alias("row"))
    same = reduce(and_, [F.col(f"sent.{name}").eqNullSafe(F.col(f"row.{name}")) for name in _SENT])
    delivered = sent.join(rows, "export_id").groupBy("export_id").agg(
        F.max("readable").alias("readable"), F.max(F.col("readable") & same).alias("good")
    )
    reason = F.when(F.col("good").isNull(), "missing").when(~F.col("readable"), "unreadable").otherwise("altered")
    lacking = exported.join(delivered, "export_id", "left").where(~F.coalesce("good", F.lit(False)))
    return encode_sales_json(lacking.withColumn("reason", reason).drop("readable", "good"), "export_id", "reason")


CURRENT_ORDER_LINES_SQL = """
SELECT order_id, line_no, status, sku, category, qty, CASE WHEN NOT isnan(amount) THEN amount END AS amount, ship_state,
       COUNT(*) OVER (PARTITION BY order_id, line_no) AS times_exported
FROM export_lines
QUALIFY ROW_NUMBER() OVER (PARTITION BY order_id, line_no ORDER BY export_id DESC) = 1
"""

STREAM_LAG_SQL = """
SELECT COUNT(*) AS exported_rows, COUNT(*) FILTER (published) AS published_rows,
       COUNT(*) FILTER (NOT published) AS pending_rows, MIN(export_id) FILTER (NOT published) AS first_pending_id
FROM (SELECT export_id, export_id IN (SELECT export_id FROM message_headers) AS published FROM export_lines)
"""
