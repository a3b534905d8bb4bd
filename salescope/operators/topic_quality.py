"""Delivery quality and format of a message topic.

A topic may hold the same message more than once (a producer retry delivers
an identical payload at another offset). Such copies are separate messages,
so running totals count them again; this report measures how many there are,
which explains part of any gap between streaming and batch totals.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def redeliveries(messages: DataFrame) -> DataFrame:
    """One row: messages, distinct payloads, and redelivered copies beyond the first.

    Payloads are grouped by their SHA-256 digest, so the shuffle carries 32
    bytes per distinct payload and task instead of whole messages; a payload
    repeated many times is pre-aggregated on the map side like any other key.
    Missing payloads count as messages but not as payloads.
    """
    per_payload = messages.groupBy(F.sha2(F.col("payload"), 256).alias("digest")).agg(
        F.count(F.lit(1)).alias("copies")
    )
    present = F.col("digest").isNotNull()
    return per_payload.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("messages"),
        F.count(F.when(present, 1)).alias("distinct_payloads"),
        F.coalesce(F.sum(F.when(present, F.col("copies") - 1)), F.lit(0)).cast("long").alias("redelivered"),
    )


TOPIC_REDELIVERIES_SQL = """
WITH p AS (
  SELECT payload, COUNT(*) AS copies FROM order_messages WHERE payload IS NOT NULL GROUP BY payload
)
SELECT (SELECT COUNT(*) FROM order_messages) AS messages,
       (SELECT COUNT(*) FROM p) AS distinct_payloads,
       COALESCE((SELECT SUM(copies - 1) FROM p), 0)::BIGINT AS redelivered
"""


def late_messages(messages: DataFrame, block: int = 10_000) -> DataFrame:
    """Messages created before the latest create time already seen in their topic partition.

    Messages are seen by offset. ``held_back_us`` says how many microseconds a
    message lies behind, which is what a watermark has to allow for. A topic has
    few partitions, so the latest time is taken for each block of ``block``
    offsets first and carried over the blocks; only the messages of a block are
    then compared with each other in one task.
    """
    rows = messages.select(
        "msg_partition", "msg_offset", "published_at", F.floor(F.col("msg_offset") / block).alias("block")
    )
    earlier = Window.partitionBy("msg_partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        rows.groupBy("msg_partition", "block").agg(F.max("published_at").alias("latest"))
        .select("msg_partition", "block", F.max("latest").over(earlier).alias("before"))
    )
    inside = (
        Window.partitionBy("msg_partition", "block").orderBy("msg_offset").rangeBetween(Window.unboundedPreceding, -1)
    )
    seen = F.greatest("before", F.max("published_at").over(inside))
    # Neither time has a zone, so they are subtracted as they are; a zone's clock change must not count.
    behind = (F.expr("CAST(CAST(latest_seen - published_at AS INTERVAL SECOND) AS DECIMAL(20, 6))") * 1_000_000).cast("long")
    return (
        rows.join(blocks, ["msg_partition", "block"]).withColumn("latest_seen", seen)
        .filter("published_at < latest_seen")
        .select("msg_partition", "msg_offset", "published_at", "latest_seen", behind.alias("held_back_us"))
    )


LATE_MESSAGES_SQL = """
SELECT msg_partition, msg_offset, published_at, latest_seen,
       epoch_us(latest_seen) - epoch_us(published_at) AS held_back_us
FROM (
  SELECT *, MAX(published_at) OVER (
    PARTITION BY msg_partition ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
  ) AS latest_seen
  FROM order_messages
)
WHERE published_at < latest_seen
"""


def _constant(name: str) -> None:
    if name != "NaN":  # infinities are no JSON
        raise ValueError(name)


_KINDS = {str: "text", int: "integer", float: "decimal", bool: "boolean", tuple: "object", list: "array", type(None): "missing"}


def field_profile(messages: DataFrame) -> DataFrame:
    """Fields that messages carry, as ``field, kind, messages, first_seen, last_seen``.

    One row for each top-level field and kind of value: ``text``, ``integer``,
    ``decimal``, ``boolean``, ``object``, ``array`` or ``missing`` (null or a bare
    NaN). A payload that is not one complete JSON object is left out. A new
    field or kind shows that a producer changed its format, and when.

    The fields aren't known beforehand and Spark's own parsers don't tell 2 from
    2.0 or report repeated names, so payloads are parsed in Arrow batches. Only
    one row per field, kind and batch is shuffled.
    """

    def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = json.JSONDecoder(
            parse_int=lambda text: 0, parse_float=lambda text: 0.0, parse_constant=_constant, object_pairs_hook=tuple
        )
        for batch in batches:
            found: dict[tuple[str, str], list] = {}
            times = batch.column("published_at").cast(pa.int64()).to_pylist()
            for payload, at in zip(batch.column("payload").to_pylist(), times):
                try:
                    fields = decoder.decode((payload or b"").decode("utf-8"))
                except (ValueError, RecursionError):
                    continue
                if not isinstance(fields, tuple):
                    continue
                for key in {(name, _KINDS[type(value)]) for name, value in fields}:
                    seen = found.setdefault(key, [0, at, at])
                    seen[0] += 1
                    if at is not None:
                        seen[1:] = [at if seen[1] is None else min(seen[1], at), at if seen[2] is None else max(seen[2], at)]
            rows = [(name.encode("utf-8", "replace").decode(), kind, *seen) for (name, kind), seen in found.items()]
            if rows:
                names, kinds, counts, first, last = zip(*rows)
                time = pa.timestamp("us")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array(kinds), pa.array(counts), pa.array(first, time), pa.array(last, time)],
                    names=["field", "kind", "messages", "first_seen", "last_seen"],
                )

    found = messages.select("payload", "published_at").mapInArrow(
        profile, "field string, kind string, messages long, first_seen timestamp_ntz, last_seen timestamp_ntz"
    )
    return found.groupBy("field", "kind").agg(
        F.sum("messages").alias("messages"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")
    )
