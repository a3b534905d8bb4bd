"""Landing a sales topic: each exported row once, unreadable messages set aside."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.functions.json import typed_sales
from salescope.session import new_run_dir
from salescope.sinks.store import ResultStore
from salescope.sources.messages import PARSE_SALES_MESSAGES_SQL, Topic, read_topic_stream, with_records
from salescope.streaming.totals import watch

LANDED_TABLE, QUARANTINE_TABLE = "landed_sales", "quarantined_messages"
_VALUES = ["sku", "category", "qty", "amount", "ship_state"]
_POSITION = ["msg_partition", "msg_offset"]


@dataclass
class LandingJob:
    """Lands a topic in the tables ``landed_sales`` and ``quarantined_messages`` of a store.

    ``headers`` says which exported row each message carries, as ``msg_partition,
    msg_offset, export_id``. A message is unreadable if its payload is not one
    complete JSON object or if it has no header; it is quarantined unchanged. Of
    all readable messages of an exported row, the one with the lowest partition
    and then the lowest offset counts, also if it arrives after the others. So
    neither redeliveries nor replayed micro-batches change a row.

    A producer publishes rows about in the order of their export. Rows are
    therefore stored in parts of ``block`` neighbouring ids, taken in turn, and a
    micro-batch rewrites only the few parts that its ids fall into.
    """

    spark: SparkSession
    topic: Topic
    headers: DataFrame
    store: ResultStore
    checkpoint: str
    block: int = 1_000_000

    def _sink(self, batch: DataFrame, epoch_id: int) -> None:
        path = new_run_dir(self.spark, "messages")
        records = with_records(batch).withColumn("readable", F.col("record").isNotNull())
        typed_sales(records, *batch.columns, "readable").write.parquet(path)
        messages = self.spark.read.parquet(path)
        # Only headers of the offsets at hand are read.
        first, last = messages.agg(F.min("msg_offset"), F.max("msg_offset")).first()
        headers = self.headers.select(*_POSITION, "export_id").where(F.col("msg_offset").between(first, last))
        named = messages.join(headers, _POSITION, "left")
        landed = F.col("readable") & F.col("export_id").isNotNull()
        lines = named.where(landed).select("export_id", *_POSITION, *_VALUES)
        firsts = lines.groupBy("export_id").agg(F.min_by(F.struct("*"), F.struct(*_POSITION)).alias("line")).select("line.*")
        self._keep(LANDED_TABLE, firsts, ["export_id"], lowest=_POSITION, part=F.floor(F.col("export_id") / self.block))
        self._keep(QUARANTINE_TABLE, named.where(~landed).select(*batch.columns), _POSITION)

    def _keep(self, table: str, rows: DataFrame, keys: list[str], **how) -> None:
        path = new_run_dir(self.spark, table)
        rows.write.parquet(path)
        self.store.upsert(table, self.spark.read.schema(rows.schema).parquet(path), keys, **how)

    def drain(self) -> None:
        """Land every message the topic holds now, then stop."""
        query = (
            read_topic_stream(self.spark, self.topic).writeStream.option("checkpointLocation", self.checkpoint)
            .foreachBatch(self._sink).trigger(availableNow=True).start()
        )
        watch([query], timeout=None)

    def landed(self) -> DataFrame:
        """``export_id, sku, category, qty, amount, ship_state`` of every exported row landed so far."""
        if not self.store.exists(LANDED_TABLE):
            return self.spark.createDataFrame(
                [], "export_id BIGINT, sku STRING, category STRING, qty INT, amount DOUBLE, ship_state STRING"
            )
        return self.store.read(LANDED_TABLE).select("export_id", *_VALUES)


LAND_SALES_TOPIC_SQL = f"""
SELECT export_id, sku, category, qty, amount, ship_state
FROM ({PARSE_SALES_MESSAGES_SQL}) JOIN message_headers USING (msg_partition, msg_offset)
JOIN order_messages USING (msg_partition, msg_offset)
WHERE json_valid(regexp_replace(decode(payload), ':\\s*NaN\\s*([,}}])', ': null\\1', 'g'))
  AND json_type(regexp_replace(decode(payload), ':\\s*NaN\\s*([,}}])', ': null\\1', 'g')) = 'OBJECT'
QUALIFY ROW_NUMBER() OVER (PARTITION BY export_id ORDER BY msg_partition, msg_offset) = 1
"""
