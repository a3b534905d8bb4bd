"""Publishing sales rows as messages.

Every row becomes one JSON message, written in parallel by the executors:
to Kafka, or as new Parquet files in a folder topic (see
``salescope.sources.messages``). Nothing passes through the Spark driver.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from salescope.functions.json import encode_sales_json
from salescope.sources.messages import Topic

log = logging.getLogger(__name__)


def publish_messages(sales: DataFrame, topic: Topic, records_per_file: int | None = None) -> int:
    """Publish one message per row of ``sales``; return the number written.

    Repeated rows are published each time, so the message count equals the
    row count. The count comes from the write itself (an observed metric),
    not from a second pass. Messages carry no key. For a folder topic,
    ``records_per_file`` splits each writer's output into files of at most
    that many messages (no shuffle), which lets a stream read the topic in
    several micro-batches.
    """
    observed = Observation("published")
    messages = encode_sales_json(sales).observe(observed, F.count(F.lit(1)).alias("messages"))
    if topic.is_kafka:
        (
            messages.write.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("topic", topic.name)
            .options(**topic.options)
            .save()
        )
    else:
        messages.select(
            F.lit(None).cast("int").alias("msg_partition"),
            F.lit(None).cast("bigint").alias("msg_offset"),
            F.localtimestamp().alias("published_at"),
            F.col("value").alias("payload"),
        ).write.mode("append").option("maxRecordsPerFile", records_per_file or 0).parquet(
            topic.folder
        )
    published = int(observed.get["messages"])
    log.info("published %d messages to %s", published, topic.folder or topic.name)
    return published
