"""Sales message topics, read in batch or as a stream.

A topic is either a Kafka topic or a folder of Parquet files laid out like a
delivered topic: ``msg_partition, msg_offset, published_at, payload``. A
folder topic grows by adding files; the file stream source remembers, in the
checkpoint, which files it has processed. Both kinds produce the same four
columns, so parsing and totals do not care where messages come from.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.json import payload_elements, text_schema, typed_sales, whole_record

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("msg_partition", T.IntegerType(), True),
        T.StructField("msg_offset", T.LongType(), True),
        T.StructField("published_at", T.TimestampNTZType(), True),
        T.StructField("payload", T.BinaryType(), True),
    ]
)

@dataclass
class Topic:
    """Where sales messages are read from.

    Give ``servers`` and ``name`` for Kafka, or ``folder`` for a folder
    topic. ``file_glob`` restricts a folder topic to matching file names.
    ``max_per_trigger`` paces a stream: files per micro-batch for a folder,
    offsets per micro-batch for Kafka.
    """

    servers: str | None = None
    name: str | None = None
    folder: str | None = None
    file_glob: str | None = None
    max_per_trigger: int | None = None
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if (self.folder is None) == (self.servers is None or self.name is None):
            raise ValueError("give either a folder or Kafka servers and a topic name")

    @property
    def is_kafka(self) -> bool:
        return self.folder is None


def _from_kafka(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("published_at"),
        F.col("value").alias("payload"),
    )


def read_topic_stream(spark: SparkSession, topic: Topic) -> DataFrame:
    """The topic as a streaming frame, starting from its earliest message."""
    if topic.is_kafka:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
        )
        if topic.max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", topic.max_per_trigger)
        return _from_kafka(reader.options(**topic.options).load())
    # By default files a week older than the newest are skipped without an error.
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", "36500d")
    if topic.file_glob:
        reader = reader.option("pathGlobFilter", topic.file_glob)
    if topic.max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", topic.max_per_trigger)
    return reader.options(**topic.options).parquet(topic.folder)


def read_topic_batch(spark: SparkSession, topic: Topic) -> DataFrame:
    """Every message currently in the topic, as a batch frame."""
    if topic.is_kafka:
        df = (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("subscribe", topic.name)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .options(**topic.options)
            .load()
        )
        return _from_kafka(df)
    reader = spark.read.schema(MESSAGE_SCHEMA)
    if topic.file_glob:
        reader = reader.option("pathGlobFilter", topic.file_glob)
    return reader.options(**topic.options).parquet(topic.folder)


def with_records(messages: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """``messages`` with their parsed ``record``, which is NULL for an unreadable payload.

    The record has ``fields`` as text, by default those that ``typed_sales`` needs.
    """
    schema = text_schema(fields) if fields else None
    elements = messages.withColumn("elements", payload_elements(F.col("payload"), schema))
    return elements.withColumn("record", whole_record(F.col("elements"))).drop("elements")


def parse_messages(messages: DataFrame, keep_position: bool = True) -> DataFrame:
    """One typed sales row per message; redeliveries and broken messages are kept.

    A message that is not a complete JSON object gives NULL in every sales
    column. With ``keep_position`` the topic partition and offset come along.
    """
    position = ["msg_partition", "msg_offset"] if keep_position else []
    return typed_sales(with_records(messages), *position)


# Reference SQL (DuckDB): every message of order_messages as a typed sales
# row. A bare NaN is rewritten to null before parsing; a payload that is not
# one complete JSON object gives NULL in every sales column.
PARSE_SALES_MESSAGES_SQL = r"""
WITH raw AS (
  SELECT msg_partition, msg_offset,
         regexp_replace(decode(payload), ':\s*NaN\s*([,}])', ': null\1', 'g') AS j
  FROM order_messages
),
obj AS (
  SELECT msg_partition, msg_offset,
         CASE WHEN json_valid(j) AND json_type(j) = 'OBJECT' THEN j END AS j
  FROM raw
)
SELECT msg_partition, msg_offset,
       json_extract_string(j, '$.SKU') AS sku,
       json_extract_string(j, '$.Category') AS category,
       TRY_CAST(trunc(TRY_CAST(json_extract_string(j, '$.Qty') AS DOUBLE)) AS INTEGER) AS qty,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(j, '$.Amount') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(j, '$.Amount') AS DOUBLE) END AS amount,
       COALESCE(json_extract_string(j, '$."ship-state"'),
                json_extract_string(j, '$."Shipping State"')) AS ship_state
FROM obj
"""
