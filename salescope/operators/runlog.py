"""Analytics over the run log (``performance_metrics``): average duration per
processing type, the latest streaming-versus-batch difference and report lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.functions.labels import runtime_label


def avg_runtime_by_mode(runs: DataFrame) -> DataFrame:
    """Mean of non-NULL ``execution_time`` per exact-text ``processing_type`` (NULL one group)."""
    return runs.groupBy("processing_type").agg(F.avg("execution_time").alias("avg_time"))


def runtime_difference(runs: DataFrame, modes: tuple[str, str] = ("streaming", "batch")) -> DataFrame:
    """One row: the latest streaming and batch durations and their difference.

    The latest run of a mode is its row with the greatest ``recorded_at``;
    rows without ``recorded_at`` count as older than any dated row and ties
    go to the larger id. Only exact spellings of the mode count. One pass,
    no sort: ``max_by`` keeps the winning row per mode.
    """
    streaming, batch = modes

    def latest(mode: str):
        hit = F.col("processing_type") == mode
        order = F.struct(F.col("recorded_at").isNotNull(), F.col("recorded_at"), F.col("id"))
        return F.max_by(F.when(hit, F.col("execution_time")), F.when(hit, order))

    out = runs.agg(latest(streaming).alias("streaming_time"), latest(batch).alias("batch_time"))
    return out.withColumn("difference", F.col("streaming_time") - F.col("batch_time"))


def runtime_labels(runs: DataFrame) -> DataFrame:
    """One report line per processing type: '<Type> processing: <avg> seconds'."""
    avg = avg_runtime_by_mode(runs)
    return avg.select(
        "processing_type", runtime_label(F.col("processing_type"), F.col("avg_time")).alias("label")
    )


# Reference SQL (DuckDB) over the run log.
AVG_RUNTIME_BY_MODE_SQL = """
SELECT processing_type, AVG(execution_time) AS avg_time
FROM performance_metrics GROUP BY processing_type
"""

RUNTIME_DIFFERENCE_SQL = """
WITH latest AS (
  SELECT processing_type, execution_time,
         ROW_NUMBER() OVER (PARTITION BY processing_type
                            ORDER BY recorded_at DESC NULLS LAST, id DESC) AS rn
  FROM performance_metrics WHERE processing_type IN ('streaming', 'batch')
),
s AS (SELECT MAX(execution_time) AS t FROM latest WHERE processing_type = 'streaming' AND rn = 1),
b AS (SELECT MAX(execution_time) AS t FROM latest WHERE processing_type = 'batch' AND rn = 1)
SELECT s.t AS streaming_time, b.t AS batch_time, s.t - b.t AS difference FROM s, b
"""

RUNTIME_LABELS_SQL = """
SELECT processing_type,
       CASE WHEN processing_type IS NOT NULL AND avg_time IS NOT NULL THEN
         array_to_string(
           list_transform(string_split(processing_type, ' '), lambda w: upper(w[1:1]) || lower(w[2:])), ' ')
         || ' processing: ' || printf('%.2f', round(avg_time, 2)) || ' seconds'
       END AS label
FROM (SELECT processing_type, AVG(execution_time) AS avg_time
      FROM performance_metrics GROUP BY processing_type)
"""
