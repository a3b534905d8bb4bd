"""One spelling for keys that differ only in case or outer spaces."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY_FIELDS = ("sku", "category", "ship_state")


def preferred_spellings(rows: DataFrame, fields: Sequence[str] = KEY_FIELDS) -> DataFrame:
    """Every value of ``fields`` with the spelling to use instead, as ``field, spelling, times_used, preferred``.

    Values mean the same if they are equal without outer spaces and regardless
    of the case of A to Z. Of their texts without outer spaces, the one on most
    rows is preferred; ties go to the first in code point order. Missing values
    are left out.
    """
    used = reduce(DataFrame.unionByName, [
        rows.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("spelling")).agg(F.count("*").alias("times_used"))
        .select(F.lit(name).alias("field"), "spelling", "times_used")
        for name in fields
    ])
    text = F.trim("spelling")
    used = used.withColumns({"text": text, "meaning": F.translate(text, ascii_uppercase, ascii_lowercase)})
    texts = used.groupBy("field", "meaning", "text").agg(F.sum("times_used").alias("rows"))
    chosen = texts.groupBy("field", "meaning").agg(
        F.min_by("text", F.struct((-F.col("rows")).alias("most"), "text")).alias("preferred")
    )
    return used.join(chosen, ["field", "meaning"]).select("field", "spelling", "times_used", "preferred")


def respelled(rows: DataFrame, spellings: DataFrame, fields: Sequence[str] = KEY_FIELDS) -> DataFrame:
    """``rows`` with preferred spellings in ``fields``; all else, missing values included, stays.

    Only spellings that change are joined, which are few.
    """
    for name in fields:
        changed = spellings.where((F.col("field") == name) & (F.col("spelling") != F.col("preferred")))
        changed = changed.select(F.col("spelling").alias("_spelling"), F.col("preferred").alias("_preferred"))
        rows = (
            rows.join(changed, F.col(name) == F.col("_spelling"), "left")
            .withColumn(name, F.coalesce("_preferred", name)).drop("_spelling", "_preferred")
        )
    return rows


PREFERRED_SPELLINGS_SQL = """
WITH used AS (
  SELECT field, spelling, COUNT(*) AS times_used, trim(spelling, ' ') AS text,
         translate(trim(spelling, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS meaning
  FROM (SELECT sku, category, ship_state FROM order_lines) UNPIVOT (spelling FOR field IN (sku, category, ship_state))
  GROUP BY ALL
),
chosen AS (
  SELECT field, meaning, text FROM (SELECT field, meaning, text, SUM(times_used) AS rows FROM used GROUP BY ALL)
  QUALIFY ROW_NUMBER() OVER (PARTITION BY field, meaning ORDER BY rows DESC, text) = 1
)
SELECT field, spelling, times_used, chosen.text AS preferred FROM used JOIN chosen USING (field, meaning)
"""
