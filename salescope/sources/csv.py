"""Sales CSV exports.

Exports have a header row and follow RFC 4180: fields may be quoted, quotes
inside are doubled, and quoted fields may hold commas and line breaks. Every
field is read as text, so legacy SKU codes such as ``000012345`` keep their
leading zeros; only ``qty`` and ``amount`` are converted, leniently.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.operators.columns import REQUIRED_COLUMNS, canonical_sales

log = logging.getLogger(__name__)

_TEXT_COLUMNS = ["sku", "category", "ship_state"]


def _reader(spark: SparkSession, multi_line: bool):
    return (
        spark.read.option("header", True)
        .option("inferSchema", False)
        .option("enforceSchema", False)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )


def read_csv_rows(
    spark: SparkSession, paths: str | list[str], multi_line: bool = True
) -> DataFrame:
    """All columns of the exports as text, named as in the header.

    All files must have the same columns in the same order; a file that
    differs fails the read with its name.

    ``multi_line`` must stay on when quoted fields may contain line breaks;
    each file is then read by one task, so large exports should be split
    into many files. With ``multi_line=False`` Spark splits large files.
    """
    return _reader(spark, multi_line).csv(paths)


def read_sales_csv(
    spark: SparkSession,
    paths: str | list[str],
    multi_line: bool = True,
    required: list[str] = REQUIRED_COLUMNS,
) -> DataFrame:
    """Typed sales rows ``sku, category, qty, amount, ship_state`` from CSV exports.

    Text is kept exactly as written (case, spaces, leading zeros); an empty
    cell, quoted or not, is NULL. ``qty`` is an integer (fractions truncate)
    and ``amount`` a double; both are NULL when empty or not numeric. The
    header may name the state ``ship-state`` or ``Shipping State``.
    """
    rows = canonical_sales(read_csv_rows(spark, paths, multi_line), required)
    return rows.select(
        *[
            F.when(F.col(c) != "", F.col(c)).alias(c) if c in _TEXT_COLUMNS else F.col(c)
            for c in rows.columns
        ]
    )


def header_schema(spark: SparkSession, path: str) -> T.StructType:
    """All-text, nullable schema named by the header row of a CSV file.

    Spark reads only the first line to name the columns. Returns an empty
    schema, and logs the error, when the file cannot be read.
    """
    try:
        names = _reader(spark, multi_line=False).csv(path).columns
    except Exception as exc:  # an unreadable file yields an empty schema
        log.error("cannot read a CSV header from %s: %s", path, exc)
        return T.StructType([])
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def schema_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """A schema as rows ``position, column_name, data_type, nullable`` in field order."""
    rows = [
        (i, f.name, f.dataType.simpleString(), f.nullable)
        for i, f in enumerate(schema.fields, start=1)
    ]
    return spark.createDataFrame(
        rows, "position INT, column_name STRING, data_type STRING, nullable BOOLEAN"
    )
