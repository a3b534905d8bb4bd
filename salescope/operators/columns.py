"""The canonical sales row and the required-column check.

Sales rows arrive with different column names: the export's CSV headers
(``SKU``, ``Category``, ``Qty``, ``Amount``, ``ship-state`` or the older
``Shipping State``) or the table names (``sku``, ``category``, ...). Every
total works on the canonical row ``sku, category, qty, amount, ship_state``.
Names match exactly, case included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.values import lenient_double, lenient_int, without_nan

# Accepted column names for each canonical column, in order of preference.
COLUMN_ALIASES = {
    "sku": ["sku", "SKU"],
    "category": ["category", "Category"],
    "qty": ["qty", "Qty"],
    "amount": ["amount", "Amount"],
    "ship_state": ["ship_state", "ship-state", "Shipping State"],
}

SALES_COLUMNS = list(COLUMN_ALIASES)

# Columns without which the totals cannot be computed.
REQUIRED_COLUMNS = ["category", "amount", "ship_state"]


class MissingColumnsError(ValueError):
    """Raised when a sales frame lacks columns the totals need."""

    def __init__(self, missing: list[str], available: list[str]):
        self.missing = missing
        super().__init__(
            f"sales rows lack required columns {missing}; available columns: {available}"
        )


def _resolve(df: DataFrame, name: str) -> str | None:
    present = set(df.columns)
    return next((alias for alias in COLUMN_ALIASES[name] if alias in present), None)


def missing_columns(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> list[str]:
    """Canonical names among ``required`` that no column of ``df`` provides."""
    return [name for name in required if _resolve(df, name) is None]


def require_columns(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Return ``df`` unchanged if it has the required columns; raise otherwise."""
    missing = missing_columns(df, required)
    if missing:
        raise MissingColumnsError(missing, df.columns)
    return df


def canonical_sales(df: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Project any sales frame onto the canonical, typed sales row.

    Raises :class:`MissingColumnsError` if a required column is absent; other
    canonical columns that are absent come out as NULL. Text keys are kept
    exactly; ``qty`` becomes an integer and ``amount`` a double with NaN and
    infinity as NULL. Only the five columns are selected, so a Parquet scan
    reads nothing else.
    """
    require_columns(df, required)
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for name in SALES_COLUMNS:
        source = _resolve(df, name)
        if source is None:
            null_type = {"qty": "int", "amount": "double"}.get(name, "string")
            out.append(F.lit(None).cast(null_type).alias(name))
            continue
        col = F.col(f"`{source}`")
        if name == "qty":
            col = col if isinstance(types[source], T.IntegerType) else lenient_int(col)
        elif name == "amount":
            col = without_nan(col) if isinstance(types[source], T.DoubleType) else lenient_double(col)
        else:
            col = col.cast("string")
        out.append(col.alias(name))
    return df.select(*out)


# Reference SQL (DuckDB): the canonical rows of the export, NaN amounts as NULL.
VALIDATE_SALES_COLUMNS_SQL = """
SELECT sku, category, qty,
       CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount,
       ship_state
FROM order_lines
"""
