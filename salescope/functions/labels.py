"""Human-readable report lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def runtime_label(processing_type: Column, avg_time: Column) -> Column:
    """'<Type> processing: <avg> seconds', or NULL when either part is NULL.

    Every whitespace-separated word of the type is capitalised and the rest
    lower-cased, spaces kept; the average is rounded to two decimals first
    and printed with exactly two.
    """
    text = F.concat(
        F.initcap(processing_type),
        F.lit(" processing: "),
        F.format_string("%.2f", F.round(avg_time, 2)),
        F.lit(" seconds"),
    )
    return F.when(processing_type.isNotNull() & avg_time.isNotNull(), text)
