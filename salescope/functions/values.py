"""Column expressions for sales values.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. They are shared by the batch and the streaming paths, which
is what makes the two agree.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts are summed as decimals, so a total doesn't depend on the order in
# which rows arrive and agrees across partitionings, micro-batches and
# restarts. Twelve digits before and six behind the point fit a fast decimal.
_MONEY = "decimal(18,6)"

# Numbers as text: no hexadecimals and no type suffixes, which a cast accepts.
_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# Text that a JSON parser hands back for a bare NaN or an overflowing number
# read into a string field: the token keeps its quote marks.
_NON_FINITE_TOKENS = ['"NaN"', '"Infinity"', '"-Infinity"', '"+Infinity"']


def finite(col: Column) -> Column:
    """The double value when it is a real number; NULL for NULL, NaN and +/-infinity."""
    return F.when(~F.isnan(col) & (F.abs(col) != float("inf")), col)


def without_nan(col: Column) -> Column:
    """The double value, with NaN as NULL."""
    return F.when(~F.isnan(col), col)


def plain_number(col: Column) -> Column:
    """Number or numeric text as a double, infinity included where it overflows; anything else gives NULL."""
    return F.when(col.cast("string").rlike(_NUMBER), col.try_cast("double"))


def lenient_double(col: Column | str) -> Column:
    """Number or numeric text as a double; anything else, NaN and infinity give NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return finite(plain_number(c))


def lenient_int(col: Column | str) -> Column:
    """Number or numeric text truncated toward zero ('2.0' and '2.9' give 2); else NULL."""
    return lenient_double(col).try_cast("int")


def json_text(col: Column | str) -> Column:
    """Text of a JSON field read as a string, with a bare NaN (or null) as NULL.

    Case, spaces and the empty string are kept as they are.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(~c.isin(*_NON_FINITE_TOKENS), c)


def money_sum(col: Column | str) -> Column:
    """Sum of all amounts that are neither NULL nor NaN, as a double; NULL if there is none.

    Amounts that a decimal holds exactly are summed as decimals. The rest, that
    is very large ones, those with more than six decimals and infinity, are
    summed as doubles.
    """
    amount = without_nan((F.col(col) if isinstance(col, str) else col).cast("double"))
    exact = amount.try_cast(_MONEY)
    fits = exact.cast("double") == amount
    decimals = F.sum(F.when(fits, exact)).cast("double")
    others = F.sum(F.when(~F.coalesce(fits, F.lit(False)), amount))
    return F.coalesce(decimals + others, decimals, others)
