"""Estimates for the amounts that exported sales lines lack."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.functions.values import without_nan


def _three_digits(price: Column) -> Column:
    """Prices rounded to three digits, so that even very many lines have few different ones."""
    step = F.pow(F.lit(10.0), F.floor(F.log10(price)) - 2)
    return F.when(price < 1e-6, 0.0).otherwise(F.round(price / step) * step)


def estimated_amounts(lines: DataFrame, groups: int = 5) -> DataFrame:
    """``lines`` with NaN amounts as NULL and the column ``estimate``: the amount to expect for each line.

    ``lines`` has ``export_id, status, sku, category, qty, amount``. A line is
    expected to cost its units times the median unit price of its SKU, whatever
    the SKU's case and outer spaces. A SKU without known prices takes its category's
    median, then that of all lines. The estimate is negative where most lines
    of this status are refunds. A line without units counts as one unit.

    ``export_id`` modulo ``groups`` splits the lines, and prices and signs are
    always learned from the other groups. So estimates of known amounts show how
    good those of missing ones are. There is no estimate if no other group has
    a known amount.

    Medians are exact over rounded prices: their buffers stay small for a SKU
    with very many lines, and they don't depend on the order of rows.
    """
    units = F.greatest(F.abs(F.coalesce(F.col("qty").cast("long"), F.lit(1))), F.lit(1))
    lines = lines.withColumns({
        "amount": without_nan(F.col("amount")), "_group": F.pmod("export_id", F.lit(groups)).cast("int"), "_units": units,
        "_product": F.upper(F.trim("sku")), "_kind": F.upper(F.trim("category")), "_negative": F.coalesce(F.col("qty") < 0, F.lit(False)),
    })
    known = lines.where(F.col("amount").isNotNull()).withColumn(
        "_price", _three_digits(F.least(F.abs("amount"), F.lit(1e290)) / F.col("_units"))
    )
    elsewhere = lambda value: [F.when(F.col("_group") != i, value) for i in range(groups)]
    prices = F.array(*[F.percentile(price, F.lit(0.5)) for price in elsewhere(F.col("_price"))])
    signs = F.array(*[F.when(F.sum(sign) < 0, -1).otherwise(1) for sign in elsewhere(F.signum("amount"))])
    own = lambda name: F.get(F.col(name), F.col("_group"))
    found = (
        lines.join(known.groupBy("_product").agg(prices.alias("_product_prices")), "_product", "left")
        .join(known.groupBy("_kind").agg(prices.alias("_kind_prices")), "_kind", "left")
        .join(known.groupBy("status", "_negative").agg(signs.alias("_signs")), ["status", "_negative"], "left")
        .withColumn("_prices", known.agg(prices.alias("prices")).scalar())
    )
    price = F.coalesce(own("_product_prices"), own("_kind_prices"), own("_prices"))
    estimate = price * F.col("_units") * F.coalesce(own("_signs"), F.lit(1))
    columns = [name for name in lines.columns if not name.startswith("_")]
    return found.select(*columns, estimate.alias("estimate"))


def completed_lines(estimated: DataFrame) -> DataFrame:
    """Lines with the estimate in place of each missing amount, which ``amount_estimated`` marks."""
    missing = F.col("amount").isNull() & F.col("estimate").isNotNull()
    return estimated.withColumns({"amount": F.coalesce("amount", "estimate"), "amount_estimated": missing}).drop("estimate")


def estimate_quality(estimated: DataFrame, tolerance: float = 0.2) -> DataFrame:
    """One row: ``known_amounts``, and the share ``within_tolerance`` of them that estimates come close to."""
    close = F.abs(F.col("estimate") - F.col("amount")) <= tolerance * F.abs("amount")
    known = estimated.where(F.col("amount").isNotNull())
    return known.agg(F.count("*").alias("known_amounts"), F.avg(F.coalesce(close, F.lit(False)).cast("int")).alias("within_tolerance"))
