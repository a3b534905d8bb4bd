"""JSON encoding of sales rows and parsing of sales messages.

Messages carry one flat JSON object per exported sales row, named by the
export's CSV headers. Producers built on pandas write a missing value as a
bare ``NaN``, which is not valid JSON; Spark's parser accepts it and the
parsing expressions here turn it into NULL.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salescope.functions.values import finite, json_text, plain_number

# Sales export columns and the CSV header (and message field) that carries each.
EXPORT_HEADERS = [
    ("order_id", "Order ID"),
    ("order_date", "Date"),
    ("status", "Status"),
    ("sku", "SKU"),
    ("category", "Category"),
    ("size", "Size"),
    ("qty", "Qty"),
    ("amount", "Amount"),
    ("currency", "Currency"),
    ("ship_city", "ship-city"),
    ("ship_state", "ship-state"),
    ("ship_postal_code", "ship-postal-code"),
    ("promotion_ids", "promotion-ids"),
    ("b2b", "B2B"),
]

# Message fields that feed the totals; "Shipping State" is an older header
# for the shipping state.
SALES_FIELDS = ["SKU", "Category", "Qty", "Amount", "ship-state", "Shipping State"]

# Field that marks the end of a parsed payload. No producer can know it.
_END = f"end-{uuid4().hex}"


def text_schema(names: list[str]) -> T.StructType:
    """All-text, nullable schema with the given field names."""
    return T.StructType([T.StructField(n, T.StringType(), True) for n in names])


def payload_elements(payload: Column, schema: T.StructType | None = None) -> Column:
    """Parse message text as the first element of an array that ends with a marker.

    All fields are read as text and field names match exactly, case included.
    Only the fields in ``schema`` are materialised, so a narrow schema keeps
    parsing cheap. ``whole_record`` takes the message out of the array; give it
    this result as a column of its own, or each payload is parsed several times.
    """
    fields = T.StructType([*(schema or text_schema(SALES_FIELDS)), T.StructField(_END, T.StringType(), True)])
    return F.from_json(
        F.concat(F.lit("["), payload.cast("string"), F.lit(f',{{"{_END}":""}}]')),
        T.ArrayType(fields),
        {"allowSingleQuotes": "false"},
    )


def whole_record(elements: Column) -> Column:
    """The message as a struct; NULL unless the payload is one complete JSON object and nothing else.

    The marker has to be the second and last element: then the payload neither
    holds several values nor closes the array itself.
    """
    first, last = F.get(elements, F.lit(0)), F.get(elements, F.lit(1))
    return F.when((F.size(elements) == 2) & last[_END].isNotNull() & first[_END].isNull(), first)


def typed_sales(records: DataFrame, *kept: str) -> DataFrame:
    """Typed sales columns from the message struct ``record``, after the columns ``kept``.

    Text keys are kept as written (NaN gives NULL); ``qty`` is truncated
    toward zero; ``amount`` is a double with NaN and infinity as NULL. Each
    number is checked and converted in a step of its own, so it happens once.
    """
    field = lambda name: json_text(F.col("record")[name])
    texts = records.select(
        *kept, field("SKU").alias("sku"), field("Category").alias("category"), field("Qty").alias("qty"),
        field("Amount").alias("amount"), F.coalesce(field("ship-state"), field("Shipping State")).alias("ship_state"),
    )
    numbers = texts.withColumns({name: plain_number(F.col(name)) for name in ("qty", "amount")})
    return numbers.withColumns({"qty": F.col("qty").try_cast("int"), "amount": finite(F.col("amount"))})


def encode_sales_json(sales: DataFrame, *kept: str) -> DataFrame:
    """One UTF-8 JSON object per export row, in a binary ``value`` column after the columns ``kept``.

    Export columns are named by their CSV headers; ``line_no`` and
    ``fulfilment`` keep their own names. NULL and NaN become JSON ``null``
    (never a bare NaN), dates are written as yyyy-mm-dd, ``qty`` as an
    integer, ``amount`` as a number and ``b2b`` as a boolean.
    """
    header = dict(EXPORT_HEADERS)
    fields = []
    for name in [column for column in sales.columns if column not in kept]:
        value = F.col(f"`{name}`")
        if name == "amount":
            value = F.when(~F.isnan(value), value)
        fields.append(value.alias(header.get(name, name)))
    body = F.to_json(
        F.struct(*fields), {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"}
    )
    return sales.select(*kept, F.encode(body, "UTF-8").alias("value"))
