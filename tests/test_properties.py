"""Totals against a brute-force computation over generated dirty rows."""

from __future__ import annotations

import math
from collections import defaultdict
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from salescope.operators.columns import canonical_sales
from salescope.operators.totals import four_totals

KEYS = st.sampled_from([None, "", "A-1", "a-1", "A-1 ", "007", "B"])
AMOUNTS = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.integers(min_value=-10_000_000, max_value=10_000_000).map(lambda c: c / 100),
)
ROWS = st.lists(
    st.tuples(KEYS, KEYS, st.one_of(st.none(), st.integers(-5, 400)), AMOUNTS, KEYS), max_size=40
)


def brute_force(rows):
    groups = defaultdict(list)
    for sku, category, qty, amount, state in rows:
        groups[("qty_by_sku", sku)].append(("qty", qty))
        groups[("revenue_by_sku", sku)].append(("amount", amount))
        groups[("sales_by_category", category)].append(("amount", amount))
        groups[("orders_by_state", state)].append(("row", 1))
    out = set()
    for (result, key), values in groups.items():
        if result == "orders_by_state":
            total = float(len(values))
        elif result == "qty_by_sku":
            usable = [v for _, v in values if v is not None]
            total = float(sum(usable)) if usable else None
        else:
            usable = [Decimal(repr(v)) for _, v in values if v is not None and not math.isnan(v)]
            total = float(sum(usable)) if usable else None
        out.add((result, key, total))
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, partitions=st.integers(1, 5))
def test_four_totals_match_brute_force(spark, rows, partitions):
    df = spark.createDataFrame(
        rows, "sku STRING, category STRING, qty INT, amount DOUBLE, ship_state STRING"
    ).repartition(partitions)
    got = {tuple(r) for r in four_totals(canonical_sales(df)).collect()}
    assert got == brute_force(rows)


MERGE_KEYS = st.sampled_from([None, "", "a", "A", "a ", "b", "c", "007"])
TABLE = st.dictionaries(MERGE_KEYS, st.one_of(st.none(), st.integers(-1000, 1000)), max_size=8)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(target=TABLE, updates=TABLE)
def test_merge_matches_dictionary_update(spark, target, updates):
    from salescope.operators.merge import merge_by_key

    schema = "sku STRING, total_qty BIGINT"
    t = spark.createDataFrame(list(target.items()), schema)
    u = spark.createDataFrame(list(updates.items()), schema)
    merged = merge_by_key(t, u, ["sku"])
    rows = [tuple(r) for r in merged.collect()]
    assert len(rows) == len({k for k, _ in rows})
    assert dict(rows) == {**target, **updates}
    again = merge_by_key(merged, u, ["sku"])
    assert sorted(map(tuple, again.collect()), key=str) == sorted(rows, key=str)


TEXT = st.one_of(st.none(), st.just(float("nan")), st.text(min_size=0, max_size=6))
NUMBER = st.one_of(
    st.none(),
    st.just(float("nan")),
    st.just(float("inf")),
    st.integers(-1000, 1000),
    st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda v: round(v, 2)),
    st.integers(-1000, 1000).map(lambda v: f"{v / 4}"),
    st.sampled_from(["abc", "", " 7", "2.0", "-2.9", "1e2"]),
)
MESSAGE = st.one_of(
    st.fixed_dictionaries(
        {"SKU": TEXT, "Category": TEXT, "Qty": NUMBER, "Amount": NUMBER, "ship-state": TEXT},
        optional={"Extra": st.booleans()},
    ),
    st.just("{broken"),
)


def encode(message):
    """JSON as a pandas-based producer writes it: a missing value is a bare NaN."""
    import json

    if isinstance(message, str):
        return message
    return json.dumps({k: (float("nan") if v is None else v) for k, v in message.items()})


def expected_row(payload):
    import json

    try:
        record = json.loads(payload)
    except ValueError:
        return (None, None, None, None, None)

    def text(v):
        return v if isinstance(v, str) else None

    def number(v):
        if isinstance(v, bool) or v is None:
            return None
        try:
            value = float(v)
        except (TypeError, ValueError):
            return None
        return value if math.isfinite(value) else None

    qty = number(record.get("Qty"))
    qty = int(qty) if qty is not None and abs(qty) < 2**31 else None
    return (
        text(record.get("SKU")),
        text(record.get("Category")),
        qty,
        number(record.get("Amount")),
        text(record.get("ship-state")),
    )


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(messages=st.lists(MESSAGE, max_size=25))
def test_parsing_matches_python_json(spark, messages):
    from salescope.sources.messages import parse_messages

    payloads = [encode(m) for m in messages]
    df = spark.createDataFrame(
        [(0, i, p.encode("utf-8")) for i, p in enumerate(payloads)],
        "msg_partition INT, msg_offset BIGINT, payload BINARY",
    )
    got = [tuple(r)[2:] for r in parse_messages(df).orderBy("msg_offset").collect()]
    assert got == [expected_row(p) for p in payloads]


CELL = st.text(alphabet=st.sampled_from(list('aZ0 ,"\n-é')), max_size=6)
CSV_ROW = st.tuples(
    CELL,
    CELL,
    st.one_of(st.none(), st.integers(-5, 400)),
    st.one_of(st.none(), st.integers(-100_000, 100_000).map(lambda c: c / 100)),
    CELL,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(CSV_ROW, max_size=20), state_header=st.sampled_from(["ship-state", "Shipping State"]))
def test_csv_round_trip(spark, tmp_path_factory, rows, state_header):
    import csv

    from salescope.sources.csv import read_sales_csv

    folder = tmp_path_factory.mktemp("export")
    with open(folder / "export.csv", "w", newline="", encoding="utf-8") as out:
        writer = csv.writer(out, quoting=csv.QUOTE_MINIMAL, lineterminator="\n")
        writer.writerow(["SKU", "Category", "Qty", "Amount", state_header])
        for sku, category, qty, amount, state in rows:
            writer.writerow([sku, category, "" if qty is None else qty, "" if amount is None else amount, state])
    got = [tuple(r) for r in read_sales_csv(spark, str(folder / "export.csv")).collect()]
    expected = [(s or None, c or None, q, a, st_ or None) for s, c, q, a, st_ in rows]
    assert got == expected
