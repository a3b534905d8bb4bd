"""Repair of damaged conversations at the least cost.

A sound conversation is empty, or has an optional system turn followed by pairs
of a user and an assistant turn. Every row may be kept, given another role or
deleted, and turns may be inserted anywhere. The cheapest edits come from a
dynamic program over the rows that keeps its costs only at checkpoints, so a
task holds about the square root of a conversation's rows, whatever its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

#: White space that makes a turn blank.
_SPACE = " \t\n\x0b\x0c\r"

# Where a repaired conversation stands: nothing yet, after a system, user or assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
# A row's code is the kind of its role plus four times its fault.
_KINDS = (_SYSTEM, _USER, _ASSISTANT, None)
#: Kinds that may follow each other: system and user, user and assistant, assistant and user.
_ALLOWED = {(0, 1), (1, 2), (2, 1)}
_SOUND, _TRUNCATED, _BLANK, _DUPLICATE = range(4)
_REROLE, _DELETE, _INSERT = 2, 3, 2

Costs = tuple[int, int, int, int]
#: Costs after the last row: a conversation may end where it began or after an assistant turn.
_END: Costs = (0, 2 * _INSERT, _INSERT, 0)


def _following(state: int) -> int:
    """The turn that may be inserted, or take the place of a row, after ``state``."""
    return _ASSISTANT if state == _USER else _USER


def _ways(after: Costs, code: int, state: int) -> list[tuple[int, str, int]]:
    """Cost, initial and next state of every way to use up a row."""
    kind, fault = _KINDS[code % 4], code // 4
    ways = [(_DELETE + after[state], "D", state)]
    if fault < _BLANK:
        extra = int(fault == _TRUNCATED)
        if kind == _following(state) or (kind == _SYSTEM and state == _START):
            ways.append((extra + after[kind], "K", kind))
        ways.append((_REROLE + extra + after[_following(state)], "R", _following(state)))
    return ways


@cache
def _with_inserts(after: Costs, code: int) -> Costs:
    """Least cost from each state on, with a row still to come and turns inserted before it."""
    least = [min(_ways(after, code, state))[0] for state in range(4)]
    for _ in range(2):
        least = [min(cost, _INSERT + least[_following(state)]) for state, cost in enumerate(least)]
    return tuple(least)


@cache
def _before(after: Costs, code: int) -> Costs:
    """Costs before a row from those after it, less their smallest; so few differ that results are kept."""
    least = _with_inserts(after, code)
    return tuple(cost - min(least) for cost in least)


@cache
def _edits(after: Costs, code: int | None, state: int) -> tuple[str, tuple[str | None, ...], int, int]:
    """The first of the cheapest edits up to and with one row, or after the last one (``code`` None).

    Gives their initials, the role that each one leaves (None: the row's own),
    the next state and the cost.
    """
    initials, roles, cost = "", [], 0
    while True:
        if code is None:
            if not _END[state]:
                return initials, tuple(roles), state, cost
            ways = []
        else:
            least = _with_inserts(after, code)
            ways = [(initial, to, total - after[to]) for total, initial, to in _ways(after, code, state) if total == least[state]]
        to = _following(state)
        if code is None or least[state] == _INSERT + least[to]:
            ways.append(("I", to, _INSERT))
        initial, to, paid = min(ways)
        initials, cost = initials + initial, cost + paid
        roles.append(None if initial in "DK" else "assistant" if to == _ASSISTANT else "user")
        state = to
        if initial != "I":
            return initials, tuple(roles), state, cost


def checkpoints(codes: Iterable[int], spacing: int = 16) -> tuple[list[Costs], int, int]:
    """Costs after every ``spacing`` rows from the end, for codes given last row first.

    The spacing doubles whenever there are more than twice as many costs. Returns
    the costs, the final spacing and the number of rows.
    """
    costs, kept, rows = _END, [_END], 0
    for code in codes:
        costs, rows = _before(costs, code), rows + 1
        if rows % spacing == 0:
            kept.append(costs)
            if len(kept) > 2 * spacing:
                kept, spacing = kept[::2], 2 * spacing
    return kept, spacing, rows


def walk(rows: Iterator[tuple], kept: list[Costs], spacing: int, left: int) -> Iterator[tuple]:
    """Edits of every row in order, as ``initials, roles, cost, row``; the last ones have no row.

    The first field of a row is its code. Costs between two checkpoints are
    worked out again, block by block.
    """
    state = _START
    while left:
        blocks = (left - 1) // spacing
        block = list(islice(rows, left - blocks * spacing))
        costs = [kept[blocks]]
        for row in block[:0:-1]:
            costs.append(_before(costs[-1], row[0]))
        for row in block:
            initials, roles, state, cost = _edits(costs.pop(), row[0], state)
            yield initials, roles, cost, row
        left = blocks * spacing
    initials, roles, state, cost = _edits(_END, None, state)
    yield initials, roles, cost, None


def _both_ways(turns: DataFrame) -> DataFrame:
    """Every conversation within one task: its codes from the end, then its rows from the start."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    trimmed = F.rtrim(F.col("text"), F.lit(_SPACE))
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    kind = F.substring("role", 1, 1)
    kind = F.when(kind == "s", 0).when(kind == "u", 1).when(kind == "a", 2).otherwise(3)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place")) > 1
    fault = (
        F.when(trimmed == "", _BLANK).when(seen, _DUPLICATE)
        .when(F.substring(trimmed, -1, 1).isin(".", "!", "?"), _SOUND).otherwise(_TRUNCATED)
    )
    rows = (
        turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).repartition("conv_id")
        .withColumn("place", F.row_number().over(Window.partitionBy("conv_id").orderBy(*order)))
        .withColumn("code", (kind + 4 * fault).cast("int"))
    )
    forwards = F.col("step") > 0
    return (
        rows.select("*", F.explode(F.array(-F.col("place"), "place")).alias("step"))
        .sortWithinPartitions("conv_id", "step")
        .select("conv_id", forwards.alias("forwards"), "code", "turn", *[F.when(forwards, F.col(c)).alias(c) for c in ("role", "text")])
    )


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation's id and its ``walk``, which must be used up before the next one."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for (conversation, forwards), group in groupby(rows, itemgetter(0, 1)):
        if forwards:
            yield conversation, walk((row[2:] for row in group), *found)
        else:
            found = checkpoints(row[2] for row in group)


def _batches(schema: pa.Schema, rows: Iterable[tuple], characters: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(value) for value in row if isinstance(value, str))
        if size > characters:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _through(turns: DataFrame, make: Callable[[Iterable[pa.RecordBatch]], Iterator[tuple]], columns: str) -> DataFrame:
    kind = turns.schema["conv_id"].dataType.simpleString()
    schema = turns.sparkSession.createDataFrame([], f"conv_id {kind}, {columns}").schema
    arrow = to_arrow_schema(schema)
    return _both_ways(turns).mapInArrow(lambda batches: _batches(arrow, make(batches)), schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The turns of every conversation after its cheapest repair.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. The
    rows of a conversation are taken by ``turn``, nulls first, ties by role and
    text. A null role or text counts as empty. Blank turns and those whose role
    and text occurred before must go; deleting costs 3, another role 2, inserting
    an empty turn 2, and 1 more is due for each turn left that does not end with
    ".", "!" or "?". Of equally cheap repairs the one with the alphabetically
    first edits is taken. Roles count by their initial.

    Returns ``conv_id, position`` (from 0), ``turn`` (null if inserted), ``role,
    text, edit`` (keep, rerole or insert). Conversations without a turn left do
    not appear, and an empty table gives no rows.
    """
    names = {"K": "keep", "R": "rerole", "I": "insert"}

    def repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, steps in _repaired(batches):
            position = 0
            for initials, roles, _, row in steps:
                for initial, role in zip(initials, roles):
                    if initial == "I":
                        yield conversation, position, None, role, "", names[initial]
                    elif initial != "D":
                        yield conversation, position, row[1], role or row[2], row[3], names[initial]
                    position += initial != "D"

    return _through(turns, repaired, "position long, turn long, role string, text string, edit string")


def report_repairs(turns: DataFrame) -> DataFrame:
    """What ``repair_conversations`` finds and does, one row per conversation.

    Returns ``conv_id, gaps`` (turn numbers missing between the first and the
    last), ``blank, duplicate, truncated`` (turns by their first fault),
    ``illegal`` (neighbours whose roles may not follow each other), ``cost, audit``
    (initials of keep, rerole, delete and insert in order) and
    ``repaired_sha256`` (of the repaired ``role:text`` lines).
    """

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for conversation, steps in _repaired(batches):
            faults, illegal, total, audit, digest = [0] * 4, 0, 0, [], hashlib.sha256()
            first = last = before = None
            numbers, between = 0, b""
            for initials, roles, cost, row in steps:
                total += cost
                audit.append(initials)
                if row is not None:
                    code, turn = row[:2]
                    faults[code // 4] += 1
                    illegal += before is not None and (before, code % 4) not in _ALLOWED
                    before = code % 4
                    if turn is not None and turn != last:
                        first, last, numbers = turn if first is None else first, turn, numbers + 1
                for initial, role in zip(initials, roles):
                    if initial != "D":
                        line = f"{role}:" if initial == "I" else f"{role or row[2]}:{row[3]}"
                        digest.update(between + line.encode())
                        between = b"\n"
            gaps = last - first + 1 - numbers if numbers else 0
            yield (
                conversation, gaps, faults[_BLANK], faults[_DUPLICATE], faults[_TRUNCATED], illegal, total,
                "".join(audit), digest.hexdigest(),
            )

    return _through(
        turns, report,
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string",
    )
