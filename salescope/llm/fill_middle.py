"""Fill-in-the-middle training texts: a document's middle moves behind its suffix.

Cuts fall only between units, which are runs of ASCII letters and single other
characters. All places where a text may be cut form a compressed set, from which
the cuts are selected by rank.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Markers before the prefix, the suffix and the middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

_BLOCK = 1 << 16


class _Array:
    """Members one by one, two bytes each; for few members."""

    def __init__(self, members: np.ndarray):
        self.members = members.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.members[rank])


class _Runs:
    """First member and rank of each run of adjacent members; for long runs."""

    def __init__(self, members: np.ndarray, starts: np.ndarray):
        self.first = members[starts].astype(np.uint16)
        self.ranks = starts.astype(np.uint16)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.ranks, rank, "right")) - 1
        return int(self.first[run]) + rank - int(self.ranks[run])


class _Bitmap:
    """One bit for every possible member; for many members without long runs."""

    def __init__(self, within: np.ndarray):
        bits = np.zeros(_BLOCK, bool)
        bits[: len(within)] = within
        self.words = np.packbits(bits, bitorder="little").view("<u8")
        self.ranks = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)

    def select(self, rank: int) -> int:
        word = int(np.searchsorted(self.ranks, rank, "right"))
        bits = np.unpackbits(self.words[word : word + 1].view(np.uint8), bitorder="little")
        before = int(self.ranks[word - 1]) if word else 0
        return word * 64 + int(np.flatnonzero(bits)[rank - before])


class OffsetSet:
    """A set of offsets in blocks of 65,536, each held in the smallest of three containers."""

    def __init__(self, within: np.ndarray):
        """``within[i]`` says whether offset ``i`` belongs to the set."""
        self.blocks: list[_Array | _Runs | _Bitmap] = []
        sizes = []
        for at in range(0, len(within), _BLOCK):
            part = within[at : at + _BLOCK]
            members = np.flatnonzero(part)
            starts = np.flatnonzero(np.diff(members, prepend=-2) > 1)
            self.blocks.append(
                _Bitmap(part) if min(2 * len(members), 4 * len(starts)) > _BLOCK // 8
                else _Runs(members, starts) if 2 * len(starts) < len(members)
                else _Array(members)
            )
            sizes.append(len(members))
        self.ranks = np.cumsum(sizes, dtype=np.int64)

    def __len__(self) -> int:
        return int(self.ranks[-1]) if len(self.ranks) else 0

    def select(self, rank: int) -> int:
        """The member with ``rank`` smaller ones."""
        if not 0 <= rank < len(self):
            raise IndexError(rank)
        block = int(np.searchsorted(self.ranks, rank, "right"))
        return block * _BLOCK + self.blocks[block].select(rank - (int(self.ranks[block - 1]) if block else 0))


def cut_places(text: str) -> OffsetSet:
    """Offsets in code points where a unit ends, and 0."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = ((points | 32) - 97) < 26
    within = np.ones(len(points) + 1, bool)
    within[1:-1] = ~(letter[1:] & letter[:-1])
    return OffsetSet(within)


def _select_cuts(texts: pa.Array, one: pa.Array, other: pa.Array) -> pa.Array:
    """Units of each text and the offsets of two cuts, whose ranks are ``one`` and ``other`` modulo their number."""
    found = []
    for text, a, b in zip(texts, one.to_pylist(), other.to_pylist()):
        places = cut_places(text.as_py())
        low, high = sorted((a % len(places), b % len(places)))
        found.append((len(places) - 1, places.select(low), places.select(high)))
    columns = zip(*found) if found else ([], [], [])
    return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], ["units", "first", "second"])


def _after(text: Column, places: Column) -> Column:
    return F.substring(text, places + 1, F.lit(2**31 - 1))


def fill_in_middle(docs: DataFrame, seed: int = 1, moved_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """Move the middle of most documents behind their suffix.

    ``docs`` has ``doc_id, text``; other columns are ignored. ``seed`` and the id
    decide where a text is cut, whether it changes at all (``moved_percent`` of
    all) and whether the suffix leads (``suffix_first_percent`` of those).

    Returns one row per row of ``docs``: ``doc_id, n`` (units of the text),
    ``form, prefix_chars, middle_chars, output``. The form ``psm`` gives
    ``<P>prefix<S>suffix<M>middle``, ``spm`` gives ``<S>suffix<P>prefix<M>middle``
    and ``plain`` the text itself, without lengths. A text that is empty or has
    one of the markers in it stays plain, so ``restored`` always gives the text
    back. A null text counts as empty, a null id as an empty one. Rows that
    occur twice are treated alike.
    """
    cuts = F.arrow_udf(_select_cuts, "units long, first long, second long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    number = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    text, first, second = F.col("text"), F.col("cut.first"), F.col("cut.second")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    prefix, suffix = F.substring(text, F.lit(1), first), _after(text, second)
    middle = F.substring(text, first + 1, second - first)
    moved = F.col("form") != "plain"
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .select("doc_id", "text", cuts("text", number[0], number[1]).alias("cut"))
        .withColumn(
            "form",
            F.when((text == "") | marked | (number[2] % 100 >= moved_percent), "plain")
            .when(number[3] % 100 < suffix_first_percent, "spm").otherwise("psm"),
        )
        .select(
            "doc_id", F.col("cut.units").alias("n"), "form",
            F.when(moved, first).alias("prefix_chars"), F.when(moved, second - first).alias("middle_chars"),
            F.when(F.col("form") == "plain", text)
            .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
            .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
            .alias("output"),
        )
    )


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form alone."""
    body = _after(output, F.lit(len(PREFIX)))
    marker = F.when(form == "psm", F.lit(SUFFIX)).otherwise(F.lit(PREFIX))
    one, rest = F.split_part(body, marker, F.lit(1)), F.split_part(body, marker, F.lit(2))
    other, middle = F.split_part(rest, F.lit(MIDDLE), F.lit(1)), F.split_part(rest, F.lit(MIDDLE), F.lit(2))
    return (
        F.when(form == "plain", output)
        .when(form == "psm", F.concat(one, middle, other)).otherwise(F.concat(other, middle, one))
    )
