"""Packing tokenised documents into training sequences of a fixed length.

Documents are tokenised and cut where they are longer than a sequence. Only how
often each length occurs reaches the Spark driver, which is at most one number
per length. A vector best fit places all pieces of one length together there,
and a join carries the places back to the pieces.
"""

from __future__ import annotations

import json
from array import array
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salescope.llm.shared import one_at_a_time, stored


class Placement(NamedTuple):
    """Pieces ``from_rank`` to ``to_rank`` of one length, ``per_sequence`` to each sequence."""

    length: int
    from_rank: int
    to_rank: int
    per_sequence: int
    first_sequence: int
    used: int


class _Open:
    """Runs of sequences with equal room; a row of ``room`` is tokens, documents and attention cost."""

    def __init__(self) -> None:
        self.room = np.empty((64, 3), np.int64)
        self.first: list[int] = []
        self.size: list[int] = []

    def add(self, first: int, size: int, room: np.ndarray) -> None:
        if size and room[:2].min() > 0:
            if len(self.first) == len(self.room):
                self.room = np.concatenate([self.room, np.empty_like(self.room)])
            self.room[len(self.first)] = room
            self.first.append(first)
            self.size.append(size)

    def take(self, at: int) -> tuple[int, int, np.ndarray]:
        """Remove run ``at``; the last run moves to its place."""
        found = self.first[at], self.size[at], self.room[at].copy()
        last_first, last_size = self.first.pop(), self.size.pop()
        if at < len(self.first):
            self.first[at], self.size[at], self.room[at] = last_first, last_size, self.room[len(self.first)]
        return found


def best_fit(
    counts: Mapping[int, int],
    capacity: int,
    most_documents: int | None = None,
    most_attention: int | None = None,
    rule: str = "norm",
    weights: tuple[float, float, float] = (1.0, 1e-6, 1e-6),
) -> list[Placement]:
    """Place ``counts[length]`` pieces of every length into sequences of ``capacity`` tokens.

    A sequence has room for ``capacity`` tokens, ``most_documents`` pieces and an
    attention cost (sum of squared lengths) of ``most_attention``; None sets no
    limit of its own. The longest pieces go first, each to an open sequence
    where it fits in every respect. By the rule ``norm`` that is the sequence
    with the smallest weighted norm of the room left, by ``dot`` the one whose
    room has the largest weighted dot product with the piece. Room and piece
    count as shares of the three limits.

    Sequences with equal room are handled as one run, so the work depends on the
    number of lengths and not on the number of pieces.
    """
    if rule not in ("norm", "dot"):
        raise ValueError("rule is 'norm' or 'dot'")
    limits = np.array([capacity, most_documents or capacity, most_attention or capacity**2], np.int64)
    scale = np.array(weights) / limits.astype(np.float64) ** 2
    runs, made, placed = _Open(), 0, []
    for length in sorted(counts, reverse=True):
        piece = np.array([length, 1, length**2], np.int64)
        if length < 1 or (piece > limits).any():
            raise ValueError(f"a piece of {length} tokens does not fit into a sequence")
        rank, left = 0, int(counts[length])
        while left:
            room = runs.room[: len(runs.first)]
            fits = np.flatnonzero((room >= piece).all(axis=1))
            if len(fits):
                after = (room[fits] - piece).astype(np.float64)
                cost = after**2 @ scale if rule == "norm" else -(room[fits] * (piece * scale)).sum(axis=1)
                first, size, free = runs.take(int(fits[np.argmin(cost)]))
            else:
                first, free = made, limits.copy()
                size = -(-left // int((free // piece).min()))
                made += size
            each = int((free // piece).min())
            full = min(size, left // each)
            rest = min(left - full * each, each) if full < size else 0  # the last of them fill one sequence in part
            taken = full * each + rest
            placed.append(Placement(length, rank, rank + taken, each, first, int(limits[0] - free[0])))
            runs.add(first, full, free - each * piece)
            runs.add(first + full, int(rest > 0), free - rest * piece)
            runs.add(first + full + int(rest > 0), size - full - int(rest > 0), free)
            rank, left = rank + taken, left - taken
    return placed


#: How a byte-level tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable ones for themselves."""
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in plain]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


def byte_level_encoding(tokenizer: str) -> tiktoken.Encoding:
    """The serialised byte-level BPE tokenizer as a faster ``tiktoken`` encoding with the same ids.

    Its ids must be in the order of its merges. Special tokens written in a text
    are ordinary text.
    """
    rules = json.loads(tokenizer)
    vocabulary, letters = rules["model"]["vocab"], _byte_letters()
    special = {token["content"] for token in rules["added_tokens"]}
    pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in rules["model"]["merges"])
    merged = [vocabulary["".join(pair)] for pair in pairs]
    if merged != sorted(merged) or rules["normalizer"] or rules["pre_tokenizer"].get("add_prefix_space"):
        raise ValueError("not a plain byte-level BPE tokenizer with ids in the order of its merges")
    ranks = {bytes(map(letters.__getitem__, token)): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("documents", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def check_ids(tokenizer: str, texts: Iterable[str]) -> None:
    """Raise unless ``byte_level_encoding`` gives the ids that the tokenizers library gives."""
    original, encoding = Tokenizer.from_str(tokenizer), byte_level_encoding(tokenizer)
    original.encode_special_tokens = True
    for text in texts:
        if original.encode(text, add_special_tokens=False).ids != encoding.encode_ordinary(text):
            raise ValueError(f"ids differ from the tokenizers library on {text[:80]!r}")


def _pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Every document's pieces with their ids, numbered by task and length."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task, seen = byte_level_encoding(shared.value), TaskContext.get().partitionId(), Counter()
        names = ["doc_id", "piece", "start", "length", "token_ids", "task", "nth"]
        for batch in one_at_a_time(batches):
            rows: list[tuple] = []
            held = 0
            for at, text in enumerate(batch.column("text")):
                ids = array("I", encoding.encode_ordinary(text.as_py() or ""))
                ids.append(end_id)
                start, stop = 0, (len(ids) - 1) % capacity + 1
                for piece in range(-(-len(ids) // capacity)):
                    length = stop - start
                    rows.append((at, piece, start, length, ids[start:stop].tobytes(), task, seen[length]))
                    seen[length] += 1
                    start, stop = stop, stop + capacity
                held += len(ids)
                if held > 1 << 20 or at + 1 == batch.num_rows:
                    first, *rest = zip(*rows)
                    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
                    columns = [pa.array(column, kind) for column, kind in zip(rest, kinds)]
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(first)), *columns], names=names)
                    rows, held = [], 0

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, token_ids binary, task int, nth long"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 1024,
    end_id: int = 2,
    most_documents: int | None = None,
    most_attention: int | None = None,
    keep_ids: bool = True,
    checked_rows: int = 100,
) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    ``docs`` has ``doc_id, text``; other columns are ignored. A document is the
    ids of its whole text followed by ``end_id``. One longer than a sequence is
    cut so that all its pieces but the first are full. ``best_fit`` places the
    pieces under all three limits.

    Returns one row per piece: ``doc_id, piece, start`` (tokens of the document
    before it), ``length, ids_crc32, sequence_id, offset`` (its place in the
    sequence, without gaps), and with ``keep_ids`` its ``token_ids`` as
    little-endian unsigned 32-bit numbers. A null or empty text is the single
    token ``end_id``. Rows that occur twice or lack an id are packed like any
    other. An empty table gives no rows.

    The ids of the first ``checked_rows`` texts are compared with those of the
    tokenizers library; a difference raises.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = file.read()
    texts = docs.select("doc_id", "text")
    check_ids(tokenizer, [row.text for row in texts.select("text").filter("text is not null").limit(checked_rows).collect()])
    found = _pieces(texts, tokenizer, capacity, end_id).withColumn("ids_crc32", F.crc32("token_ids"))
    pieces = stored(found if keep_ids else found.drop("token_ids"), "pieces")

    # Ranks among the pieces of one length: those of earlier tasks come first.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    per_task = stored(pieces.groupBy("length", "task").agg(F.count("*").alias("rows")), "lengths")
    counts = {row.length: row.rows for row in per_task.groupBy("length").agg(F.sum("rows").alias("rows")).collect()}
    before = per_task.select("length", "task", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    places = docs.sparkSession.createDataFrame(
        best_fit(counts, capacity, most_documents, most_attention),
        "length long, from_rank long, to_rank long, per_sequence long, first_sequence long, used long",
    )
    place = F.col("rank") - F.col("from_rank")
    return (
        pieces.join(before, ["length", "task"])
        .withColumn("rank", F.col("before") + F.col("nth"))
        .join(F.broadcast(places), "length").filter("rank >= from_rank and rank < to_rank")
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(place / F.col("per_sequence")))
        .withColumn("offset", F.col("used") + place % F.col("per_sequence") * F.col("length"))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", *(["token_ids"] if keep_ids else []))
    )
