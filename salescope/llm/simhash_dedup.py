"""Near-duplicate documents by SimHash fingerprints and pivot distance tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.components import connected_components
from salescope.llm.shared import merge_labels, one_at_a_time, stored, text_bytes, whole_groups

BITS = 64


def fingerprint(text: bytes, shingle: int = 4) -> int:
    """SimHash of ``text``: a bit is 1 if more than half of the shingles' hashes have it.

    Shingles are runs of ``shingle`` words, repeats included, joined by a
    space; a shorter text is one shingle. A text without words gives 0.
    """
    words = text.lower().split()  # bytes: A-Z and ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    span = min(shingle, len(words)) - 1
    starts = (ends - sizes)[: len(words) - span].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends[span:].tolist())], "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        part = hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """``doc_id`` and the signed 64-bit ``fingerprint`` of every whole ``text``."""

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_at_a_time(batches):
            bits = np.array([fingerprint(text, shingle) for text in text_bytes(batch.column("text"))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(bits.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    return docs.select("doc_id", "text").mapInArrow(hashed, "doc_id long, fingerprint long")


def _keep_masks(distance: int, parts: int) -> list[int]:
    """Masks of ``parts - distance`` of the parts that 64 bits are cut into.

    Fingerprints at most ``distance`` bits apart agree on one of them.
    """
    edges = [BITS * part // parts for part in range(parts + 1)]
    whole = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    masks = [sum(kept) for kept in combinations(whole, parts - distance)]
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def close_pairs(
    cells: np.ndarray, bits: np.ndarray, distance: int, pivots: np.ndarray, pairs: int = 1 << 21
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of the same cell at most ``distance`` bits apart, in blocks.

    ``table[i, k]`` is the distance of fingerprint ``i`` to pivot ``k``. By the
    triangle inequality close fingerprints differ by at most ``distance`` in
    every column, so rows are ordered by the first column, only rows in its
    range are paired, and the other columns discard most pairs before the rest
    is verified.
    """
    table = np.bitwise_count(bits[:, None] ^ pivots).astype(np.int16)
    place = np.unique(cells, return_inverse=True)[1] * (2 * BITS + 2 * distance) + table[:, 0]
    order = np.argsort(place, kind="stable")
    place, table, bits = place[order], table[order], bits[order]
    partners = np.searchsorted(place, place + distance, side="right") - np.arange(len(place)) - 1
    total = np.concatenate([[0], np.cumsum(partners)])
    for low in range(0, int(total[-1]), pairs):
        nth = np.arange(low, min(low + pairs, int(total[-1])))
        left = np.searchsorted(total, nth, side="right") - 1
        right = left + 1 + nth - total[left]
        for column in table.T[1:]:
            near = np.abs(column[left] - column[right]) <= distance
            left, right = left[near], right[near]
        near = np.bitwise_count(bits[left] ^ bits[right]) <= distance
        yield order[left[near]], order[right[near]]


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = 4,
    distance: int = 4,
    parts: int = 6,
    n_pivots: int = 24,
    group_rows: int = 2048,
) -> DataFrame:
    """Components of documents whose fingerprints differ in at most ``distance`` bits.

    Equal fingerprints collapse to their smallest document first. Distinct ones
    meet where they agree on ``parts - distance`` of ``parts`` bit ranges; every
    close pair does at least once, so no link is lost. In a group, distances to
    ``n_pivots`` reference fingerprints discard pairs and the survivors are
    verified. A group above ``group_rows`` is cut into blocks, and each pair of
    blocks is a task's work of its own, so memory is bounded. Groups give one
    edge per fingerprint and not their pairs. For billions of fingerprints raise
    ``parts``, which makes groups smaller and more numerous.

    Returns ``doc_id, fingerprint`` (16 lower-case hex digits) and
    ``component_id``, the smallest id reachable over links, one row per row of
    ``docs``. Null, empty and blank texts have fingerprint zero and are linked
    like any other. A row without id returns with ``component_id`` null and
    links nothing. Repeated rows return as often as they came.
    """
    texts = docs.select(
        docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text")
    )
    prints = stored(fingerprints(texts, shingle), "fingerprints")
    distinct = (
        prints.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    )
    distinct = stored(distinct, "fingerprints")
    keys = F.array(*(
        F.xxhash64(F.lit(number), F.col("fingerprint").bitwiseAND(F.lit(mask)))
        for number, mask in enumerate(_keep_masks(distance, parts))
    ))
    keyed = distinct.select("fingerprint", "first", F.explode(keys).alias("key"))
    blocks = (
        keyed.groupBy("key").agg(F.count("*").alias("size")).filter("size > 1")
        .select("key", F.ceil(F.col("size") / group_rows).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("fingerprint", "key"), F.col("blocks")).cast("int")
    cells = (
        keyed.join(blocks, "key")
        .select("fingerprint", "first", "key", block.alias("block"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("fingerprint", "first", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("cell"))
        .repartition("cell").sortWithinPartitions("cell")
    )
    pivots = np.random.default_rng(64).integers(0, 2**64, n_pivots, np.uint64, endpoint=False)

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "cell", 10_000):
            first = table.column("first").to_numpy()
            bits = table.column("fingerprint").to_numpy().view(np.uint64)
            labels = np.arange(len(first))
            for left, right in close_pairs(table.column("cell").to_numpy(), bits, distance, pivots):
                labels = merge_labels(labels, left, right)
            tied = np.flatnonzero(labels != np.arange(len(labels)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(first[tied]), pa.array(first[labels[tied]])], names=["a", "b"]
            )

    groups = connected_components(cells.mapInArrow(link, "a long, b long"))
    return (
        prints.join(
            distinct.join(groups, F.col("first") == F.col("node"), "left")
            .select("fingerprint", F.coalesce("component", "first").alias("component_id")),
            "fingerprint", "left",
        )
        .select(
            "doc_id",
            F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
            F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"),
        )
    )
