"""Remove repeated passages: every byte string of a minimum length stays only where it comes first."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.llm.shared import stored, text_bytes, whole_groups

#: Bytes hashed at once; a hash's low bits hold a place within them.
CHUNK = 1 << 20
_rng = np.random.default_rng(100)
_BYTE = _rng.integers(0, 2**64, 256, np.uint64, endpoint=False)
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2**64)


def _powers(base: int) -> np.ndarray:
    line = np.full(CHUNK + 1, base, np.uint64)
    line[0] = 1
    return np.cumprod(line, dtype=np.uint64)


_UP, _DOWN = _powers(_BASE), _powers(_BACK)


def _mix(values: np.ndarray) -> np.ndarray:
    values = values ^ (values >> np.uint64(32))
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(29)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def stretches(line: np.ndarray, room: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, ...]:
    """Cut the strings of ``length`` bytes in ``line`` into stretches that share an anchor.

    The anchor of a string is the ``gram`` bytes in it with the smallest hash,
    the leftmost of equals, so equal strings have equal anchors wherever they
    stand. ``room[i]`` is the number of bytes from ``i`` to the end of its text.
    Returns for each stretch: hash of the anchor, hash of all its bytes, first
    start, number of starts, and place of the anchor behind the first start.
    """
    if len(line) < length:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[line] * _UP[: len(line)], dtype=np.uint64)])
    count = len(line) - gram + 1
    hashed = _mix((sums[gram:] - sums[:-gram]) * _DOWN[:count])
    least = hashed & ~np.uint64(CHUNK - 1) | np.arange(count, dtype=np.uint64)
    width, span = length - gram + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if span < width:
        least = np.minimum(least[: -(width - span)], least[width - span :])
    anchor = (least & np.uint64(CHUNK - 1)).astype(np.int64)
    fits = room[: len(anchor)] >= length
    begins = np.flatnonzero(fits & np.r_[True, (anchor[1:] != anchor[:-1]) | ~fits[:-1]])
    ends = np.flatnonzero(fits & np.r_[(anchor[1:] != anchor[:-1]) | ~fits[1:], True]) + 1
    content = _mix((sums[ends - 1 + length] - sums[begins]) * _DOWN[begins])
    return hashed[anchor[begins]].view(np.int64), content.view(np.int64), begins, ends - begins, anchor[begins] - begins


def _first_of_each(keys: list[np.ndarray], doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order by ``keys``, then place in the corpus, and whether each row is the first with its keys."""
    order = np.lexsort([start, doc, *reversed(keys)])
    first = np.zeros(len(order), bool)
    first[:1] = True
    for key in keys:
        first[1:] |= key[order][1:] != key[order][:-1]
    return order, first


def suffix_order(line: np.ndarray, region: np.ndarray, left: np.ndarray) -> np.ndarray:
    """Suffix array of regions that end in a 0 each; ends compare by their order.

    Prefix ranks of eight bytes are joined into ranks of longer prefixes until
    all differ. ``left[i]`` is the number of bytes
    before the end of the region that ``i`` lies in.
    """
    size, regions = len(line), int(region[-1]) + 1
    padded = np.concatenate([line, np.zeros(8, line.dtype)]).astype(np.uint64)
    value = np.zeros(size, np.uint64)
    for step in range(8):
        value = value << np.uint64(8) | np.where(left >= step, padded[step : step + size], 0)
    rank, depth = np.unique(value, return_inverse=True)[1].astype(np.int64), 8
    bits = (regions + size).bit_length()
    joined = max(2, 63 // bits)  # ranks that fit one key
    while True:
        key = rank
        for step in range(depth, joined * depth, depth):
            inside = left >= step
            next_rank = np.where(inside, regions + rank[np.where(inside, np.arange(size) + step, 0)], region)
            key = key << bits | next_rank
        order = np.argsort(key)
        ordered = key[order]
        fresh = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if fresh[-1] == size - 1:
            return order
        rank = np.empty(size, np.int64)
        rank[order] = fresh
        depth *= joined


def long_prefixes(line: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Rows of the suffix array that share at least ``length`` bytes with the row before.

    Breadth-first backward extension on the Burrows-Wheeler transform. Rows
    that differ at once bound the first intervals. Two neighbouring
    occurrences of a byte in the transform lead to neighbouring rows one byte
    longer, whose common prefix is found in the round after a bound first
    falls between the two. Prefix lengths so come out in increasing order, and
    the search stops at ``length``: what is still open then is long enough.
    """
    before = line[order - 1]  # the transform; a region's first byte is preceded by an end
    by_byte = np.argsort(before, kind="stable")  # row i of the suffix array extends row by_byte[i]
    same = before[by_byte][1:] == before[by_byte][:-1]
    same &= before[by_byte][1:] != 0  # ends all differ
    open_rows = np.flatnonzero(same) + 1
    bound = np.ones(len(order), bool)
    bound[open_rows] = False
    low, high = by_byte[open_rows - 1], by_byte[open_rows]
    for _ in range(length - 1):
        passed = np.cumsum(bound, dtype=np.int32)
        parted = passed[high] > passed[low]
        if not parted.any():
            break
        bound[open_rows[parted]] = True
        open_rows, low, high = open_rows[~parted], low[~parted], high[~parted]
    return open_rows


def repeated_starts(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts (piece, place) of strings of ``length`` bytes that also start earlier in ``pieces``."""
    sizes = np.array([len(piece) + 1 for piece in pieces], np.int64)
    # Bytes move up by one, so that 0 can only be an end; UTF-8 has no 255.
    line = np.frombuffer(b"\xff".join([*pieces, b""]), np.uint8) + np.uint8(1)
    region = np.repeat(np.arange(len(pieces)), sizes)
    starts = np.cumsum(sizes) - sizes
    left = (starts + sizes - 1)[region] - np.arange(len(line))
    order = suffix_order(line, region, left)
    shared = np.zeros(len(order), bool)
    shared[long_prefixes(line, order, length)] = True
    groups = np.flatnonzero(~shared)
    earliest = np.minimum.reduceat(order, groups)
    later = np.sort(order[order != np.repeat(earliest, np.diff(np.append(groups, len(order))))])
    return region[later], later - starts[region[later]]


_STRETCH = "anchor long, content long, doc_id long, start long, starts int, at int, repeated boolean"


def _table(columns: list[np.ndarray], repeated: bool) -> pa.RecordBatch:
    size = len(columns[0])
    kinds = [np.int64] * 4 + [np.int32] * 2
    return pa.RecordBatch.from_arrays(
        [*(pa.array(column.astype(kind, copy=False)) for column, kind in zip(columns, kinds)),
         pa.array(np.full(size, repeated))],
        names=["anchor", "content", "doc_id", "start", "starts", "at", "repeated"],
    )


def _sift(columns: list[np.ndarray], last: bool) -> list[pa.RecordBatch]:
    """Mark stretches whose bytes also stand earlier as repeated, neighbouring ones as one.

    ``last`` tells that all stretches of an anchor are here. Then first
    stretches without another content under their anchor are unique and go.
    """
    anchor, content, doc, start = columns[:4]
    order, first = _first_of_each([anchor, content], doc, start)
    head = np.maximum.accumulate(np.where(first, np.arange(len(order)), 0))
    columns = [column[order] for column in columns]
    anchor, _, doc, start = columns[:4]
    repeated = (doc != doc[head]) | (start != start[head])  # a row given twice doesn't repeat itself
    kept = first | repeated
    if last:
        heads = np.flatnonzero(first)
        _, where, contents = np.unique(anchor[heads], return_inverse=True, return_counts=True)
        kept[heads[contents[where] == 1]] = False
    kept &= ~repeated
    doc, start, starts = doc[repeated], start[repeated], columns[4][repeated]
    place = np.lexsort([start, doc])
    doc, start, starts = doc[place], start[place], starts[place]
    breaks = np.flatnonzero(np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] != (start + starts)[:-1])][: len(doc)])
    runs = np.add.reduceat(starts, breaks) if len(breaks) else starts
    nothing = np.zeros(len(breaks), np.int64)
    return pa.Table.from_batches([
        _table([column[kept] for column in columns], False),
        _table([nothing, nothing, doc[breaks], start[breaks], runs, nothing], True),
    ]).combine_chunks().to_batches()


def _find_stretches(texts: DataFrame, length: int, gram: int) -> DataFrame:
    """All stretches, those repeated within a batch of documents marked already."""

    def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, pieces, held = [], [], 0

            def flush() -> None:
                sizes = np.array([len(piece) for _, _, piece in pieces], np.int64)
                begin = np.cumsum(sizes) - sizes
                room = np.repeat(begin + sizes, sizes) - np.arange(sizes.sum())
                line = np.frombuffer(b"".join(piece for _, _, piece in pieces), np.uint8)
                anchor, content, start, starts, at = stretches(line, room, length, gram)
                piece = np.searchsorted(begin, start, side="right") - 1
                doc, offset = (np.array([piece[i] for piece in pieces], np.int64) for i in (0, 1))
                found.append([anchor, content, doc[piece], start - begin[piece] + offset[piece], starts, at])

            for doc_id, text in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text"))):
                for at in range(0, len(text) - length + 1, CHUNK // 4):
                    piece = text[at : at + CHUNK // 4 + length - 1]
                    if held + len(piece) > CHUNK:
                        flush()
                        pieces, held = [], 0
                    pieces.append((doc_id, at, piece))
                    held += len(piece)
            if pieces:
                flush()
            if found:
                yield from _sift([np.concatenate(column) for column in zip(*found)], last=False)

    return texts.mapInArrow(find, _STRETCH)


def _narrow(regions: DataFrame, length: int, group_rows: int) -> tuple[DataFrame, list[DataFrame]]:
    """Split crowded keys until few regions share one, or only equal strings do.

    A key stands for strings with the same anchor at ``low`` to ``high`` bytes
    from their start. Half of these places share more bytes than all, so each
    half gets a key made of the bytes that its strings share.
    """
    few, equals = [], []
    while True:
        crowded = (
            regions.groupBy("key").agg(F.count("*").alias("rows")).filter(F.col("rows") > group_rows).select("key")
        )
        crowded = stored(crowded, "passages")
        if crowded.isEmpty():
            few.append(regions)
            break
        few.append(regions.join(crowded, "key", "left_anti"))
        full = regions.join(crowded, "key").withColumn("middle", F.floor((F.col("low") + F.col("high")) / 2).cast("int"))
        halves = full.filter("low < high").withColumn("half", F.explode(F.array(
            F.struct(F.col("low").alias("low"), F.col("middle").alias("high")),
            F.struct((F.col("middle") + 1).alias("low"), F.col("high").alias("high")),
        ))).drop("low", "high", "middle").select("*", "half.low", "half.high").drop("half")
        skipped = F.greatest(F.lit(0), F.col("at") - F.col("high"))
        upto = F.least(F.col("starts") - 1, F.col("at") - F.col("low"))
        halves = (
            halves.withColumn("skipped", skipped).withColumn("left", upto - F.col("skipped") + 1).filter("left > 0")
            .select(
                "key", "doc_id", (F.col("start") + F.col("skipped")).alias("start"), F.col("left").alias("starts"),
                (F.col("at") - F.col("skipped")).alias("at"), "low", "high",
                F.substring("bytes", F.col("skipped") + 1, F.col("left") + length - 1).alias("bytes"),
            )
        )
        common = F.substring("bytes", F.col("at") - F.col("low") + 1, F.col("low") - F.col("high") + length)
        halves = halves.withColumn("key", F.xxhash64("key", "low", common))
        equal = full.filter("low = high").drop("middle")
        firsts = equal.groupBy("key").agg(F.min(F.struct("doc_id", "start")).alias("first"))
        equals.append(
            equal.join(firsts, "key").filter(F.struct("doc_id", "start") > F.col("first"))
            .select("doc_id", "start", "starts")
        )
        regions = stored(halves, "passages")
    return reduce(DataFrame.unionByName, few), equals


def repeated_passages(
    docs: DataFrame, length: int = 100, gram: int = 32, group_rows: int = 10_000, batch_rows: int = 500
) -> DataFrame:
    """Where strings of ``length`` bytes start that also start earlier, as ``doc_id, start, starts``.

    ``starts`` neighbouring strings start from ``start`` on. Earlier means in a
    document with a smaller id or before in the same one. Nothing reaches over
    the end of a text.

    Strings meet by their anchor (see :func:`stretches`). Stretches whose bytes
    are the same repeat each other as a whole, so only the first of each is
    compared further, and only where an anchor has several different ones,
    that is around the edges of repeated passages. There a suffix array, its
    Burrows-Wheeler transform and breadth-first interval expansion find all
    common prefixes of at least ``length`` bytes.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter("doc_id is not null")

    def sift(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_parts = []
        for batch in batches:
            repeated = batch.column("repeated").to_numpy(zero_copy_only=False)
            yield batch.filter(pa.array(repeated))
            open_parts.append([batch.column(i).to_numpy()[~repeated] for i in range(6)])
        if open_parts:
            yield from _sift([np.concatenate(column) for column in zip(*open_parts)], last=True)

    sifted = stored(
        _find_stretches(texts, length, gram)
        .repartition(F.when(F.col("repeated"), F.xxhash64("doc_id", "start")).otherwise(F.col("anchor")))
        .mapInArrow(sift, _STRETCH)
        .select("anchor", "doc_id", "start", "starts", "at", "repeated"),
        "passages",
    )
    wanted = (
        sifted.filter("not repeated").groupBy("doc_id")
        .agg(F.collect_list(F.struct("anchor", "start", "starts", "at")).alias("stretches"))
    )

    def fetch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("stretches")
            doc = np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy()))
            flat = lists.flatten()
            anchor, start, starts, at = (flat.field(i) for i in range(4))
            texts = list(text_bytes(batch.column("text")))
            cut = [
                texts[i][low : low + count + length - 1]
                for i, low, count in zip(doc.tolist(), start.to_pylist(), starts.to_pylist())
            ]
            yield pa.RecordBatch.from_arrays(
                [anchor, batch.column("doc_id").take(pa.array(doc)), start, starts, at, pa.array(cut, pa.binary())],
                names=["key", "doc_id", "start", "starts", "at", "bytes"],
            )

    regions = stored(
        texts.join(wanted.hint("shuffle_hash"), "doc_id").select("doc_id", "text", "stretches")
        .mapInArrow(fetch, "key long, doc_id long, start long, starts int, at int, bytes binary")
        .dropDuplicates(["doc_id", "start"])
        .select("*", F.lit(0).alias("low"), F.lit(length - gram).alias("high")),
        "passages",
    )
    regions, equals = _narrow(regions, length, group_rows)

    def expand(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "key", batch_rows):
            table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
            piece, place = repeated_starts(table.column("bytes").to_pylist(), length)
            breaks = np.flatnonzero(np.r_[True, (piece[1:] != piece[:-1]) | (place[1:] != place[:-1] + 1)][: len(piece)])
            first = piece[breaks]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(table.column("doc_id").to_numpy()[first]),
                    pa.array(table.column("start").to_numpy()[first] + place[breaks]),
                    pa.array(np.diff(np.append(breaks, len(piece))).astype(np.int32)),
                ],
                names=["doc_id", "start", "starts"],
            )

    edges = (
        regions.select("key", "doc_id", "start", "bytes").repartition("key").sortWithinPartitions("key")
        .mapInArrow(expand, "doc_id long, start long, starts int")
    )
    found = sifted.filter("repeated").select("doc_id", "start", "starts").unionByName(edges)
    return reduce(DataFrame.unionByName, equals, found)


def remove_repeats(
    docs: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text",
    with_text: bool = False, **options,
) -> DataFrame:
    """Cut every byte that lies in a string of ``length`` bytes that also starts earlier.

    Returns one row per row of ``docs``: ``doc_id, n_bytes, n_removed, n_spans``
    (runs of removed bytes), ``kept_sha256`` (of the remaining bytes) and, if
    asked for, the remaining bytes as ``kept``. Strings are judged on the texts
    as given, not on what is left. Options are those of
    :func:`repeated_passages`.

    A null text counts as empty. A row without id is neither compared nor cut.
    Rows with the same id are one document: given twice they are both kept.
    """
    texts = docs.select(docs[id_column].cast("long").alias("doc_id"), docs[text_column].alias("text"))
    spans = repeated_passages(texts, length, **options).groupBy("doc_id").agg(
        F.collect_list(F.struct("start", (F.col("start") + F.col("starts") + length - 1).alias("stop"))).alias("spans")
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(text_bytes(batch.column("text")), batch.column("spans").to_pylist()):
                runs: list[list[int]] = []
                for start, stop in sorted((span["start"], span["stop"]) for span in spans or ()):
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], stop)
                    else:
                        runs.append([start, stop])
                edges = [0, *(edge for run in runs for edge in run), len(text)]
                kept = b"".join(text[low:high] for low, high in zip(edges[::2], edges[1::2]))
                rows.append((len(text), len(text) - len(kept), len(runs), hashlib.sha256(kept).hexdigest(), kept if with_text else None))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(column, kind) for column, kind in zip(columns, kinds))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"],
            )

    done = (
        texts.join(spans.hint("shuffle_hash"), "doc_id", "left").select("doc_id", "text", "spans")
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    )
    return done if with_text else done.drop("kept")
