"""Mix document sources to target weights in fixed-length blocks of words."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.shared import one_at_a_time, stored, text_bytes

WORD = r"[^\x20\x09-\x0D]+"


def share_targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by ``weights``; no part exceeds ``most`` times its size, and the rest takes the excess."""
    targets = [0.0] * len(sizes)
    free = [i for i, size in enumerate(sizes) if size]
    while free:
        level = total / sum(weights[i] for i in free)
        full = [i for i in free if weights[i] * level > most * sizes[i]]
        if not full:
            for i in free:
                targets[i] = weights[i] * level
            break
        for i in full:
            targets[i] = float(most * sizes[i])
            total -= targets[i]
        free = [i for i in free if i not in full]
    return targets


def draw_shards(slots: Sequence[int], shard_slots: int, seed: int) -> Iterator[np.ndarray]:
    """Multinomial source counts for each output shard.

    Chances follow what each source still has to give, so counts vary between
    shards while every source gives exactly its ``slots`` in total.
    """
    rng = np.random.default_rng(seed)
    left = np.array(slots, np.int64)
    while left.any():
        drawn = np.zeros_like(left)
        while missing := min(shard_slots, int(left.sum())) - int(drawn.sum()):
            chances = (left - drawn) / (left - drawn).sum()
            drawn = np.minimum(drawn + rng.multinomial(missing, chances), left)
        yield drawn
        left -= drawn


def _mixed(values: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each value."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Position of ``index`` in the pseudorandom permutation of ``0 .. size-1`` that ``key`` names.

    A four-round Feistel network over the smallest even number of bits that
    holds ``size``, applied again wherever it leaves the range.
    """
    half = np.ceil(np.log2(np.maximum(size, 2)) / 2).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    value, key = index.astype(np.uint64), key.astype(np.uint64)
    outside = np.ones(len(value), bool)
    while outside.any():
        h, mask = half[outside], low[outside]
        left, right = value[outside] >> h, value[outside] & mask
        for turn in range(4):
            left, right = right, left ^ (_mixed(right ^ _mixed(key[outside] + np.uint64(turn))) & mask)
        value[outside] = (left << h) | right
        outside = value >= size.astype(np.uint64)
    return value.astype(np.int64)


@dataclass
class SourceMix:
    """``documents``: every row's place, size and target. ``pieces``: what the mix takes, in order.

    ``documents`` has ``tag, doc_id, source, source_no, start, size,
    source_size, target``; ``pieces`` has ``shard, slot, tag, doc_id,
    first_word, n_words`` with one row for each part of a document in each
    slot, a part being taken as often as its block is drawn.
    """

    documents: DataFrame
    pieces: DataFrame

    def taken(self) -> DataFrame:
        """``doc_id, size, source_size, target, taken`` for every row."""
        words = self.pieces.groupBy("tag").agg(F.sum("n_words").alias("taken"))
        return self.documents.join(words, "tag", "left").select(
            "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken")
        )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 256,
    shard_slots: int = 65_536,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    seed: int = 17,
) -> SourceMix:
    """Mix all sources so that each gives its share of words.

    Sources in code-point order, null last, get ``weights`` in turn. The mix has
    ``share`` times the words of ``docs``, but takes no source more than
    ``most`` times; the others take its excess. The documents of a source are
    packed end to end into blocks of ``block_words`` words. Each output shard
    draws multinomial counts of sources; a source's slots are numbered over all
    shards and mapped through a pseudorandom permutation of its blocks, a new
    one for each pass over the source, and blocks are joined by index. No block
    is drawn more than once a pass, so no document is taken more than ``most``
    times (rounded up), and reruns give the same mix.

    Only one number of words per source and one count per shard and source pass
    through the Spark driver. Places within a source are sums over buckets of
    about a thousand documents, so a dominant source is spread like any other.

    A null text has no words and is taken 0 times; a null source is a source of
    its own; a null id is kept. Rows repeated whole count each time but share
    one place. An empty table gives an empty mix.
    """
    spark = docs.sparkSession
    rows = docs.select(
        F.xxhash64(docs[id_column], docs[text_column], docs[source_column]).alias("tag"),
        docs[id_column].alias("doc_id"), docs[source_column].alias("source"),
        F.coalesce(F.regexp_count(docs[text_column], F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    rows = stored(rows, "mix")
    found = rows.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("rows")).collect()
    found.sort(key=lambda row: (row.source is None, (row.source or "").encode()))
    sizes = [row.words for row in found]
    targets = share_targets(sizes, [weights[i % len(weights)] for i in range(len(found))], share * sum(sizes), most)
    blocks = [-(-size // block_words) for size in sizes]
    slots = [round(blocks[i] * targets[i] / size) if size else 0 for i, size in enumerate(sizes)]
    sources = F.broadcast(spark.createDataFrame(
        [(row.source, i, sizes[i], targets[i], blocks[i]) for i, row in enumerate(found)],
        "source string, source_no int, source_size long, target double, blocks long",
    ).withColumnRenamed("source", "name"))

    bucket = F.pmod("tag", F.lit(max(1, sum(row.rows for row in found) // 1000))).alias("bucket")
    named = rows.join(sources, F.col("source").eqNullSafe(F.col("name"))).select("*", bucket).drop("name")
    before = Window.partitionBy("source_no").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        named.groupBy("source_no", "bucket").agg(F.sum("size").alias("words"))
        .select("source_no", "bucket", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("offset"))
    )
    inside = Window.partitionBy("source_no", "bucket").orderBy("tag").rowsBetween(Window.unboundedPreceding, 0)
    documents = (
        named.withColumn("upto", F.sum("size").over(inside)).join(offsets, ["source_no", "bucket"])
        .withColumn("start", F.col("offset") + F.col("upto") - F.col("size"))
        .drop("upto", "offset", "bucket")
    )

    length = F.lit(block_words)
    first, last = F.floor(F.col("start") / length), F.floor((F.col("start") + F.col("size") - 1) / length)
    parts = (
        documents.filter("size > 0").groupBy("source_no", "tag", "doc_id", "size").agg(F.min("start").alias("start"))
        .withColumn("block", F.explode(F.sequence(first, last)))
        .withColumn("from", F.greatest("start", F.col("block") * length))
        .withColumn("to", F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * length))
        .select("source_no", "block", "tag", "doc_id", (F.col("from") - F.col("start")).alias("first_word"), (F.col("to") - F.col("from")).alias("n_words"))
    )

    counts = np.array(list(draw_shards(slots, shard_slots, seed)), np.int64).reshape(-1, max(1, len(found)))
    shard, source_no = np.nonzero(counts)
    given = (np.cumsum(counts, axis=0) - counts)[shard, source_no]
    drawn = spark.createDataFrame(
        pd.DataFrame({
            "shard": shard, "source_no": source_no, "given": given, "count": counts[shard, source_no],
            "blocks": np.array(blocks, np.int64)[source_no],
        }),
        "shard long, source_no int, given long, count long, blocks long",
    )
    # Each row stands for many slots, so the number of tasks follows the slots and isn't left to the size of the rows.
    tasks = max(1, -(-sum(slots) // 32_768))
    ranked = drawn.repartition(tasks, "shard", "source_no").withColumn(
        "rank", F.explode(F.sequence(F.col("given"), F.col("given") + F.col("count") - 1))
    ).select("shard", "source_no", "blocks", "rank")

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, size, rank = (batch.column(name).to_numpy() for name in ("source_no", "blocks", "rank"))
            turn = rank // np.maximum(size, 1)
            key = _mixed((np.uint64(seed) << np.uint64(48)) + (source.astype(np.uint64) << np.uint64(32)) + turn.astype(np.uint64))
            block = permute(rank % np.maximum(size, 1), size, key)
            yield pa.RecordBatch.from_arrays(
                [batch.column("shard"), batch.column("source_no"), batch.column("rank"), pa.array(block)],
                names=["shard", "source_no", "slot", "block"],
            )

    placed = ranked.mapInArrow(place, "shard long, source_no int, slot long, block long")
    # Slots are made by an explode that Spark's size estimate doesn't see, so a broadcast is ruled out.
    pieces = placed.join(parts.hint("merge"), ["source_no", "block"]).select(
        "shard", "source_no", "slot", "tag", "doc_id", "first_word", "n_words"
    )
    return SourceMix(documents, pieces)


def mixed_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
    length_column: str = "n_chars", batch_bytes: int = 1 << 22, **options,
) -> DataFrame:
    """The mix as rows of ``docs``: one row for each piece of a document that the mix takes.

    A row keeps the columns of its document; its text is the piece, white space
    included, and ``length_column``, where there is one, its number of
    characters. Pieces leave a task in batches of about ``batch_bytes``. Other
    options are those of :func:`mix_sources`. Documents without words are in no
    block and so not in the mix.
    """
    mix = mix_sources(docs, id_column=id_column, text_column=text_column, source_column=source_column, **options)
    spans = mix.pieces.groupBy("tag").agg(F.collect_list(F.struct("first_word", "n_words")).alias("spans"))
    row = F.struct(*(docs[name] for name in docs.columns if name != text_column)).alias("row")
    tag = F.xxhash64(docs[id_column], docs[text_column], docs[source_column]).alias("tag")
    whole = docs.select(tag, docs[text_column].alias("text"), row)
    word = re.compile(WORD.encode())

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in one_at_a_time(batches):
            kept, texts, held = [], [], 0

            def pieces() -> pa.RecordBatch:
                rows = batch.column("row").take(pa.array(kept, pa.int64()))
                return pa.RecordBatch.from_arrays([rows, pa.array(texts, pa.binary()).cast(pa.string())], names=["row", "text"])

            for number, (text, spans) in enumerate(zip(text_bytes(batch.column("text")), batch.column("spans").to_pylist())):
                starts = [match.start() for match in word.finditer(text)] + [len(text)]
                starts[0] = 0
                for span in spans:
                    texts.append(text[starts[span["first_word"]] : starts[span["first_word"] + span["n_words"]]])
                    kept.append(number)
                    held += len(texts[-1])
                if held > batch_bytes:
                    yield pieces()
                    kept, texts, held = [], [], 0
            yield pieces()

    joined = whole.join(spans.hint("shuffle_hash"), "tag").select("text", "spans", "row")
    pieces = joined.mapInArrow(cut, joined.select("row", "text").schema)

    def column(name: str):
        if name == text_column:
            return F.col("text").alias(name)
        if name == length_column:
            return F.char_length("text").cast(docs.schema[name].dataType).alias(name)
        return F.col("row").getField(name).alias(name)

    return pieces.select(*map(column, docs.columns))
