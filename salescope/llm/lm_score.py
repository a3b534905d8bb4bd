"""Masked pseudo-likelihood of documents, from a small network and the word counts of the corpus itself.

The network gives the probability of a word's code in its context, the counts
that of the word among all words with its code. Their product is the
probability of the word, so rare words never score like frequent ones.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salescope.llm.shared import stored, text_bytes

DIGIT = 32
WORDS = DIGIT * DIGIT  # words share this many codes by their hash
SIDE = 2  # words seen on either side
UNITS = 16
SHAPES = {
    "context": (2 * SIDE * (WORDS + 1), UNITS), "hidden": (UNITS,),
    "high": (UNITS, DIGIT), "high_bias": (DIGIT,), "given": (DIGIT, UNITS),
    "low": (UNITS, DIGIT), "low_bias": (DIGIT,),
}


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased words of ``text``, parted by ASCII white space."""
    return text.lower().split()


def codes(words: Sequence[bytes]) -> np.ndarray:
    """The code of each word."""
    return np.fromiter(map(crc32, words), np.int64, len(words)) % WORDS


def windows(texts: Sequence[np.ndarray], tokens: int = 16_384) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Contexts, words and text numbers of all words, in blocks; a special code stands beyond a text's ends."""
    lengths = np.array([len(text) for text in texts], np.int64)
    starts = np.cumsum(lengths + SIDE) - lengths
    line = np.full(int((lengths + SIDE).sum()) + SIDE, WORDS)
    number = np.repeat(np.arange(len(texts)), lengths)
    place = np.arange(len(number)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + starts[number]
    if len(number):
        line[place] = np.concatenate(texts)
    steps = np.array([step for step in range(-SIDE, SIDE + 1) if step])
    for at in range(0, len(place), tokens):
        here = place[at : at + tokens]
        yield line[here[:, None] + steps], line[here], number[at : at + tokens]


def _log_softmax(values: np.ndarray) -> np.ndarray:
    """Log-probabilities down each column."""
    values = np.clip(values, -40, 40)
    return values - np.log(np.exp(values).sum(axis=0))


class WindowNetwork:
    """Predicts a word's code from the words on both sides, never from itself.

    A code has two digits. The first is predicted from the context, the
    second from the context and the first, so the probabilities of all codes
    add up to 1 at the cost of two short softmaxes.
    """

    def __init__(self, packed: bytes | None = None, seed: int = 5):
        if packed is None:
            rng = np.random.default_rng(seed)
            self.weights = {name: rng.normal(0, 0.1, shape).astype(np.float32) for name, shape in SHAPES.items()}
        else:
            line, self.weights = np.frombuffer(packed, np.float32), {}
            for name, shape in SHAPES.items():
                self.weights[name], line = line[: np.prod(shape)].reshape(shape).copy(), line[np.prod(shape) :]
        self.speed = {name: np.full(shape, 1e-3, np.float32) for name, shape in SHAPES.items()}

    def packed(self) -> np.ndarray:
        return np.concatenate([self.weights[name].ravel() for name in SHAPES])

    def _forward(self, context: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, ...]:
        """Hidden units and log-probabilities, a column for each word."""
        w = self.weights
        total = w["hidden"]
        for side, seen in enumerate(context.T):
            total = total + w["context"][seen + side * (WORDS + 1)]
        hidden = np.tanh(total).T
        both = hidden + w["given"][word // DIGIT].T
        high = _log_softmax(w["high"].T @ hidden + w["high_bias"][:, None])
        return hidden, both, high, _log_softmax(w["low"].T @ both + w["low_bias"][:, None])

    def log_probability(self, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        *_, high, low = self._forward(context, word)
        column = np.arange(len(word))
        return high[word // DIGIT, column] + low[word % DIGIT, column]

    def learn(self, context: np.ndarray, word: np.ndarray, rate: float = 0.05) -> None:
        """One step of gradient descent, its size adapted to each weight (Adagrad)."""
        w, column = self.weights, np.arange(len(word))
        hidden, both, high, low = self._forward(context, word)
        high, low = np.exp(high), np.exp(low)
        high[word // DIGIT, column] -= 1
        low[word % DIGIT, column] -= 1
        to_both = w["low"] @ low
        inward = (w["high"] @ high + to_both) * (1 - hidden**2)
        slopes = {
            "high": hidden @ high.T, "high_bias": high.sum(axis=1),
            "low": both @ low.T, "low_bias": low.sum(axis=1), "hidden": inward.sum(axis=1),
            "given": np.stack([np.bincount(word // DIGIT, unit, DIGIT) for unit in to_both], axis=1),
            "context": np.concatenate([
                np.stack([np.bincount(side, unit, WORDS + 1) for unit in inward], axis=1) for side in context.T
            ]),
        }
        for name, slope in slopes.items():
            slope = slope.astype(np.float32) / np.float32(len(word))
            self.speed[name] += slope**2 * 1e4
            w[name] -= rate * 100 * slope / np.sqrt(self.speed[name])


def _average(parts: DataFrame, keys: list[str]) -> DataFrame:
    """Weighted mean of packed arrays by ``keys``, summed as they stream in."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple, list] = {}
        for batch in batches:
            for row in batch.to_pylist():
                held = sums.setdefault(tuple(row[key] for key in keys), [0.0, 0.0])
                held[0] = held[0] + row["weight"] * np.frombuffer(row["packed"], np.float32).astype(np.float64)
                held[1] += row["weight"]
        for key, (total, weight) in sums.items():
            yield pa.RecordBatch.from_pylist([
                dict(zip(keys, key)) | {"weight": weight, "packed": (total / weight).astype(np.float32).tobytes()}
            ], schema=pa.schema([*((name, pa.int32()) for name in keys), ("weight", pa.float64()), ("packed", pa.binary())]))

    schema = ", ".join([*(f"{key} int" for key in keys), "weight double", "packed binary"])
    return parts.select(*keys, "weight", "packed").repartition(*keys).mapInArrow(add, schema)


def train_network(texts: DataFrame, passes: int = 1, slices: int = 16, fan: int = 64) -> bytes:
    """Train on every word of column ``text``, in parallel.

    In each pass every task trains its own copy on the whole texts of its
    partition, and the copies are averaged by their number of words: first in
    ``fan`` groups of tasks, then over all, each slice of the weights apart. Only
    the averaged network reaches the Spark driver.
    """
    packed = WindowNetwork().packed()
    for _ in range(passes):
        start = texts.sparkSession.sparkContext.broadcast(packed.astype(np.float32).tobytes())

        def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            network, seen, first = WindowNetwork(start.value), 0, 0
            for batch in batches:
                for at in range(0, batch.num_rows, 512):
                    lines = [codes(split_words(text)) for text in text_bytes(batch.column("text").slice(at, 512))]
                    first = first or sum(map(len, lines))
                    for context, word, _ in windows(lines):
                        network.learn(context, word)
                        seen += len(word)
            if seen:
                parts = np.array_split(network.packed(), slices)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(range(slices), pa.int32()), pa.array([(seen + first) % fan] * slices, pa.int32()),
                        pa.array([float(seen)] * slices), pa.array([part.tobytes() for part in parts], pa.binary()),
                    ],
                    names=["slice", "task", "weight", "packed"],
                )

        copies = texts.select("text").mapInArrow(learn, "slice int, task int, weight double, packed binary")
        found = _average(_average(copies, ["slice", "task"]), ["slice"]).collect()
        if found:
            packed = np.concatenate([np.frombuffer(row.packed, np.float32) for row in sorted(found, key=lambda row: row.slice)])
    return packed.astype(np.float32).tobytes()


def _blocks(batches: Iterable[pa.RecordBatch], size: int = 1 << 23) -> Iterator[tuple[pa.Array, list[list[bytes]]]]:
    """Ids and words of whole texts, in blocks of about ``size`` bytes."""
    for batch in batches:
        at, held, lines = 0, 0, []
        for text in text_bytes(batch.column("text")):
            lines.append(split_words(text))
            held += len(text)
            if held >= size:
                yield batch.column("doc_id").slice(at, len(lines)), lines
                at, held, lines = at + len(lines), 0, []
        if lines:
            yield batch.column("doc_id").slice(at), lines


def _pack(places: np.ndarray) -> bytes:
    """Bytes of small int32 numbers, all lowest bytes first, so that the zeros of the others compress well."""
    return places.view(np.uint8).reshape(-1, 4).T.tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(4, -1).T).view(np.int32).ravel()


def _word_shares(words: DataFrame) -> DataFrame:
    """For each row of ``words``, the log of its word's share among all words with the same code."""
    code = (F.crc32("word") % WORDS).alias("code")
    coded = words.groupBy(code).agg(F.sum("n").alias("coded"))
    seen = words.select("block", "place", code, F.sum("n").over(Window.partitionBy("word")).alias("seen"))
    share = F.log(F.col("seen") / F.col("coded")).cast("float").alias("share")
    return seen.join(F.broadcast(coded), "code").select(F.col("block").alias("listed_in"), "place", share)


def score_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", passes: int = 1) -> DataFrame:
    """Score every whole text by how well each word follows from the words around it.

    The network is trained on all of ``docs`` first, and all words of ``docs``
    are counted. The counts stay a distributed table: each block of texts lists
    its distinct words once, and their shares are sent back to the block.

    Returns ``doc_id, n_words, log_likelihood`` (the sum of every word's
    conditional log-probability) and ``per_word`` (its mean; higher is more
    usual), one row per row of ``docs``. A null text or one without words has
    likelihood 0 and a null mean.
    """
    texts = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    trained = docs.sparkSession.sparkContext.broadcast(train_network(texts, passes))
    kind = texts.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, first = WindowNetwork(trained.value), TaskContext.get().partitionId() << 32
        for block, (ids, lines) in enumerate(_blocks(batches), first):
            lengths = np.array([len(line) for line in lines], np.int64)
            coded = pa.array(chain.from_iterable(lines), pa.binary()).dictionary_encode()
            counts = np.bincount(coded.indices.to_numpy(), minlength=len(coded.dictionary))
            order = np.argsort(-counts, kind="stable")  # frequent words get small numbers
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order))
            words, places = coded.dictionary.take(pa.array(order)), rank[coded.indices.to_numpy()]
            ends = np.cumsum(lengths)[:-1]
            total = np.zeros(len(lines))
            for context, word, number in windows(np.split(codes(words.to_pylist())[places], ends), 4096):
                total += np.bincount(number, network.log_probability(context, word), len(lines))
            found = {
                "doc_id": ids, "n_words": pa.array(lengths), "log_likelihood": pa.array(total),
                "places": pa.array(map(_pack, np.split(places, ends)), pa.binary()),
            }
            listed = {
                "place": pa.array(np.arange(len(words), dtype=np.int32)), "word": words,
                "n": pa.array(counts[order]),
            }
            for here, other, rows in ((found, listed, len(lines)), (listed, found, len(words))):
                columns = here | {name: pa.nulls(rows, column.type) for name, column in other.items()}
                names = ["block", *found, *listed]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(rows, block)), *(columns[name] for name in names[1:])], names)

    def add(found: pa.Table, shares: pa.Table) -> pa.Table:
        share = np.zeros(shares.num_rows)
        share[shares.column("place").to_numpy()] = shares.column("share").to_numpy()
        more = [share[_unpack(places.as_py())].sum() for places in found.column("places")]
        total = found.column("log_likelihood").to_numpy() + np.array(more)
        return pa.table({"doc_id": found.column("doc_id"), "n_words": found.column("n_words"), "log_likelihood": total})

    scored = stored(texts.mapInArrow(
        score,
        f"block long, doc_id {kind}, n_words long, log_likelihood double, places binary, place int, word binary, n long",
    ), "word-scores")
    found = scored.filter("places is not null").select("block", "doc_id", "n_words", "log_likelihood", "places")
    shares = _word_shares(scored.filter("word is not null").select("block", "place", "word", "n"))
    return found.groupBy("block").cogroup(shares.groupBy("listed_in")).applyInArrow(
        add, f"doc_id {kind}, n_words long, log_likelihood double"
    ).withColumn("per_word", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words")))
