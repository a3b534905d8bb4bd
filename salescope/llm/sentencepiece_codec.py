"""SentencePiece encoding and decoding on the tokenizers library."""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from salescope.llm.shared import one_at_a_time

SPACE = "▁"
_PIECE = ModelProto.SentencePiece


def _merges(pieces: Sequence, ids: dict[str, int]) -> list[tuple[str, str]]:
    """Every way to put a piece together from two others, best-scored pieces first."""
    made = []
    for piece in pieces:
        if piece.type != _PIECE.NORMAL or len(piece.piece) < 2:
            continue
        ways = [(piece.piece[:at], piece.piece[at:]) for at in range(1, len(piece.piece))]
        ways = [way for way in ways if way[0] in ids and way[1] in ids]
        made += [(-piece.score, ids[left], ids[right], left, right) for left, right in ways]
    return [(left, right) for *_, left, right in sorted(made)]


def build_tokenizer(model: bytes) -> Tokenizer:
    """Rebuild a serialised SentencePiece model (unigram or BPE) as a ``Tokenizer``.

    Takes over the character map of the normaliser, the space marker, the
    scores and the fallback to bytes.
    """
    proto = ModelProto.FromString(model)
    pieces, trainer, rules = proto.pieces, proto.trainer_spec, proto.normalizer_spec
    ids = {piece.piece: number for number, piece in enumerate(pieces)}
    unknown = next(number for number, piece in enumerate(pieces) if piece.type == _PIECE.UNKNOWN)
    if trainer.model_type == trainer.UNIGRAM:
        # No text can spell control tokens, so these get names that no text has.
        silent = (_PIECE.CONTROL, _PIECE.UNKNOWN)
        names = [f"\0\0{number}\0" if piece.type in silent else piece.piece for number, piece in enumerate(pieces)]
        core = models.Unigram(
            [(name, piece.score) for name, piece in zip(names, pieces)], unk_id=unknown, byte_fallback=trainer.byte_fallback
        )
    elif trainer.model_type == trainer.BPE:
        core = models.BPE(
            ids, _merges(pieces, ids), unk_token=pieces[unknown].piece, fuse_unk=True,
            byte_fallback=trainer.byte_fallback,
        )
    else:
        raise ValueError("only unigram and BPE models can be rebuilt")
    tokenizer = Tokenizer(core)
    steps = []
    if rules.precompiled_charsmap:
        steps.append(normalizers.Precompiled(rules.precompiled_charsmap))
    if rules.remove_extra_whitespaces:
        steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
    if rules.add_dummy_prefix:
        steps.append(normalizers.Prepend(SPACE))
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
    if trainer.model_type == trainer.BPE and not any(SPACE in piece.piece.lstrip(SPACE) for piece in pieces):
        # No piece reaches over the start of a word, so merges never leave a word.
        tokenizer.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}+"), "merged_with_next")
    return tokenizer


def spellings(proto: ModelProto) -> list[bytes]:
    """The UTF-8 bytes that each id stands for; control tokens stand for nothing."""
    found = []
    for piece in proto.pieces:
        if piece.type == _PIECE.CONTROL:
            found.append(b"")
        elif piece.type == _PIECE.UNKNOWN:
            found.append(proto.trainer_spec.unk_surface.encode())
        elif piece.type == _PIECE.BYTE:  # written as <0x0A>
            found.append(bytes([int(piece.piece[1:-1], 16)]))
        else:
            found.append(piece.piece.replace(SPACE, " ").encode())
    return found


class Codec:
    """Encodes and decodes batches of texts with a rebuilt tokenizer.

    Where the model allows words to be encoded alone, each distinct word of a
    batch is encoded once. ``held`` bounds the words kept between batches; beyond
    it, the half of that number used most often stays.

    The library's result for a single word costs more than encoding it. So where
    every character has ids, many words share a result, and the lengths of
    their pieces tell the words apart.
    """

    _words = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+").findall

    def __init__(self, model: bytes, held: int = 1 << 16):
        self.tokenizer = build_tokenizer(model)
        self.wordwise = self.tokenizer.pre_tokenizer is not None
        proto = ModelProto.FromString(model)
        self.spelled = pa.array(spellings(proto), pa.large_binary())
        self.widths = np.array([1 if piece.type == _PIECE.BYTE else len(piece.piece.encode()) for piece in proto.pieces])
        complete = proto.trainer_spec.byte_fallback and sum(piece.type == _PIECE.BYTE for piece in proto.pieces) == 256
        self.together = 512 if self.wordwise and complete else 1
        rules = proto.normalizer_spec
        self.prefix = b" " if rules.add_dummy_prefix else b""
        start = SPACE if rules.add_dummy_prefix else ""
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces:
            self.normalise = self.tokenizer.normalizer.normalize_str
        else:  # the same, without a call into the library for each text
            self.normalise = lambda text: start + text.replace(" ", SPACE)
        self.core = Tokenizer(self.tokenizer.model)  # takes texts that are normalised already
        self.held = held
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)  # a new unit gets the next number
        self.uses = np.empty(0, np.int64)
        self.ids = np.empty(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def _forget(self) -> None:
        """Keep only the units used most often."""
        kept = np.argsort(-self.uses, kind="stable")[: self.held // 2]
        units = list(self.numbers)
        self.numbers = defaultdict(count(len(kept)).__next__, zip(map(units.__getitem__, kept.tolist()), range(len(kept))))
        self.uses = self.uses[kept] // 2  # recent uses count more
        self.ids, self.ends = self._look_up(kept)

    def _look_up(self, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the units with these numbers end to end, and where each unit ends (after a 0)."""
        sizes = np.diff(self.ends)[order]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.arange(ends[-1]) + np.repeat(self.ends[order] - ends[:-1], sizes)], ends

    def _learn(self) -> None:
        """Encode the units that have a number but no ids yet, in multithreaded calls."""
        new = list(islice(self.numbers, len(self.ends) - 1, None))
        for at in range(0, len(new), 16_384):  # the library's results are many times larger than the ids
            units = new[at : at + 16_384]
            groups = [units[low : low + self.together] for low in range(0, len(units), self.together)]
            coded = self.core.encode_batch_fast(groups, is_pretokenized=True, add_special_tokens=False)
            found = [group.ids for group in coded]
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            ids = np.fromiter(chain.from_iterable(found), np.int32, sizes.sum())
            ends = np.cumsum(sizes)
            if self.together > 1:
                widths = pc.binary_length(pa.array(units, pa.large_string())).to_numpy()
                ends = np.searchsorted(np.cumsum(self.widths[ids]), np.cumsum(widths)) + 1
            self.ends = np.concatenate([self.ends, self.ends[-1] + ends])
            self.ids = np.concatenate([self.ids, ids])

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts end to end, where each text ends (after a 0), and whether its ids decode to it."""
        if len(self.numbers) > self.held:
            self._forget()
        plain = [self.normalise(text) if text else "" for text in texts]
        units = [self._words(text) for text in plain] if self.wordwise else [[text] if text else [] for text in plain]
        counts = np.fromiter(map(len, units), np.int64, len(units))
        order = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(units)), np.int64, counts.sum())
        self._learn()
        uses = np.bincount(order, minlength=len(self.numbers))
        uses[: len(self.uses)] += self.uses
        self.uses = uses
        ids, ends = self._look_up(order)
        ends = ends[np.concatenate([[0], np.cumsum(counts)])]
        return ids, ends, np.fromiter((a == b.encode() for a, b in zip(self._spell(ids, ends), texts)), bool, len(texts))

    def _spell(self, ids: np.ndarray, ends: np.ndarray) -> Iterator[bytes]:
        """The bytes that the ids of each text stand for."""
        _, places, spelled = self.spelled.take(pa.array(ids)).buffers()
        places = np.frombuffer(places, np.int64)[ends].tolist()
        return (spelled[low:high].to_pybytes().removeprefix(self.prefix) for low, high in zip(places, places[1:]))

    def decode(self, ids: Sequence[Sequence[int]]) -> list[str]:
        """Texts of lists of ids; bytes that are not UTF-8 become replacement characters."""
        ends = np.cumsum([0, *map(len, ids)])
        spelled = self._spell(np.fromiter(chain.from_iterable(ids), np.int32, ends[-1]), ends)
        return [text.decode("utf-8", "replace") for text in spelled]


def check_parity(model: bytes, texts: Sequence[str]) -> None:
    """Raise unless the rebuilt tokenizer gives the ids and texts that SentencePiece gives."""
    codec, original = Codec(model), SentencePieceProcessor(model_proto=model)
    ids, ends, _ = codec.encode(texts)
    for text, low, high in zip(texts, ends, ends[1:]):
        expected = original.encode(text)
        if ids[low:high].tolist() != expected or codec.decode([expected])[0] != original.decode(expected):
            raise ValueError(f"the rebuilt tokenizer differs from SentencePiece on {text[:80]!r}")


def _texts_at_once(texts: Iterable[str | None], characters: int = 1 << 18) -> Iterator[list[str]]:
    """Lists of texts with about ``characters`` characters each; null counts as empty."""
    part: list[str] = []
    size = 0
    for text in texts:
        part.append(text or "")
        size += len(part[-1])
        if size >= characters:
            yield part
            part, size = [], 0
    if part:
        yield part


def encode_texts(
    docs: DataFrame,
    model_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    threads: int = 2,
    parity_rows: int = 100,
) -> DataFrame:
    """Encode every whole text with the SentencePiece model at ``model_path``.

    The model is read once on the Spark driver, rebuilt in each worker on the
    tokenizers library, and used with ``threads`` threads a task. Before
    anything runs, ids and decoded texts of ``parity_rows`` rows are compared
    with the SentencePiece library; a difference raises.

    Returns ``doc_id, n_tokens, token_ids, restored``, one row per row of
    ``docs``; every text is decoded again from its ids, and ``restored`` says
    whether that gives exactly the text. It does not where the model's
    normaliser changes the text, or where the text itself has the space marker
    "▁", which decodes to a space. A null or empty text has no tokens and is
    restored. Special tokens written in a text are ordinary text.
    """
    with open(model_path, "rb") as file:
        model = file.read()
    texts = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    sample = texts.select("text").filter("text is not null").limit(parity_rows).collect()
    check_parity(model, [row.text for row in sample])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["RAYON_NUM_THREADS"] = str(threads)
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        codec = Codec(shared.value)
        for batch in one_at_a_time(batches):
            at = 0
            for part in _texts_at_once(text.as_py() for text in batch.column("text")):
                ids, ends, restored = codec.encode(part)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(at, len(part)),
                        pa.array(np.diff(ends)),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids)),
                        pa.array(restored),
                    ],
                    names=["doc_id", "n_tokens", "token_ids", "restored"],
                )
                at += len(part)

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(encode, f"doc_id {kind}, n_tokens long, token_ids array<int>, restored boolean")


def decode_tokens(
    coded: DataFrame, model_path: str, id_column: str = "doc_id", ids_column: str = "token_ids"
) -> DataFrame:
    """Texts from token ids, as ``doc_id, text``; null ids give a null text."""
    with open(model_path, "rb") as file:
        shared = coded.sparkSession.sparkContext.broadcast(file.read())

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value)
        for batch in batches:
            ids = batch.column("token_ids").to_pylist()
            texts = codec.decode([row or [] for row in ids])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([None if row is None else text for row, text in zip(ids, texts)], pa.string())],
                names=["doc_id", "text"],
            )

    rows = coded.select(coded[id_column].alias("doc_id"), coded[ids_column].alias("token_ids"))
    return rows.mapInArrow(decode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string")
