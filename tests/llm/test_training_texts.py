"""Packing, fill-in-the-middle and conversation repair against plain versions."""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import random
import re
import struct
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from salescope.llm.conversation_repair import checkpoints, repair_conversations, report_repairs
from salescope.llm.fill_middle import OffsetSet, cut_places, fill_in_middle, restored
from salescope.llm.packing import best_fit, byte_level_encoding, pack_documents

TURNS = "conv_id long, turn long, role string, text string, place string, code string"


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


# -- packing ---------------------------------------------------------------------


def places(counts, capacity, **limits):
    """Pieces of every sequence, from the placements."""
    found, ranks = {}, dict.fromkeys(counts, 0)
    for placement in best_fit(counts, capacity, **limits):
        assert placement.from_rank == ranks[placement.length]
        ranks[placement.length] = placement.to_rank
        for i in range(placement.to_rank - placement.from_rank):
            sequence = placement.first_sequence + i // placement.per_sequence
            start = placement.used + i % placement.per_sequence * placement.length
            found.setdefault(sequence, []).append((start, placement.length))
    assert ranks == dict(counts)
    return found


@pytest.mark.parametrize("rule", ["norm", "dot"])
@pytest.mark.parametrize("limits", [{}, {"most_documents": 3}, {"most_attention": 5000}])
def test_best_fit_keeps_every_limit(rule, limits):
    rng = random.Random(5)
    for _ in range(20):
        counts = {rng.randint(1, 70): rng.randint(1, 40) for _ in range(15)}
        sequences = places(counts, 100, rule=rule, **limits)
        for pieces in sequences.values():
            pieces.sort()
            assert [start for start, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
            assert sum(n for _, n in pieces) <= 100
            assert len(pieces) <= limits.get("most_documents", 100)
            assert sum(n * n for _, n in pieces) <= limits.get("most_attention", 10_000)
        if not limits and rule == "norm":  # as many sequences as piece by piece
            room = []
            for length in sorted((n for n, count in counts.items() for _ in range(count)), reverse=True):
                fits = [i for i, free in enumerate(room) if free >= length]
                at = min(fits, key=room.__getitem__) if fits else len(room)
                room[at:at + 1] = [(room[at] if fits else 100) - length]
            assert len(sequences) == len(room)


def test_best_fit_fills_whole_sequences():
    assert len(places({60: 3, 40: 3, 100: 2, 1: 200}, 100)) == 7
    assert best_fit({}, 100) == []
    with pytest.raises(ValueError):
        best_fit({101: 1}, 100)


def test_packed_documents_hold_all_ids(odd_docs, tokenizer):
    rows = pack_documents(odd_docs, tokenizer, capacity=64).collect()
    reference = Tokenizer.from_file(tokenizer)
    expected = [reference.encode(row.text or "", add_special_tokens=False).ids + [2] for row in odd_docs.collect()]
    found = {}
    for row in sorted(rows, key=lambda row: row.piece):
        assert zlib.crc32(row.token_ids) == row.ids_crc32 and len(row.token_ids) == 4 * row.length
        if row.doc_id is not None and row.doc_id != 50:
            ids = found.setdefault(row.doc_id, [])
            assert len(ids) == row.start and (row.length == 64 or row.piece == 0)
            ids += struct.unpack(f"<{row.length}I", row.token_ids)
    assert [found[i] for i in range(7)] == expected[:7]
    assert sum(row.length for row in rows) == sum(map(len, expected))
    filled = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 64 and len(filled) <= sum(map(len, expected)) / 64 * 1.05 + 1
    assert pack_documents(odd_docs.limit(0), tokenizer).count() == 0


def test_special_tokens_in_a_text_are_text(tokenizer):
    with open(tokenizer, encoding="utf-8") as file:
        encoding = byte_level_encoding(file.read())
    assert 50256 not in encoding.encode_ordinary("<|endoftext|>")
    with pytest.raises(ValueError):
        byte_level_encoding(json.dumps({
            "model": {"vocab": {"a": 1, "b": 2, "ab": 4, "aa": 3}, "merges": ["a b", "a a"]},
            "added_tokens": [], "normalizer": None, "pre_tokenizer": {"add_prefix_space": False},
        }))


# -- fill in the middle ------------------------------------------------------------


def test_offset_sets_select_like_a_sorted_list():
    rng = np.random.default_rng(3)
    few, many = rng.random(150_000) < 0.01, rng.random(150_000) < 0.6
    runs = np.repeat(rng.random(1500) < 0.5, 100)
    mixed = np.concatenate([few[: 1 << 16], many[: 1 << 16], np.zeros(1 << 16, bool), runs])
    for within in (few, many, runs, mixed, np.ones(1, bool), np.ones(200_000, bool)):
        members, found = np.flatnonzero(within), OffsetSet(within)
        assert len(found) == len(members)
        for rank in {0, len(members) - 1, *rng.integers(0, len(members), 300).tolist()}:
            assert found.select(rank) == members[rank]
        with pytest.raises(IndexError):
            found.select(len(members))
    kinds = {type(block).__name__ for block in OffsetSet(mixed).blocks}
    assert kinds == {"_Array", "_Bitmap", "_Runs"}


def test_filled_texts_match_a_plain_version(spark, docs, odd_docs):
    texts = ["Ünit  tests, ok? 123 é", "a", "abc", " ", "x<P>y", "a 😀 b\nc", "<S> <", "word " * 30_000] + [f"text {i} <M no marker>" for i in range(40)]
    rows = {row.doc_id: row for row in fill_in_middle(docs(*texts)).withColumn("back", restored(F.col("output"), F.col("form"))).collect()}
    forms = set()
    for i, text in enumerate(texts):
        units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
        digest = hashlib.sha256(f"1:{i}".encode()).hexdigest()
        h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
        low, high = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = "".join(units[:low]), "".join(units[low:high]), "".join(units[high:])
        row = rows[i]
        if h[2] % 100 >= 90 or re.search("<[PSM]>", text):
            expected = ("plain", None, None, text)
        elif h[3] % 100 < 20:
            expected = ("spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (row.form, row.prefix_chars, row.middle_chars, row.output) == expected
        assert row.n == len(units) and row.back == text
        forms.add(row.form)
    assert forms == {"plain", "psm", "spm"}
    odd = fill_in_middle(odd_docs).withColumn("back", restored(F.col("output"), F.col("form"))).collect()
    assert sorted(row.back for row in odd) == sorted(row.text or "" for row in odd_docs.collect())
    assert {(row.n, row.form, row.output) for row in odd if row.doc_id in (0, 1)} == {(0, "plain", "")}
    assert fill_in_middle(odd_docs.limit(0)).count() == 0


def test_a_text_can_be_cut_at_both_ends():
    found = cut_places("ab, cd")
    assert [found.select(i) for i in range(len(found))] == [0, 2, 3, 4, 6]


# -- conversations -----------------------------------------------------------------


def cheapest(turns):
    """Cost, edits and text of the least repair, by trying edits in order of cost and initials."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or ""))
    rows, seen = [], set()
    for _, role, text in turns:
        role, text = role or "", text or ""
        last = text.rstrip(" \t\n\x0b\x0c\r")[-1:]
        fault = "blank" if not last else "duplicate" if (role, text) in seen else "" if last in ".!?" else "truncated"
        rows.append((role, text, fault))
        seen.add((role, text))
    waiting = [(0, "", 0, "", ())]
    while True:
        cost, edits, at, state, lines = heapq.heappop(waiting)
        if at == len(rows) and state in ("", "a"):
            return cost, edits, "\n".join(lines)
        role = "assistant" if state == "u" else "user"
        if len(edits) < 2 * len(rows) + 3:
            heapq.heappush(waiting, (cost + 2, edits + "I", at, role[0], (*lines, f"{role}:")))
        if at < len(rows):
            own, text, fault = rows[at]
            heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, state, lines))
            if fault in ("", "truncated"):
                extra = fault == "truncated"
                if own[:1] == role[0] or (own[:1] == "s" and state == ""):
                    heapq.heappush(waiting, (cost + extra, edits + "K", at + 1, own[:1], (*lines, f"{own}:{text}")))
                heapq.heappush(waiting, (cost + 2 + extra, edits + "R", at + 1, role[0], (*lines, f"{role}:{text}")))


def test_repairs_are_the_cheapest(spark):
    """Invented conversations of up to six turns with every kind of fault."""
    rng = random.Random(11)
    rows = [
        (number, rng.choice([None, 0, 1, 1, 2, 3, 5]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None]),
         rng.choice(["Fine.", "Cut off", "Really? ", " \t", "", None, "Yes!", "One. two"]), "x", "y")
        for number in range(150) for _ in range(rng.randint(1, 6))
    ]
    turns = spark.createDataFrame(rows, TURNS)
    found = {row.conv_id: row for row in report_repairs(turns).collect()}
    repaired = {}
    for row in repair_conversations(turns).orderBy("conv_id", "position").collect():
        repaired.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    for number in range(150):
        cost, edits, text = cheapest([row[1:4] for row in rows if row[0] == number])
        assert (found[number].cost, found[number].audit) == (cost, edits)
        assert found[number].repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert "\n".join(repaired.get(number, [])) == text
    assert report_repairs(turns.limit(0)).count() == 0


def test_long_conversations_need_few_checkpoints(spark):
    """An invented conversation of 20,000 turns in which every tenth turn has the wrong role."""
    turns = [(None, i, ("user", "assistant")[(i % 2) ^ (i % 10 == 9)], f"Turn {i}.", "x", "y") for i in range(20_000)]
    row = report_repairs(spark.createDataFrame(turns, TURNS)).first()
    assert row.conv_id is None and row.audit == "KKKKKKKKKR" * 2000 and row.cost == 4000 and row.gaps == 0
    kept, spacing, rows = checkpoints(1 + i % 2 for i in reversed(range(100_000)))
    assert rows == 100_000 and len(kept) <= 2 * spacing <= 1024
