"""Duplicate detection against brute-force versions on small invented rows."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from salescope.llm.components import connected_components
from salescope.llm.embedding_dedup import embedding_duplicates
from salescope.llm.exact_dedup import exact_duplicates
from salescope.llm.simhash_dedup import fingerprint, near_duplicates
from salescope.llm.suffix_dedup import remove_repeats, repeated_starts


def smallest_reachable(ids, linked):
    found = {i: i for i in ids}
    while True:
        new = {i: min(found[j] for j in ids if i == j or linked(i, j)) for i in ids}
        if new == found:
            return found
        found = new


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (200, 199)]
    found = {row.node: row.component for row in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)} | {199: 199, 200: 199}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_exact_duplicates_match_a_dictionary(docs):
    base = "The same beginning of every text, longer than one digit of the partitioning. " * 3
    texts = [base + "a", base + "b", base + " a", base + "a\n", "short", "s h o r t", "shor", None, "", " \t", base + "b"]
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i))
    expected = {
        (i, min(group)[1], len(group), i == min(group)[1], hashlib.sha256(text.encode()).hexdigest())
        for text, group in groups.items() for _, i in group
    }
    found = exact_duplicates(docs(*texts), first_digit=8, growth=4)
    assert {tuple(row) for row in found.collect()} == expected


def test_exact_duplicates_of_odd_rows(odd_docs):
    rows = exact_duplicates(odd_docs).collect()
    assert len(rows) == 10
    found = {row.doc_id: row for row in rows}
    assert found[0].group_size == 3 and found[0].keep_id == 2
    assert found[50].group_size == 2 and found[50].kept
    assert found[None].kept and found[None].keep_id is None
    assert found[5].keep_id == 6 == found[6].keep_id  # the longer original stays
    assert exact_duplicates(odd_docs.limit(0)).count() == 0


def test_near_duplicates_match_all_pairs(docs):
    random.seed(3)
    words = [f"w{i}" for i in range(300)]
    base = [" ".join(random.choices(words, k=200)) for _ in range(6)]
    texts = [None, "", "One two"] + [
        " ".join(word if random.random() > 0.01 else "new" for word in text.split()) for text in base for _ in range(12)
    ]
    bits = [fingerprint((text or "").encode()) for text in texts]
    expected = smallest_reachable(range(len(texts)), lambda i, j: (bits[i] ^ bits[j]).bit_count() <= 4)
    for group_rows in (2048, 2):  # the second cuts every group into blocks
        found = near_duplicates(docs(*texts), group_rows=group_rows).collect()
        assert {row.doc_id: row.component_id for row in found} == expected
        assert {row.doc_id: row.fingerprint for row in found} == {i: f"{b:016x}" for i, b in enumerate(bits)}
    assert len(set(expected.values())) < len(texts) - 20


def test_near_duplicates_of_odd_rows(odd_docs):
    found = {row.doc_id: row for row in near_duplicates(odd_docs).collect()}
    assert [found[i].component_id for i in (0, 1, 2)] == [0, 0, 0]
    assert found[5].fingerprint == found[6].fingerprint and found[6].component_id == 5
    assert found[None].component_id is None and found[50].component_id == 50
    assert near_duplicates(odd_docs.limit(0)).count() == 0


def cut_by_hand(texts, length):
    seen, result = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - length + 1):
            if data[at : at + length] in seen:
                gone[at : at + length] = True
            seen.add(data[at : at + length])
        kept = bytes(byte for byte, out in zip(data, gone) if not out)
        runs = int((np.diff(np.r_[0, gone.astype(int)]) == 1).sum())
        result[i] = (len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return result


@pytest.mark.parametrize("group_rows", [10_000, 2])  # the second splits every crowded anchor
def test_passages_match_a_set_of_all_strings(docs, group_rows):
    random.seed(5)
    letter = lambda n: "".join(random.choices("abcdé \x00", k=n))
    passage = letter(150)
    texts = [letter(random.randint(0, 80)) + passage[: random.randint(90, 150)] + letter(random.randint(0, 90)) for _ in range(25)]
    texts += [None, "", "ab" * 200, "x" * 321, "x" * 130, texts[3], texts[4][:140] + texts[5], passage + passage]
    found = remove_repeats(docs(*texts), with_text=True, group_rows=group_rows, batch_rows=7)
    rows = {row.doc_id: row for row in found.collect()}
    assert {i: tuple(row)[1:5] for i, row in rows.items()} == cut_by_hand(texts, 100)
    assert all(hashlib.sha256(row.kept).hexdigest() == row.kept_sha256 for row in rows.values())


def test_passages_of_odd_rows(odd_docs):
    found = {row.doc_id: row for row in remove_repeats(odd_docs, length=40, gram=16).collect()}
    assert len(found) == 9 and all(row.n_removed == 0 for row in found.values())
    assert remove_repeats(odd_docs.limit(0)).count() == 0


def test_repeated_starts_in_periodic_pieces():
    pieces = [b"abcabcabcabc", b"xabcabcab", b"abcabcabcabc"]
    seen, expected = set(), []
    for number, piece in enumerate(pieces):
        for at in range(len(piece) - 4):
            if piece[at : at + 5] in seen:
                expected.append((number, at))
            seen.add(piece[at : at + 5])
    assert list(zip(*(part.tolist() for part in repeated_starts(pieces, 5)))) == expected


def test_embeddings_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(12, 16))
    vectors = [(row + rng.normal(scale=0.08, size=16)).tolist() for row in base for _ in range(8)]
    vectors += [vectors[0], vectors[0], [2 * x for x in vectors[9]], [0.0] * 16, [float("nan")] * 16, None, [None] * 16, [], [1.0, 2.0]]
    table = spark.createDataFrame(
        [(i, vector, "x") for i, vector in enumerate(vectors)] + [(None, vectors[0], "x")],
        "vec_id long, embedding array<double>, packed string",
    )
    usable = [i for i, v in enumerate(vectors) if v and len(v) == 16 and None not in v and np.isfinite(v).all() and any(v)]
    unit = {i: np.array(vectors[i]) / np.linalg.norm(vectors[i]) for i in usable}
    linked = lambda i, j: unit[i] @ unit[j] >= 0.95
    groups = {i: i for i in range(len(vectors))} | smallest_reachable(usable, linked)
    for blocks in ({}, {"n_pivots": 3, "home_rows": 5, "other_rows": 7}):
        rows = {row.vec_id: row for row in embedding_duplicates(table, **blocks).collect()}
        assert {i: row.component_id for i, row in rows.items() if i is not None} == groups
        assert all(rows[i].n_links == sum(linked(i, j) for j in usable if j != i) for i in usable)
        assert rows[None].n_links == 0 and rows[len(vectors) - 1].n_links == 0
    assert embedding_duplicates(table.limit(0)).count() == 0
