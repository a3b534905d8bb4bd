"""Scans, scores, mixing and tokens on small invented rows."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from salescope.llm.license_scan import evaluate, scan_licences
from salescope.llm.lm_score import codes, score_documents
from salescope.llm.sentencepiece_codec import Codec, check_parity, decode_tokens, encode_texts
from salescope.llm.source_mix import draw_shards, mix_sources, mixed_documents, permute, share_targets
from salescope.llm.toxicity import held_out, score_toxicity
from salescope.llm.url_filter import filter_urls


def test_longest_url_rule_wins(spark):
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "a.com"), ("allow", "a.com/ok")]
    urls = {
        "https://WWW.Example.org/es/x?q#f": ("www.example.org", "/es/x", "example.org/es/", "block"),
        "http://example.org/en/123": ("example.org", "/en/123", "example.org/en/1", "block"),
        "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://b.a.com?x=/ok": ("b.a.com", "", "a.com", "block"),
        "http://a.com/okay": ("a.com", "/okay", "a.com/ok", "allow"),
        "no scheme.org/es/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate([*urls, None])], "page_id long, url string, host string")
    found = filter_urls(pages, rules).orderBy("page_id").collect()
    assert [tuple(row)[1:] for row in found] == [*urls.values(), urls[None]]
    assert filter_urls(pages.limit(0), rules).count() == 0


def test_licence_expressions():
    assert evaluate("MIT") == ({"mit"}, 1.0)
    assert evaluate("(MIT OR GPL-3.0) AND CC-BY-NC-4.0") == ({"mit", "gpl-3.0", "cc-by-nc"}, 0.2)
    assert evaluate("GPL-2.0 WITH Classpath-exception-2.0 OR MIT, see there")[1] == 1.0
    assert evaluate("MIT OR") == ({"mit"}, 1.0)
    assert evaluate("") is None and evaluate("((") is None and evaluate(") MIT") is None


def test_licence_phrases_stand_in_whole_words(docs):
    texts = [
        "Released under the MIT License. Under the mit-license!", "understand under the mit licenses", None, "",
        "Apache License, Version 2.0; CC BY-NC 4.0", "// SPDX-License-Identifier: (MIT OR ISC)\ncode",
        "wort " * 30_000 + "CC BY NC",
    ]
    found = [tuple(row)[1:7] for row in scan_licences(docs(*texts)).orderBy("doc_id").collect()]
    assert found[0] == (9, 2, 1, 5, "mit", "mit")
    assert found[1][1:5] == (0, None, None, "") and found[2] == found[3] == (0, 0, None, None, "", "")
    assert found[4] == (10, 2, 0, 5, "apache-2,cc-by-nc", "apache-2,cc-by-nc")
    assert found[5][4:] == ("", "isc,mit") and found[6][:4] == (30_003, 1, 30_000, 30_000)
    assert scan_licences(docs("a").limit(0)).count() == 0


def test_shares_stop_at_twice_the_size():
    assert share_targets([100, 100, 100], [3, 1, 2], 450, 2) == [200, pytest.approx(250 / 3), pytest.approx(500 / 3)]
    assert share_targets([10, 0], [1, 1], 15, 2) == [15, 0]
    assert share_targets([], [], 0, 2) == []


def test_shards_and_permutations_are_exact():
    counts = np.array(list(draw_shards([50, 0, 7, 130], 32, 1)))
    assert counts.sum(axis=0).tolist() == [50, 0, 7, 130] and (counts.sum(axis=1)[:-1] == 32).all()
    for size in (1, 2, 5, 64, 1000):
        places = permute(np.arange(size), np.full(size, size), np.full(size, 9, np.uint64))
        assert sorted(places.tolist()) == list(range(size))


def test_mix_meets_targets_and_keeps_words(spark, odd_docs):
    texts = [(i, " ".join(f"s{i}w{j}" for j in range(i % 90)), None if i % 3 == 2 else "ab"[i % 3]) for i in range(400)]
    table = spark.createDataFrame(texts, "doc_id long, text string, source string")
    mix = mix_sources(table, block_words=16, shard_slots=100)
    rows = mix.taken().collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(table, block_words=16, shard_slots=100).taken().collect()))
    taken, target = Counter(), {}
    for row in rows:
        assert row["size"] == row.doc_id % 90 and row.taken <= 2 * row["size"]
        taken[row.doc_id % 3] += row.taken
        target[row.doc_id % 3] = row.target
    assert all(abs(taken[i] - target[i]) <= 32 for i in target)
    pieces = mixed_documents(table, block_words=16, shard_slots=100)
    assert pieces.columns == table.columns
    words = Counter()
    for row in pieces.collect():
        assert all(word.startswith(f"s{row.doc_id}w") for word in row.text.split())
        words[row.doc_id] += len(row.text.split())
    assert words == Counter({row.doc_id: row.taken for row in rows if row.taken})
    assert mix_sources(odd_docs).taken().count() == 10
    assert mixed_documents(odd_docs).columns == odd_docs.columns and mixed_documents(odd_docs).count() > 0
    assert mix_sources(odd_docs.limit(0)).taken().count() == 0


def test_tokens_agree_with_sentencepiece_and_decode(odd_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        check_parity(file.read(), ["", " ", "  a  b ", "\n\n x\t y", "é🎉\x00z", "<s> hi </s>", "▁▁ a▁b", "a" * 300, "naïve 東京"])
    coded = encode_texts(odd_docs, path)
    texts = sorted((row.doc_id or -1, row.text or "") for row in odd_docs.collect())
    assert sorted((row.doc_id or -1, row.text) for row in decode_tokens(coded, path).collect()) == texts
    assert all(row.restored and row.n_tokens == len(row.token_ids) for row in coded.collect())
    assert encode_texts(odd_docs.limit(0), path).count() == 0


def test_restored_compares_the_decoded_text(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_texts(docs("a b", "a▁b", " é🎉 東京", None), path).orderBy("doc_id").collect()
    assert [row.restored for row in coded] == [True, False, True, True]
    with open(path, "rb") as file:
        codec = Codec(file.read())
    assert codec.encode(["good day"])[2].all()
    codec.ids = codec.ids[::-1].copy()  # wrong ids, as a faulty encoder would give
    assert not codec.encode(["good day"])[2].any()


def test_words_share_results_and_frequent_ones_are_encoded_once():
    """Made-up words, some with characters that only bytes can spell."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    codec, original = Codec(model, held=50), SentencePieceProcessor(model_proto=model)
    core, asked = codec.core, []

    class Counted:
        def encode_batch_fast(self, inputs, **options):
            asked.append(inputs)
            return core.encode_batch_fast(inputs, **options)

    codec.core = Counted()
    for batch in range(12):
        rare = [f"{'🜁é\n<0x41>'[i % 9 :]}w{batch}x{i}\U00013000" for i in range(40)]
        texts = ["the of the " + "  ".join(rare), "", "of the " * 3]
        ids, ends, restored = codec.encode(texts)
        assert restored.all()
        assert [ids[low:high].tolist() for low, high in zip(ends, ends[1:])] == [original.encode(text) for text in texts]
    assert sum(map(len, asked)) == 12  # one result a batch
    assert sum(group.count("▁the") for groups in asked for group in groups) == 1


def test_toxicity_on_held_out_texts(spark):
    # Made-up texts: toxic ones hold one of a few invented insults.
    rng = np.random.default_rng(2)
    plain = [f"wa{i}" for i in range(400)]
    rows = []
    for i in range(900):
        words = rng.choice(plain, 60).tolist()
        if i % 5 == 0:
            words[7] = rng.choice(["zorkel", "zorkelig", "zorkeln"])
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(2000, None), (2001, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = {row.doc_id: row for row in score_toxicity(docs, labels).collect()}
    held = [i for i, _, _ in rows if found[i].held_out]
    assert 200 < len(held) < 400 and sum(found[i].predicted == rows[i][2] for i in held) > 0.97 * len(held)
    assert found[2000].score == found[2001].score < 0.5
    # Labels of held-out documents change nothing.
    other = labels.withColumn("toxic", (held_out().cast("int") + labels.toxic) % 2)
    again = {row.doc_id: row.score for row in score_toxicity(docs, other).collect()}
    assert all(again[i] == pytest.approx(found[i].score) for i in found)
    assert {row.predicted for row in score_toxicity(docs, labels.limit(0)).collect()} == {0}
    assert score_toxicity(docs.limit(0), labels).count() == 0


def test_likelihood_prefers_the_corpus_order(spark, odd_docs):
    line = "the quick brown fox jumps over the lazy dog while a small cat sleeps near the warm stove"
    rng = np.random.default_rng(1)
    shuffled = " ".join(rng.permutation(line.split()).tolist())
    docs = spark.createDataFrame([(i, f"{line} " * 20) for i in range(300)] + [(999, shuffled), (1000, line)], "doc_id long, text string")
    found = {row.doc_id: row for row in score_documents(docs.repartition(3), passes=2).collect()}
    assert found[1000].per_word > found[999].per_word + 0.5
    assert found[1000].log_likelihood == pytest.approx(found[1000].per_word * 18)
    odd = {row.doc_id: row for row in score_documents(odd_docs).collect()}
    assert odd[0].log_likelihood == 0 and odd[1].per_word is None and odd[4].n_words == len(re.findall(r"\S+", "x " * 60_000))
    assert score_documents(odd_docs.limit(0)).count() == 0


def test_rare_words_score_by_their_own_count(spark):
    # Made-up words: the odd one has the same code as "the", but stands in the corpus once.
    odd = next(word for word in (f"zq{i}" for i in range(100_000)) if codes([word.encode()]) == codes([b"the"]))
    texts = ["we saw the cat"] * 199 + [f"we saw {odd} cat"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    found = {row.doc_id: row.log_likelihood for row in score_documents(docs).collect()}
    assert len(found) == 200 and found[0] - found[199] == pytest.approx(np.log(199), abs=1e-4)
