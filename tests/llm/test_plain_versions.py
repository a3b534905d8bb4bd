"""URL rules, licence phrases and unigram tokens against plain versions, on random rows made up for these tests."""

from __future__ import annotations

import random
import re

import pytest
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from salescope.llm.license_scan import scan_licences
from salescope.llm.sentencepiece_codec import check_parity
from salescope.llm.url_filter import filter_urls


def test_urls_match_a_search_of_all_rules(spark):
    rng = random.Random(8)
    hosts = ["a.com", "b.a.com", "ba.com", "com", "x.org", "A.Com", "y.x.org", ""]
    paths = ["", "/", "/p", "/p/q", "/pq", "/P", "/p/q/r"]
    rules = list({(host.lower(), path): rng.choice(["allow", "block"]) for host in hosts if host for path in paths if rng.random() < 0.4}.items())
    urls = [rng.choice(["http://", "ftp://", ""]) + rng.choice(hosts) + rng.choice(paths) + rng.choice(["", "?a=/p", "#/p"]) for _ in range(400)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {row.page_id: tuple(row)[1:5] for row in filter_urls(pages, [(verdict, host + path) for (host, path), verdict in rules]).collect()}
    for number, url in enumerate(urls):
        host, path = "", ""
        if "://" in url:
            host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
            host = host.lower()
        fits = [
            (len(own) + len(start), own + start, verdict) for (own, start), verdict in rules
            if (host == own or host.endswith("." + own)) and path.startswith(start)
        ]
        best = max(fits, default=(0, None, "allow"))
        assert found[number] == (host, path, *best[1:]), url


def test_licence_phrases_match_a_search_of_all_places(docs):
    rng = random.Random(9)
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    parts = [*phrases, "Under the", "MIT", "License", "apache-license", "version", "2", "20", "cc", "by", "nc", "é", "the"]
    texts = [rng.choice(["", "x"]).join(rng.choice([" ", ", ", "\n", "-"]) + rng.choice(parts) for _ in range(rng.randint(0, 30))) for _ in range(150)]
    found = {row.doc_id: row for row in scan_licences(docs(*texts)).collect()}
    for number, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda letter: letter[0].lower(), text))
        places = [
            (at, label) for at in range(len(words)) for phrase, label in phrases.items()
            if words[at : at + len(phrase.split())] == phrase.split()
        ]
        row, starts = found[number], [at for at, _ in places]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(row.base_labels.split(",")) <= set(row.labels.split(",")) or not places


@pytest.mark.parametrize("fallback", [True, False])
def test_a_unigram_vocabulary_gives_the_same_ids(fallback):
    """A small vocabulary written by hand; nothing is trained."""
    proto, kind = ModelProto(), ModelProto.SentencePiece
    proto.trainer_spec.model_type = proto.trainer_spec.UNIGRAM
    proto.trainer_spec.byte_fallback = fallback
    proto.normalizer_spec.name = "identity"
    proto.normalizer_spec.remove_extra_whitespaces = False
    pieces = [("<unk>", 0, kind.UNKNOWN), ("<s>", 0, kind.CONTROL), ("</s>", 0, kind.CONTROL)]
    if fallback:
        pieces += [(f"<0x{byte:02X}>", 0, kind.BYTE) for byte in range(256)]
    words = ["▁the", "▁", "the", "re", "▁there", "her", "▁cat", "at", "▁▁", "s>", "<s", *"abcehrstunk<>"]
    pieces += [(word, -2 - 0.37 * number, kind.NORMAL) for number, word in enumerate(words)]
    for piece, score, type_ in pieces:
        proto.pieces.add(piece=piece, score=score, type=type_)
    rng = random.Random(10)
    texts = ["".join(rng.choices(["the", "re", " ", "cat", "a", "s", "h", "e", "é", "<s>", "<unk>"], k=rng.randint(0, 25))) for _ in range(300)]
    check_parity(proto.SerializeToString(), [text for text in texts if text])
