"""Licence notices and identifier tags in texts, with their expressions evaluated."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from salescope.llm.shared import text_bytes

#: Notice phrases, as lower-case words, and the licence each one names.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MORE_NOTICES = {
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "licensed under apache 2": "apache-2",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "mozilla public license": "mpl-2.0",
    "redistribution and use in source and binary forms": "bsd",
    "creative commons attribution": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by 4": "cc-by",
    "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"

#: Identifiers in tags that go by the label of a notice.
ALIASES = {"apache-2.0": "apache-2", "cc-by-nc-4.0": "cc-by-nc", "cc-by-4.0": "cc-by", "cc-by-sa-4.0": "cc-by-sa"}

#: How freely a text under a licence may be used: 1 with notice only, 0 not at all.
FREEDOM = (
    ("proprietary", 0.0), ("cc-by-nc", 0.2), ("agpl", 0.3), ("lgpl", 0.6), ("gpl", 0.4),
    ("mpl", 0.7), ("cc-by-sa", 0.7), ("cc-by", 0.9), ("cc0", 1.0), ("mit", 1.0),
    ("apache", 1.0), ("bsd", 1.0), ("isc", 1.0), ("unlicense", 1.0),
)
UNKNOWN = 0.1

_BINDS = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)


def freedom(licence: str) -> float:
    return next((value for start, value in FREEDOM if licence.startswith(start)), UNKNOWN)


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """Licences of an and/or/with expression and how freely it lets a text be used.

    A shunting-yard parser: ``with`` binds closest and keeps the licence before
    it, ``and`` takes the stricter side, ``or`` the freer one. Words after the
    expression's end are prose and ignored. None if nothing can be read.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append(left)
        else:
            values.append((left[0] | right[0], (min if operator == "and" else max)(left[1], right[1])))

    operand = True  # whether a licence or "(" comes next
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if operand:
            if word == "(":
                waiting.append(word)
            elif word == ")" or word in _BINDS:
                break
            else:
                name = word.rstrip(".:")
                name = ALIASES.get(name, name)
                values.append(({name}, freedom(name)))
                operand = False
        elif word == ")":
            while waiting and waiting[-1] != "(":
                apply()
            if not waiting:
                break
            waiting.pop()
        elif word in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[word]:
                apply()
            waiting.append(word)
            operand = True
        else:
            break
    if operand and waiting and values:  # an operator without its right side
        while waiting and waiting[-1] == "(":
            waiting.pop()
        if waiting:
            waiting.pop()
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return values[0] if values else None


#: A-Z to lower case; ASCII letters, digits and every byte beyond ASCII stay; the rest parts words.
_WORD_BYTES = bytes(
    code + 32 if 65 <= code <= 90 else code if code >= 128 or chr(code).isalnum() else 32
    for code in range(256)
)


class LicenceScanner:
    """One Aho-Corasick automaton over all phrases and the identifier tag."""

    def __init__(self, notices: Mapping[str, str], more: Mapping[str, str]):
        self.find = ahocorasick.Automaton()
        for phrase, label in {**{TAG: None}, **more, **notices}.items():
            spaced = f" {phrase} ".encode().decode("latin-1")
            self.find.add_word(spaced, (len(spaced), label, phrase in notices))
        self.find.make_automaton()

    def scan(self, text: bytes) -> tuple:
        words = text.translate(_WORD_BYTES).split()
        spaced = f" {b' '.join(words).decode('latin-1')} "  # one character a byte
        places, base, labels, tagged = [], set(), {}, False
        for end, (length, label, is_base) in self.find.iter(spaced):
            if label is None:
                tagged = True
                continue
            labels[label] = freedom(label)
            if is_base:
                places.append(end + 1 - length)
                base.add(label)
        scores = list(labels.values())
        if tagged:
            for expression in _EXPRESSION.findall(text.decode("utf-8", "replace")):
                if found := evaluate(expression):
                    labels |= dict.fromkeys(found[0])
                    scores.append(found[1])
        first, last = (spaced.count(" ", 0, at(places)) for at in (min, max)) if places else (None, None)
        return (
            len(words), len(places), first, last,
            ",".join(sorted(base)), ",".join(sorted(labels)), min(scores, default=0.0),
        )


_FIELDS = [
    ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
]


def scan_licences(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    notices: Mapping[str, str] = NOTICES,
    more: Mapping[str, str] = MORE_NOTICES,
) -> DataFrame:
    """Find the licences that every whole text names.

    Words are runs of ASCII letters and digits and of anything beyond ASCII,
    A-Z lower-cased. ``notices`` are the phrases whose places are counted;
    ``more`` only adds labels, and so do ``SPDX-License-Identifier:`` tags,
    whose and/or/with expressions are parsed.

    Returns per row ``doc_id, n_words, n_base`` (places of ``notices``),
    ``first_word, last_word`` (their smallest and largest start in words),
    ``base_labels, labels`` (distinct, sorted, comma-joined) and ``score``: how
    freely the text may be used under the strictest statement found, 0 where
    there is none. A null or empty text has no words, null places and empty
    labels. Memory is that of one Arrow batch, whatever the table's size.
    """

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenceScanner(notices, more)
        for batch in batches:
            rows = list(zip(*map(scanner.scan, text_bytes(batch.column("text"))))) or [[]] * len(_FIELDS)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(row, kind) for row, (_, kind) in zip(rows, _FIELDS))],
                names=["doc_id", *(name for name, _ in _FIELDS)],
            )

    texts = docs.select(docs[id_column].alias("doc_id"), docs[text_column].alias("text"))
    return texts.mapInArrow(
        scan,
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, first_word long,"
        " last_word long, base_labels string, labels string, score double",
    )
