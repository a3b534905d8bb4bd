"""Small invented tables for the corpus operators."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars int, rest string, size long, Tag string"


def rows(*texts, source="a"):
    """Documents numbered from 0, with extra columns named like ones used inside the operators."""
    return [(i, text, "en", source, len(text or ""), "x", 9, "y") for i, text in enumerate(texts)]


@pytest.fixture()
def docs(spark):
    def make(*texts, more=()):
        return spark.createDataFrame([*rows(*texts), *more], DOCS)

    return make


@pytest.fixture()
def odd_docs(docs):
    """Made-up odd rows: null, empty and blank texts, a row given twice, a row without id, a very long text."""
    long_text = " ".join(f"word{i % 977}x{i}" for i in range(60_000))
    twice = (50, "A text that is given twice in the table.", None, None, None, None, None, None)
    return docs(
        None, "", " \t\n", "Zeile\u0085eins   zwei", long_text, "same words here", "same  words\nhere",
        more=[twice, twice, (None, "no id", None, None, None, None, None, None)],
    )
