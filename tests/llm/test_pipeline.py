"""Every stage of the corpus pipeline on a small table with odd rows."""

from __future__ import annotations

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture()
def folder(spark, scratch):
    """Half of the made-up labelled texts are rude, so that the filter has something to learn."""
    docs = [(i, f"you stupid {word} idiot, shut up and get lost number {i}" if i % 2 else f"a calm {word} about the garden and the sea number {i}", i % 2)
            for i, word in enumerate(["walk", "letter", "song", "view"] * 10, 1000)]
    spark.createDataFrame([(i, toxic) for i, _, toxic in docs], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    return scratch, docs


def test_stages_handle_odd_rows(spark, folder, odd_docs):
    data_dir, labelled = folder
    columns = odd_docs.columns
    more = spark.createDataFrame([(i, text) for i, text, _ in labelled], "doc_id long, text string")
    docs = odd_docs.unionByName(more, allowMissingColumns=True)
    left = docs
    for name, stage in corpus_pipeline.STAGES[:4]:
        empty = stage(spark, docs.limit(0), data_dir)
        assert empty.columns == columns and empty.count() == 0, name
        left = stage(spark, left, data_dir)
        assert left.columns == columns, name
        rows = left.collect()
        ids = [row.doc_id for row in rows]
        assert {4, None} <= set(ids), name  # the very long text and the row without id
        if name == "exact dedup":  # null, empty and blank texts are equal; so are rows given twice
            assert len({0, 1, 2} & set(ids)) == 1 and ids.count(50) == 1 and ids.count(5) + ids.count(6) == 1
        if name == "source mix":
            assert all(row.text.strip() and row.n_chars == len(row.text) for row in rows)
    assert not {i for i, _, toxic in labelled if toxic} & {row.doc_id for row in rows}
    coded = corpus_pipeline.STAGES[4][1](spark, left, data_dir).collect()
    assert len(coded) == len(rows) and all(row.n_tokens == len(row.token_ids) > 0 for row in coded)
