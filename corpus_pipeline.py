"""Prepare a document table for training: filter, deduplicate, mix and tokenise.

Each stage is a function of ``(spark, docs, data_dir)`` whose result is written
and read again as the next stage's ``docs``. All stages but the last return the
columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.exact_dedup import exact_duplicates
from salescope.llm.queries import sentencepiece_model
from salescope.llm.sentencepiece_codec import encode_texts
from salescope.llm.shared import stored
from salescope.llm.simhash_dedup import near_duplicates
from salescope.llm.source_mix import mixed_documents
from salescope.llm.toxicity import fit_toxicity, toxicity_score
from salescope.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids of ``dropped``; rows without id stay."""
    return docs.join(dropped.select("doc_id").distinct().hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that score below 0.7 for toxicity; null and empty texts do, and rows given twice both stay."""
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels"))
    return docs.filter(toxicity_score(model, F.col("text")) < 0.7)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group that is equal but for white space; rows given twice stay once."""
    found = stored(exact_duplicates(docs).select("doc_id", "kept"), "copies")
    single = _without(docs, found.filter("not kept"))
    twice = stored(found.filter("kept and doc_id is not null").groupBy("doc_id").count().filter("count > 1"), "copies")
    if twice.isEmpty():
        return single
    again = docs.join(twice, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
    return _without(single, twice).unionByName(again)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group linked by SimHash fingerprints.

    Null and empty texts form one group; rows without id all stay, and so do
    both of a row given twice, unless their whole group goes to a smaller id.
    """
    return _without(docs, near_duplicates(docs, shingle=4, distance=4).filter("component_id <> doc_id"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents, drawn so that sources meet their target weights.

    Null, empty and blank texts have no words and are in no piece; a null source
    is one of its own.
    """
    return mixed_documents(docs)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every piece; a null or empty text has none."""
    return encode_texts(docs, sentencepiece_model())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("simhash near-dedup", drop_near_copies),
    ("source mix", mix),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``, as ``doc_id, n_tokens, token_ids, restored``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
