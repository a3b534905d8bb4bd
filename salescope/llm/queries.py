"""Corpus queries over a data folder, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salescope.llm.embedding_dedup import embedding_duplicates
from salescope.llm.exact_dedup import exact_duplicates
from salescope.llm.fill_middle import fill_in_middle, restored
from salescope.llm.license_scan import scan_licences
from salescope.llm.lm_score import score_documents
from salescope.llm.packing import pack_documents
from salescope.llm.sentencepiece_codec import encode_texts
from salescope.llm.simhash_dedup import near_duplicates
from salescope.llm.source_mix import mix_sources
from salescope.llm.suffix_dedup import remove_repeats
from salescope.llm.toxicity import score_toxicity
from salescope.llm.url_filter import filter_urls
from salescope.sources.tables import read_table

#: Which crawled addresses to use; the longest rule that fits decides.
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def sentencepiece_model() -> str:
    """The vocabulary used by default, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_level_tokenizer() -> str:
    """The byte-level vocabulary used by default, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix at source weights 3, 1, 2 takes."""
    return mix_sources(read_table(spark, data_dir, "documents")).taken()


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that also stand earlier."""
    return remove_repeats(read_table(spark, data_dir, "documents"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that are equal but for white space, and which one stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def sentencepiece_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document, checked by decoding them again."""
    return encode_texts(read_table(spark, data_dir, "documents"), sentencepiece_model())


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How usual each document's wording is in the corpus."""
    return score_documents(read_table(spark, data_dir, "documents"))


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of 0.95 or more."""
    return embedding_duplicates(read_table(spark, data_dir, "embeddings"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each crawled page's address is allowed."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from the labelled ones."""
    return score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most 4 bits."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def middle_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of its output and of the text restored from it."""
    output, form = F.col("output"), F.col("form")
    return fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(output, 256).alias("output_sha256"), F.sha2(restored(output, form), 256).alias("restored_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens go when all are packed into sequences of 1,024."""
    return pack_documents(read_table(spark, data_dir, "documents"), byte_level_tokenizer(), keep_ids=False)
