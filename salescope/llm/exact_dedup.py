"""Exact duplicates by distributed radix partitioning of the texts' bytes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.shared import stored

ASCII_SPACE = " \t\n\x0b\f\r"


def without_space(text: Column) -> Column:
    """``text`` without ASCII white space; null gives the empty text."""
    return reduce(
        lambda column, space: F.replace(column, F.lit(space), F.lit("")),
        ASCII_SPACE, F.coalesce(text, F.lit("")),
    )


def exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    first_digit: int = 64,
    growth: int = 32,
) -> DataFrame:
    """Group documents whose texts are equal but for ASCII white space.

    Most-significant-digit radix partitioning: texts part by their length in
    bytes, then by their first ``first_digit`` bytes, then by the next run of
    bytes, ``growth`` times as long each round. A text alone in its group
    leaves at once; a group whose texts have ended holds equal texts. Equality
    is decided by the bytes themselves. Most texts leave after the first
    round, and long copies need a number of rounds that grows with the
    logarithm of their length. A group with a third of all rows costs one
    aggregate row per map task, and adaptive execution splits it in the join.

    Returns one row per row of ``docs``: ``doc_id, keep_id, group_size, kept,
    text_sha256``. The document with the most characters in its original text,
    then the smallest id, stays. A null text counts as empty, and empty texts
    equal each other. A row without id is compared with nothing and stays, with
    ``keep_id`` null. A row repeated whole counts twice in ``group_size``, and
    its twins share ``kept``. An empty table gives no rows.
    """
    text = F.col("text")
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")).select(
        "doc_id",
        F.coalesce(F.char_length(text), F.lit(0)).alias("chars"),
        F.xxhash64("doc_id", "text").alias("tag"),
        without_space(text).cast("binary").alias("rest"),
    )
    whole = rows.select("doc_id", "chars", "tag", F.sha2("rest", 256).alias("text_sha256"), "rest")
    nameless = whole.filter("doc_id is null").select("doc_id", "text_sha256")
    # A group goes by the smallest of its rows, named by id and tag, so no two groups share a name.
    no_id = F.lit(None).cast(rows.schema["doc_id"].dataType)
    active = whole.filter("doc_id is not null").withColumn(
        "group", F.struct(no_id.alias("doc_id"), F.octet_length("rest").cast("long").alias("tag"))
    )
    alone, ended, width = [], [], first_digit
    while True:
        cut = active.select(
            "doc_id", "chars", "tag", "text_sha256", "group",
            F.expr(f"substring(rest, 1, {width})").alias("digit"),
            F.expr(f"substring(rest, {width + 1})").alias("rest"),
        )
        shared = (
            cut.groupBy("group", "digit")
            .agg(F.count("*").alias("size"), F.min(F.struct("doc_id", "tag")).alias("next"))
            .filter("size > 1").drop("size")
        )
        level = stored(
            cut.join(shared.hint("shuffle_hash"), ["group", "digit"], "left").select(
                "doc_id", "chars", "tag", "text_sha256", F.col("next").alias("group"),
                F.when(F.col("next").isNotNull() & (F.octet_length("rest") > 0), F.col("rest")).alias("rest"),
            ),
            "radix",
        )
        alone.append(level.filter("group is null"))
        ended.append(level.filter("group is not null and rest is null"))
        active = level.filter("rest is not null")
        if active.isEmpty():
            break
        width *= growth
    equal = reduce(DataFrame.unionByName, ended)
    keepers = equal.groupBy("group").agg(
        F.min_by("doc_id", F.struct(-F.col("chars"), "doc_id")).alias("keep_id"),
        F.count("*").alias("group_size"),
    )
    single = reduce(DataFrame.unionByName, alone).select("doc_id", "text_sha256").unionByName(nameless)
    return (
        equal.join(keepers, "group").select("doc_id", "keep_id", "group_size", "text_sha256")
        .unionByName(single.select(
            "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
        ))
        .select(
            "doc_id", "keep_id", "group_size",
            F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(True)).alias("kept"), "text_sha256",
        )
    )
