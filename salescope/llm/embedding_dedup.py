"""Near-duplicate embeddings by an exact range join over pivot cells."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salescope.llm.components import connected_components
from salescope.llm.shared import merge_labels, stored, whole_groups

#: Added to distances before a vector is left out of a cell, against rounding.
SLACK = 1e-6


def unit_rows(packed: pa.Array, width: int) -> np.ndarray:
    """Vectors from their packed doubles, scaled to length 1."""
    rows = np.frombuffer(b"".join(packed.to_pylist()), np.float64).reshape(-1, width)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cells_of(units: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Nearest pivot of each vector, and a mask of the cells that it may have a partner in.

    A partner within ``reach`` lies nearest to pivot ``p`` only if the vector is
    within ``reach`` of the plane halfway between ``p`` and its own pivot ``q``,
    which is ``(|v - p|^2 - |v - q|^2) / (2 |p - q|)`` away.
    """
    squares = 2 - 2 * units @ pivots.T
    home = squares.argmin(axis=1)
    between = np.sqrt(np.maximum(0, 2 - 2 * pivots @ pivots.T))[home]
    nearest = squares[np.arange(len(units)), home][:, None]
    reached = squares - nearest <= 2 * between * reach + SLACK
    reached[np.arange(len(units)), home] = True
    return home, reached


def embedding_duplicates(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    similarity: float = 0.95,
    n_pivots: int = 16,
    home_rows: int = 4096,
    other_rows: int = 16_384,
) -> DataFrame:
    """Link all vectors whose cosine, in double precision, is at least ``similarity``.

    Equal vectors collapse to one class first. On the unit sphere the cosine is
    a distance, so the rest is a range join: each vector belongs to the cell of
    its nearest pivot and is copied to the cells whose border the triangle
    inequality puts within reach. A cell then finds all links of its own
    vectors alone. Cells are cut into blocks of about ``home_rows`` own vectors
    against ``other_rows`` others, so memory is bounded and a crowded cell is
    spread over tasks. Blocks count links and return one edge per vector, never
    all pairs. Vectors without structure lie near every border; then each pair
    of blocks is compared.

    Returns ``vec_id, n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable) and ``kept``, one row per row of
    ``vectors``. A vector that is null, empty, zero, or has a null or non-finite
    component links with nothing, and so does one of another length. Ids are
    whole numbers; a row without id links nothing and has a null
    ``component_id``. A row repeated whole counts as another vector.
    """
    spark = vectors.sparkSession
    rows = vectors.select(
        vectors[id_column].cast("long").alias("vec_id"), vectors[vector_column].cast("array<double>").alias("vector")
    )

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = []
            for row in batch.column("vector").to_pylist():
                values = np.array([np.nan if value is None else value for value in row or ()], np.float64)
                usable = len(values) and np.isfinite(values).all() and values.any()
                packed.append((values + 0.0).tobytes() if usable else None)  # -0.0 becomes 0.0
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(packed, pa.binary())], names=["vec_id", "packed"]
            )

    rows = stored(rows.mapInArrow(pack, "vec_id long, packed binary"), "vectors")
    linkable = rows.filter("vec_id is not null and packed is not null")
    classes = stored(
        linkable.groupBy("packed").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors"
    )
    widths = [row.bytes for row in classes.select(F.octet_length("packed").alias("bytes")).distinct().collect()]
    counts, edges = [], []
    for size in widths:
        same = classes.filter(F.octet_length("packed") == size)
        found = _links(same, size // 8, similarity, n_pivots, home_rows, other_rows)
        counts.append(found.filter("other is null").select("first", "links"))
        edges.append(found.filter("other is not null").select(F.col("first").alias("a"), F.col("other").alias("b")))
    empty = spark.createDataFrame([], "first long, links long")
    links = empty
    pairs = spark.createDataFrame([], "a long, b long")
    for count, edge in zip(counts, edges):
        links, pairs = links.unionByName(count), pairs.unionByName(edge)
    links = links.groupBy("first").agg(F.sum("links").alias("links"))
    groups = connected_components(pairs)
    known = (
        classes.join(links, "first", "left").join(groups, F.col("first") == F.col("node"), "left")
        .select("packed", F.coalesce("links", F.lit(1)).alias("links"), F.coalesce("component", "first").alias("component"))
    )
    in_class = F.col("vec_id").isNotNull() & F.col("links").isNotNull()
    return rows.join(known, "packed", "left").select(
        "vec_id",
        F.when(in_class, F.col("links") - 1).otherwise(0).cast("long").alias("n_links"),
        F.when(in_class, F.col("component")).otherwise(F.col("vec_id")).alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))


def _links(
    classes: DataFrame, width: int, similarity: float, n_pivots: int, home_rows: int, other_rows: int
) -> DataFrame:
    """Links of classes of one width: counts (``other`` null, itself included) and edges, stored."""
    chosen = classes.orderBy(F.xxhash64("packed"), "packed").limit(n_pivots).select("packed").collect()
    pivots = unit_rows(pa.array([bytes(row.packed) for row in chosen], pa.binary()), width)
    reach = np.sqrt(2 - 2 * similarity)

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            home, reached = cells_of(unit_rows(batch.column("packed"), width), pivots, reach)
            row, cell = np.nonzero(reached)
            picked = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name).take(picked) for name in ("first", "copies", "packed")),
                 pa.array(cell.astype(np.int32)), pa.array(home[row] == cell)],
                names=["first", "copies", "packed", "cell", "own"],
            )

    spread = stored(
        classes.select("first", "copies", "packed")
        .mapInArrow(assign, "first long, copies long, packed binary, cell int, own boolean"),
        "vectors",
    )
    # One row per pivot, so the block counts are small.
    blocks = F.broadcast(spread.groupBy("cell").agg(
        F.ceil(F.count_if("own") / home_rows).cast("int").alias("own_blocks"),
        F.ceil(F.count("*") / other_rows).cast("int").alias("other_blocks"),
    ))
    placed = spread.join(blocks, "cell").filter("own_blocks > 0")
    spot = F.xxhash64("first")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    carried = ["first", "copies", "packed", "cell"]
    own = placed.filter("own").select(
        *carried, F.lit(True).alias("own"), F.pmod(spot, "own_blocks").cast("int").alias("i"), every("other_blocks").alias("j")
    )
    others = placed.select(
        *carried, F.lit(False).alias("own"), every("own_blocks").alias("i"), F.pmod(spot, "other_blocks").cast("int").alias("j")
    )
    work = (
        own.unionByName(others).select("first", "copies", "packed", "own", F.xxhash64("cell", "i", "j").alias("block"))
        .repartition("block").sortWithinPartitions("block")
    )

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_groups(batches, "block"):
            first, copies = block.column("first").to_numpy(), block.column("copies").to_numpy()
            own = block.column("own").to_numpy()
            mine, theirs = np.flatnonzero(own), np.flatnonzero(~own)
            units = unit_rows(block.column("packed"), width)
            labels, links = np.arange(len(units)), np.zeros(len(mine), np.int64)
            for at in range(0, len(mine), 512):
                near = units[mine[at : at + 512]] @ units[theirs].T >= similarity
                # A vector always meets itself, whatever rounding says.
                near |= first[mine[at : at + 512], None] == first[theirs]
                links[at : at + 512] = near @ copies[theirs]
                left, right = np.nonzero(near)
                labels = merge_labels(labels, mine[at + left], theirs[right])
            tied = np.flatnonzero(first != first[labels])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([first[mine], first[tied]])),
                    pa.array(np.concatenate([links, np.zeros(len(tied), np.int64)])),
                    pa.array([None] * len(mine) + first[labels[tied]].tolist(), pa.int64()),
                ],
                names=["first", "links", "other"],
            )

    return stored(work.mapInArrow(compare, "first long, links long, other long"), "vectors")
