"""Helpers shared by the corpus operators: written tables, row batches, numpy union-find."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from salescope.session import new_run_dir


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write ``frame`` below the session's shared folder and read it back.

    This cuts lineage: whatever reads the table later survives the loss of
    any executor without repeating the work above it.
    """
    path = new_run_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def text_bytes(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """UTF-8 bytes of each text, copied one at a time; null counts as empty."""
    return (value.as_py() or b"" for value in column.cast(pa.binary()))


def one_at_a_time(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; what Arrow's memory pool keeps of earlier ones goes back to the system.

    Workers live on after a task, so memory that a pool keeps adds up over the
    stages of a job.
    """
    for batch in batches:
        yield batch
        pa.default_memory_pool().release_unused()


def whole_groups(batches: Iterable[pa.RecordBatch], key: str, rows: int = 1) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` into tables that never split a key.

    Each table but the last ends with the key that brings it to ``rows`` rows,
    so memory is bounded by a batch and one group.
    """
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([*waiting, batch]).combine_chunks()
        keys = table.column(key).to_numpy()
        ends = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        at = 0
        while (end := np.searchsorted(ends, at + rows)) < len(ends):
            yield table.slice(at, int(ends[end]) - at).combine_chunks()
            at = int(ends[end])
        waiting = table.slice(at).to_batches()
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the groups of ``left[i]`` and ``right[i]``; a group's label is its smallest index.

    ``labels[i]`` names the group of ``i`` and must be a fixed point
    (``labels[labels] == labels``), as ``arange`` and every result are.
    """
    while True:
        a, b = labels[left], labels[right]
        apart = a != b
        if not apart.any():
            return labels
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            shorter = labels[labels]
            if np.array_equal(shorter, labels):
                break
            labels = shorter
