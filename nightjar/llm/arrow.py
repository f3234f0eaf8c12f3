"""Small helpers for functions that run on Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def in_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
              max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece stay near ``max_bytes``.

    Bounds the memory of vectorised steps whatever the length of the texts; a text longer than
    the limit forms a piece of its own.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        before = np.cumsum(sizes, dtype=np.int64) - sizes
        cuts = [0, *(np.flatnonzero(np.diff(before // max_bytes)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            yield batch.slice(start, stop - start)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[str]:
    """The batch's texts, a null as an empty string."""
    return [t or "" for t in batch.column(column).to_pylist()]


def lists(parts: list[np.ndarray] | np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A list column from the concatenated values and the length of each list."""
    values = np.concatenate(parts) if isinstance(parts, list) and parts else np.asarray(parts)
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))


def unused_name(columns: list[str], base: str) -> str:
    """``base``, lengthened until no column has that name in either case."""
    taken = {c.lower() for c in columns}
    while base.lower() in taken:
        base += "_"
    return base
