"""Helpers for functions that Spark runs over Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in smaller pieces, where each row may give many rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def utf8(value: pa.Scalar) -> bytes:
    """A text in UTF-8; null as the empty text."""
    return (value.as_py() or "").encode("utf-8", "surrogatepass")


def spread(ids: pa.Array, parts: Sequence[Sequence[np.ndarray]], names: Sequence[str]) -> pa.RecordBatch:
    """One row for each value: parts holds, for each id, arrays of equal length for the names."""
    counts = [len(part[0]) for part in parts]
    rows = pa.array(np.repeat(np.arange(len(counts)), counts))
    columns = [pa.array(np.concatenate(column)) for column in zip(*parts)]
    return pa.RecordBatch.from_arrays([ids.take(rows), *columns], ["id", *names])
