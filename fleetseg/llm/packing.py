"""Arrays as byte columns, for tasks that exchange many numbers with few rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa


def packed(keys: np.ndarray, ranges: int, columns: dict[str, np.ndarray], spread: int = 1, **same: object) -> pa.RecordBatch:
    """One row for each range of the sorted 64-bit ``keys``, with its part of every column as bytes.

    With a ``spread`` of n, keys only take the first nth of the 64-bit values.
    """
    parts = ((keys >> np.uint64(32)) * np.uint64(spread) * np.uint64(ranges)) >> np.uint64(32)
    found, begin = np.unique(parts, return_index=True)
    cuts = [*begin, len(keys)]
    return pa.record_batch(
        {"part": found.astype(np.int64)} | {k: pa.array([v[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()) for k, v in columns.items()}
        | {k: [v] * len(found) for k, v in same.items()})


def unpacked(blobs: pd.Series, kind: type) -> np.ndarray:
    """The numbers of all rows of a byte column in order."""
    return np.frombuffer(b"".join(blobs), kind)
