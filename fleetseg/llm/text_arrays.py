"""Words and shingles of many texts at once, as numpy arrays of hashes.

Texts arrive in Arrow batches whose string column already is one buffer of
UTF-8 bytes.  Words are the runs of bytes other than ASCII white space, with
A-Z read as a-z.  A word's hash is polynomial: prefix sums over the buffer give
the hash of any run of bytes with one subtraction and one multiplication.
All arithmetic is modulo 2**64.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 4 << 20
CHUNK_BYTES = 1 << 19
BASE = 0x9E3779B97F4A7C15
STEP = 0xD6E8FEB86659FD93

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**64, 256, np.uint64)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... (n values)."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


UP = powers(BASE, CHUNK_BYTES + 4096)
DOWN = powers(pow(BASE, -1, 2**64), CHUNK_BYTES + 4096)


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scramble, so that every bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and where each text begins in them (one more at the end)."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if offsets is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    at = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[at[0] : at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Parts of a batch with about ``most`` bytes of text each: rows, bytes and text borders.

    A longer text is a part of its own.
    """
    data, at = text_buffer(batch.column(column))
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + most, "right")) - 1)
        yield batch.slice(first, last - first), data[at[first] : at[last]], at[first : last + 1] - at[first]
        first = last


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of the first word of each text (one more at the end)."""
    space = IS_SPACE[data]
    border = np.zeros(len(data) + 1, bool)
    border[at] = True
    starts = np.flatnonzero(~space & (border[:-1] | np.r_[True, space[:-1]]))
    ends = np.flatnonzero(~space & (border[1:] | np.r_[space[1:], True])) + 1
    hashes = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + CHUNK_BYTES, "right")))
        size = int(ends[last - 1] - low)
        up, down = (UP, DOWN) if size <= len(UP) else (powers(BASE, size), powers(pow(BASE, -1, 2**64), size))
        total = np.zeros(size + 1, np.uint64)
        np.cumsum(FOLDED_VALUES[data[low : low + size]] * up[:size], out=total[1:])
        begin, end = starts[first:last] - low, ends[first:last] - low
        hashes[first:last] = (total[end] - total[begin]) * down[begin]
        first = last
    return mixed(hashes), np.searchsorted(starts, at)


def shingle_hashes(words: np.ndarray, first: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and the number of the first run of each text.

    A text with fewer words has one run, the whole text; one without words has none.
    """
    counts = np.diff(first)
    sums = np.zeros(len(words), np.uint64)
    whole = max(0, len(words) - size + 1)
    factors = powers(STEP, size)
    for k in range(size):
        sums[:whole] += words[k : k + whole] * factors[k]
    held = np.ones(len(words), bool)
    for k in range(1, size):
        held[(first[1:] - k)[counts >= k]] = False
    short = np.flatnonzero((counts > 0) & (counts < size))
    begin = first[short]
    sums[begin] = counts[short].astype(np.uint64)
    for k in range(size - 1):
        more = counts[short] > k
        sums[begin[more]] += words[begin[more] + k] * factors[k]
    held[begin] = True
    return mixed(sums[held]), np.r_[0, np.cumsum(held)][first]
