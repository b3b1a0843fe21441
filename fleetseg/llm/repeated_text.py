"""Removal of long byte strings that occur earlier in the corpus.

A byte goes if a string of ``length`` bytes that covers it also starts earlier:
in a document with a smaller id, or in the same one.  All strings of that length
are suffixes cut to ``length`` bytes; they are compared by polynomial prefix
hashes, never as text, and sorted so that equal ones meet, the earliest first.

Sorting every suffix of a large corpus would move many times its size.  Instead,
the smallest hash of all short grams in a string picks its anchor.  Equal strings
have equal anchors, and neighbouring strings mostly share theirs, so runs of
strings are compared first, one entry for some 25 bytes.  Only where runs share
an anchor but differ are the single strings sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetseg.llm.packing import packed, unpacked
from fleetseg.llm.stored import stored
from fleetseg.llm.text_arrays import BYTE_VALUES, CHUNK_BYTES, DOWN, UP, mixed, slices, text_buffer

LENGTH, GRAM = 100, 50
#: Entries that a task gathers before it sends them, and that a hash range holds on average.
HELD, RANGE = 400_000, 300_000
PLACE = np.uint64(2**20 - 1)


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * UP[: len(data)], out=total[1:])
    return total


def anchored_runs(data: np.ndarray, at: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring strings with the same anchor: hashes of anchor and of the whole run, text number, first and end string.

    Works through the texts in stretches of bounded size, however long one is.
    """
    gram = min(GRAM, length)
    for low in range(0, len(data), CHUNK_BYTES):
        piece = data[low : low + CHUNK_BYTES + length - 1]
        n = len(piece) - length + 1
        if n <= 0:
            break
        total = prefix_hashes(piece)
        grams = mixed((total[gram:] - total[:-gram]) * DOWN[: len(piece) - gram + 1])
        least, width, wide = (grams & ~PLACE) | np.arange(len(grams), dtype=np.uint64), 1, length - gram + 1
        while 2 * width <= wide:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[:n], least[wide - width : wide - width + n])
        crossing = np.zeros(n + 1, np.int64)
        borders = at[(at > low) & (at < low + len(piece))] - low
        np.add.at(crossing, np.clip(borders - length + 1, 0, n), 1)
        np.add.at(crossing, np.clip(borders, 0, n), -1)
        inside = np.cumsum(crossing[:-1]) == 0
        anchor = least & PLACE
        begin = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (inside[1:] != inside[:-1])])
        end = np.r_[begin[1:], n]
        begin, end = begin[inside[begin]], end[inside[begin]]
        whole = mixed((total[end + length - 1] - total[begin]) * DOWN[begin] + (end - begin).astype(np.uint64))
        text = np.searchsorted(at, begin + low, "right") - 1
        # Anchors are small hashes; scrambled again they spread over all ranges.
        yield mixed(~grams[anchor[begin].astype(np.int64)]), whole, text, begin + low - at[text], end + low - at[text]


def by_first(one: np.ndarray, two: np.ndarray, doc: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that puts equal keys together, earliest first; which entries begin a new key; which start after the first of their key."""
    order = np.lexsort((start, doc, two, one))
    one, two, doc, start = one[order], two[order], doc[order], start[order]
    new = np.r_[True, (one[1:] != one[:-1]) | (two[1:] != two[:-1])][: len(one)]
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(one) else order
    return order, new, (doc != doc[first]) | (start != start[first])


def joined_ranges(doc: np.ndarray, start: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same ranges, with those that follow each other in a document as one."""
    order = np.lexsort((start, doc))
    doc, start, stop = doc[order], start[order], stop[order]
    new = np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] > stop[:-1])][: len(doc)]
    begin = np.flatnonzero(new)
    return doc[begin], start[begin], np.maximum.reduceat(stop, begin) if len(doc) else stop


class Sender:
    """Gathers entries of a task; repeats within it are decided at once, so a hot string is sent once."""

    def __init__(self, ranges: int):
        self.ranges, self.held, self.n = ranges, [], 0

    def add(self, *entry: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.held.append(entry)
        self.n += len(entry[0])
        if self.n >= HELD:
            yield from self.send()

    def send(self) -> Iterator[pa.RecordBatch]:
        if self.n:
            one, two, doc, start, stop = (np.concatenate(c) for c in zip(*self.held))
            order, new, later = by_first(one, two, doc, start)
            first, again = order[new], order[later]
            yield packed(one[first], self.ranges, {
                "one": one[first], "two": two[first], "doc": doc[first], "start": start[first].astype(np.int32), "stop": stop[first].astype(np.int32)}, done=False)
            if len(again):
                doc, start, stop = joined_ranges(doc[again], start[again], stop[again])
                yield pa.record_batch({
                    "part": [int(doc[0]) % self.ranges], "one": [b""], "two": [b""], "doc": [doc.tobytes()],
                    "start": [start.astype(np.int32).tobytes()], "stop": [stop.astype(np.int32).tobytes()], "done": [True]})
        self.held, self.n = [], 0


SENT = "part long, one binary, two binary, doc binary, start binary, stop binary, done boolean"
RANGES = "doc_id long, start int, stop int, open boolean"


def compared(sent: DataFrame, runs: bool) -> DataFrame:
    """``doc_id, start, stop, open``: ranges of string starts that occur earlier.

    With ``runs``, an open range is one whose anchor has other surroundings too,
    so that its strings must be compared one by one.
    """
    def settle(part: pd.DataFrame) -> pd.DataFrame:
        done, rest = part[part["done"]], part[~part["done"]]
        one, two, doc = unpacked(rest["one"], np.uint64), unpacked(rest["two"], np.uint64), unpacked(rest["doc"], np.int64)
        start, stop = unpacked(rest["start"], np.int32), unpacked(rest["stop"], np.int32)
        order, new, later = by_first(one, two, doc, start)
        again = order[later]
        found = [joined_ranges(np.r_[doc[again], unpacked(done["doc"], np.int64)], np.r_[start[again], unpacked(done["start"], np.int32)], np.r_[stop[again], unpacked(done["stop"], np.int32)])]
        if runs and len(order):
            first = order[new]
            anchor = one[first]
            other = np.r_[False, anchor[1:] == anchor[:-1]]
            first = first[other | np.r_[other[1:], False]]
            found.append(joined_ranges(doc[first], start[first], stop[first]))
        columns = [np.concatenate(c) for c in zip(*found)]
        return pd.DataFrame({"doc_id": columns[0], "start": columns[1], "stop": columns[2], "open": np.repeat([False, True][: len(found)], [len(f[0]) for f in found])})

    return sent.groupBy("part").applyInPandas(settle, RANGES)


def listed(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))


def row_ranges(column: pa.Array) -> Iterator[np.ndarray]:
    """For each row the start and end of its ranges, in order; none for null."""
    for row in column.to_pylist():
        yield np.array(sorted((r["start"], r["stop"]) for r in row or []), np.int64).reshape(-1, 2)


def remove_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, removed, kept`` for every row of ``docs(doc_id, text, ...)``.

    ``removed`` lists the start and end of the removed runs of bytes, ``kept``
    holds the other bytes; a run may end within a character.  What goes is
    decided on the texts as given.  Null texts count as empty.  Rows that repeat
    an id and text are the same document, so none is earlier.  Rows without an
    id are left out.
    """
    texts = docs.where(docs["doc_id"].isNotNull()).select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def send_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = Sender(max(1, size // 25 // RANGE))
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            data, at = text_buffer(batch.column("text"))
            for anchor, whole, text, start, stop in anchored_runs(data, at, length):
                yield from sender.add(anchor, whole, ids[text], start, stop)
        yield from sender.send()

    runs = stored(compared(texts.mapInArrow(send_runs, SENT), True), "repeated-runs")
    undecided = runs.where("open")
    strings = undecided.agg(F.sum(F.expr("stop - start"))).first()[0] or 0

    def send_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = Sender(max(1, strings // RANGE))
        for batch in batches:
            for rows, data, at in slices(batch):
                for name, begin, end, ranges in zip(rows.column("doc_id").to_pylist(), at, at[1:], row_ranges(rows.column("ranges"))):
                    for low in range(0, end - begin, CHUNK_BYTES):
                        piece = data[begin + low : min(end, begin + low + CHUNK_BYTES + length - 1)]
                        near = np.clip(ranges - low, 0, max(0, min(CHUNK_BYTES, len(piece) - length + 1)))
                        start = np.concatenate([np.arange(a, b) for a, b in near] or [np.zeros(0, np.int64)])
                        if len(start):
                            total = prefix_hashes(piece)
                            value = (total[start + length] - total[start]) * DOWN[start]
                            # Its first half tells apart the strings that the hash of the whole may not.
                            half = (total[start + length // 2] - total[start]) * DOWN[start]
                            yield from sender.add(mixed(value), half, np.full(len(start), name), start + low, start + low + 1)
        yield from sender.send()

    looked_at = listed(undecided).join(texts, F.col("id") == F.col("doc_id")).select("doc_id", "text", "ranges")
    single = stored(compared(looked_at.mapInArrow(send_strings, SENT), False), "repeated-strings")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, at in slices(batch):
                gone, kept = [], []
                for begin, end, ranges in zip(at, at[1:], row_ranges(rows.column("ranges"))):
                    _, low, high = joined_ranges(np.zeros(len(ranges), np.int64), ranges[:, 0], ranges[:, 1] + length - 1)
                    edges = [0, *np.stack([low, high], 1).ravel().tolist(), int(end - begin)]
                    kept.append(b"".join(data[begin + a : begin + b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
                    gone.append([{"start": a, "stop": b} for a, b in zip(low.tolist(), high.tolist())])
                removed = pa.array(gone, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "n_bytes": np.diff(at), "removed": removed, "kept": pa.array(kept, pa.binary())})

    found = listed(runs.where("not open").union(single))
    cut_texts = texts.join(found, F.col("id") == F.col("doc_id"), "left").select("doc_id", "text", "ranges").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start: long, stop: long>>, kept binary")
    return cut_texts.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"), "removed", "kept")


def repeated_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document in ``folder``: sizes, number of removed runs and a digest."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    return remove_repeated(docs).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
