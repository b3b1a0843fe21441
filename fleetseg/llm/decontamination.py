"""Documents that contain benchmark items.

A window of an item's length slides over each document.  Windows and items get a
64-bit SimHash of their five-word shingles.  If two fingerprints differ in at
most ``RADIUS`` bits, at least one of ``RADIUS + 1`` blocks of bits is equal, so
an index for each block finds all of them.  Their shingles are then compared
exactly, each weighted by how often it occurs.  Items of fewer than five words
are looked up word for word.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetseg.llm.text_arrays import shingle_hashes, slices, word_hashes

RADIUS, SIMILARITY, SIZE = 18, 0.8, 5
BITS = np.arange(64, dtype=np.uint64)
#: Bytes of benchmark text that are sent to every task at once; more text takes several passes.
PASS_BYTES = 16 << 20


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values the sorted array ``known`` holds."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values if len(known) else np.zeros(len(values), bool)


def signs(shingles: np.ndarray) -> np.ndarray:
    """+1 or -1 for each of the 64 bits of every shingle."""
    return ((shingles[:, None] >> BITS) & np.uint64(1)).astype(np.int32) * 2 - 1


def fingerprints(sums: np.ndarray) -> np.ndarray:
    return ((sums > 0).astype(np.uint64) << BITS).sum(1, dtype=np.uint64)


class ItemIndex:
    """Benchmark items by length, with a sorted index for each block of fingerprint bits.

    ``short`` has the items of fewer than ``SIZE`` words, by their number of words and the hash of them all.
    """

    def __init__(self, ids: list[int], texts: list[str], radius: int = RADIUS):
        self.radius = radius
        self.edges = np.linspace(0, 64, radius + 2).astype(int)
        self.items: dict[int, list[tuple[int, Counter]]] = {}
        prints: dict[int, list[int]] = {}
        known: dict[int, list[np.ndarray]] = {}
        self.short: dict[int, dict[int, set[int]]] = {}
        row = 0
        for _, data, at in slices(pa.record_batch({"text": pa.array(texts, pa.string())})):
            words, word = word_hashes(data, at)
            grams, first = shingle_hashes(words, word, SIZE)
            for a, b, begin, end in zip(first, first[1:], word, word[1:]):
                n = int(end - begin)
                if 0 < n < SIZE:
                    run = shingle_hashes(words[begin:end], np.array([0, n]), n)[0][0]
                    self.short.setdefault(n, {}).setdefault(int(run), set()).add(ids[row])
                elif b > a:
                    self.items.setdefault(int(b - a), []).append((ids[row], Counter(grams[a:b].tolist())))
                    prints.setdefault(int(b - a), []).append(fingerprints(signs(grams[a:b]).sum(0)[None])[0])
                    known.setdefault(int(b - a), []).append(grams[a:b])
                row += 1
        self.known = {n: np.unique(np.concatenate(k)) for n, k in known.items()}
        self.any = np.unique(np.concatenate([*self.known.values()])) if known else np.zeros(0, np.uint64)
        self.prints = {n: np.array(p, np.uint64) for n, p in prints.items()}
        self.blocks = {n: [self.sorted_block(p, k) for k in range(radius + 1)] for n, p in self.prints.items()}

    def block(self, prints: np.ndarray, k: int) -> np.ndarray:
        low, high = int(self.edges[k]), int(self.edges[k + 1])
        return (prints >> np.uint64(low)) & np.uint64(2 ** (high - low) - 1)

    def sorted_block(self, prints: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        keys = self.block(prints, k)
        order = np.argsort(keys, kind="stable")
        return keys[order], order

    def near(self, length: int, windows: np.ndarray) -> np.ndarray:
        """Pairs of window and item numbers whose fingerprints differ in at most ``radius`` bits, nearest first."""
        found = []
        for k, (keys, order) in enumerate(self.blocks[length]):
            own = self.block(windows, k)
            low, high = np.searchsorted(keys, own), np.searchsorted(keys, own, "right")
            window = np.repeat(np.arange(len(windows)), high - low)
            place = np.arange(len(window)) - np.repeat(np.cumsum(high - low) - (high - low), high - low)
            found.append(window * len(keys) + order[np.repeat(low, high - low) + place])
        pairs = np.unique(np.concatenate(found))
        window, item = np.divmod(pairs, len(self.prints[length]))
        differ = np.bitwise_count(windows[window] ^ self.prints[length][item])
        close = np.flatnonzero(differ <= self.radius)
        close = close[np.argsort(differ[close], kind="stable")]
        return np.stack([window[close], item[close]], 1)

    def matches(self, grams: np.ndarray) -> list[tuple[int, int, int, float]]:
        """Item, first and last word and similarity of the best window for each item that a document contains.

        Only windows with a shingle of an item of their length can be similar, so only they get a fingerprint.
        A document shorter than an item is one window.
        """
        some = np.flatnonzero(among(grams, self.any))
        best: dict[int, tuple[int, int, int, float]] = {}
        for length, items in self.items.items() if len(some) else ():
            hits = some[among(grams[some], self.known[length])]
            if not len(hits):
                continue
            size = min(length, len(grams))
            # Window starts around the hits, as separate stretches of the document.
            low, high = np.maximum(hits - size + 1, 0), np.minimum(hits, len(grams) - size)
            new = np.flatnonzero(np.r_[True, low[1:] > high[:-1] + 1])
            for start, stop in zip(low[new], high[np.r_[new[1:] - 1, len(hits) - 1]] + 1):
                total = np.zeros((stop - start + size, 64), np.int32)
                np.cumsum(signs(grams[start : stop + size - 1]), axis=0, out=total[1:])
                pairs = self.near(length, fingerprints(total[size:] - total[:-size]))
                for window, item in pairs:
                    name, shingles = items[item]
                    if best.get(name, (0, 0, 0, 0.0))[3] == 1:
                        continue
                    begin = int(start + window)
                    held = Counter(grams[begin : begin + size].tolist())
                    shared = sum(min(n, held[g]) for g, n in shingles.items() if g in held)
                    alike = shared / (size + length - shared)
                    if alike >= SIMILARITY and alike > best.get(name, (0, 0, 0, 0.0))[3]:
                        best[name] = (name, begin, begin + size + SIZE - 1, alike)
        return sorted(best.values())

    def short_matches(self, words: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, tuple[int, int, int, float]]]:
        """The number of a text with item, first and last word and similarity, for each short item at its first place in the text."""
        for n, items in self.short.items():
            runs, begin = shingle_hashes(words, first, n)
            hits = np.flatnonzero(among(runs, np.array(sorted(items), np.uint64)))
            if not len(hits):
                continue
            texts = np.searchsorted(begin, hits, "right") - 1
            for k in np.unique(np.stack([texts.astype(np.uint64), runs[hits]]), axis=1, return_index=True)[1]:
                start = int(hits[k] - begin[texts[k]])
                for name in items[int(runs[hits[k]])]:
                    yield int(texts[k]), (name, start, start + n, 1.0)


def contaminations(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, item_id, first_word, end_word, similarity`` for every item that a document contains.

    ``docs(doc_id, text, ...)`` and ``items(item_id, text, ...)``; for a pair the
    most similar window is given.  An item of fewer than five words must occur
    word for word.  Null and empty texts match nothing.  Items are taken in passes of bounded size, each a scan of the documents.
    """
    spark = docs.sparkSession
    texts = docs.where(docs["text"].isNotNull()).select(docs["doc_id"].cast("long").alias("doc_id"), "text")
    known = items.where(F.col("text").isNotNull() & F.col("item_id").isNotNull()).select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    passes = max(1, -(-(known.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES))

    def one_pass(turn: int) -> DataFrame:
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).collect()
        index = spark.sparkContext.broadcast(ItemIndex([r["item_id"] for r in rows], [r["text"] for r in rows]))

        def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, data, at in slices(batch):
                    words, word = word_hashes(data, at)
                    grams, first = shingle_hashes(words, word, SIZE)
                    best = {(k, m[0]): m for k, (a, b) in enumerate(zip(first, first[1:])) for m in index.value.matches(grams[a:b])}
                    best |= {(k, m[0]): m for k, m in index.value.short_matches(words, word)}
                    names = rows.column("doc_id").to_pylist()
                    found = [(names[k], *m) for (k, _), m in best.items()]
                    if found:
                        yield pa.record_batch([*map(pa.array, zip(*found))], names=["doc_id", "item_id", "first_word", "end_word", "similarity"])

        return texts.mapInArrow(matched, "doc_id long, item_id long, first_word long, end_word long, similarity double")

    found = one_pass(0)
    for turn in range(1, passes):
        found = found.union(one_pass(turn))
    return found


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` that contain no item; rows without a ``doc_id`` are judged by their own text too."""
    rows = docs.withColumn("_row", F.coalesce("doc_id", F.xxhash64("text")))
    found = contaminations(rows.select(F.col("_row").alias("doc_id"), "text"), items).select(F.col("doc_id").alias("_row")).distinct()
    return rows.join(found, "_row", "left_anti").select(*docs.columns)


def find_contaminations(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items in the documents in ``folder``."""
    read = lambda name: spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return contaminations(read("documents"), read("benchmark"))
