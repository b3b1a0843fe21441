"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary text.
Toxic text compresses better with the first.  A document is cut into windows,
each is compressed with both, and the differences in length become a score by a
logistic curve that is fitted on documents the dictionaries have not seen.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetseg.llm.labelled import fit_logistic, held_out, labelled_sample, probability

WORD = re.compile(r"[^\W\d_]+")
WINDOW, STEP, BEGINNING, DICTIONARY_BYTES = 128, 96, 7, 500
#: A word beginning marks a class if this share of its documents has it, and so many at least, so many times the other class's share.
LEAST_SHARE, LEAST_DOCUMENTS, MARKED = 0.02, 10, 4
PER_CLASS = 4000


@dataclass(frozen=True)
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: tuple[float, ...]


def plain(text: str) -> bytes:
    """Letters only, in lower case, with a space around each word."""
    return (" " + " ".join(WORD.findall(text.lower())) + " ").encode("utf-8", "replace")


def train_dictionaries(texts: list[str], labels: np.ndarray) -> tuple[bytes, bytes]:
    """Dictionaries of toxic and of ordinary text: the word beginnings that mark each class.

    Without the words that both classes share, a small dictionary holds what
    tells them apart.  The most frequent ones come last, where matches are
    cheapest.  They are laid out directly: the library's own trainer repeats
    frequent words, which leaves less room and varies with the sample.
    """
    counts = [Counter(), Counter()]
    sizes = [max(1, int((labels == k).sum())) for k in (0, 1)]
    for text, label in zip(texts, labels):
        counts[int(label)].update({f" {w} "[:BEGINNING] for w in WORD.findall(text.lower())})
    out = []
    for k in (1, 0):
        own = [(n, b) for b, n in counts[k].items() if n >= max(LEAST_DOCUMENTS, LEAST_SHARE * sizes[k]) and n / sizes[k] > MARKED * (counts[1 - k][b] + 1) / sizes[1 - k]]
        held = "".join(b for _, b in sorted(own)).encode("utf-8", "replace")
        out.append(held[-DICTIONARY_BYTES:].rjust(BEGINNING + 1))
    return out[0], out[1]


@lru_cache(maxsize=4)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    """Only matches of a whole word beginning count, which chance rarely gives."""
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_FAST, min_match=BEGINNING, window_log=12, hash_log=12, chain_log=12, search_log=6,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT), compression_params=settings)


def distances(text: str, toxic: bytes, ordinary: bytes) -> tuple[float, float, float]:
    """Bytes that the toxic dictionary saves over the ordinary one: mean, largest, and mean of the largest three of all windows.

    A window is compressed together with a copy of itself: the copy costs the
    same with both, and keeps the format from storing a window with few matches as it is.
    """
    whole, a, b = plain(text), compressor(toxic), compressor(ordinary)
    saved = []
    for k in range(0, max(1, len(whole) - WINDOW + STEP), STEP):
        window = whole[k : k + WINDOW] * 2
        saved.append(len(b.compress(window)) - len(a.compress(window)))
    largest = sorted(saved)[-3:]
    return sum(saved) / len(saved), largest[-1], sum(largest) / len(largest)


def train(texts: list[str], labels: np.ndarray) -> ToxicityModel:
    """Dictionaries from three quarters of the texts, the curve from the rest."""
    rest = np.arange(len(texts)) % 4 == 3
    toxic, ordinary = train_dictionaries([t for t, r in zip(texts, rest) if not r], labels[~rest])
    found = np.array([distances(t, toxic, ordinary) for t, r in zip(texts, rest) if r], float).reshape(-1, 3)
    return ToxicityModel(toxic, ordinary, tuple(fit_logistic(found, labels[rest])))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with a ``score`` from 0 to 1 for every whole text; a null text counts as empty."""
    @F.pandas_udf("double")
    def scored(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights = np.array(model.weights)
        for texts in parts:
            found = np.array([distances(t, model.toxic, model.ordinary) for t in texts], float).reshape(-1, 3)
            yield pd.Series(probability(weights[0] + found @ weights[1:]))

    return docs.withColumn("score", scored(F.coalesce(docs["text"], F.lit(""))))


def score_toxicity(spark: SparkSession, folder: str, per_class: int = PER_CLASS) -> DataFrame:
    """Toxicity of the documents in ``folder``, learned from up to ``per_class`` labelled ones of each class.

    A fifth of the documents is held out from learning.
    """
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(~held_out(F.col("doc_id"), 5, 0))
    model = train(*labelled_sample(docs, labels, "toxic", per_class))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id"), 5, 0).alias("held_out"), "score", F.expr("int(score >= 0.5)").alias("predicted"))
