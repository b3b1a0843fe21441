"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad.  Shares of characters, repetition and length describe
a line and its neighbours; the chain makes neighbours agree.  The probability of
each line being good comes from the forward-backward algorithm, and a document's
quality is their mean, weighted by line length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetseg.llm.labelled import fit_logistic, held_out, labelled_sample, probability
from fleetseg.llm.text_arrays import slices, text_buffer, word_hashes

#: Classes of bytes whose share in a line is a feature.
CLASSES = [b"#*$%&|<>", bytes(range(65, 91)), b"!?", b"0123456789", b".,;:", b"()[]{}=_/\\+~^@`"]
PER_CLASS = 3000


@dataclass(frozen=True)
class LineModel:
    """Weight of every line feature, gain when neighbours agree, and the curve from line mean to document score."""

    weights: np.ndarray
    agree: float
    curve: np.ndarray


def line_features(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and length of every line with a word, and the first line of each text (one more at the end)."""
    borders = np.unique(np.r_[at, np.flatnonzero(data == 10) + 1])
    borders = borders[borders <= len(data)]
    words, first = word_hashes(data, borders)
    some = np.flatnonzero(np.diff(first) > 0)
    begin, end, count = borders[some], borders[some + 1], np.diff(first)[some]
    size = (end - begin).astype(float)
    shares = []
    for held in CLASSES:
        is_held = np.zeros(256, np.int64)
        is_held[list(held)] = 1
        total = np.r_[0, np.cumsum(is_held[data])]
        shares.append((total[end] - total[begin]) / size)
    line = np.repeat(np.arange(len(some)), count)
    order = np.lexsort((words, line))
    new = np.r_[True, (words[order][1:] != words[order][:-1]) | (np.diff(line) != 0)][: len(words)]
    repeated = 1 - np.bincount(line[new], minlength=len(some)) / count
    text = np.searchsorted(at, begin, "right") - 1
    # A line is its words with their places; equal ones in a text are repeats.
    place = np.arange(len(words)) - np.repeat(np.cumsum(count) - count, count)
    same = np.add.reduceat(words * (2 * place.astype(np.uint64) + np.uint64(1)), np.cumsum(count) - count) if len(some) else np.zeros(0, np.uint64)
    again = np.ones(len(some))
    again[np.unique(np.stack([text.astype(np.uint64), same]), axis=1, return_index=True)[1]] = 0
    own = np.stack([*shares, repeated, np.minimum(count, 50) * repeated / 10, again, size / count / 10, np.log1p(count) / 5], 1)
    lines = np.searchsorted(text, np.arange(len(at)))
    before, after = np.zeros_like(own), np.zeros_like(own)
    joined = (text[1:] == text[:-1])[:, None]
    before[1:], after[:-1] = own[:-1] * joined, own[1:] * joined
    return np.c_[np.ones(len(own)), own, before, after], size, lines


def good_lines(odds: np.ndarray, first: np.ndarray, agree: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every line the probability of being good, and of agreeing with the next one; the log-likelihood's scale of each text.

    ``odds`` are the log-odds of each line alone.  All texts advance together,
    one line at a time, longest first.
    """
    sizes = np.diff(first)
    order = np.argsort(-sizes, kind="stable")
    begin, longest = first[:-1][order], int(sizes.max(initial=0))
    active = np.searchsorted(-sizes[order], -np.arange(longest), "left")
    weight = np.stack([np.ones(len(odds)), np.exp(np.clip(odds, -30, 30))], 1)
    step = np.array([[np.exp(agree), 1.0], [1.0, np.exp(agree)]])
    ahead, behind = np.ones((len(odds), 2)), np.ones((len(odds), 2))
    for k in range(longest):
        now = begin[: active[k]] + k
        ahead[now] = weight[now] * (ahead[now - 1] @ step if k else 1.0)
        ahead[now] /= ahead[now].sum(1, keepdims=True)
    for k in range(longest - 2, -1, -1):
        now = begin[: active[k + 1]] + k
        behind[now] = (weight[now + 1] * behind[now + 1]) @ step
        behind[now] /= behind[now].sum(1, keepdims=True)
    both = ahead * behind
    good = both[:, 1] / both.sum(1)
    follows = np.ones(len(odds), bool)
    follows[first[:-1][sizes > 0]] = False
    later = np.flatnonzero(follows)
    pair = ahead[later - 1][:, :, None] * step * (weight[later] * behind[later])[:, None, :]
    alike = (pair[:, 0, 0] + pair[:, 1, 1]) / pair.sum((1, 2))
    return good, alike, later


def document_scores(model: LineModel, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Mean probability of a document's lines being good, weighted by line length; 0.5 without lines."""
    features, size, first = line_features(data, at)
    good = good_lines(features @ model.weights, first, model.agree)[0]
    text = np.repeat(np.arange(len(at) - 1), np.diff(first))
    mean = np.bincount(text, good * size, len(at) - 1) / np.maximum(1, np.bincount(text, size, len(at) - 1))
    return np.where(np.diff(first) > 0, mean, 0.5)


def train(texts: list[str], labels: np.ndarray, turns: int = 200) -> LineModel:
    """Fits the field by gradient steps on its log-likelihood; a document's label is the label of all its lines.

    Without texts every document scores 0.5.
    """
    if not texts:
        return LineModel(np.zeros(line_features(*text_buffer(pa.array(["x"])))[0].shape[1]), 0.0, np.zeros(2))
    batch = pa.record_batch({"text": pa.array(texts, pa.string()), "label": pa.array(labels, pa.float64())})
    parts = [(*line_features(data, at), rows.column("label").to_numpy()) for rows, data, at in slices(batch)]
    features = np.concatenate([p[0] for p in parts])
    first = np.r_[0, np.cumsum(np.concatenate([np.diff(p[2]) for p in parts]))]
    labels = np.concatenate([p[3] for p in parts])
    sizes = np.diff(first)
    truth = np.repeat(labels, sizes)
    # Every document weighs the same, however many lines it has, and so do both classes.
    rare = np.where(labels == 1, max(1, (1 - labels).sum()), max(1, labels.sum())) / max(1, len(labels))
    weigh = np.repeat(rare / np.maximum(1, sizes), sizes)
    values = np.zeros(features.shape[1] + 1)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for turn in range(1, turns + 1):
        good, alike, later = good_lines(features @ values[:-1], first, values[-1])
        slope = np.r_[features.T @ (weigh * (truth - good)), (weigh[later] * (1 - alike)).sum()] / max(1, weigh.sum()) - 1e-3 * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values += 0.1 * mean / (1 - 0.9**turn) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
        values[-1] = min(values[-1], 2.0)
    model = LineModel(values[:-1], float(values[-1]), np.zeros(2))
    scores = np.concatenate([document_scores(model, data, at) for _, data, at in slices(batch)])
    return LineModel(model.weights, model.agree, fit_logistic(scores[:, None], labels))


def score(docs: DataFrame, model: LineModel) -> DataFrame:
    """``doc_id, score`` for every row of ``docs(doc_id, text, ...)``; higher is better.  A null text counts as empty."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, at in slices(batch):
                found = probability(model.curve[0] + model.curve[1] * document_scores(model, data, at))
                yield pa.record_batch({"doc_id": rows.column("doc_id"), "score": pa.array(found, pa.float64())})

    return docs.select("doc_id", F.coalesce(docs["text"], F.lit("")).alias("text")).mapInArrow(scored, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def score_quality(spark: SparkSession, folder: str, per_class: int = PER_CLASS) -> DataFrame:
    """Quality of the documents in ``folder``, learned from up to ``per_class`` labelled ones of each class.

    A third of the documents is held out from learning.
    """
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(~held_out(F.col("doc_id"), 3, 1))
    model = train(*labelled_sample(docs, labels, "quality", per_class))
    return score(docs, model).select("doc_id", held_out(F.col("doc_id"), 3, 1).alias("held_out"), "score", F.expr("int(score >= 0.5)").alias("predicted"))
