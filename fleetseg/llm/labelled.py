"""Learning from a bounded sample of labelled documents."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """True for the documents that no model may learn from: ``crc32`` of the id as text leaves ``part``.

    False for a null id.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> tuple[list[str], np.ndarray]:
    """Up to ``per_class`` texts with label 0 and as many with label 1, and their labels.

    The choice follows a hash of the id, so it is the same in every run and
    independent of the order of the rows.  Rows with a null id, text or label are
    not drawn.  The result reaches the driver: at most twice ``per_class`` texts.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", F.col(label).cast("int").alias("label")).distinct()
    order = F.xxhash64("doc_id"), F.col("doc_id")
    drawn = known.where("label = 0").orderBy(*order).limit(per_class).union(known.where("label = 1").orderBy(*order).limit(per_class))
    rows = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").where("text is not null").select("doc_id", "text", "label").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["label"], r["text"]))
    return [r["text"] for r in rows], np.array([r["label"] for r in rows], float)


def probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression (Newton's method); the first is the constant.

    Both classes weigh the same, so 0.5 lies between them however rare one is.
    """
    x = np.c_[np.ones(len(features)), features]
    weigh = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum())) * len(labels)
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    for _ in range(30):
        p = probability(x @ w)
        w += np.linalg.solve((x * (weigh * p * (1 - p))[:, None]).T @ x + ridge, x.T @ (weigh * (labels - p)) - ridge @ w)
    return w
