"""Hard negatives: rows of other labels that score nearly as high as an anchor's best rows of its own label.

All anchors meet all rows, in cells of one block of rows and one block of
anchors, each of bounded size.  Within a cell similar anchors form clusters.  A
cluster sorts the rows once by an upper bound on their score: the angle
between a row and the cluster's centre, less the widest angle of a member,
limits what any member can reach.  Every member walks that one list until the
next bound shows that nothing better can follow.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetseg.llm.stored import stored

ROWS, ANCHORS, LEAST_BLOCKS, STRIDE, MEMBERS = 16_384, 8_192, 8, 1_024, 64
NONE = np.iinfo(np.int64).min


def usable(vectors: DataFrame) -> DataFrame:
    """Rows of ``vectors(vec_id, label, embedding, ...)`` with a label and finite components only."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(~broken)


def matrix(vectors: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    """Vectors as whole numbers, ``floor(scale * x)``; shorter ones are filled up with zeros."""
    held = vectors.combine_chunks()
    sizes = np.diff(held.offsets.to_numpy())
    out = np.zeros((len(held), width))
    out[np.arange(width) < sizes[:, None]] = np.floor(scale * held.flatten().to_numpy().astype(float))
    return out


def clusters(anchors: np.ndarray, members: int = MEMBERS) -> list[np.ndarray]:
    """Row numbers of similar anchors, at most ``members`` together: halves along the widest direction."""
    open_groups, done = [np.arange(len(anchors))], []
    while open_groups:
        group = open_groups.pop()
        if len(group) <= members:
            done.append(group)
            continue
        spread = anchors[group] - anchors[group].mean(axis=0)
        along = spread @ (spread.T @ (spread @ spread[np.argmax((spread**2).sum(axis=1))]))
        order = group[np.argsort(along, kind="stable")]
        open_groups += [order[: len(order) // 2], order[len(order) // 2 :]]
    return done


def bounds(rows: np.ndarray, members: np.ndarray) -> np.ndarray:
    """For each row, an upper bound on its score with a member of length one."""
    def unit(v: np.ndarray) -> np.ndarray:
        return v / np.maximum(np.linalg.norm(v, axis=-1, keepdims=True), 1e-300)

    centre = unit(unit(members).mean(axis=0))
    widest = np.arccos(np.clip(unit(members) @ centre, -1, 1)).max()
    angles = np.arccos(np.clip(unit(rows) @ centre, -1, 1))
    # A little more than the bound itself, for rounded angles.
    return np.linalg.norm(rows, axis=1) * (np.cos(np.maximum(0, angles - widest)) + 1e-6)


def walk(rows: np.ndarray, members: np.ndarray, allowed: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
         lists: int, most: int, floor: np.ndarray) -> np.ndarray:
    """The best rows of every member: ``(member, list, place)`` keys of score and row number, highest first.

    ``allowed(scores, chosen, active)`` tells for each list which rows count.  ``floor``
    holds the least score that a list takes.  Rows must be in ascending order of
    their ids, so that of equal scores the smaller id has the higher key.
    """
    limit = bounds(rows, members)
    order = np.argsort(-limit, kind="stable")
    lengths = np.linalg.norm(members, axis=1)
    best = np.full((len(members), lists, most), NONE)
    active = np.arange(len(members))
    for begin in range(0, len(order), STRIDE):
        # What the last row of each list scores, or the floor while a list is short.
        worst = np.where(best[active, :, -1] == NONE, floor[active], np.maximum(floor[active], best[active, :, -1] // len(rows))).min(axis=1)
        active = active[lengths[active] * limit[order[begin]] >= worst]
        if not len(active):
            break
        chosen = order[begin : begin + STRIDE]
        scores = np.rint(members[active] @ rows[chosen].T).astype(np.int64)
        keys = scores * len(rows) + (len(rows) - 1 - chosen)
        for k, counts in enumerate(allowed(scores, chosen, active)):
            found = np.concatenate([best[active, k], np.where(counts, keys, NONE)], axis=1)
            best[active, k] = -np.sort(-np.partition(found, -most, axis=1)[:, -most:], axis=1)
    return best


def in_cells(vectors: DataFrame, anchors: DataFrame, blocks: int, anchor_blocks: int, search, schema: str) -> DataFrame:
    """``search(rows, anchors)`` for every block of rows with every block of anchors, as Arrow tables."""
    def block(count: int, salt: int) -> Column:
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count))

    def every(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>"))

    rows = vectors.select("*", block(blocks, 1).alias("block"), every(anchor_blocks).alias("anchor_block"))
    asked = anchors.select(*[F.col(c).alias(c) for c in anchors.columns], block(anchor_blocks, 2).alias("anchor_block"), every(blocks).alias("block"))
    cell = ["block", "anchor_block"]
    return rows.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInArrow(search, schema)


def mine_negatives(vectors: DataFrame, is_anchor: Column, scale: int = 256, positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` that score a given share of the positive.

    ``vectors(vec_id, label, embedding, ...)`` are compared by the inner product of
    ``floor(scale * x)``, taken as whole numbers; higher scores come first, ties go to the smaller id.
    A positive has the anchor's label, a negative another one and a score from
    ``least_percent`` to ``most_percent`` of the positive's.  Rows without an id or label or with
    missing or infinite components take no part; of vectors of unequal length the shorter counts as
    filled up with zeros.  Ids must be unique.  Results are exact for
    scores below 2**48.
    """
    held = stored(usable(vectors).select("vec_id", "label", "embedding"), "vectors")
    anchors = held.where(is_anchor)
    n_rows, n_anchors = held.count(), anchors.count()
    blocks, anchor_blocks = max(LEAST_BLOCKS, -(-n_rows // ROWS)), max(1, -(-n_anchors // ANCHORS))

    def loaded(rows: pa.Table, asked: pa.Table) -> tuple:
        rows = rows.sort_by("vec_id")
        width = max(int(np.diff(t["embedding"].combine_chunks().offsets.to_numpy()).max()) for t in (rows, asked))
        return (matrix(rows["embedding"], width, scale), rows["vec_id"].to_numpy(), rows["label"].to_numpy(),
                matrix(asked["embedding"], width, scale), asked["vec_id"].to_numpy(), asked["label"].to_numpy())

    def table(ids: np.ndarray, asked: np.ndarray, best: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[dict]:
        for group, keys in best:
            member, which, place = np.nonzero(keys != NONE)
            key = keys[member, which, place]
            yield {"anchor_id": asked[group[member]], "which": which, "other_id": ids[len(ids) - 1 - key % len(ids)], "score": key // len(ids)}

    def joined(parts: Iterator[dict]) -> pa.Table:
        held = [*parts]
        return pa.table({k: pa.array(np.concatenate([p[k] for p in held]) if held else [], pa.int64()) for k in ("anchor_id", "which", "other_id", "score")})

    def find_positives(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if not rows.num_rows or not asked.num_rows:
            return joined(iter(()))
        vectors, ids, labels, anchors, anchor_ids, anchor_labels = loaded(rows, asked)
        best = []
        for group in clusters(anchors):
            def same(scores, chosen, active):
                return [(labels[chosen] == anchor_labels[group[active], None]) & (ids[chosen] != anchor_ids[group[active], None])]
            best.append((group, walk(vectors, anchors[group], same, 1, positives, np.full((len(group), 1), NONE))))
        return joined(table(ids, anchor_ids, best))

    def find_negatives(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if not rows.num_rows or not asked.num_rows:
            return joined(iter(()))
        vectors, ids, labels, anchors, anchor_ids, anchor_labels = loaded(rows, asked)
        given = np.full((len(anchors), positives), -1, np.int64)
        scores_of = asked["scores"].combine_chunks()
        given[np.arange(positives) < np.diff(scores_of.offsets.to_numpy())[:, None]] = scores_of.flatten().to_numpy()
        # A positive below zero has no negatives: its share of 95 % lies below that of 50 %.
        low, high = -(-least_percent * given // 100), most_percent * given // 100
        low[given < 0] = np.iinfo(np.int64).max
        best = []
        for group in clusters(anchors):
            def near(scores, chosen, active):
                other = labels[chosen] != anchor_labels[group[active], None]
                return [other & (scores >= low[group[active], k, None]) & (scores <= high[group[active], k, None]) for k in range(positives)]
            best.append((group, walk(vectors, anchors[group], near, positives, negatives, low[group])))
        return joined(table(ids, anchor_ids, best))

    def first(found: DataFrame, most: int) -> DataFrame:
        order = Window.partitionBy("anchor_id", "which").orderBy(F.desc("score"), "other_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    schema = "anchor_id long, which long, other_id long, score long"
    best = stored(first(in_cells(held, anchors, blocks, anchor_blocks, find_positives, schema), positives), "positives")
    scores = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "score")))["score"].alias("scores"))
    asked = anchors.join(scores, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    found = first(in_cells(held, asked, blocks, anchor_blocks, find_negatives, schema), negatives)
    pairs = best.select("anchor_id", (F.col("rank") - 1).cast("long").alias("which"), F.col("other_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor_id", "which"]).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
