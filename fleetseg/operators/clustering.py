"""k-means on Spark: assignment, cost and fitting.

* :func:`assign` adds the nearest centre of a model to every row (no shuffle:
  the centres are literals inside the projection).
* :func:`model_cost` is the within-cluster sum of squared errors.
* :func:`lloyd_fit` runs a fixed number of Lloyd updates from given starts.
  All starts advance together: one pass over the points per update adds up
  the coordinates and counts of every start's clusters inside each task.  A
  centre that loses all its points stays where it was.
* :func:`random_starts` draws the starts of all fits from one random sample
  of the points; :func:`fit_seeded` fits from them and keeps the cheapest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetseg.functions.geometry import nearest_centre
from fleetseg.session import materialized
from fleetseg.sources.models import ClusterModel

POINT = ("standard", "score")


def nearest(model: ClusterModel, coords: Sequence[str] = POINT) -> Column:
    return nearest_centre([F.col(c) for c in coords], model.centres)


def assign(points: DataFrame, model: ClusterModel, coords: Sequence[str] = POINT,
           cluster_col: str = "cluster", distance_col: str = "sq_distance") -> DataFrame:
    """Add the nearest centre's index and the squared distance to it."""
    tmp = "_nearest"
    return (points.withColumn(tmp, nearest(model, coords))
            .withColumn(cluster_col, F.col(f"{tmp}.cluster"))
            .withColumn(distance_col, F.col(f"{tmp}.sq_distance"))
            .drop(tmp))


def model_cost(points: DataFrame, model: ClusterModel, coords: Sequence[str] = POINT) -> DataFrame:
    """One row: ``n_points`` and ``cost``, the summed squared distance to the nearest centre."""
    d = nearest(model, coords).getField("sq_distance")
    return points.agg(F.count(F.lit(1)).alias("n_points"), F.sum(d).alias("cost"))


@dataclass(frozen=True)
class FitResult:
    """A fitted model with the final assignment's sizes and total cost."""

    start_id: int
    model: ClusterModel
    sizes: dict[int, int]
    cost: float


def double_literal(value: float) -> str:
    """A SQL double literal that reads back as exactly ``value``."""
    v = float(value)
    if not math.isfinite(v):
        raise ValueError(f"centre coordinates must be finite, got {v}")
    return f"{v!r}D"


def _with_nearest(points: DataFrame, models: Sequence[ClusterModel], coords: Sequence[str]) -> DataFrame:
    """Points with ``_c{s}`` and ``_d{s}``: nearest cluster and squared distance under model s.

    Built in three small projections (distances, their minimum, the first
    cluster at the minimum) so that each generated method stays small enough
    for the JIT compiler and every distance is computed once.  The
    expressions are written as SQL text: one call per projection instead of
    one per term keeps the driver's share of every update small when many
    starts advance together.
    """
    cols = [f"`{c}`" for c in coords]
    distances, best, chosen = [], [], []
    for s, model in enumerate(models):
        names = []
        for c, center in sorted(model.centres, key=lambda cc: cc[0]):
            terms = [f"({x} - {double_literal(v)}) * ({x} - {double_literal(v)})" for x, v in zip(cols, center, strict=True)]
            name = f"_d{s}_{c}"
            distances.append(f"{' + '.join(terms)} AS {name}")
            names.append((int(c), name))
        best.append((f"least({', '.join(n for _, n in names)})" if len(names) > 1 else names[0][1]) + f" AS _d{s}")
        chosen.append("CASE " + " ".join(f"WHEN {n} = _d{s} THEN {c}" for c, n in names) + f" END AS _c{s}")
    staged = points.selectExpr(*cols, *distances).selectExpr("*", *best)
    return staged.selectExpr(*cols, *chosen, *[f"_d{s}" for s in range(len(models))])


def per_start(points: DataFrame, models: Sequence[ClusterModel], coords: Sequence[str]) -> DataFrame:
    """One row per point and start: ``start, cluster, distance`` and the coordinates."""
    near = _with_nearest(points, models, coords)
    pairs = ", ".join(f"named_struct('start', {s}, 'cluster', _c{s}, 'distance', _d{s})"
                      for s in range(len(models)))
    return near.selectExpr(*[f"`{c}`" for c in coords], f"inline(array({pairs}))")


@dataclass(frozen=True)
class Sums:
    """What one cluster's points add up to: their number, coordinates and squared distances to the centre.

    ``cost`` is taken after scaling, ``plain_cost`` in original units.
    """

    n: int
    coords: tuple[float, ...]
    cost: float
    plain_cost: float


@dataclass(frozen=True)
class Spans:
    """Which points each of several fits sees: those whose ``column`` lies in its span, the end left out."""

    column: str
    spans: tuple[tuple[int, int], ...]


def cluster_sums(points: DataFrame, models: Sequence[ClusterModel],
                 coords: Sequence[str] = POINT, seen: Spans | None = None, scales: Sequence[float] | None = None) -> list[dict[int, Sums]]:
    """The sums of every used cluster of each model, with points at their nearest centre, in one pass.

    ``seen`` limits each model to its own part of the points.  Differences are divided
    by ``scales`` before they are squared; an infinite scale leaves a coordinate out.

    Each task adds up its points in numpy and gives one row for each model and
    cluster, so the shuffle carries a few rows per task whatever the data size.
    The centres travel with the task: Spark's plan stays the same in every pass and
    is not compiled again.
    """
    ids = [np.array(model.clusters) for model in models]
    centres = [np.array([model.center(c) for c in model.clusters]) for model in models]
    divisors = scales or [1.0] * len(coords)

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros((len(c), len(coords) + 3)) for c in centres]
        for batch in batches:
            every = [column.to_numpy(zero_copy_only=False) for column in batch.columns]
            for s, (total, centre) in enumerate(zip(totals, centres)):
                values = every
                if seen:
                    low, high = seen.spans[s]
                    values = [v[(every[-1] >= low) & (every[-1] < high)] for v in every[:-1]]
                distances = sum(((v[:, None] - centre[:, d]) / divisors[d]) ** 2 for d, v in enumerate(values))
                nearest = distances.argmin(axis=1)
                plain = sum((v - centre[nearest, d]) ** 2 for d, v in enumerate(values))
                for k, weights in enumerate([None, distances[np.arange(len(nearest)), nearest], plain, *values]):
                    total[:, k] += np.bincount(nearest, weights, len(centre))
        rows = np.concatenate([np.c_[np.full(len(t), s), ids[s], t] for s, t in enumerate(totals)])
        rows = rows[rows[:, 2] > 0]
        kinds = [pa.int32(), pa.int32(), pa.int64(), *[pa.float64()] * (len(coords) + 2)]
        yield pa.record_batch([pa.array(c).cast(kind) for c, kind in zip(rows.T, kinds)], names=names)

    names = ["start", "cluster", "n", "cost", "plain_cost", *[f"s{d}" for d in range(len(coords))]]
    schema = "start int, cluster int, n long, " + ", ".join(f"{name} double" for name in names[3:])
    needed = [*coords, *([seen.column] if seen else [])]
    rows = (points.select(*[F.col(c).cast("double").alias(c) for c in needed]).mapInArrow(added, schema)
            .groupBy("start", "cluster").agg(*[F.sum(c).alias(c) for c in names[2:]]).collect())
    out: list[dict[int, Sums]] = [{} for _ in models]
    for r in sorted(rows):
        out[r.start][r.cluster] = Sums(r.n, tuple(r[name] for name in names[5:]), r.cost, r.plain_cost)
    return out


def moved(model: ClusterModel, sums: dict[int, Sums]) -> ClusterModel:
    """The model with each used centre at the mean of its points."""
    centres = ((c, tuple(s / sums[c].n for s in sums[c].coords) if c in sums else center) for c, center in model.centres)
    return ClusterModel(tuple(centres), model.model_id)


def lloyd_step(points: DataFrame, models: Sequence[ClusterModel],
               coords: Sequence[str] = POINT, seen: Spans | None = None) -> list[ClusterModel]:
    """One Lloyd update of every model in ``models``, computed in one pass."""
    return [moved(model, sums) for model, sums in zip(models, cluster_sums(points, models, coords, seen))]


def final_costs(points: DataFrame, models: Sequence[ClusterModel],
                coords: Sequence[str] = POINT) -> list[tuple[dict[int, int], float]]:
    """Sizes and total cost of the final assignment of each model, in one pass."""
    return [({c: sums[c].n if c in sums else 0 for c in model.clusters}, float(sum(s.cost for s in sums.values())))
            for model, sums in zip(models, cluster_sums(points, models, coords))]


def lloyd_fit(points: DataFrame, starts: Sequence[ClusterModel], iterations: int = 10,
              coords: Sequence[str] = POINT, materialize_points: bool = True) -> list[FitResult]:
    """Run exactly ``iterations`` Lloyd updates from every start.

    Returns one :class:`FitResult` per start, in the order of ``starts``.  The
    points are written once to the checkpoint folder and re-read by every
    pass, so each update scans a compact two-column copy.
    """
    if not starts:
        raise ValueError("lloyd_fit needs at least one start")

    def run(pts: DataFrame) -> list[FitResult]:
        models = list(starts)
        for _ in range(iterations):
            models = lloyd_step(pts, models, coords)
        finals = final_costs(pts, models, coords)
        return [FitResult(i, m, sizes, cost) for i, (m, (sizes, cost)) in enumerate(zip(models, finals))]

    projected = points.select(*coords)
    if not materialize_points:
        return run(projected)
    with materialized(projected, "kmeans-points") as pts:
        return run(pts)


def cheapest(results: Sequence[FitResult]) -> FitResult:
    """The fit with the lowest cost; equal costs go to the lowest start model id."""
    return min(results, key=lambda r: (r.cost, r.model.model_id if r.model.model_id is not None else r.start_id))


def fit_result_frame(spark, result: FitResult, with_start: bool = False) -> DataFrame:
    """One row per cluster: final centre, size and the fit's total cost."""
    rows = []
    for c, center in result.model.centres:
        row = [c, float(center[0]), float(center[1]), result.sizes.get(c, 0), result.cost]
        rows.append(([int(result.model.model_id)] if with_start else []) + row)
    schema = ("start_model_id BIGINT, " if with_start else "") + (
        "cluster INT, center_standard DOUBLE, center_score DOUBLE, size BIGINT, cost DOUBLE")
    return spark.createDataFrame(rows, schema)


def vectors(points: DataFrame, coords: Sequence[str] = POINT, out: str = "features") -> DataFrame:
    """Add an ML vector column built from ``coords``."""
    from pyspark.ml.functions import array_to_vector

    return points.withColumn(out, array_to_vector(F.array(*[F.col(c).cast("double") for c in coords])))


SAMPLE_ROWS = 10_000


def spread_centres(sample: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Up to ``k`` rows of ``sample`` that lie far apart (k-means++, best of a few draws for each centre)."""
    rng = np.random.default_rng(seed)
    chosen = [sample[rng.integers(len(sample))]]
    nearest = ((sample - chosen[0]) ** 2).sum(axis=1)
    while len(chosen) < k and nearest.max() > 0:
        drawn = sample[rng.choice(len(sample), 2 + int(math.log(k)), p=nearest / nearest.sum())]
        left = np.minimum(nearest, ((sample - drawn[:, None]) ** 2).sum(axis=2))
        best = int(left.sum(axis=1).argmin())
        chosen.append(drawn[best])
        nearest = left[best]
    return np.array(chosen)


def random_starts(points: DataFrame, fits: Sequence[tuple[int, int]], coords: Sequence[str] = POINT,
                  sample_rows: int = SAMPLE_ROWS) -> list[ClusterModel]:
    """A start for each ``(k, seed)`` of ``fits``, named by its seed, all from one pass over the points.

    Every row gets a random number; each task keeps the ``sample_rows`` smallest and
    so does the driver.  Samples with fewer distinct points than ``k`` give fewer centres.
    """
    rows = points.select(*coords).orderBy(F.rand(fits[0][1])).limit(sample_rows).collect()
    if not rows:
        raise ValueError("k-means needs at least one point")
    sample = np.array(rows, float)
    return [ClusterModel(tuple((i, tuple(map(float, c))) for i, c in enumerate(spread_centres(sample, k, seed))), seed) for k, seed in fits]


def fit_seeded(points: DataFrame, k: int = 5, iterations: int = 10, seeds: Sequence[int] = (0,),
               coords: Sequence[str] = POINT) -> FitResult:
    """Fit from one random start per seed, all in the same passes; keep the cheapest (ties: lowest seed)."""
    with materialized(points.select(*coords), "kmeans-points") as pts:
        starts = random_starts(pts, [(k, int(seed)) for seed in seeds], coords)
        return cheapest(lloyd_fit(pts, starts, iterations, coords, materialize_points=False))


def score_order(model: ClusterModel, score_dim: int = 1) -> list[int]:
    """Old cluster ids by ascending centre score, then standard, then old id."""
    return [c for c, _ in sorted(model.centres, key=lambda cc: (cc[1][score_dim], cc[1][0], cc[0]))]


def ordered_by_score(model: ClusterModel, score_dim: int = 1) -> ClusterModel:
    """The same centres renumbered 0..k-1 in :func:`score_order`."""
    return ClusterModel(tuple((i, model.center(c)) for i, c in enumerate(score_order(model, score_dim))),
                        model.model_id)
