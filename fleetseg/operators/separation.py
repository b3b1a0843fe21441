"""How well the clusters of a model lie apart: the silhouette, without comparing pairs of points.

The mean squared distance from a point to a cluster is the squared distance to
the cluster's mean plus the cluster's variance.  So one pass takes count, mean
and variance of every cluster, and a second one gives every point its value.
Variances are taken around the means: sums of squares of scores near 1e11 would
cancel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetseg.operators.clustering import POINT, double_literal, per_start
from fleetseg.sources.models import ClusterModel


def silhouettes(points: DataFrame, models: Sequence[ClusterModel], coords: Sequence[str] = POINT) -> list[tuple[int, int, float | None]]:
    """``(used clusters, points, mean silhouette)`` of each model; the last is None below two used clusters.

    Every point belongs to its nearest centre.  Only one row for each model and
    cluster reaches the driver.
    """
    if not models:
        return []
    spreads = [F.var_pop(c).alias(f"v{d}") for d, c in enumerate(coords)]
    means = [F.avg(c).alias(f"m{d}") for d, c in enumerate(coords)]
    rows = per_start(points, models, coords).groupBy("start", "cluster").agg(F.count(F.lit(1)).alias("n"), *means, *spreads).collect()
    used = [sorted((r for r in rows if r.start == s), key=lambda r: r.cluster) for s in range(len(models))]
    judged = [s for s, clusters in enumerate(used) if len(clusters) > 1]
    values: dict[int, float] = {}
    if judged:
        branches = [f"WHEN {s} THEN {_value(used[s], coords)}" for s in judged]
        value = F.expr(f"CASE start {' '.join(branches)} END")
        values = {r.start: r.value for r in per_start(points, models, coords).groupBy("start").agg(F.avg(value).alias("value")).collect()}
    return [(len(clusters), sum(r.n for r in clusters), values.get(s)) for s, clusters in enumerate(used)]


def _value(clusters: list, coords: Sequence[str]) -> str:
    """SQL for a point's silhouette, given its own cluster and the clusters' counts, means and variances."""
    def distance(r) -> str:
        terms = [f"(`{c}` - {double_literal(r[f'm{d}'])}) * (`{c}` - {double_literal(r[f'm{d}'])})" for d, c in enumerate(coords)]
        return f"({' + '.join(terms)} + {double_literal(sum(r[f'v{d}'] for d in range(len(coords))))})"

    cases = []
    for own in clusters:
        others = [distance(r) for r in clusters if r is not own]
        other = f"least({', '.join(others)})" if len(others) > 1 else others[0]
        inner = f"{distance(own)} * {double_literal(own.n / (own.n - 1))}" if own.n > 1 else None
        cases.append(f"WHEN {own.cluster} THEN " + (f"coalesce(try_divide({other} - {inner}, greatest({other}, {inner})), 0D)" if inner else "0D"))
    return f"CASE cluster {' '.join(cases)} END"
