"""Nearest-centre assignment as one JVM expression.

A fitted model has few centres (k), so they travel inside the plan as
literals: every task computes the k squared distances of its rows without a
join or shuffle.  ``least`` over pairs of distance and cluster index picks the
nearest centre; equal distances go to the lowest index.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def squared_distance(coords: Sequence[Column], center: Sequence[float]) -> Column:
    """Sum over dimensions of (coordinate - centre)^2, added left to right."""
    total = None
    for value, c in zip(coords, center, strict=True):
        diff = value - F.lit(float(c))
        term = diff * diff
        total = term if total is None else total + term
    return total


def nearest_centre(coords: Sequence[Column], centres: Sequence[tuple[int, Sequence[float]]]) -> Column:
    """STRUCT<sq_distance: DOUBLE, cluster: INT> of the nearest of ``centres``.

    ``centres`` holds ``(cluster, center)`` pairs; ties go to the lowest cluster.
    Each distance is computed once, so the plan grows in step with the centres.
    """
    if not centres:
        raise ValueError("a model needs at least one centre")
    found = [F.struct(squared_distance(coords, center).alias("sq_distance"), F.lit(int(c)).alias("cluster")) for c, center in centres]
    nearest = found[0] if len(found) == 1 else F.least(*found)
    distance = nearest["sq_distance"]
    return F.struct(distance.alias("sq_distance"), F.when(distance.isNotNull(), nearest["cluster"]).alias("cluster"))
