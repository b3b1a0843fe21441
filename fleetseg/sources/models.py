"""Saved k-means models.

A model is a handful of centres.  In storage it is a table with one row per
centre, ``model_id, trained_at, k, cluster, center``; many models can share a
table.  In memory it is a :class:`ClusterModel`, which is what assignment
expressions are built from.  Loading collects only the chosen model's rows and
checks their number, so nothing unbounded reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CENTRE_SCHEMA = T.StructType([
    T.StructField("cluster", T.IntegerType(), False),
    T.StructField("center", T.ArrayType(T.DoubleType(), False), False),
])

MODEL_TABLE_SCHEMA = T.StructType([
    T.StructField("model_id", T.LongType(), False),
    T.StructField("trained_at", T.TimestampType(), False),
    T.StructField("k", T.IntegerType(), False),
    T.StructField("cluster", T.IntegerType(), False),
    T.StructField("center", T.ArrayType(T.DoubleType(), False), False),
])


@dataclass(frozen=True)
class ClusterModel:
    """Centres of one model as ``(cluster, center)`` pairs sorted by cluster."""

    centres: tuple[tuple[int, tuple[float, ...]], ...]
    model_id: int | None = None

    @property
    def k(self) -> int:
        return len(self.centres)

    @property
    def clusters(self) -> list[int]:
        return [c for c, _ in self.centres]

    def center(self, cluster: int) -> tuple[float, ...] | None:
        for c, center in self.centres:
            if c == cluster:
                return center
        return None

    def centre_frame(self, spark: SparkSession) -> DataFrame:
        """The centres as a k-row DataFrame ``cluster INT, center ARRAY<DOUBLE>``."""
        rows = [(c, [float(v) for v in center]) for c, center in self.centres]
        return spark.createDataFrame(rows, CENTRE_SCHEMA)


def latest_model_id(models: DataFrame) -> int:
    """Id of the model with the latest ``trained_at``; equal times go to the larger id."""
    row = models.agg(F.max(F.struct("trained_at", "model_id")).alias("latest")).first()
    if row is None or row.latest is None:
        raise ValueError("the model table holds no model")
    return int(row.latest.model_id)


def latest_model_ids(models: DataFrame, n: int) -> list[int]:
    """Ids of the ``n`` latest models, newest first."""
    rows = (
        models.select("model_id", "trained_at").distinct()
        .orderBy(F.desc("trained_at"), F.desc("model_id")).limit(n).collect()
    )
    return [int(r.model_id) for r in rows]


def _sorted_centres(rows) -> tuple[tuple[int, tuple[float, ...]], ...]:
    return tuple(sorted((int(r.cluster), tuple(float(v) for v in r.center)) for r in rows))


def load_model(models: DataFrame, model_id: int | None = None) -> ClusterModel:
    """Centres of ``model_id`` (default: the latest model) from a model table."""
    mid = latest_model_id(models) if model_id is None else int(model_id)
    rows = (
        models.where(F.col("model_id") == F.lit(mid))
        .select("cluster", "center").dropDuplicates(["cluster"]).collect()
    )
    if not rows:
        raise ValueError(f"model {mid} has no centres")
    return ClusterModel(_sorted_centres(rows), mid)


def models_with_k(models: DataFrame, k: int) -> list[ClusterModel]:
    """Every model of the table with ``k`` centres, ordered by model id."""
    rows = (models.where(F.col("k") == k).select("model_id", "cluster", "center")
            .dropDuplicates(["model_id", "cluster"]).collect())
    by_model: dict[int, list] = {}
    for r in rows:
        by_model.setdefault(int(r.model_id), []).append(r)
    return [ClusterModel(_sorted_centres(by_model[mid]), mid) for mid in sorted(by_model)]


def save_model(spark: SparkSession, model: ClusterModel, path: str, overwrite: bool = False) -> None:
    """Write a model's centres to ``path``; fails if a model is there unless ``overwrite``."""
    model.centre_frame(spark).coalesce(1).write.mode("overwrite" if overwrite else "errorifexists").parquet(path)


def read_saved_model(spark: SparkSession, path: str, model_id: int | None = None) -> ClusterModel:
    """Read back a model written by :func:`save_model`."""
    rows = spark.read.schema(CENTRE_SCHEMA).parquet(path).collect()
    if not rows:
        raise ValueError(f"no model at {path}")
    return ClusterModel(_sorted_centres(rows), model_id)
