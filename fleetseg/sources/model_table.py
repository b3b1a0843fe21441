"""A growing table of saved k-means models.

Every model lies in a folder of its own, ``model_id=<id>``, written elsewhere
first and then moved there, so a reader sees whole models only.  An id is
claimed with a file that only one writer can create: two jobs that save at the
same time get different ids, and no saved model is ever replaced.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetseg.session import claim_file, file_names, move, path_exists
from fleetseg.sources.models import MODEL_TABLE_SCHEMA, ClusterModel, latest_model_id, load_model


class ModelTable:
    """The models saved below ``path``, in the layout ``model_id, trained_at, k, cluster, center``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")

    def models(self) -> DataFrame:
        """One row for each centre of every saved model."""
        if not any(name.startswith("model_id=") for name in file_names(self.spark, self.path)):
            return self.spark.createDataFrame([], MODEL_TABLE_SCHEMA)
        return self.spark.read.schema(MODEL_TABLE_SCHEMA).parquet(self.path).select(*MODEL_TABLE_SCHEMA.names)

    def save(self, model: ClusterModel, model_id: int | None = None) -> ClusterModel:
        """Save a model under ``model_id`` (default: the next free id) as the latest of all; returns it with its id.

        Raises ``FileExistsError`` if the id is taken.
        """
        latest = self.models().agg(F.max("trained_at")).first()[0]
        now = dt.datetime.now()
        when = now if latest is None else max(now, latest + dt.timedelta(microseconds=1))
        claimed = self._claim(model_id)
        self._write(ClusterModel(model.centres, claimed).centre_frame(self.spark).select(
            F.lit(when).alias("trained_at"), F.lit(model.k).alias("k"), "cluster", "center"), claimed)
        return ClusterModel(model.centres, claimed)

    def take_over(self, models: DataFrame) -> None:
        """Copy all models of another model table, with their ids and times."""
        for row in models.select("model_id").distinct().orderBy("model_id").collect():
            own = models.where(F.col("model_id") == row.model_id).dropDuplicates(["cluster"])
            self._write(own.select("trained_at", "k", "cluster", "center"), self._claim(int(row.model_id)))

    def latest(self) -> ClusterModel:
        """The model with the latest training time; equal times go to the larger id."""
        models = self.models()
        return load_model(models, latest_model_id(models))

    def _claim(self, model_id: int | None) -> int:
        ids = f"{self.path}/_ids"
        if model_id is not None:
            if not claim_file(self.spark, f"{ids}/{model_id}"):
                raise FileExistsError(f"model {model_id} is already saved in {self.path}")
            return model_id
        free = max((int(name) for name in file_names(self.spark, ids)), default=0) + 1
        while not claim_file(self.spark, f"{ids}/{free}"):
            free += 1
        return free

    def _write(self, centres: DataFrame, model_id: int) -> None:
        target, writing = f"{self.path}/model_id={model_id}", f"{self.path}/_writing/{uuid.uuid4().hex}"
        if path_exists(self.spark, target):
            raise FileExistsError(f"model {model_id} is already saved in {self.path}")
        centres.coalesce(1).write.parquet(writing)
        move(self.spark, writing, target)
