"""Shared inputs of the jobs: the tables, the chosen model and the prepared,
assigned rows of both pipelines (raw lines and typed records)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetseg import layout as L
from fleetseg.operators.clustering import assign
from fleetseg.operators.lines import assess_lines, valid_points
from fleetseg.operators.records import score_records
from fleetseg.sources.models import ClusterModel, load_model
from fleetseg.sources.tables import read_table

LINES, RECORDS, DESCRIPTOR, MODELS = "vehicle_lines", "vehicle_records", "vehicle_schema", "cluster_models"
REDELIVERIES = "vehicle_redeliveries"


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES)


def redeliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, REDELIVERIES)


def records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, RECORDS)


def descriptor(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DESCRIPTOR)


def models(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MODELS)


def model(spark: SparkSession, folder: str, model_id: int | None = None) -> ClusterModel:
    """The chosen model (default: latest ``trained_at``, ties to the larger id)."""
    return load_model(models(spark, folder), model_id)


POINT_COLUMNS = ("line_id", "manufacturer", "outcome", "fuel_cost", "standard", "score", "is_fallback")


def assessed_lines(spark: SparkSession, folder: str, columns: Sequence[str] | None = None,
                   frame: DataFrame | None = None) -> DataFrame:
    """Raw lines with outcome, reason and point; ``columns`` limits what is carried."""
    return assess_lines(lines(spark, folder) if frame is None else frame, columns=columns)


def assigned_lines(spark: SparkSession, folder: str, model_id: int | None = None,
                   frame: DataFrame | None = None) -> tuple[DataFrame, ClusterModel]:
    """Valid lines with their nearest centre, and the model used."""
    m = model(spark, folder, model_id)
    return assign(valid_points(assessed_lines(spark, folder, POINT_COLUMNS, frame)), m), m


# Columns of scored records that the model jobs use.
SCORED_COLUMNS = ("record_id", "manufacturer", "model", "year", "fuel_type", "co2",
                  "fuel_cost", "standard", "score", "is_fallback")


POINTS_ONLY = ("standard", "score")


def scored_records(spark: SparkSession, folder: str, factors: Sequence[str] = L.SCORE_FACTORS,
                   columns: Sequence[str] = SCORED_COLUMNS) -> DataFrame:
    """Valid records with their point, carrying ``columns``."""
    return score_records(records(spark, folder), factors, columns)


def assigned_records(spark: SparkSession, folder: str,
                     model_id: int | None = None) -> tuple[DataFrame, ClusterModel]:
    """Valid scored records with their nearest centre, and the model used."""
    m = model(spark, folder, model_id)
    return assign(scored_records(spark, folder), m), m
