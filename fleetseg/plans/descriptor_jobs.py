"""Jobs over the field descriptor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetseg.plans import inputs
from fleetseg.sources.descriptor import SCHEMA_FROM_DESCRIPTOR_SQL, descriptor_schema

__all__ = ["schema_from_descriptor", "SCHEMA_FROM_DESCRIPTOR_SQL"]


def schema_from_descriptor(spark: SparkSession, folder: str) -> DataFrame:
    """The typed schema of the CSV layout: one row per declared field with its Spark type."""
    return descriptor_schema(inputs.descriptor(spark, folder))
