"""The field descriptor of the CSV layout and the typed scan it drives.

The descriptor table lists one field per row: ``position, field_id, label,
field_type, format, description``.  Declared types map to Spark types as
string -> STRING, integer -> INT, number -> DOUBLE and date with format YYYY
-> INT (a four-digit year).  Anything else fails the job instead of guessing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetseg.functions.csv_text import field
from fleetseg.functions.numbers import parse_integer, parse_number, parse_year


def descriptor_schema(descriptor: DataFrame) -> DataFrame:
    """One row per field: ``position, column_name, spark_type, label, description``."""
    ftype, fmt = F.col("field_type"), F.col("format")
    spark_type = (
        F.when((ftype == "string") & fmt.isNull(), F.lit("STRING"))
        .when((ftype == "integer") & fmt.isNull(), F.lit("INT"))
        .when((ftype == "number") & fmt.isNull(), F.lit("DOUBLE"))
        .when((ftype == "date") & (fmt == "YYYY"), F.lit("INT"))
        .otherwise(F.raise_error(F.concat(
            F.lit("unsupported field type or format for field "), F.col("field_id").cast("string"))))
    )
    return descriptor.select(
        F.col("position").cast("int").alias("position"),
        F.col("field_id").alias("column_name"),
        spark_type.alias("spark_type"),
        "label",
        "description",
    )


@dataclass(frozen=True)
class FieldSpec:
    position: int
    name: str
    field_type: str
    fmt: str | None


def field_specs(descriptor: DataFrame) -> list[FieldSpec]:
    """The descriptor's fields in position order (validated by :func:`descriptor_schema`)."""
    descriptor_schema(descriptor).select("spark_type").collect()  # raises on bad types
    rows = descriptor.select("position", "field_id", "field_type", "format").collect()
    specs = sorted((FieldSpec(int(r.position), r.field_id, r.field_type, r.format) for r in rows),
                   key=lambda s: s.position)
    if [s.position for s in specs] != list(range(len(specs))):
        raise ValueError("descriptor positions must be 0..n-1 without gaps")
    return specs


def typed_value(spec: FieldSpec, text: Column) -> tuple[Column, Column]:
    """(typed value, failed) for one field's text; ``failed`` is true for a non-empty misfit."""
    if spec.field_type == "string":
        return text, F.lit(False)
    if spec.field_type == "integer":
        value = parse_integer(text)
    elif spec.field_type == "number":
        value = parse_number(text)
    elif spec.field_type == "date" and spec.fmt == "YYYY":
        value = parse_year(text)
    else:
        raise ValueError(f"unsupported field type {spec.field_type!r} for {spec.name}")
    return value, text.isNotNull() & value.isNull()


def typed_columns(specs: list[FieldSpec], fields: Column) -> tuple[list[Column], Column]:
    """Typed columns named by the descriptor, and ``bad_fields`` in position order."""
    columns, flags = [], []
    for spec in specs:
        value, failed = typed_value(spec, field(fields, spec.position))
        columns.append(value.alias(spec.name))
        flags.append(F.when(failed, F.lit(spec.name)))
    bad = F.array_compact(F.array(*flags)) if flags else F.array().cast("array<string>")
    return columns, bad.alias("bad_fields")


SCHEMA_FROM_DESCRIPTOR_SQL = """SELECT CAST(position AS INTEGER) AS position, field_id AS column_name,
  CASE WHEN field_type = 'string' AND format IS NULL THEN 'STRING'
       WHEN field_type = 'integer' AND format IS NULL THEN 'INT'
       WHEN field_type = 'number' AND format IS NULL THEN 'DOUBLE'
       WHEN field_type = 'date' AND format = 'YYYY' THEN 'INT'
       ELSE error('unsupported field type or format') END AS spark_type,
  label, description
FROM vehicle_schema"""
