"""Typed vehicle records: filters, the unified cost, the factor product and
the feature point, with a reject reason for rows whose point is undefined.

Filters (kept rows):

* :func:`exclude_category` drops rows whose fuel type is exactly
  ``Electricity`` (case-, space- and accent-sensitive; NULL fuel types stay);
* :func:`require_any` keeps rows where at least one cost is not NULL.

A kept row is invalid with reason ``standard`` (euro standard NULL or not an
integer), ``capacity`` (NULL or 0) or ``not_finite`` (fuel cost or score NaN or
infinite), the first that applies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetseg import layout as L
from fleetseg.functions.fence import fence
from fleetseg.functions.numbers import is_finite, parse_integer
from fleetseg.operators.scoring import left_product, point_columns, unified_cost


def exclude_category(df: DataFrame, column: str = "fuel_type", value: str = L.ELECTRIC_FUEL) -> DataFrame:
    """Rows whose ``column`` is not exactly ``value``; NULLs are kept."""
    return df.where(~F.col(column).eqNullSafe(F.lit(value)))


def require_any(df: DataFrame, columns: Sequence[str] = (L.COST_6000, L.COST_12000)) -> DataFrame:
    """Rows where at least one of ``columns`` is not NULL (0 and NaN count as present)."""
    test = F.col(columns[0]).isNotNull()
    for c in columns[1:]:
        test = test | F.col(c).isNotNull()
    return df.where(test)


def kept_records(records: DataFrame) -> DataFrame:
    """Records that pass both filters, with ``fuel_cost``."""
    kept = require_any(exclude_category(records))
    return kept.withColumn("fuel_cost", unified_cost(F.col(L.COST_6000), F.col(L.COST_12000)))


def product_column(factors: Sequence[str] = L.SCORE_FACTORS, cost: str = "fuel_cost") -> Column:
    """The factors and the cost multiplied left to right."""
    return left_product([F.col(c) for c in [*factors, cost]])


POINT_OUTPUTS = ("fuel_cost", "standard", "score", "is_fallback", "reject_reason")


def assess_records(records: DataFrame, factors: Sequence[str] = L.SCORE_FACTORS,
                   columns: Sequence[str] | None = None) -> DataFrame:
    """Kept records with ``fuel_cost, standard, score, is_fallback, reject_reason``.

    ``columns`` names the input and added columns to return (default: all).
    The standard is parsed once and the point computed once per row; the
    result passes an optimizer fence so that filters on the point or on the
    nearest centre are evaluated on finished values instead of being copied
    into the scan's filter.
    """
    kept = kept_records(records)
    staged = kept.withColumn("_std", parse_integer(F.col("euro_standard")))
    point = point_columns([F.col(c) for c in factors], F.col("fuel_cost"), F.col("engine_capacity"),
                          F.col("_std"))
    pointed = staged.withColumns({"is_fallback": point["is_fallback"], "standard": point["standard"],
                                  "score": point["score"]})
    finite = F.coalesce(is_finite(F.col("fuel_cost")) & is_finite(F.col("score")), F.lit(False))
    reason = (F.when(F.col("_std").isNull(), F.lit("standard"))
              .when(~F.coalesce(F.col("engine_capacity") != 0, F.lit(False)), F.lit("capacity"))
              .when(~finite, F.lit("not_finite")))
    judged = pointed.withColumn("reject_reason", reason)
    wanted = list(columns) if columns is not None else [*records.columns, *POINT_OUTPUTS]
    return fence(judged.select(*wanted))


def score_records(records: DataFrame, factors: Sequence[str] = L.SCORE_FACTORS,
                  columns: Sequence[str] | None = None) -> DataFrame:
    """Valid kept records with their point; invalid ones are left out."""
    wanted = list(columns) if columns is not None else [*records.columns, *POINT_OUTPUTS[:-1]]
    assessed = assess_records(records, factors, [*wanted, "reject_reason"])
    return assessed.where(F.col("reject_reason").isNull()).select(*wanted)


def invalid_records(records: DataFrame, factors: Sequence[str] = L.SCORE_FACTORS,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Kept records whose point is undefined, with ``reject_reason``."""
    wanted = list(columns) if columns is not None else [*records.columns, *POINT_OUTPUTS]
    if "reject_reason" not in wanted:
        wanted.append("reject_reason")
    return assess_records(records, factors, wanted).where(F.col("reject_reason").isNotNull())


def missing_factors(factors: Sequence[str] = L.SCORE_FACTORS) -> Column:
    """ARRAY<STRING> of the names of NULL factors, in factor order."""
    return F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in factors]))
