"""The per-car score shared by the raw-line and the typed-record pipelines.

For a kept car: ``fuel_cost`` is the 12,000-mile cost when present, else twice
the 6,000-mile cost.  The product multiplies the factors left to right and then
the fuel cost.  When a factor is missing the point falls back to (0, 0) and the
row is flagged; otherwise the point is ``(standard, product / capacity)``.
Features are not scaled: scores near 1e11 dominate the standard (2-6).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetseg.functions.numbers import is_finite


def unified_cost(cost_6000: Column, cost_12000: Column) -> Column:
    """The 12,000-mile cost when present (even 0 or NaN), else twice the 6,000-mile cost."""
    return F.when(cost_12000.isNotNull(), cost_12000).otherwise(cost_6000 * F.lit(2.0))


def left_product(values: Sequence[Column]) -> Column:
    """``v0 * v1 * ... * vn`` evaluated left to right; NULL when any value is NULL."""
    total = values[0]
    for v in values[1:]:
        total = total * v
    return total


def any_null(values: Sequence[Column]) -> Column:
    test = values[0].isNull()
    for v in values[1:]:
        test = test | v.isNull()
    return test


def point_columns(factors: Sequence[Column], fuel_cost: Column, capacity: Column,
                  standard: Column) -> dict[str, Column]:
    """``is_fallback``, ``standard``, ``score`` and ``finite`` of a kept car.

    ``capacity`` must be a DOUBLE-compatible column; a zero capacity gives a
    NULL score instead of an error, and callers reject such rows first.
    """
    fallback = any_null(factors)
    product = left_product([*factors, fuel_cost])
    score = F.when(fallback, F.lit(0.0)).otherwise(F.try_divide(product, capacity.cast("double")))
    point_standard = F.when(fallback, F.lit(0.0)).otherwise(standard.cast("double"))
    finite = F.coalesce(is_finite(fuel_cost) & is_finite(score), F.lit(False))
    return {"is_fallback": fallback, "standard": point_standard, "score": score, "finite": finite}
