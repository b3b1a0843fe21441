"""Cleaning steps from the project's preprocessing notes: mean imputation,
dropping nominal columns, stripping non-ASCII text and collapsing repeated
deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NON_ASCII = r"[^\x00-\x7F]"


def impute_means(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace NULL and NaN in ``columns`` by the mean of the column's other values.

    The means come from one global aggregate (partial sums per task, a single
    row at the end) and enter the projection as literals; a column without a
    usable value stays NULL.  Columns are returned as DOUBLE.
    """
    usable = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in columns}
    means = df.agg(*[F.avg(usable[c]).alias(c) for c in columns]).first().asDict()
    filled = {c: F.coalesce(usable[c], F.lit(means[c]).cast("double")) for c in columns}
    return df.withColumns(filled)


def keep_typed_columns(df: DataFrame, keep: Sequence[str], typed: Sequence[str]) -> DataFrame:
    """``keep`` columns, then every column of ``typed`` (declared non-text), in that order."""
    return df.select(*keep, *[c for c in typed if c not in set(keep)])


def strip_non_ascii(df: DataFrame, columns: Sequence[str], pattern: str = NON_ASCII) -> DataFrame:
    """Delete every character outside U+0000..U+007F from ``columns``; NULL stays NULL."""
    return df.withColumns({c: F.regexp_replace(F.col(c), pattern, "") for c in columns})


def collapse_copies(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per ``key`` with its values and ``copies``, the number of rows sharing it.

    Rows with equal keys are copies, so any row's values represent the key.
    The aggregation is partial per task before the shuffle on ``key``.  The values
    travel as one struct: ``first`` sends a flag along with every value it keeps.
    """
    values = F.first(F.struct(*[c for c in columns if c != key])).alias("row")
    return df.groupBy(key).agg(values, F.count(F.lit(1)).alias("copies")).select(key, "row.*", "copies")
