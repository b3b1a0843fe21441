"""An optimizer fence for expensive per-row projections.

Catalyst pushes a filter below the projection that computes the columns it
tests, substituting their full expressions into the filter condition.  For a
cheap column that is ideal; for the CSV split and validation of a line it
means the same work is done again for every reference in the condition.
Passing the rows through a one-element ``inline`` generator stops that: a
filter on generated columns cannot move below the generator, so each row is
assessed once and the filter tests the finished values.  The generator is
narrow and code-generated; it adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, with filters above kept above."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
