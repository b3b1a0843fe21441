"""Rows that no other row of their group beats on several values together (the skyline)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetseg.session import materialize, materialized

BLOCK = 200


def unbeaten(values: np.ndarray) -> np.ndarray:
    """Numbers of the rows of ``values`` that no other row beats; higher is better in every column, rows must differ.

    Rows are taken by falling sum, so only earlier ones can beat a later one.
    """
    order = np.lexsort((*values.T, values.sum(axis=1)))[::-1]
    kept = np.zeros(0, np.int64)
    for begin in range(0, len(order), BLOCK):
        rows = order[begin : begin + BLOCK]
        for part in range(0, len(kept), BLOCK):
            better = values[kept[part : part + BLOCK]]
            rows = rows[~(better[:, None] >= values[rows]).all(axis=2).any(axis=0)]
        own = (values[rows][:, None] >= values[rows]).all(axis=2)
        np.fill_diagonal(own, False)
        kept = np.r_[kept, rows[~own.any(axis=0)]]
    return kept


def compared(table: pa.Table, high: Sequence[str], low: Sequence[str]) -> np.ndarray:
    """The values of ``table`` as doubles, with those in ``low`` negated so that higher is better in every column."""
    return np.column_stack([sign * table[c].to_numpy().astype(float) for sign, columns in ((1, high), (-1, low)) for c in columns])


def unbeaten_in_batches(rows: DataFrame, group: str, high: Sequence[str], low: Sequence[str]) -> DataFrame:
    """``rows`` without those that are beaten inside their own batch, found without moving any row."""
    def in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = pa.Table.from_batches([batch])
            for value in table[group].unique():
                own = table.filter(pc.equal(table[group], value))
                different, number = np.unique(compared(own, high, low), axis=0, return_inverse=True)
                yield from own.filter(pa.array(np.isin(number, unbeaten(different)))).to_batches()

    return rows.mapInArrow(in_task, rows.schema)


def skyline(rows: DataFrame, group: str, high: Sequence[str], low: Sequence[str]) -> DataFrame:
    """The different combinations of ``group`` and values, as doubles, that nothing in their group beats.

    Higher is better in ``high``, lower in ``low``.
    """
    different = rows.select(group, *[F.col(c).cast("double").alias(c) for c in (*high, *low)]).distinct()

    def reduced(table: pa.Table) -> pa.Table:
        return table.take(pa.array(unbeaten(compared(table, high, low))))

    return different.groupBy(group).applyInArrow(reduced, different.schema)


def unbeaten_rows(rows: DataFrame, group: str, high: Sequence[str], low: Sequence[str]) -> DataFrame:
    """The rows of ``rows`` that no other row of their group beats; equal rows stay or go together.

    Most rows are beaten by one beside them, so they are dropped where they are read.  The
    others are stored for as long as the groups are compared and searched.
    """
    with materialized(unbeaten_in_batches(rows, group, high, low), "unbeaten-in-batches") as left:
        best = skyline(left, group, high, low)
        condition = F.col(f"rows.{group}") == F.col(f"best.{group}")
        for c in (*high, *low):
            condition &= F.col(f"rows.{c}").cast("double") == F.col(f"best.{c}")
        return materialize(left.alias("rows").join(best.alias("best"), condition, "left_semi"), "unbeaten")[0]
