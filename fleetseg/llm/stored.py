"""Intermediate tables of multi-step operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from fleetseg.session import new_work_folder, remove_own_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_FOLDERS: ContextVar[list[str] | None] = ContextVar("folders", default=None)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then read a finished table, so a lost executor costs a re-read
    instead of the whole lineage.  The shuffle files of the write are removed
    when it ends; nothing reads them again.  The table stays, as results may be
    read at any time, unless :func:`temporary_tables` is in force.
    """
    spark = df.sparkSession
    folder = new_work_folder(spark, purpose)
    held = _FOLDERS.get()
    if held is not None:
        held.append(folder)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`stored` writes inside the block when it ends.

    Results must be written or collected before that.
    """
    folders: list[str] = []
    token = _FOLDERS.set(folders)
    try:
        yield
    finally:
        _FOLDERS.reset(token)
        for folder in folders:
            remove_own_folder(spark, folder)
