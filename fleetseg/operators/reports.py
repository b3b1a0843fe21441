"""Reports over assigned rows: counts, rankings, cluster choice and profiles.

Every count is a hash aggregate with a partial (map-side) step, so a maker or
cluster holding a large share of the rows is pre-aggregated inside each task
before the shuffle.  Rankings use ``TakeOrderedAndProject`` for a top-n and a
partitioned sort with per-partition offsets for a complete ranking, so no
step gathers all groups in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetseg.sources.models import ClusterModel


def count_by(df: DataFrame, keys: Sequence[str], name: str = "vehicle_count") -> DataFrame:
    """Rows per distinct value of ``keys``; keys are compared exactly, NULL is a group."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def ranking_order(count_col: str = "vehicle_count", name_col: str = "manufacturer") -> list[Column]:
    """Most rows first, then names ascending by code point."""
    return [F.col(count_col).desc(), F.col(name_col).asc()]


def top_n(counts: DataFrame, n: int, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` with ``rank`` 1..n.

    ``orderBy().limit()`` becomes a per-task top-n plus a final merge of at
    most n rows per task; ranking the n survivors needs no further shuffle of
    the data.
    """
    head = counts.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(counts: DataFrame, group: str, n: int, order: Sequence[Column],
                    rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every ``group`` with ranks 1..n.

    The row-number filter lets Spark cut each group to n rows inside every
    task before the shuffle (window group limit).
    """
    w = Window.partitionBy(group).orderBy(*order)
    return counts.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= n)


def rank_all(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Consecutive ranks 1..N over the whole frame in ``order``, without a single-task sort.

    The frame is range-partitioned and sorted within partitions; each row's
    position inside its partition comes from ``monotonically_increasing_id``
    (partition index in the high bits, row number in the low 33 bits), and
    the ranks of earlier partitions are added from a table with one row per
    partition.  The sorted frame is written to the checkpoint folder first so
    both passes see the same partitioning.
    """
    from fleetseg.session import new_work_folder

    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    folder = new_work_folder(spark, "ranking")
    low_bits = (1 << 33) - 1
    (df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
       .withColumn("_row_id", F.monotonically_increasing_id())
       .withColumn("_part", F.shiftright(F.col("_row_id"), 33))
       .withColumn("_pos", F.col("_row_id").bitwiseAND(F.lit(low_bits)))
       .write.parquet(folder))
    ranked = spark.read.parquet(folder)
    sizes = ranked.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    # One row per partition: bounded by the configured partition count.
    joined = ranked.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    rank = (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_pos") + 1).cast("int")
    return joined.withColumn(rank_col, rank).drop("_row_id", "_part", "_pos", "_offset")


def sizes_per_cluster(assigned: DataFrame, model: ClusterModel, cluster_col: str = "cluster") -> DataFrame:
    """``cluster, size`` for every centre of ``model``, 0 for clusters without rows."""
    spark = assigned.sparkSession
    counts = assigned.groupBy(cluster_col).agg(F.count(F.lit(1)).alias("size"))
    centres = model.centre_frame(spark).select(F.col("cluster").alias(cluster_col))
    return (F.broadcast(centres).join(counts, cluster_col, "left")
            .select(F.col(cluster_col).cast("int").alias("cluster"),
                    F.coalesce(F.col("size"), F.lit(0)).cast("bigint").alias("size")))


def best_cluster(assigned: DataFrame) -> DataFrame:
    """The cluster with the lowest mean score per mean standard over non-fallback rows.

    A zero mean standard gives a NULL ratio, which sorts last; ties go to the
    lowest cluster.  One row, or none without candidates.
    """
    stats = (assigned.where(~F.col("is_fallback")).groupBy("cluster")
             .agg(F.avg("score").alias("avg_score"), F.avg("standard").alias("avg_standard")))
    ratio = F.when(F.col("avg_standard") != 0, F.col("avg_score") / F.col("avg_standard"))
    return (stats.withColumn("ratio", ratio)
            .orderBy(F.col("ratio").asc_nulls_last(), F.col("cluster").asc()).limit(1)
            .select("cluster", "avg_score", "avg_standard", "ratio"))


def stage_count_columns(outcome: Column, is_fallback: Column, member: Column,
                        n_fields: Column, width: int) -> list[Column]:
    """Aggregates for raw, well-formed, kept, invalid, valid, fallback and member counts."""
    kept = outcome.isin("valid") | (outcome.isin("rejected") & (n_fields == width))
    valid = outcome == "valid"
    return [
        F.count(F.lit(1)).alias("raw_lines"),
        F.count_if(n_fields == width).alias("width_ok"),
        F.count_if(kept).alias("kept"),
        F.count_if(kept & ~valid).alias("invalid"),
        F.count_if(valid).alias("valid"),
        F.count_if(valid & is_fallback).alias("fallback"),
        F.count_if(valid & member).alias("members"),
    ]
