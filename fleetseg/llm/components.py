"""Connected components of a table of links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetseg.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id, component`` for every id in ``links(src, dst)``; a component is named by its smallest id.

    Alternates two steps until every id points straight at its smallest one:
    larger neighbours move to a node's smallest neighbour, then a node's
    smaller neighbours do.  The number of turns grows with the logarithm of
    the longest chain.  Both steps take minima before they shuffle, and no id's
    neighbours are ever gathered.  Links of an id with itself and null ends are
    ignored.
    """
    edges = stored(
        links.select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .where("high <> low and src is not null and dst is not null").distinct(), "links")
    while not _all_stars(edges):
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(edges.select("low", "high"))
        nearest = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
        moved = both.where("near > node").join(nearest, "node").select(F.col("near").alias("high"), F.col("root").alias("low")).distinct()
        lowest = moved.groupBy("high").agg(F.min("low").alias("root"))
        moved = moved.join(lowest, "high")
        edges = stored(
            moved.select("high", F.col("root").alias("low")).union(moved.select("low", "root")).where("high <> low").distinct(), "links")
    return edges.select(F.col("high").alias("id"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())


def _all_stars(edges: DataFrame) -> bool:
    """True when every id is either a root or has exactly one link, to a root."""
    ends = edges.select(F.col("high").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("low", F.lit(0), F.lit(1)))
    return ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or (up = 1 and down = 1)").isEmpty()
