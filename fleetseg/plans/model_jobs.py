"""Jobs that apply a saved k-means model to the typed vehicle table:
assignment, cost, cluster sizes and profiles, maker counts and rankings,
model comparison and approximate summaries.

The model's centres are read once (k rows) and enter every plan as literals,
so assigning rows needs no join and no shuffle; every report is then a
partial/final hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetseg import layout as L
from fleetseg.operators.clustering import assign, model_cost, ordered_by_score
from fleetseg.operators.reports import (best_cluster as choose_best_cluster, count_by, rank_all, ranking_order,
                                        sizes_per_cluster, top_n, top_n_per_group)
from fleetseg.operators.separation import silhouettes
from fleetseg.plans import inputs
from fleetseg.plans.sql_text import LATEST_MODEL_CTE, SCORED_RECORDS_CTE, assign_cte, lloyd_cte, model_cte
from fleetseg.session import materialized, new_work_folder
from fleetseg.sources.models import latest_model_id, latest_model_ids, load_model, read_saved_model, save_model

_ASSIGNED = f"WITH {SCORED_RECORDS_CTE}, {LATEST_MODEL_CTE}, {assign_cte('scored', 'assigned')}"


def kmeans_assign(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    """Every valid record's nearest centre and the squared distance to it."""
    assigned, _ = inputs.assigned_records(spark, folder, model_id)
    return assigned.select("record_id", "cluster", "sq_distance")


KMEANS_ASSIGN_SQL = f"{_ASSIGNED} SELECT record_id, cluster, sq_distance FROM assigned"


def kmeans_cost(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    """The model's within-cluster sum of squared errors over all valid records."""
    model = inputs.model(spark, folder, model_id)
    cost = model_cost(inputs.scored_records(spark, folder, columns=inputs.POINTS_ONLY), model)
    return cost.select(F.lit(model.model_id).cast("bigint").alias("model_id"), "n_points", "cost")


KMEANS_COST_SQL = (f"{_ASSIGNED} SELECT (SELECT model_id FROM latest_model) AS model_id, "
                   f"count(*) AS n_points, sum(sq_distance) AS cost FROM assigned")


def cluster_sizes(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    """Valid records per cluster, 0 for clusters that no record is nearest to."""
    assigned, model = inputs.assigned_records(spark, folder, model_id)
    return sizes_per_cluster(assigned, model)


CLUSTER_SIZES_SQL = f"""{_ASSIGNED}
SELECT c.cluster, count(a.cluster) AS size
FROM (SELECT DISTINCT cluster FROM cluster_models WHERE model_id = (SELECT model_id FROM latest_model)) c
LEFT JOIN assigned a ON a.cluster = c.cluster GROUP BY c.cluster"""


def best_cluster(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    """The cluster with the lowest mean score per mean standard (non-fallback rows)."""
    assigned, _ = inputs.assigned_records(spark, folder, model_id)
    return choose_best_cluster(assigned)


BEST_CLUSTER_SQL = f"""{_ASSIGNED}
SELECT cluster, avg_score, avg_standard, CASE WHEN avg_standard <> 0 THEN avg_score / avg_standard END AS ratio
FROM (SELECT cluster, avg(score) AS avg_score, avg(standard) AS avg_standard FROM assigned
      WHERE NOT is_fallback GROUP BY cluster)
ORDER BY ratio ASC NULLS LAST, cluster LIMIT 1"""


def _chosen_rows(spark: SparkSession, folder: str, model_id: int | None) -> tuple[DataFrame, int]:
    models = inputs.models(spark, folder)
    mid = latest_model_id(models) if model_id is None else int(model_id)
    return models.where(F.col("model_id") == F.lit(mid)).dropDuplicates(["model_id", "cluster"]), mid


def model_centers(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    """The centres of a model, one row each (the data of the centroid chart)."""
    rows, _ = _chosen_rows(spark, folder, model_id)
    return rows.select("model_id", "cluster", F.col("center")[0].alias("center_standard"),
                       F.col("center")[1].alias("center_score"))


MODEL_CENTERS_SQL = f"""WITH {LATEST_MODEL_CTE.rstrip(',').split('),', 1)[0]})
SELECT DISTINCT model_id, cluster, center[1] AS center_standard, center[2] AS center_score
FROM cluster_models WHERE model_id = (SELECT model_id FROM latest_model)"""


def load_latest_model(spark: SparkSession, folder: str) -> DataFrame:
    """The centres of the most recently saved model, unchanged."""
    rows, _ = _chosen_rows(spark, folder, None)
    return rows.select("model_id", "k", "cluster", "center")


LOAD_LATEST_MODEL_SQL = """SELECT DISTINCT model_id, k, cluster, center FROM cluster_models
WHERE model_id = (SELECT model_id FROM cluster_models ORDER BY trained_at DESC, model_id DESC LIMIT 1)"""


def order_model_clusters(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    """New cluster numbers by ascending centre score, then standard, then old number."""
    rows, _ = _chosen_rows(spark, folder, model_id)
    w = Window.partitionBy("model_id").orderBy(F.col("center")[1], F.col("center")[0], F.col("cluster"))
    return rows.select("model_id", "cluster", (F.row_number().over(w) - 1).cast("int").alias("ordered_cluster"))


ORDER_MODEL_CLUSTERS_SQL = """SELECT model_id, cluster,
  CAST(row_number() OVER (ORDER BY center[2], center[1], cluster) - 1 AS INTEGER) AS ordered_cluster
FROM (SELECT DISTINCT model_id, cluster, center FROM cluster_models
      WHERE model_id = (SELECT model_id FROM cluster_models ORDER BY trained_at DESC, model_id DESC LIMIT 1))"""


def manufacturer_counts(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    """Valid records per cluster and exact maker text."""
    assigned, _ = inputs.assigned_records(spark, folder, model_id)
    return count_by(assigned, ["cluster", "manufacturer"])


MANUFACTURER_COUNTS_SQL = (f"{_ASSIGNED} SELECT cluster, manufacturer, count(*) AS vehicle_count "
                           f"FROM assigned GROUP BY cluster, manufacturer")


def sorted_manufacturer_ranking(spark: SparkSession, folder: str, model_id: int | None = None,
                                cluster: int = L.DEFAULT_CLUSTER) -> DataFrame:
    """Every maker of one cluster ranked 1..N by member count, ties by name."""
    assigned, _ = inputs.assigned_records(spark, folder, model_id)
    counts = count_by(assigned.where(F.col("cluster") == F.lit(cluster)), ["manufacturer"])
    return rank_all(counts, ranking_order()).select("rank", "manufacturer", "vehicle_count")


SORTED_MANUFACTURER_RANKING_SQL = f"""{_ASSIGNED}
SELECT CAST(row_number() OVER (ORDER BY vehicle_count DESC, manufacturer) AS INTEGER) AS rank, manufacturer, vehicle_count
FROM (SELECT manufacturer, count(*) AS vehicle_count FROM assigned WHERE cluster = {L.DEFAULT_CLUSTER}
      GROUP BY manufacturer)"""


def top_manufacturers_each_cluster(spark: SparkSession, folder: str, model_id: int | None = None,
                                   n: int = 3) -> DataFrame:
    """The ``n`` makers with most valid records in every cluster."""
    assigned, _ = inputs.assigned_records(spark, folder, model_id)
    counts = count_by(assigned, ["cluster", "manufacturer"])
    return top_n_per_group(counts, "cluster", n, ranking_order()).select(
        "cluster", "rank", "manufacturer", "vehicle_count")


TOP_MANUFACTURERS_EACH_CLUSTER_SQL = f"""{_ASSIGNED}
SELECT * FROM (
  SELECT cluster, CAST(row_number() OVER (PARTITION BY cluster ORDER BY vehicle_count DESC, manufacturer) AS INTEGER) AS rank,
         manufacturer, vehicle_count
  FROM (SELECT cluster, manufacturer, count(*) AS vehicle_count FROM assigned GROUP BY cluster, manufacturer))
WHERE rank <= 3"""


def manufacturer_share_in_cluster(spark: SparkSession, folder: str, model_id: int | None = None,
                                  cluster: int = L.DEFAULT_CLUSTER) -> DataFrame:
    """Each maker's share of its valid records that fall in one cluster."""
    assigned, _ = inputs.assigned_records(spark, folder, model_id)
    return (assigned.groupBy("manufacturer")
            .agg(F.count(F.lit(1)).alias("total_count"),
                 F.count_if(F.col("cluster") == F.lit(cluster)).alias("member_count"))
            .withColumn("share", F.col("member_count") / F.col("total_count")))


MANUFACTURER_SHARE_IN_CLUSTER_SQL = f"""{_ASSIGNED}
SELECT manufacturer, count(*) AS total_count, count(*) FILTER (WHERE cluster = {L.DEFAULT_CLUSTER}) AS member_count,
  CAST(count(*) FILTER (WHERE cluster = {L.DEFAULT_CLUSTER}) AS DOUBLE) / count(*) AS share
FROM assigned GROUP BY manufacturer"""


def cluster_profile(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    """Size, fallback rows and mean standard, score, cost and CO2 of every non-empty cluster."""
    assigned, _ = inputs.assigned_records(spark, folder, model_id)
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.count_if(F.col("is_fallback")).alias("fallback_count"),
        F.avg("standard").alias("avg_standard"),
        F.avg("score").alias("avg_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.avg("fuel_cost").alias("avg_fuel_cost"),
        F.avg("co2").alias("avg_co2"),
    )


CLUSTER_PROFILE_SQL = f"""{_ASSIGNED}
SELECT cluster, count(*) AS size, count(*) FILTER (WHERE is_fallback) AS fallback_count,
  avg(standard) AS avg_standard, avg(score) AS avg_score, min(score) AS min_score, max(score) AS max_score,
  avg(fuel_cost) AS avg_fuel_cost, avg(co2) AS avg_co2
FROM assigned GROUP BY cluster"""


def year_cluster_counts(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    """Valid records per model year and cluster."""
    assigned, _ = inputs.assigned_records(spark, folder, model_id)
    return count_by(assigned, ["year", "cluster"])


YEAR_CLUSTER_COUNTS_SQL = (f"{_ASSIGNED} SELECT year, cluster, count(*) AS vehicle_count "
                           f"FROM assigned GROUP BY year, cluster")


def fuel_type_cluster_mix(spark: SparkSession, folder: str, model_id: int | None = None) -> DataFrame:
    """Valid records per cluster and exact fuel type text."""
    assigned, _ = inputs.assigned_records(spark, folder, model_id)
    return count_by(assigned, ["cluster", "fuel_type"])


FUEL_TYPE_CLUSTER_MIX_SQL = (f"{_ASSIGNED} SELECT cluster, fuel_type, count(*) AS vehicle_count "
                             f"FROM assigned GROUP BY cluster, fuel_type")


def rank_cluster_manufacturers_records(spark: SparkSession, folder: str, model_id: int | None = None,
                                       cluster: int = L.DEFAULT_CLUSTER, n: int = L.DEFAULT_TOP_N) -> DataFrame:
    """Top ``n`` makers of one cluster counting each record id once."""
    assigned, _ = inputs.assigned_records(spark, folder, model_id)
    members = assigned.where(F.col("cluster") == F.lit(cluster))
    counts = members.groupBy("manufacturer").agg(F.count_distinct("record_id").alias("vehicle_count"))
    return top_n(counts, n, ranking_order()).select("rank", "manufacturer", "vehicle_count")


RANK_CLUSTER_MANUFACTURERS_RECORDS_SQL = f"""{_ASSIGNED}
SELECT CAST(row_number() OVER (ORDER BY vehicle_count DESC, manufacturer) AS INTEGER) AS rank, manufacturer, vehicle_count
FROM (SELECT manufacturer, count(DISTINCT record_id) AS vehicle_count FROM assigned WHERE cluster = {L.DEFAULT_CLUSTER}
      GROUP BY manufacturer ORDER BY vehicle_count DESC, manufacturer LIMIT {L.DEFAULT_TOP_N})"""


def compare_model_assignments(spark: SparkSession, folder: str, model_a: int | None = None,
                              model_b: int | None = None) -> DataFrame:
    """Cross-tabulation of the clusters of two models over the same valid records.

    Defaults: the two latest models, ``model_a`` the older.
    """
    if model_a is None or model_b is None:
        newest, older = latest_model_ids(inputs.models(spark, folder), 2)
        model_a, model_b = (older if model_a is None else model_a), (newest if model_b is None else model_b)
    a, b = inputs.model(spark, folder, model_a), inputs.model(spark, folder, model_b)
    scored = inputs.scored_records(spark, folder)
    both = assign(assign(scored, a, cluster_col="cluster_a", distance_col="_da"), b,
                  cluster_col="cluster_b", distance_col="_db")
    return count_by(both, ["cluster_a", "cluster_b"])


COMPARE_MODEL_ASSIGNMENTS_SQL = f"""WITH {SCORED_RECORDS_CTE},
two AS (SELECT model_id, row_number() OVER (ORDER BY trained_at DESC, model_id DESC) AS pos
        FROM (SELECT DISTINCT model_id, trained_at FROM cluster_models)),
{model_cte('(SELECT model_id FROM two WHERE pos = 2)', 'centres_a').lstrip()},
{model_cte('(SELECT model_id FROM two WHERE pos = 1)', 'centres_b').lstrip()},
{assign_cte('scored', 'in_a', 'centres_a')},
{assign_cte('scored', 'in_b', 'centres_b')}
SELECT a.cluster AS cluster_a, b.cluster AS cluster_b, count(*) AS vehicle_count
FROM in_a a JOIN in_b b ON a.rid = b.rid GROUP BY a.cluster, b.cluster"""


def approx_score_quantiles(spark: SparkSession, folder: str, model_id: int | None = None,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of the score per cluster (rank error at most n / ``accuracy``)."""
    assigned, _ = inputs.assigned_records(spark, folder, model_id)
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    return (assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), q.alias("_q"))
            .select("cluster", "size", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p75")))


def approx_distinct_models_per_cluster(spark: SparkSession, folder: str, model_id: int | None = None,
                                       rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct (maker, model) pairs per cluster."""
    assigned, _ = inputs.assigned_records(spark, folder, model_id)
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"),
        F.approx_count_distinct(F.struct("manufacturer", "model"), rsd).alias("distinct_models"))


def save_cluster_model(spark: SparkSession, folder: str, model_id: int | None = None,
                       target: str | None = None, overwrite: bool = False) -> DataFrame:
    """Save a model's centres and return them as a later session reads them back."""
    model = inputs.model(spark, folder, model_id)
    path = target or new_work_folder(spark, "models")
    save_model(spark, model, path, overwrite=overwrite)
    return read_saved_model(spark, path).centre_frame(spark)


SAVE_CLUSTER_MODEL_SQL = """SELECT DISTINCT cluster, center FROM cluster_models
WHERE model_id = (SELECT model_id FROM cluster_models ORDER BY trained_at DESC, model_id DESC LIMIT 1)"""


def compare_models_by_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """How well each saved model separates all valid records: its mean silhouette with squared distances.

    NULL for a model with fewer than two clusters in use.
    """
    models = inputs.models(spark, folder)
    chosen = [load_model(models, r.model_id) for r in models.select("model_id").distinct().orderBy("model_id").collect()]
    with materialized(inputs.scored_records(spark, folder, columns=inputs.POINTS_ONLY), "silhouette-points") as points:
        found = silhouettes(points, chosen)
    rows = [(m.model_id, m.k, *values) for m, values in zip(chosen, found)]
    return spark.createDataFrame(rows, "model_id BIGINT, k INT, used_clusters INT, n_points BIGINT, silhouette DOUBLE")


COMPARE_MODELS_BY_SILHOUETTE_SQL = f"""WITH {SCORED_RECORDS_CTE}, {lloyd_cte('scored', 'true', iterations=0)},
spreads AS (
  SELECT model_id, cluster, count(*) AS n, avg(standard) AS x, avg(score) AS y, var_pop(standard) + var_pop(score) AS v
  FROM a0 GROUP BY model_id, cluster),
held AS (SELECT model_id, list({{'cluster': cluster, 'n': n, 'x': x, 'y': y, 'v': v}}) AS spread FROM spreads GROUP BY model_id),
near AS (
  SELECT a0.model_id, list_transform(spread, lambda s: {{'own': s.cluster = a0.cluster, 'n': s.n,
    'd': (standard - s.x) * (standard - s.x) + (score - s.y) * (score - s.y) + s.v}}) AS ds
  FROM a0 JOIN held USING (model_id)),
sides AS (
  SELECT model_id, list_filter(ds, lambda d: d.own)[1] AS own, list_min(list_transform(list_filter(ds, lambda d: NOT d.own), lambda d: d.d)) AS b FROM near),
valued AS (
  SELECT model_id, CASE WHEN b IS NULL THEN NULL WHEN own.n = 1 OR greatest(b, own.d) = 0 THEN 0
    ELSE (b - own.d * own.n / (own.n - 1)) / greatest(b, own.d * own.n / (own.n - 1)) END AS value FROM sides)
SELECT m.model_id, CAST(count(DISTINCT m.cluster) AS INTEGER) AS k,
  CAST((SELECT count(*) FROM spreads s WHERE s.model_id = m.model_id) AS INTEGER) AS used_clusters,
  (SELECT count(*) FROM valued v WHERE v.model_id = m.model_id) AS n_points,
  (SELECT avg(value) FROM valued v WHERE v.model_id = m.model_id) AS silhouette
FROM cluster_models m GROUP BY m.model_id"""
