"""Jobs over the raw CSV lines: parsing, validation, quarantine, stage counts
and the ranking job.

The ranking job reads delivered lines, prepares them (split, filter,
validate, score), assigns each valid line to the nearest centre of a saved
model and reports the ten makers with most cars in one cluster.  Everything
up to the per-maker count is one narrow stage per input split; the count is
a partial/final hash aggregate and the top ten a per-task top-n.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetseg import layout as L
from fleetseg.operators.clustering import assign, nearest, ordered_by_score, score_order
from fleetseg.operators.lines import (DROPPED, assess_lines, parsed_lines, rejected_lines, repair_ragged,
                                      typed_lines)
from fleetseg.operators.reports import best_cluster, count_by, ranking_order, stage_count_columns, top_n
from fleetseg.plans import inputs
from fleetseg.plans.sql_text import (ASSESSED_LINES_CTE, LATEST_MODEL_CTE, REPAIRED_LINES_CTE, SPLIT_FIELDS,
                                     assessed_lines_cte, assign_cte, integer, number, year)
from fleetseg.session import new_work_folder, remove_own_folder
from fleetseg.sources.descriptor import field_specs

LOG = logging.getLogger(__name__)

# ---------------------------------------------------------------- one pass over raw lines

STORED_COLUMNS = ("line_id", "source_file", "line_no", "line", "n_fields", "outcome", "reject_reason",
                  "manufacturer", "fuel_cost", "standard", "score", "is_fallback")


@dataclass(frozen=True)
class StoredLines:
    """Raw lines assessed once and written below ``path``, partitioned by outcome.

    ``rejected`` is the quarantine (line text and reason); ``valid`` holds
    the points.  Later steps read these compact columnar copies instead of
    parsing the CSV again.
    """

    spark: SparkSession
    path: str
    schema: StructType

    @property
    def all(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    @property
    def valid(self) -> DataFrame:
        return self.all.where(F.col("outcome") == "valid")

    @property
    def rejected(self) -> DataFrame:
        return self.all.where(F.col("outcome") == "rejected")

    def keep_quarantine_only(self) -> None:
        """Remove the points and dropped lines, which this run wrote and no longer needs."""
        for outcome in ("valid", "dropped"):
            remove_own_folder(self.spark, f"{self.path}/outcome={outcome}")


def store_assessed(lines: DataFrame, path: str) -> StoredLines:
    """Assess every line once and write the result by outcome (the line text only for rejects)."""
    assessed = assess_lines(lines, columns=STORED_COLUMNS)
    kept = assessed.withColumn("line", F.when(F.col("outcome") == "rejected", F.col("line")))
    kept.write.partitionBy("outcome").mode("errorifexists").parquet(path)
    return StoredLines(lines.sparkSession, path, kept.schema)


@dataclass(frozen=True)
class RankingReport:
    """Outputs of the ranking job."""

    ranking: DataFrame
    counts: dict
    quarantine: DataFrame
    model_id: int | None


def run_ranking_job(lines: DataFrame, model, cluster: int = L.DEFAULT_CLUSTER, n: int = L.DEFAULT_TOP_N,
                    work: str | None = None, drop_fallback: bool = False) -> RankingReport:
    """The ranking job: assess the lines once (writing the quarantine), assign the valid
    ones to the model's nearest centres, report the stage counts and rank the makers
    of ``cluster``.  Of what the job writes, only the quarantine stays."""
    stored = store_assessed(lines, work or new_work_folder(lines.sparkSession, "ranking-job"))
    report = rank_stored(stored, model, cluster, n, drop_fallback)
    stored.keep_quarantine_only()
    return report


def finished(ranking: DataFrame) -> DataFrame:
    """The few rows of a top-n report as a table of their own."""
    return ranking.sparkSession.createDataFrame(ranking.collect(), ranking.schema)


def rank_stored(stored: StoredLines, model, cluster: int = L.DEFAULT_CLUSTER, n: int = L.DEFAULT_TOP_N,
                drop_fallback: bool = False) -> RankingReport:
    """The ranking job over lines that are already assessed and stored."""
    counts = stage_counts_frame(stored.all, model, cluster).first().asDict()
    LOG.info("ranking job counts: %s", counts)
    valid = stored.valid
    if drop_fallback:
        valid = valid.where(~F.col("is_fallback"))
    ranking = finished(rank_members(members(assign(valid, model), cluster), n))
    return RankingReport(ranking, counts, quarantine_frame(stored.rejected), model.model_id)


# ---------------------------------------------------------------- parsing


def parse_vehicle_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw line split into its CSV fields, with the field count."""
    return parsed_lines(inputs.lines(spark, folder)).select("line_id", "n_fields", "fields")


PARSE_VEHICLE_LINES_SQL = f"WITH {ASSESSED_LINES_CTE} SELECT line_id, n_fields, fields FROM named"


def typed_scan_vehicle_lines(spark: SparkSession, folder: str) -> DataFrame:
    """27-field lines typed by the descriptor, with the names of values that fail their type."""
    specs = field_specs(inputs.descriptor(spark, folder))
    typed = typed_lines(inputs.lines(spark, folder).select("line_id", "line"), specs)
    return typed.select("line_id", *[s.name for s in specs], "bad_fields")


def _typed_sql() -> str:
    def typed(i: int, name: str) -> tuple[str, str]:
        text = f"fields[{i + 1}]"
        if name == "year":
            return year(text), text
        if name == "engine_capacity":
            return integer(text), text
        if 11 <= i <= 25:
            return number(text), text
        return text, ""

    cols, flags = [], []
    for i, name in enumerate(L.VEHICLE_FIELDS):
        value, text = typed(i, name)
        cols.append(f"{value} AS {name}")
        if text:
            flags.append(f"CASE WHEN {text} IS NOT NULL AND {value} IS NULL THEN '{name}' END")
    return (f"SELECT line_id, {', '.join(cols)}, list_filter([{', '.join(flags)}], lambda x: x IS NOT NULL) "
            f"AS bad_fields FROM (SELECT line_id, {SPLIT_FIELDS} AS fields FROM vehicle_lines) "
            f"WHERE len(fields) = {L.WIDTH}")


TYPED_SCAN_VEHICLE_LINES_SQL = _typed_sql()


def repair_ragged_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with exactly one field too many lose the field after the description."""
    return repair_ragged(inputs.lines(spark, folder)).select("line_id", "line", "repaired")


REPAIR_RAGGED_LINES_SQL = f"WITH {REPAIRED_LINES_CTE} SELECT line_id, line, repaired FROM repaired_lines"


# ---------------------------------------------------------------- validation


def validate_feature_fields(spark: SparkSession, folder: str) -> DataFrame:
    """One reject reason (or NULL) per line that is not dropped as electric or costless."""
    assessed = inputs.assessed_lines(
        spark, folder, ["line_id", "outcome", "parsed_standard", "capacity", "reject_reason"])
    return (assessed.where(F.col("outcome") != DROPPED)
            .select("line_id", F.col("parsed_standard").alias("standard"), "capacity", "reject_reason"))


VALIDATE_FEATURE_FIELDS_SQL = f"""WITH {ASSESSED_LINES_CTE}
SELECT line_id, CASE WHEN width_ok THEN {integer('std_text')} END AS standard,
       CASE WHEN width_ok THEN cap END AS capacity, reason AS reject_reason
FROM assessed WHERE NOT width_ok OR NOT dropped"""


def prepare_vehicle_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid line's feature point (standard, score), fuel cost and fallback flag.

    Lines without 27 fields and lines with an undefined point are written to
    the quarantine of the same pass.
    """
    stored = store_assessed(inputs.lines(spark, folder), new_work_folder(spark, "prepared-lines"))
    return stored.valid.select("line_id", "manufacturer", "fuel_cost", "standard", "score", "is_fallback")


PREPARE_VEHICLE_LINES_SQL = f"""WITH {ASSESSED_LINES_CTE}
SELECT line_id, manufacturer, fuel_cost, standard, score, is_fallback FROM valid_lines"""


QUARANTINE_COLUMNS = ("line_id", "source_file", "line_no", "reject_reason", "line")
STAGE_COLUMNS = ("source_file", "n_fields", "outcome", "standard", "score", "is_fallback")


def quarantine_frame(assessed: DataFrame) -> DataFrame:
    return rejected_lines(assessed).select(
        "line_id", "source_file", "line_no", F.col("reject_reason").alias("reason"), "line")


def write_quarantine(assessed: DataFrame, path: str) -> DataFrame:
    """Write rejected lines with their reason to ``path`` (Parquet) and read them back."""
    quarantine_frame(assessed).write.mode("errorifexists").parquet(path)
    return assessed.sparkSession.read.parquet(path)


def quarantine_invalid_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lines the jobs cannot use, with their reason, and return the quarantine."""
    assessed = inputs.assessed_lines(spark, folder, QUARANTINE_COLUMNS)
    return write_quarantine(assessed, new_work_folder(spark, "quarantine"))


QUARANTINE_INVALID_LINES_SQL = f"""WITH {ASSESSED_LINES_CTE}
SELECT line_id, source_file, line_no, reason, line FROM assessed WHERE reason IS NOT NULL"""


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per delivered file and reason."""
    rejected = rejected_lines(inputs.assessed_lines(spark, folder, ["source_file", "reject_reason"]))
    return count_by(rejected.withColumnRenamed("reject_reason", "reason"), ["source_file", "reason"], "line_count")


QUARANTINE_REPORT_SQL = f"""WITH {ASSESSED_LINES_CTE}
SELECT source_file, reason, count(*) AS line_count FROM assessed WHERE reason IS NOT NULL
GROUP BY source_file, reason"""


# ---------------------------------------------------------------- stage counts


def stage_counts_frame(assessed: DataFrame, model, cluster: int) -> DataFrame:
    """One row of stage counts over assessed lines; members are valid lines nearest ``cluster``."""
    member = F.coalesce(nearest(model).getField("cluster") == F.lit(cluster), F.lit(False))
    cols = stage_count_columns(F.col("outcome"), F.coalesce(F.col("is_fallback"), F.lit(False)),
                               member, F.col("n_fields"), L.WIDTH)
    return assessed.agg(*cols)


def stage_counts(spark: SparkSession, folder: str, model_id: int | None = None,
                 cluster: int = L.DEFAULT_CLUSTER) -> DataFrame:
    """Raw, well-formed, kept, invalid, valid, fallback and member lines, in one pass."""
    model = inputs.model(spark, folder, model_id)
    return stage_counts_frame(inputs.assessed_lines(spark, folder, STAGE_COLUMNS), model, cluster)


_STAGE_COLUMNS = """count(*) AS raw_lines, count(*) FILTER (WHERE width_ok) AS width_ok,
  count(*) FILTER (WHERE kept) AS kept, count(*) FILTER (WHERE kept AND reason IS NOT NULL) AS invalid,
  count(*) FILTER (WHERE kept AND reason IS NULL) AS valid,
  count(*) FILTER (WHERE kept AND reason IS NULL AND fallback) AS fallback"""

STAGE_COUNTS_SQL = f"""WITH {ASSESSED_LINES_CTE}, {LATEST_MODEL_CTE}, {assign_cte('valid_lines', 'assigned')}
SELECT {_STAGE_COLUMNS},
  (SELECT count(*) FROM assigned WHERE cluster = {L.DEFAULT_CLUSTER}) AS members
FROM assessed"""


def stage_counts_by_file(spark: SparkSession, folder: str) -> DataFrame:
    """The stage counts (without cluster members) per delivered file."""
    assessed = inputs.assessed_lines(spark, folder, STAGE_COLUMNS)
    cols = stage_count_columns(F.col("outcome"), F.coalesce(F.col("is_fallback"), F.lit(False)),
                               F.lit(False), F.col("n_fields"), L.WIDTH)
    return assessed.groupBy("source_file").agg(*cols[:-1])


STAGE_COUNTS_BY_FILE_SQL = f"""WITH {ASSESSED_LINES_CTE}
SELECT source_file, {_STAGE_COLUMNS} FROM assessed GROUP BY source_file"""


# ---------------------------------------------------------------- members and ranking


def members(assigned: DataFrame, cluster: int) -> DataFrame:
    return assigned.where(F.col("cluster") == F.lit(cluster))


def cluster_members(spark: SparkSession, folder: str, model_id: int | None = None,
                    cluster: int = L.DEFAULT_CLUSTER) -> DataFrame:
    """Valid lines whose nearest centre is ``cluster``."""
    assigned, _ = inputs.assigned_lines(spark, folder, model_id)
    return members(assigned, cluster).select("line_id", "manufacturer", "standard", "score", "is_fallback")


_ASSIGNED_LINES = f"WITH {ASSESSED_LINES_CTE}, {LATEST_MODEL_CTE}, {assign_cte('valid_lines', 'assigned')}"

CLUSTER_MEMBERS_SQL = f"""{_ASSIGNED_LINES}
SELECT line_id, manufacturer, standard, score, is_fallback FROM assigned WHERE cluster = {L.DEFAULT_CLUSTER}"""


def first_member_points(spark: SparkSession, folder: str, model_id: int | None = None,
                        cluster: int = L.DEFAULT_CLUSTER, n: int = 100) -> DataFrame:
    """Points of the ``n`` members with the smallest line ids (the member scatter chart)."""
    return (cluster_members(spark, folder, model_id, cluster)
            .orderBy("line_id").limit(n).select("line_id", "standard", "score"))


FIRST_MEMBER_POINTS_SQL = f"""{_ASSIGNED_LINES}
SELECT line_id, standard, score FROM assigned WHERE cluster = {L.DEFAULT_CLUSTER} ORDER BY line_id LIMIT 100"""


def rank_members(member_rows: DataFrame, n: int = L.DEFAULT_TOP_N) -> DataFrame:
    """Top ``n`` makers by member count with ranks 1..n."""
    counts = count_by(member_rows, ["manufacturer"])
    return top_n(counts, n, ranking_order()).select("rank", "manufacturer", "vehicle_count")


def rank_lines(lines_frame: DataFrame, spark: SparkSession, folder: str, model_id: int | None,
               cluster: int, n: int, drop_fallback: bool = False) -> DataFrame:
    model = inputs.model(spark, folder, model_id)
    return run_ranking_job(lines_frame, model, cluster, n, drop_fallback=drop_fallback).ranking


def rank_cluster_manufacturers(spark: SparkSession, folder: str, model_id: int | None = None,
                               cluster: int = L.DEFAULT_CLUSTER, n: int = L.DEFAULT_TOP_N) -> DataFrame:
    """The ranking job: the ``n`` makers with most valid lines in ``cluster`` of the model."""
    return rank_lines(inputs.lines(spark, folder), spark, folder, model_id, cluster, n)


def _rank_sql(source: str) -> str:
    return f"""SELECT CAST(row_number() OVER (ORDER BY vehicle_count DESC, manufacturer) AS INTEGER) AS rank,
  manufacturer, vehicle_count FROM (
  SELECT manufacturer, count(*) AS vehicle_count FROM {source} WHERE cluster = {L.DEFAULT_CLUSTER}
  GROUP BY manufacturer ORDER BY vehicle_count DESC, manufacturer LIMIT {L.DEFAULT_TOP_N})"""


RANK_CLUSTER_MANUFACTURERS_SQL = f"{_ASSIGNED_LINES} {_rank_sql('assigned')}"


def rank_without_fallback(spark: SparkSession, folder: str, model_id: int | None = None,
                          cluster: int = L.DEFAULT_CLUSTER, n: int = L.DEFAULT_TOP_N) -> DataFrame:
    """The ranking job after removing lines whose point fell back to (0, 0)."""
    return rank_lines(inputs.lines(spark, folder), spark, folder, model_id, cluster, n, drop_fallback=True)


RANK_WITHOUT_FALLBACK_SQL = (f"WITH {ASSESSED_LINES_CTE}, {LATEST_MODEL_CTE}, "
                             f"strict_lines AS (SELECT * FROM valid_lines WHERE NOT is_fallback), "
                             f"{assign_cte('strict_lines', 'assigned')} {_rank_sql('assigned')}")


def rank_from_repaired_lines(spark: SparkSession, folder: str, model_id: int | None = None,
                             cluster: int = L.DEFAULT_CLUSTER, n: int = L.DEFAULT_TOP_N) -> DataFrame:
    """The ranking job on lines whose one extra field was removed first."""
    repaired = repair_ragged(inputs.lines(spark, folder))
    return rank_lines(repaired, spark, folder, model_id, cluster, n)


RANK_FROM_REPAIRED_LINES_SQL = (f"WITH {REPAIRED_LINES_CTE}, {assessed_lines_cte('repaired_lines')}, "
                                f"{LATEST_MODEL_CTE}, {assign_cte('valid_lines', 'assigned')} {_rank_sql('assigned')}")


def rank_best_cluster_manufacturers(spark: SparkSession, folder: str, model_id: int | None = None,
                                    n: int = L.DEFAULT_TOP_N) -> DataFrame:
    """Pick the cluster with the lowest mean score per mean standard, then rank its makers.

    The lines are assessed once and stored (with their quarantine); the
    choice is a k-row aggregate over the stored points whose single id is
    read on the driver, and the ranking then reads the same stored points.
    """
    model = inputs.model(spark, folder, model_id)
    stored = store_assessed(inputs.lines(spark, folder), new_work_folder(spark, "best-cluster-ranking"))
    assigned = assign(stored.valid, model)
    best = best_cluster(assigned).first()
    schema = "cluster INT, rank INT, manufacturer STRING, vehicle_count BIGINT"
    if best is None:
        return spark.createDataFrame([], schema)
    ranked = finished(rank_members(members(assigned, best.cluster), n))
    stored.keep_quarantine_only()
    return ranked.select(F.lit(best.cluster).cast("int").alias("cluster"), "rank", "manufacturer", "vehicle_count")


RANK_BEST_CLUSTER_MANUFACTURERS_SQL = f"""{_ASSIGNED_LINES},
best AS (
  SELECT cluster FROM (
    SELECT cluster, avg(score) AS s, avg(standard) AS t FROM assigned WHERE NOT is_fallback GROUP BY cluster)
  ORDER BY CASE WHEN t <> 0 THEN s / t END ASC NULLS LAST, cluster LIMIT 1
)
SELECT (SELECT cluster FROM best) AS cluster,
  CAST(row_number() OVER (ORDER BY vehicle_count DESC, manufacturer) AS INTEGER) AS rank, manufacturer, vehicle_count
FROM (SELECT manufacturer, count(*) AS vehicle_count FROM assigned WHERE cluster = (SELECT cluster FROM best)
      GROUP BY manufacturer ORDER BY vehicle_count DESC, manufacturer LIMIT {L.DEFAULT_TOP_N})"""



def rank_ordered_cluster_manufacturers(spark: SparkSession, folder: str, model_id: int | None = None,
                                       ordered_cluster: int = 0, n: int = L.DEFAULT_TOP_N) -> DataFrame:
    """The ranking job with the cluster named by its place in ascending centre score.

    A retrained model numbers its clusters arbitrarily, so a fixed cluster id
    loses its meaning; position 0 is always the centre with the lowest score
    (the cars with the least consumption, noise and CO2 per cc).  The model's
    centres are renumbered in that order before the lines are assigned, so
    equal distances go to the lower position.  The original id is reported
    beside the position.
    """
    model = inputs.model(spark, folder, model_id)
    order = score_order(model)
    if not 0 <= ordered_cluster < len(order):
        raise ValueError(f"ordered_cluster must lie in 0..{len(order) - 1}")
    report = run_ranking_job(inputs.lines(spark, folder), ordered_by_score(model), ordered_cluster, n)
    return report.ranking.select(F.lit(ordered_cluster).alias("ordered_cluster"),
                                 F.lit(order[ordered_cluster]).alias("cluster"),
                                 "rank", "manufacturer", "vehicle_count")


RANK_ORDERED_CLUSTER_MANUFACTURERS_SQL = f"""WITH {ASSESSED_LINES_CTE},
latest_model AS (
  SELECT model_id FROM cluster_models ORDER BY trained_at DESC, model_id DESC LIMIT 1
),
ordered AS (
  SELECT cluster, center,
    CAST(row_number() OVER (ORDER BY center[2], center[1], cluster) - 1 AS INTEGER) AS ordered_cluster
  FROM (SELECT DISTINCT cluster, center FROM cluster_models WHERE model_id = (SELECT model_id FROM latest_model))
),
centres AS (
  SELECT list({{'cluster': ordered_cluster, 'cx': center[1], 'cy': center[2]}} ORDER BY ordered_cluster) AS cl
  FROM ordered
),
{assign_cte('valid_lines', 'assigned')}
SELECT 0 AS ordered_cluster, (SELECT cluster FROM ordered WHERE ordered_cluster = 0) AS cluster,
  CAST(row_number() OVER (ORDER BY vehicle_count DESC, manufacturer) AS INTEGER) AS rank, manufacturer, vehicle_count
FROM (SELECT manufacturer, count(*) AS vehicle_count FROM assigned WHERE cluster = 0
      GROUP BY manufacturer ORDER BY vehicle_count DESC, manufacturer LIMIT {L.DEFAULT_TOP_N})"""


# Valid lines per nearest cluster of the latest model, 0 for empty clusters.
CLUSTER_SIZES_FROM_LINES_SQL = f"""{_ASSIGNED_LINES}
SELECT c.cluster, count(a.cluster) AS size
FROM (SELECT DISTINCT cluster FROM cluster_models WHERE model_id = (SELECT model_id FROM latest_model)) c
LEFT JOIN assigned a ON a.cluster = c.cluster GROUP BY c.cluster"""

# Every valid line with its point, nearest cluster of the latest model and distance.
ASSIGNED_VALID_LINES_SQL = (f"{_ASSIGNED_LINES} SELECT line_id, manufacturer, standard, score, cluster, "
                            f"sq_distance FROM assigned")


def quarantine_by_reason_and_year(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected raw lines per reason and delivery year, to follow data quality over time."""
    assessed = inputs.assessed_lines(spark, folder, ["ingested_at", "reject_reason"])
    rejected = rejected_lines(assessed).select(F.year("ingested_at").alias("delivery_year"),
                                               F.col("reject_reason").alias("reason"))
    return count_by(rejected, ["delivery_year", "reason"], "line_count")


QUARANTINE_BY_REASON_AND_YEAR_SQL = f"""WITH {ASSESSED_LINES_CTE}
SELECT CAST(year(ingested_at AT TIME ZONE 'UTC') AS INTEGER) AS delivery_year, reason, count(*) AS line_count
FROM assessed WHERE reason IS NOT NULL GROUP BY ALL"""
