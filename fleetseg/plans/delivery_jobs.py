"""Jobs over all file deliveries, first and repeated: the published clean data set and the history of every line.

Of arrivals of one ``(source_file, line_no)`` at the same time, re-deliveries
come before first deliveries, then the larger ``line_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetseg import layout as L
from fleetseg.functions.csv_text import raw_fields
from fleetseg.functions.fence import fence
from fleetseg.operators.lines import repair_ragged, split_lines
from fleetseg.plans import inputs
from fleetseg.plans.ingest_jobs import KEY
from fleetseg.plans.sql_text import REPAIRED_LINES_CTE, SPLIT_FIELDS
from fleetseg.session import new_work_folder
from fleetseg.sources.descriptor import field_specs


def arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """All delivered lines, with ``priority`` 1 for those of re-deliveries."""
    first = inputs.lines(spark, folder).withColumn("priority", F.lit(0))
    return first.unionByName(inputs.redeliveries(spark, folder).withColumn("priority", F.lit(1)))


def first_by(rows: DataFrame, key: list[str], *order: Column) -> DataFrame:
    """One row for each key; tasks drop the others before the shuffle."""
    return rows.withColumn("_place", F.row_number().over(Window.partitionBy(*key).orderBy(*order))).where("_place = 1").drop("_place")


NEWEST = ("ingested_at", "priority", "line_id")


def csv_line(fields: Column) -> Column:
    """Fields joined by commas, quoted only where they hold a comma or a double quote."""
    quoted = F.transform(fields, lambda f: F.when(f.rlike('[,"]'), F.concat(F.lit('"'), F.replace(f, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(f))
    return F.array_join(quoted, ",")


def publish_clean_lines(lines: DataFrame, header: list[str], path: str) -> DataFrame:
    """Write the clean lines of ``lines(source_file, line_no, line, ...)`` as CSV text below ``path``; returns them.

    Lines with one field too many are repaired; those without the layout's width go
    to the quarantine.  Characters outside U+0020 to U+007E are deleted from every field,
    and lines that then equal ``header`` are left out.  Cleaning the result again changes nothing.
    """
    spark = lines.sparkSession
    split = split_lines(repair_ragged(lines.select(*KEY, "line")))
    good = F.col("n_fields") == len(header)
    clean = F.when(good, F.transform("fields", lambda f: F.regexp_replace(f, r"[^\x20-\x7E]", "")))
    judged = fence(split.select(*KEY, "line", good.alias("good"), clean.alias("clean")))
    kept = judged.where(~F.col("good") | (F.col("clean") != F.array(*map(F.lit, header)))).select(
        *KEY, F.when(F.col("good"), csv_line(F.col("clean"))).otherwise(F.col("line")).alias("line"), F.when(F.col("good"), "clean").otherwise("quarantine").alias("status"))
    kept.write.partitionBy("status").mode("errorifexists").parquet(f"{path}/lines")
    published = spark.read.schema(kept.schema).parquet(f"{path}/lines").where("status = 'clean'").drop("status")
    published.select("line").write.text(f"{path}/csv")
    return published


def publish_clean_data_file(spark: SparkSession, folder: str) -> DataFrame:
    """The latest delivery of every line, cleaned, as the one CSV data set that training and ranking start from."""
    latest = first_by(arrivals(spark, folder), [*KEY], *map(F.desc, NEWEST))
    names = [s.name for s in field_specs(inputs.descriptor(spark, folder))]
    return publish_clean_lines(latest, names, new_work_folder(spark, "clean-data"))


_ARRIVED = "arrived AS (SELECT *, 0 AS priority FROM vehicle_lines UNION ALL SELECT *, 1 FROM vehicle_redeliveries)"

PUBLISH_CLEAN_DATA_FILE_SQL = f"""WITH {_ARRIVED},
latest AS (
  SELECT * FROM arrived QUALIFY row_number() OVER (PARTITION BY source_file, line_no ORDER BY ingested_at DESC, priority DESC, line_id DESC) = 1),
{REPAIRED_LINES_CTE.replace('vehicle_lines', 'latest')},
cleaned AS (
  SELECT source_file, line_no, list_transform({SPLIT_FIELDS}, lambda f: regexp_replace(coalesce(f, ''), '[^\\x20-\\x7E]', '', 'g')) AS fields
  FROM repaired_lines)
SELECT source_file, line_no, array_to_string(list_transform(fields, lambda f:
  CASE WHEN contains(f, ',') OR contains(f, '"') THEN '"' || replace(f, '"', '""') || '"' ELSE f END), ',') AS line
FROM cleaned WHERE len(fields) = {L.WIDTH} AND fields <> (SELECT list(field_id ORDER BY position) FROM vehicle_schema)"""


def line_history(arrived: DataFrame, names: list[str]) -> DataFrame:
    """Every version of each line with the time in which it was current and the fields that it changed.

    A version starts where the text differs from the arrival before.  ``changed_fields`` is
    NULL for the first version and where either text lacks the layout's width.
    """
    times = first_by(arrived, [*KEY, "ingested_at"], *map(F.desc, NEWEST[1:]))
    by_time = Window.partitionBy(*KEY).orderBy("ingested_at")
    starts = times.withColumn("before", F.lag("line").over(by_time)).where("before IS NULL OR before <> line")
    versions = starts.select(
        *KEY, F.row_number().over(by_time).alias("version"), "line_id", F.col("ingested_at").alias("valid_from"),
        F.lead("ingested_at").over(by_time).alias("valid_to"), "line", raw_fields(F.col("before")).alias("old"), F.when(F.col("before").isNotNull(), raw_fields(F.col("line"))).alias("new"))
    changed = F.filter(F.array(*map(F.lit, names)), lambda _, i: F.get("old", i) != F.get("new", i))
    comparable = (F.size("old") == len(names)) & (F.size("new") == len(names))
    return fence(versions).select(*KEY, "version", "line_id", "valid_from", "valid_to", "line", F.when(comparable, changed).alias("changed_fields"))


def track_vehicle_line_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the history of all delivered lines and return it."""
    names = [s.name for s in field_specs(inputs.descriptor(spark, folder))]
    history, path = line_history(arrivals(spark, folder), names), new_work_folder(spark, "line-history")
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


TRACK_VEHICLE_LINE_HISTORY_SQL = f"""WITH {_ARRIVED},
times AS (
  SELECT * FROM arrived QUALIFY row_number() OVER (PARTITION BY source_file, line_no, ingested_at ORDER BY priority DESC, line_id DESC) = 1),
befores AS (SELECT *, lag(line) OVER (PARTITION BY source_file, line_no ORDER BY ingested_at) AS before FROM times),
starts AS (
  SELECT *, {SPLIT_FIELDS} AS new, {SPLIT_FIELDS.replace("',' || line", "',' || before")} AS old
  FROM befores WHERE before IS NULL OR before <> line)
SELECT source_file, line_no, CAST(row_number() OVER w AS INTEGER) AS version, line_id, ingested_at AS valid_from,
  lead(ingested_at) OVER w AS valid_to, line,
  CASE WHEN before IS NOT NULL AND len(old) = {L.WIDTH} AND len(new) = {L.WIDTH} THEN
    list_transform(list_filter(range(1, {L.WIDTH + 1}), lambda i: old[i] IS DISTINCT FROM new[i]),
      lambda i: names[i]) END AS changed_fields
FROM starts, (SELECT list(field_id ORDER BY position) AS names FROM vehicle_schema) WINDOW w AS (PARTITION BY source_file, line_no ORDER BY ingested_at)"""
