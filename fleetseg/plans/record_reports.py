"""Reports and a cleaned copy of the typed vehicle records, each record counted once."""

from __future__ import annotations

import logging
from itertools import combinations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from fleetseg import layout as L
from fleetseg.functions.numbers import is_finite
from fleetseg.operators.records import kept_records
from fleetseg.operators.skyline import unbeaten_rows
from fleetseg.plans import inputs
from fleetseg.plans.sql_text import SCORED_RECORDS_CTE
from fleetseg.session import new_work_folder

LOG = logging.getLogger(__name__)

ROMAN = ("I", "II", "III", "IV", "V", "VI", "VII", "VIII", "IX", "X")


def standard_number(text: Column) -> Column:
    """An emission standard as INT: digits, also with a fraction of zeros, or a Roman numeral up to X; else NULL."""
    bare = F.trim(text)
    roman = F.array_position(F.array(*map(F.lit, ROMAN)), F.upper(bare)).cast("int")
    return (F.when(bare.rlike(r"^[0-9]+(\.0+)?\z"), F.regexp_extract(bare, r"^[0-9]+", 0).try_cast("int"))
            .when(bare.rlike(r"^[IVXivx]+\z"), F.nullif(roman, F.lit(0))))


def first_number(text: Column) -> Column:
    """The first run of ASCII digits as INT, NULL without one."""
    return F.nullif(F.regexp_extract(text, r"[0-9]+", 0), F.lit("")).try_cast("int")


def calendar_day(text: Column) -> Column:
    """The DATE written as YYYY-MM-DD or DD/MM/YYYY, NULL if there is no such day."""
    turned = F.regexp_replace(text, r"^([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    return F.when(turned.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), turned.try_cast("date"))


def consolidate_records(records: DataFrame, path: str) -> tuple[DataFrame, dict[str, int]]:
    """Write one cleaned row per record to ``path``; returns them and how many texts of each column could not be read.

    The texts are counted while the rows are written.  Rows that share a ``record_id`` are copies.
    """
    read = {"standard": ("euro_standard", standard_number), "gears": ("transmission", first_number), "changed_on": ("date_of_change", calendar_day)}
    once = records.select("record_id", "year", "manufacturer", "model", "fuel_type", "engine_capacity", *[c for c, _ in read.values()]).dropDuplicates(["record_id"])
    # Rounding the whole number first keeps halves exact.
    litres = (F.round("engine_capacity", -2) / 1000.0).alias("engine_litres")
    found = once.select("*", *[parse(F.col(c)).alias(name) for name, (c, parse) in read.items()], litres)
    unread = Observation()
    found = found.observe(unread, *[F.count_if(F.col(c).isNotNull() & F.col(name).isNull()).alias(name) for name, (c, _) in read.items()])
    result = found.select("record_id", "year", "manufacturer", "model", "fuel_type", "standard", "gears", "engine_litres", "changed_on")
    result.write.mode("errorifexists").parquet(path)
    return records.sparkSession.read.schema(result.schema).parquet(path), unread.get


def consolidate_vehicle_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record with irregular standards, gearbox codes, capacities and dates read."""
    table, unread = consolidate_records(inputs.records(spark, folder), new_work_folder(spark, "consolidated-records"))
    LOG.info("texts that could not be read: %s", unread)
    return table


CONSOLIDATE_VEHICLE_RECORDS_SQL = f"""WITH once AS (
  SELECT *, trim(euro_standard, ' ') AS std, nullif(regexp_extract(transmission, '[0-9]+'), '') AS gear,
    CASE WHEN regexp_full_match(date_of_change, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
         THEN date_of_change[7:10] || '-' || date_of_change[4:5] || '-' || date_of_change[1:2] ELSE date_of_change END AS day
  FROM vehicle_records QUALIFY row_number() OVER (PARTITION BY record_id) = 1)
SELECT record_id, year, manufacturer, model, fuel_type,
  CASE WHEN regexp_full_match(std, '[0-9]+([.]0+)?') THEN TRY_CAST(split_part(std, '.', 1) AS INTEGER)
       WHEN regexp_full_match(std, '[IVXivx]+') THEN CAST(nullif(coalesce(list_position({list(ROMAN)}, upper(std)), 0), 0) AS INTEGER) END AS standard,
  TRY_CAST(gear AS INTEGER) AS gears, CAST(round(engine_capacity::DECIMAL(12, 3) / 1000, 1) AS DOUBLE) AS engine_litres,
  CASE WHEN regexp_full_match(day, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(day AS DATE) END AS changed_on
FROM once"""

QUANTITIES = (*L.SCORE_FACTORS, "fuel_cost", "engine_capacity")


def correlations(records: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """The Pearson correlation of each pair of ``columns`` over the rows where both are finite, in one aggregate.

    NULL below two such rows or where one of the two is constant over them.
    """
    finite = records.select(*[F.when(is_finite(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in columns])
    pairs = [*combinations(columns, 2)]

    def related(a: str, b: str) -> Column:
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        spread = F.stddev_pop(F.when(both, F.col(a))) * F.stddev_pop(F.when(both, F.col(b)))
        return F.struct(F.count_if(both).alias("n_records"), F.try_divide(F.covar_pop(a, b), spread).alias("r"))

    held = finite.agg(*[related(a, b).alias(f"{a}/{b}") for a, b in pairs])
    rows = held.select(F.inline(F.array(*[F.struct(F.lit(a).alias("factor_a"), F.lit(b).alias("factor_b"), F.col(f"`{a}/{b}`").alias("of")) for a, b in pairs])))
    inside = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("of.r")))
    return rows.select("factor_a", "factor_b", "of.n_records", F.when(F.col("of.r").isNotNull(), inside).alias("correlation"))


def factor_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly the quantities in the score move together, over the records that the score uses."""
    once = kept_records(inputs.records(spark, folder)).select("record_id", *QUANTITIES).dropDuplicates(["record_id"])
    return correlations(once, QUANTITIES)


def _correlations_sql() -> str:
    both = "isfinite({0}::DOUBLE) AND isfinite({1}::DOUBLE)"
    rows = []
    for a, b in combinations(QUANTITIES, 2):
        chosen = f"FILTER (WHERE {both.format(a, b)})"
        varies = f"min({a}) {chosen} < max({a}) {chosen} AND min({b}) {chosen} < max({b}) {chosen}"
        rows.append(f"SELECT '{a}' AS factor_a, '{b}' AS factor_b, count(*) {chosen} AS n_records, "
                    f"CASE WHEN {varies} THEN corr(CASE WHEN {both.format(a, b)} THEN {a} END, CASE WHEN {both.format(a, b)} THEN {b} END) END AS correlation FROM once")
    return f"WITH {SCORED_RECORDS_CTE}, once AS (SELECT * FROM kept_records QUALIFY row_number() OVER (PARTITION BY record_id) = 1) " + " UNION ALL ".join(rows)


FACTOR_CORRELATIONS_SQL = _correlations_sql()


def manufacturer_yearly_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Each maker's average score per model year, and its change from the maker's year before.

    Records without a year and those with a fallback point are left out; the year
    before is the latest earlier one with records.  The change is NULL where that average is 0.
    """
    scored = inputs.scored_records(spark, folder, columns=("record_id", "manufacturer", "year", "score", "is_fallback"))
    once = scored.where("NOT is_fallback AND year IS NOT NULL").dropDuplicates(["record_id"])
    yearly = once.groupBy("manufacturer", "year").agg(F.count(F.lit(1)).alias("vehicle_count"), F.avg("score").alias("avg_score"))
    before = Window.partitionBy("manufacturer").orderBy("year")
    return yearly.select("*", F.lag("year").over(before).alias("previous_year"), (F.try_divide("avg_score", F.lag("avg_score").over(before)) - 1).alias("change"))


MANUFACTURER_YEARLY_PROGRESS_SQL = f"""WITH {SCORED_RECORDS_CTE},
yearly AS (
  SELECT manufacturer, year, count(*) AS vehicle_count, avg(score) AS avg_score
  FROM (SELECT * FROM scored WHERE NOT is_fallback AND year IS NOT NULL QUALIFY row_number() OVER (PARTITION BY record_id) = 1)
  GROUP BY manufacturer, year)
SELECT *, lag(year) OVER w AS previous_year, avg_score / nullif(lag(avg_score) OVER w, 0) - 1 AS change
FROM yearly WINDOW w AS (PARTITION BY manufacturer ORDER BY year)"""


def unbeaten_vehicles_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Each model year's cars that no other car beats on standard, capacity, noise, CO2 and cost together."""
    columns = ("record_id", "year", "manufacturer", "model", "standard", "engine_capacity", "noise_level", "co2", "fuel_cost")
    scored = inputs.scored_records(spark, folder, columns=(*columns, "is_fallback"))
    rows = scored.where("NOT is_fallback AND year IS NOT NULL").select(*columns)
    # Copies of a record stay or go together, so only those that stay need to be brought together.
    return unbeaten_rows(rows, "year", ["standard", "engine_capacity"], ["noise_level", "co2", "fuel_cost"]).dropDuplicates(["record_id"])


UNBEATEN_VEHICLES_BY_YEAR_SQL = f"""WITH {SCORED_RECORDS_CTE},
once AS (SELECT * FROM scored WHERE NOT is_fallback AND year IS NOT NULL QUALIFY row_number() OVER (PARTITION BY record_id) = 1)
SELECT record_id, year, manufacturer, model, standard, engine_capacity, noise_level, co2, fuel_cost FROM once a
WHERE NOT EXISTS (
  SELECT 1 FROM once b WHERE b.year = a.year AND b.standard >= a.standard AND b.engine_capacity >= a.engine_capacity
    AND b.noise_level <= a.noise_level AND b.co2 <= a.co2 AND b.fuel_cost <= a.fuel_cost
    AND (b.standard > a.standard OR b.engine_capacity > a.engine_capacity OR b.noise_level < a.noise_level
      OR b.co2 < a.co2 OR b.fuel_cost < a.fuel_cost))"""
