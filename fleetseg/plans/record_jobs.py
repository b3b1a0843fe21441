"""Jobs over the typed vehicle table: filters, the cost and score steps,
quarantine of undefined points and the preprocessing described in the
project's notes (mean imputation, nominal columns, ASCII names, repeated
deliveries)."""

from __future__ import annotations

import unicodedata

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetseg import layout as L
from fleetseg.operators.cleaning import collapse_copies, impute_means, keep_typed_columns, strip_non_ascii
from fleetseg.operators.records import (assess_records, exclude_category, invalid_records, kept_records,
                                        missing_factors, product_column, require_any, score_records)
from fleetseg.plans import inputs
from fleetseg.plans.sql_text import SCORED_RECORDS_CTE, scored_records_cte
from fleetseg.session import new_work_folder
from fleetseg.sources.descriptor import field_specs

_KEPT_WHERE = ("fuel_type IS DISTINCT FROM 'Electricity' "
               "AND (fuel_cost_6000_miles IS NOT NULL OR fuel_cost_12000_miles IS NOT NULL)")
_UNIFIED = ("CASE WHEN fuel_cost_12000_miles IS NOT NULL THEN fuel_cost_12000_miles "
            "ELSE fuel_cost_6000_miles * 2.0 END")


def exclude_electric(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose fuel type is not exactly ``Electricity``."""
    return exclude_category(inputs.records(spark, folder)).select("record_id", "fuel_type")


EXCLUDE_ELECTRIC_SQL = ("SELECT record_id, fuel_type FROM vehicle_records "
                        "WHERE fuel_type IS DISTINCT FROM 'Electricity'")


def require_fuel_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Records that state at least one of the two fuel costs."""
    return require_any(inputs.records(spark, folder)).select("record_id", L.COST_6000, L.COST_12000)


REQUIRE_FUEL_COST_SQL = ("SELECT record_id, fuel_cost_6000_miles, fuel_cost_12000_miles FROM vehicle_records "
                         "WHERE fuel_cost_6000_miles IS NOT NULL OR fuel_cost_12000_miles IS NOT NULL")


def unify_fuel_cost(spark: SparkSession, folder: str) -> DataFrame:
    """One 12,000-mile fuel cost per kept record."""
    return kept_records(inputs.records(spark, folder)).select("record_id", "fuel_cost")


UNIFY_FUEL_COST_SQL = f"SELECT record_id, {_UNIFIED} AS fuel_cost FROM vehicle_records WHERE {_KEPT_WHERE}"


def factor_product(spark: SparkSession, folder: str) -> DataFrame:
    """The eight factors and the unified cost multiplied left to right, per kept record."""
    return kept_records(inputs.records(spark, folder)).select("record_id", product_column().alias("product"))


FACTOR_PRODUCT_SQL = (f"SELECT record_id, {' * '.join(L.SCORE_FACTORS)} * ({_UNIFIED}) AS product "
                      f"FROM vehicle_records WHERE {_KEPT_WHERE}")

SCORED_COLUMNS = ("record_id", "manufacturer", "year", "fuel_cost", "standard", "score", "is_fallback")


def score_and_quarantine(records: DataFrame, quarantine_path: str) -> DataFrame:
    """Score every kept record in one pass, writing invalid ones with their reason.

    The assessed rows are written once, partitioned by validity; the valid
    part is returned from storage and the invalid part is the quarantine.
    """
    spark = records.sparkSession
    columns = [*SCORED_COLUMNS, "euro_standard", "engine_capacity", "reject_reason"]
    assessed = assess_records(records, columns=columns).withColumn(
        "status", F.when(F.col("reject_reason").isNull(), F.lit("valid")).otherwise(F.lit("invalid")))
    assessed = assessed.select(*columns, "status")
    assessed.write.partitionBy("status").mode("errorifexists").parquet(quarantine_path)
    stored = spark.read.schema(assessed.schema).parquet(quarantine_path)
    return stored.where(F.col("status") == "valid").select(*SCORED_COLUMNS)


def score_vehicle_records(spark: SparkSession, folder: str) -> DataFrame:
    """Each usable record's feature point (standard, per-cc score) with the fallback flag."""
    folder_out = new_work_folder(spark, "scored-records")
    return score_and_quarantine(inputs.records(spark, folder), folder_out)


SCORE_VEHICLE_RECORDS_SQL = (f"WITH {SCORED_RECORDS_CTE} SELECT record_id, manufacturer, year, fuel_cost, "
                             f"standard, score, is_fallback FROM scored")


def feature_points(spark: SparkSession, folder: str) -> DataFrame:
    """Only the two-dimensional training points of all valid records."""
    return inputs.scored_records(spark, folder, columns=inputs.POINTS_ONLY)


FEATURE_POINTS_SQL = f"WITH {SCORED_RECORDS_CTE} SELECT standard, score FROM scored"


def fallback_points(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records whose point fell back to (0, 0), with the names of the missing factors."""
    scored = inputs.scored_records(spark, folder, columns=["record_id", "manufacturer", "is_fallback",
                                                           *L.SCORE_FACTORS])
    return (scored.where(F.col("is_fallback"))
            .select("record_id", "manufacturer", missing_factors().alias("missing_factors")))


_MISSING_NAMES = ", ".join(f"CASE WHEN {f} IS NULL THEN '{f}' END" for f in L.SCORE_FACTORS)
FALLBACK_POINTS_SQL = (f"WITH {SCORED_RECORDS_CTE} SELECT record_id, manufacturer, "
                       f"list_filter([{_MISSING_NAMES}], lambda x: x IS NOT NULL) AS missing_factors "
                       f"FROM scored WHERE is_fallback")


def quarantine_invalid_records(spark: SparkSession, folder: str) -> DataFrame:
    """Kept records whose point is undefined, with the first reason that applies."""
    return invalid_records(inputs.records(spark, folder),
                           columns=["record_id", "euro_standard", "engine_capacity", "reject_reason"]).select(
        "record_id", "euro_standard", "engine_capacity", F.col("reject_reason").alias("reason"))


QUARANTINE_INVALID_RECORDS_SQL = (f"WITH {SCORED_RECORDS_CTE} SELECT record_id, euro_standard, engine_capacity, "
                                  f"reason FROM assessed_records WHERE reason IS NOT NULL")


def score_with_emission_factors(spark: SparkSession, folder: str) -> DataFrame:
    """The score with CO and NOx emissions added to the factor product."""
    factors = (*L.SCORE_FACTORS, *L.EMISSION_FACTORS)
    return score_records(inputs.records(spark, folder), factors,
                         ["record_id", "standard", "score", "is_fallback"])


SCORE_WITH_EMISSION_FACTORS_SQL = (f"WITH {scored_records_cte((*L.SCORE_FACTORS, *L.EMISSION_FACTORS))} "
                                   f"SELECT record_id, standard, score, is_fallback FROM scored")


def fallback_rows_by_manufacturer(spark: SparkSession, folder: str) -> DataFrame:
    """Per maker with a fallback row: its fallback rows beside all its valid rows."""
    return (inputs.scored_records(spark, folder).groupBy("manufacturer")
            .agg(F.count_if(F.col("is_fallback")).alias("fallback_count"),
                 F.count(F.lit(1)).alias("valid_count"))
            .where(F.col("fallback_count") > 0))


FALLBACK_ROWS_BY_MANUFACTURER_SQL = (f"WITH {SCORED_RECORDS_CTE} SELECT manufacturer, "
                                     f"count(*) FILTER (WHERE is_fallback) AS fallback_count, count(*) AS valid_count "
                                     f"FROM scored GROUP BY manufacturer HAVING count(*) FILTER (WHERE is_fallback) > 0")


def dedupe_records(records: DataFrame, path: str) -> DataFrame:
    """Write one row per record id with all its columns and ``copies``; return it from storage."""
    collapse_copies(records, "record_id", records.columns).write.mode("errorifexists").parquet(path)
    return records.sparkSession.read.parquet(path)


def dedupe_vehicle_records(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse repeated deliveries of a record into one row with its number of copies."""
    table = dedupe_records(inputs.records(spark, folder), new_work_folder(spark, "deduped-records"))
    return table.select("record_id", "file", "year", "manufacturer", "model", "fuel_type", "copies")


DEDUPE_VEHICLE_RECORDS_SQL = ("SELECT record_id, any_value(file) AS file, any_value(year) AS year, "
                              "any_value(manufacturer) AS manufacturer, any_value(model) AS model, "
                              "any_value(fuel_type) AS fuel_type, count(*) AS copies "
                              "FROM vehicle_records GROUP BY record_id")


def impute_factor_means(spark: SparkSession, folder: str) -> DataFrame:
    """The eight factors of non-electric records with NULL and NaN replaced by column means."""
    kept = exclude_category(inputs.records(spark, folder)).select("record_id", *L.SCORE_FACTORS)
    return impute_means(kept, L.SCORE_FACTORS)


def _impute_sql(columns, source: str) -> str:
    usable = {c: f"CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END" for c in columns}
    means = ", ".join(f"avg({usable[c]}) AS m_{c}" for c in columns)
    filled = ", ".join(f"COALESCE({usable[c]}, (SELECT m_{c} FROM means)) AS {c}" for c in columns)
    return f"WITH src AS ({source}), means AS (SELECT {means} FROM src) SELECT record_id, {filled} FROM src"


IMPUTE_FACTOR_MEANS_SQL = _impute_sql(
    L.SCORE_FACTORS, "SELECT * FROM vehicle_records WHERE fuel_type IS DISTINCT FROM 'Electricity'")

NUMERIC_FIELDS = ("engine_capacity",) + L.VEHICLE_FIELDS[11:26]


def preprocess_for_clustering(spark: SparkSession, folder: str) -> DataFrame:
    """Non-electric records, numeric fields only, missing values filled with column means.

    The numeric fields are those the descriptor declares integer or number.
    """
    specs = field_specs(inputs.descriptor(spark, folder))
    numeric = [s.name for s in specs if s.field_type in ("integer", "number")]
    kept = exclude_category(inputs.records(spark, folder)).select("record_id", *numeric)
    return impute_means(kept, numeric)


PREPROCESS_FOR_CLUSTERING_SQL = _impute_sql(
    NUMERIC_FIELDS, "SELECT * FROM vehicle_records WHERE fuel_type IS DISTINCT FROM 'Electricity'")


def drop_nominal_columns(spark: SparkSession, folder: str,
                         keep_text: tuple[str, ...] = ("manufacturer", "euro_standard")) -> DataFrame:
    """record_id, the text columns the ranking needs, and every non-text field in position order."""
    specs = field_specs(inputs.descriptor(spark, folder))
    typed = [s.name for s in specs if s.field_type in ("integer", "number", "date")]
    return keep_typed_columns(inputs.records(spark, folder), ["record_id", *keep_text], typed)


DROP_NOMINAL_COLUMNS_SQL = (
    "SELECT record_id, manufacturer, euro_standard, year, engine_capacity, "
    + ", ".join(L.VEHICLE_FIELDS[11:26]) + " FROM vehicle_records")


def strip_non_ascii_text(spark: SparkSession, folder: str) -> DataFrame:
    """Maker, model and description with every non-ASCII character removed."""
    cols = ["manufacturer", "model", "description"]
    return strip_non_ascii(inputs.records(spark, folder).select("record_id", *cols), cols)


STRIP_NON_ASCII_TEXT_SQL = ("SELECT record_id, " + ", ".join(
    f"regexp_replace({c}, '[^\\x00-\\x7F]', '', 'g') AS {c}" for c in ("manufacturer", "model", "description"))
    + " FROM vehicle_records")


# Accented Latin letters and their plain forms.
ACCENTED = "".join(c for c in map(chr, range(0xC0, 0x180)) if len(unicodedata.normalize("NFD", c)) > 1)
PLAIN = "".join(unicodedata.normalize("NFD", c)[0] for c in ACCENTED)


def manufacturer_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Maker texts that collapse to one name once case, surrounding spaces and accents are ignored.

    One row per reduced name with more than one written form: the forms
    (sorted), how many there are, and the rows they cover (repeats included).
    A name that lost its accented letters counts as a form of the name that
    has them.  Names in other scripts stay apart; blank names are left out.
    Counting per written form first keeps the later steps small.
    """
    name = F.col("manufacturer")
    forms = inputs.records(spark, folder).groupBy("manufacturer").agg(F.count(F.lit(1)).alias("_n")).select(
        "manufacturer", "_n", F.lower(F.trim(F.translate(name, ACCENTED, PLAIN))).alias("_plain"),
        F.lower(F.trim(F.regexp_replace(name, r"[^\x00-\x7F]", ""))).alias("_bare"))
    lost = forms.where((F.col("_plain") != F.col("_bare")) & (F.col("_bare") != "") & ~F.col("_plain").rlike(r"[^\x00-\x7F]"))
    links = lost.groupBy(F.col("_bare").alias("_plain")).agg(F.min("_plain").alias("_linked"))
    grouped = forms.where("_plain <> ''").join(links, "_plain", "left").groupBy(F.coalesce("_linked", "_plain").alias("name_key")).agg(
        F.array_sort(F.collect_list("manufacturer")).alias("variants"),
        F.count(F.lit(1)).alias("variant_count"),
        F.sum("_n").alias("row_count"))
    return grouped.where(F.col("variant_count") > 1)


MANUFACTURER_NAME_VARIANTS_SQL = """WITH forms AS (
  SELECT manufacturer, count(*) AS n, lower(trim(strip_accents(manufacturer))) AS plain,
         lower(trim(regexp_replace(manufacturer, '[^\\x00-\\x7F]', '', 'g'))) AS bare
  FROM vehicle_records GROUP BY manufacturer),
links AS (
  SELECT bare AS lost, min(plain) AS linked FROM forms
  WHERE plain <> bare AND bare <> '' AND NOT regexp_matches(plain, '[^\\x00-\\x7F]') GROUP BY bare)
SELECT coalesce(linked, plain) AS name_key, list_sort(list(manufacturer)) AS variants,
  count(*) AS variant_count, sum(n) AS row_count
FROM forms LEFT JOIN links ON plain = lost WHERE plain <> ''
GROUP BY ALL HAVING count(*) > 1"""
