"""Removal of a site's boilerplate lines by their frequency on the site."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetseg.llm.stored import stored

BLANK = " \t\n\x0b\f\r"
MOST_SHARE, LEAST_PAGES = 0.02, 3
#: A page with less text of its own is a near copy of other pages.
LEAST_OWN = 0.2


def n_words(text: Column) -> Column:
    return F.size(F.regexp_extract_all(text, F.lit(f"[^{BLANK}]+"), F.lit(0)))


def boilerplate(docs: DataFrame, host: str, most_share: float = MOST_SHARE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``host, lines``: hashes of the lines that over ``most_share`` of a host's pages contain.

    A line counts once a page, and pages of a host with equal text count as one.  The share decides on hosts of any size; only a
    line on fewer than ``least_pages`` pages is never boilerplate, as two pages
    can share a line by chance.  A host has fewer such
    lines than its pages have on average, divided by ``most_share``.
    """
    lines = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANK)) != ""), lambda line: F.xxhash64(line)))
    texts = docs.select(F.col(host).alias("host"), F.coalesce("text", F.lit("")).alias("text"))
    pages = texts.select("host", F.xxhash64("text").alias("page"), lines.alias("lines")).dropDuplicates(["host", "page"])
    totals = pages.groupBy("host").agg(F.count(F.lit(1)).alias("n_pages"))
    held = pages.select("host", F.explode("lines").alias("line")).groupBy("host", "line").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_pages)
    often = held.join(totals, held["host"].eqNullSafe(totals["host"])).where(F.col("n") > most_share * F.col("n_pages"))
    return often.groupBy(held["host"]).agg(F.sort_array(F.collect_list("line")).alias("lines"))


def drop_boilerplate(docs: DataFrame, host: str, most_share: float = MOST_SHARE, least_pages: int = LEAST_PAGES) -> DataFrame:
    """``docs(text, <host>, ...)`` without boilerplate lines, with a count ``n_dropped_lines``.

    A page that would keep less than ``LEAST_OWN`` of its words stays as it is: its
    lines are frequent because the page itself has many near copies, and without
    them no copy would keep the text.  Every row stays.  A column called
    ``n_dropped_lines`` is replaced.  Rows without a host form a host of
    their own; a null text stays null.
    """
    docs = docs.drop("n_dropped_lines")
    # As a finished table its size is known, so that Spark can tell whether to send it to every task.
    found = stored(boilerplate(docs, host, most_share, least_pages), "boilerplate")
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col(host).alias("own_host"))
    joined = rows.join(found, rows["own_host"].eqNullSafe(found["host"]), "left").select("row", F.coalesce("lines", F.array().cast("array<bigint>")).alias("lines"))
    parts = F.split("row.text", "\n")
    kept = F.filter(parts, lambda line: ~F.array_contains("lines", F.xxhash64(line)))
    cut = joined.select("row", F.size(parts).alias("n_lines"), F.when(F.size("lines") > 0, kept).alias("kept"))
    rest = F.array_join("kept", "\n")
    changes = F.coalesce((F.size("kept") < F.col("n_lines")) & (n_words(rest) >= LEAST_OWN * n_words(F.col("row.text"))), F.lit(False))
    judged = cut.select("row", "n_lines", "kept", changes.alias("changes"))
    return judged.select(
        F.col("row").withField("text", F.when(F.col("changes"), rest).otherwise(F.col("row.text"))).alias("row"),
        F.when(F.col("changes"), F.col("n_lines") - F.size("kept")).otherwise(0).cast("long").alias("n_dropped_lines")).select("row.*", "n_dropped_lines")


def deduplicate_lines(spark, folder: str) -> DataFrame:
    """The documents in ``folder`` without the boilerplate lines of their source."""
    docs = spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")
    return drop_boilerplate(docs, "source").select("doc_id", "source", "text", "n_dropped_lines")
