"""Rule-based document quality, as one projection of built-in functions.

``THRESHOLDS`` names a measure of a text and the range in which a kept document
lies; :func:`rule_verdict` compiles the table into a single condition.  The
measures are ratios, so they mean the same for short and long texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8

#: Frequent short words of English, German, French and Spanish prose.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "as", "be", "by", "on", "or", "are", "from", "at", "an", "this",
    "der", "die", "und", "das", "den", "von", "zu", "mit", "sich", "auf", "ist", "nicht", "ein", "eine", "auch", "es",
    "le", "la", "les", "de", "des", "du", "et", "un", "une", "que", "qui", "dans", "pour", "par", "sur", "au", "avec",
    "el", "los", "las", "en", "y", "se", "del", "por", "con", "para", "una", "su", "al", "lo", "como")

#: measure: (least, most) of a kept document; None leaves a side open.
THRESHOLDS: dict[str, tuple[float | None, float | None]] = {
    "mean_word_length": (2.0, 14.0),
    "symbol_ratio": (None, 0.05),
    "stop_word_ratio": (0.02, None),
    "duplicate_line_ratio": (None, 0.5),
    "upper_case_ratio": (None, 0.3),
}


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column, size: int = WINDOW) -> Column:
    """How many words lie in a run of ``size`` words that occurs twice or more in ``words``.

    Runs are compared by 64-bit hashes.  The hashes are sorted with their
    places, so equal ones are neighbours and long texts take no quadratic time.
    """
    def covered(places: Column) -> Column:
        return F.aggregate(
            F.transform(places, lambda p, i: F.when(i == 0, size).otherwise(F.least(F.lit(size), p - F.get(places, i - 1)))), F.lit(0), lambda a, b: a + b)

    def places(runs: Column) -> Column:
        same = F.filter(runs, lambda r, i: (r["run"] == F.get(runs, i - 1)["run"]) | (r["run"] == F.get(runs, i + 1)["run"]))
        return F.sort_array(F.transform(same, lambda r: r["place"]))

    def counted(hashes: Column) -> Column:
        runs = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("run"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(bound(runs, lambda r: bound(places(r), covered)))

    starts = F.sequence(F.lit(0), F.size(words) - size)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
    return F.when(F.size(words) < size, 0).otherwise(bound(hashes, counted)).cast("long")


def assess(docs: DataFrame, thresholds: dict[str, tuple[float | None, float | None]] | None = None) -> DataFrame:
    """``docs(doc_id, text, ...)`` reduced to counts, ratios and a verdict per row.

    Words are runs of characters other than ASCII white space.  ``base_failed``
    marks texts of fewer than 20 words or with over 30 % of their words in
    repeated runs; ``kept`` also asks for every range of ``thresholds``.  A null
    text counts as empty and is not kept.  Other columns are ignored and every
    row gives one row.
    """
    text = F.coalesce(docs["text"], F.lit(""))
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\f\r"))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(" \t\n\x0b\f\r")) != "")
    found = docs.select(docs["doc_id"], text.alias("text"), words.alias("words"), lines.alias("lines"))
    bare = F.regexp_replace("text", SPACE, "")
    counts = fenced(found).select(
        "doc_id", F.size("words").cast("long").alias("n_words"), F.length(bare).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", "#*$%&|<>", ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.size("lines").alias("n_lines"),
        F.size(F.filter("words", lambda w: F.lower(w).isin(*STOP_WORDS))).alias("n_stop_words"),
        (F.length(bare) - F.length(F.regexp_replace(bare, r"\p{Lu}", ""))).alias("n_upper_case"))
    ratio = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    ratios = fenced(counts).select(
        "*", ratio("word_chars", "n_words").alias("mean_word_length"), ratio("n_symbols", "word_chars").alias("symbol_ratio"),
        ratio("n_stop_words", "n_words").alias("stop_word_ratio"), ratio("n_dup_lines", "n_lines").alias("duplicate_line_ratio"),
        ratio("n_upper_case", "word_chars").alias("upper_case_ratio"),
        F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words").alias("base_failed"))
    return ratios.withColumn("kept", ~F.col("base_failed") & rule_verdict(THRESHOLDS if thresholds is None else thresholds)).drop("n_lines", "n_stop_words", "n_upper_case")


def fenced(df: DataFrame) -> DataFrame:
    """The same rows; what is computed so far is not computed again for every later reference."""
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def rule_verdict(thresholds: dict[str, tuple[float | None, float | None]]) -> Column:
    """True where every measure lies in its range."""
    verdict = F.lit(True)
    for measure, (least, most) in thresholds.items():
        if least is not None:
            verdict &= F.col(measure) >= least
        if most is not None:
            verdict &= F.col(measure) <= most
    return verdict


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs(doc_id, text, ...)`` that :func:`assess` keeps, with all their columns."""
    judged = assess(docs.select(F.struct(*docs.columns).alias("doc_id"), "text"))
    return judged.where("kept").select("doc_id.*")


def rule_report(spark, folder: str) -> DataFrame:
    """Counts, ratios and verdicts of the documents in ``folder``."""
    return assess(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
