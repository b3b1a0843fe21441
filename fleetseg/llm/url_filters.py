"""Web captures judged by the block list as it was when they were fetched.

A list changes: entries are added, lifted and added again.  Its dated entries
become validity intervals, and each capture meets the entries whose interval
holds its fetch time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetseg.llm.stored import stored
from fleetseg.llm.web_urls import canonical_url, covering_entries


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``entry, blocks, valid_from, valid_to`` from ``entries(entry, blocks, dated)``.

    An entry holds until the next one for the same address, or for ever.  It
    blocks or, with ``blocks`` false, allows the address.  Of entries of one
    moment the allowing one holds.  Rows with a null are left out.
    """
    known = entries.select(canonical_url(F.col("entry")).alias("entry"), "blocks", F.col("dated").alias("valid_from")).dropna().where("entry <> ''")
    states = known.groupBy("entry", "valid_from").agg(F.min("blocks").alias("blocks"))
    return states.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy("entry").orderBy("valid_from")))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``capture_id, url, fetched_at, blocked, entry, valid_from`` for every row of ``captures(capture_id, url, fetched_at, ...)``.

    An entry covers a domain with its subdomains, or a path with what lies below;
    one with a query string covers exactly that address.
    The longest entry that was valid at the fetch decides; without one, or with a
    null address or time, a capture is not blocked.  Repeated rows stay.
    """
    rules = stored(validity_intervals(entries), "url-rules")
    rows = captures.select("capture_id", "url", "fetched_at")
    held = rows.where("url is not null and fetched_at is not null").distinct()
    asked = held.select("url", "fetched_at", F.explode(covering_entries(canonical_url(F.col("url")))).alias("part"))
    valid = asked.join(rules, (F.col("part") == F.col("entry")) & (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to"))))
    verdicts = valid.groupBy("url", "fetched_at").agg(F.max(F.struct(F.length("entry"), "entry", "valid_from", "blocks")).alias("rule"))
    return rows.join(verdicts, ["url", "fetched_at"], "left").select(
        "capture_id", "url", "fetched_at", F.coalesce("rule.blocks", F.lit(False)).alias("blocked"), "rule.entry", "rule.valid_from")
