"""Web archive records: not-modified answers completed from the response that they refer to.

A revisit record says that a page had not changed and carries no body.  It is
joined with the latest earlier full response for the same canonical address.
Responses are passed on as they are; only those parts of them that a revisit
needs are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetseg.llm.web_urls import canonical_url

#: Header fields that a not-modified answer may renew (RFC 9110, 15.4.5).
RENEWED = ("cache-control", "content-location", "date", "etag", "expires", "vary", "last-modified")


def header_fields(headers: Column) -> Column:
    """Header fields with names in lower case; of fields that repeat a name the first stays."""
    entries = F.transform(F.map_entries(headers), lambda e: F.struct(F.lower(e["key"]).alias("key"), e["value"].alias("value")))
    names = F.transform(entries, lambda e: e["key"])
    first = F.filter(entries, lambda e, i: F.array_position(names, e["key"]) == i + 1)
    return F.coalesce(F.map_from_entries(first), F.create_map().cast("map<string,string>"))


def resolve_revisits(records: DataFrame, bucket: str = "day") -> DataFrame:
    """Every row of ``records(record_id, url, fetched_at, kind, digest, headers, body, ...)`` with its full headers and body.

    ``kind`` is ``response`` or ``revisit``.  ``resolution`` tells what became of a row:
    ``response``; ``resolved``; ``changed``, where digest, entity tag or modification
    date contradict the earlier response; ``missing``, where there is none.  Only
    resolved rows get a body and ``refers_to``, and the fields in ``RENEWED`` come
    from the revisit.  Records of one moment are ordered by ``record_id``; ids must
    be unique.  Rows without an address or time are never resolved.

    The search looks within a ``bucket`` of time first and carries the last
    response of earlier buckets on, so the records of a busy address are spread.
    """
    rows = records.select("record_id", "url", "fetched_at", "kind", "digest", header_fields(F.col("headers")).alias("headers"), "body",
                          canonical_url(F.col("url")).alias("address"), F.date_trunc(bucket, "fetched_at").alias("bucket"))
    is_revisit = F.coalesce(F.col("kind") == "revisit", F.lit(False))
    response = F.when(F.col("kind") == "response", F.struct("fetched_at", "record_id"))
    events = rows.where("address is not null and fetched_at is not null").select("address", "bucket", "fetched_at", "record_id", "kind", response.alias("response"))
    latest = events.groupBy("address", "bucket").agg(F.max("response").alias("last"))
    before = Window.partitionBy("address").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = latest.select("address", "bucket", F.last("last", ignorenulls=True).over(before).alias("carried"))
    within = Window.partitionBy("address", "bucket").orderBy("fetched_at", "record_id").rowsBetween(Window.unboundedPreceding, -1)
    found = events.withColumn("same_bucket", F.last("response", ignorenulls=True).over(within)).where("kind = 'revisit'").join(carried, ["address", "bucket"])
    pairs = found.select(F.col("record_id").alias("revisit_id"), F.coalesce("same_bucket", "carried")["record_id"].alias("refers_to")).where("refers_to is not null")
    # Revisits that refer to nothing get a key of their own, so that they do not all meet in one task.
    target = F.coalesce(F.concat(F.lit("to "), F.col("refers_to").cast("string")), F.concat(F.lit("from "), F.col("record_id").cast("string")))
    full = rows.where("kind = 'response'").select(
        F.concat(F.lit("to "), F.col("record_id").cast("string")).alias("target"), F.struct("digest", "headers", "body").alias("full"))
    revisits = rows.where(is_revisit).join(pairs, F.col("record_id") == F.col("revisit_id"), "left")
    joined = revisits.withColumn("target", target).join(full, "target", "left")

    def differs(one: Column, other: Column) -> Column:
        return F.coalesce(one != other, F.lit(False))

    changed = differs(F.col("digest"), F.col("full.digest"))
    for field in ("etag", "last-modified"):
        changed |= F.col("digest").isNull() & differs(F.try_element_at("headers", F.lit(field)), F.try_element_at("full.headers", F.lit(field)))
    state = F.when(F.col("full").isNull(), "missing").when(changed, "changed").otherwise("resolved")
    renewed = F.map_filter("headers", lambda k, _: k.isin(*RENEWED))
    merged = F.map_concat(F.map_filter("full.headers", lambda k, _: ~F.map_contains_key(renewed, k)), renewed)
    resolved = F.col("resolution") == "resolved"
    completed = joined.withColumn("resolution", state).select(
        "record_id", "url", "fetched_at", "resolution", F.when(resolved, F.col("refers_to")).alias("refers_to"),
        F.when(resolved, merged).otherwise(F.col("headers")).alias("headers"), F.when(resolved, F.col("full.body")).otherwise(F.col("body")).alias("body"))
    others = rows.where(~is_revisit).select(
        "record_id", "url", "fetched_at", F.col("kind").alias("resolution"), F.lit(None).cast(records.schema["record_id"].dataType).alias("refers_to"), "headers", "body")
    return others.union(completed)
