"""Syncmer fingerprints against a plain version, over made-up texts."""

import random
import struct

import xxhash
from pyspark.sql import functions as F

from fleetseg.llm.fingerprints import anchors, likeness, printed


def hashed(*values, seed=42):
    for v in values:
        seed = xxhash.xxh64_intdigest(v.encode() if isinstance(v, str) else struct.pack("<q", v), seed & (1 << 64) - 1)
        seed -= (seed >> 63) << 64
    return seed


def plain_anchors(text, held=64):
    words = (text or "").lower().split()
    units = words if len(words) >= 20 else [*" ".join((text or "").lower().split(" ")).strip()] if words else []
    if not units:
        return []
    h = [hashed(u) for u in units]
    if len(h) < 5:
        return [(hashed(*h) >> 32, 0)]
    pairs = [hashed(a, b) for a, b in zip(h, h[1:])]
    found = {}
    for i in range(len(h) - 4):
        if min(pairs[i : i + 4]) in (pairs[i], pairs[i + 3]):
            found.setdefault(hashed(pairs[i], pairs[i + 2], h[i + 4]) >> 32, i)
    return sorted(found.items())[:held]


def test_anchors_match_a_plain_search(spark):
    rng = random.Random(5)
    texts = [None, "", "  ", "one", "a b", "Ein kurzer Satz über Bäume.", "la " * 300, "x" * 5000]
    texts += [" ".join(rng.choice("ab cd ef gh ij Kl mn".split()) + str(rng.randrange(n)) for _ in range(n)) for n in (19, 20, 21, 80, 400, 3000)]
    rows = spark.createDataFrame([*enumerate(texts)], "k int, text string").select("k", anchors(F.col("text")).alias("a")).collect()
    assert {r.k: [(a >> 32, a & (1 << 32) - 1) for a in r.a] for r in rows} == {k: plain_anchors(t) for k, t in enumerate(texts)}


def test_likeness_follows_shared_passages(spark):
    rng = random.Random(6)
    words = [f"w{rng.randrange(10**6)}" for _ in range(1200)]
    whole, other = " ".join(words[:600]), " ".join(words[600:])
    pairs = {"same": (whole, whole.upper(), 1.0), "third replaced": (whole, " ".join(words[:400] + words[1000:]), 0.5), "other": (whole, other, 0.0),
             "moved": (whole, "some new first words " + whole, 1.0), "none": ("", None, 1.0), "one empty": (whole, "", 0.0)}
    df = spark.createDataFrame([(k, a, b) for k, (a, b, _) in pairs.items()], "k string, a string, b string")
    got = {r.k: r for r in df.select("k", likeness(anchors(F.col("a")), anchors(F.col("b"))).alias("near"), printed(anchors(F.col("a"))).alias("text")).collect()}
    for k, (_, _, near) in pairs.items():
        assert abs(got[k].near - near) < (0.2 if k == "third replaced" else 0.05), k
    assert got["none"].text == "" and len(got["same"].text.split()) == 64
