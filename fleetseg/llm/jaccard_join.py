"""Near-duplicate documents: Jaccard similarity of word n-gram sets.

The join is exact.  A document similar to another shares most n-grams with it,
so those with too many n-grams of their own are set aside first.  The rest put
their sets in one global order, rare n-grams first, and two similar sets must
then share an n-gram among the first ones (their prefixes).  Documents that
share prefix n-grams, directly or through others, form a block; a prefix tree
over the whole sets of a block finds the links.  Equal sets are joined once and
all their documents follow.

n-grams cross the network packed: documents are gathered in loads of bounded
size, and a load sends one sorted array to each range of hashes.  A load sends an
n-gram once however many of its documents hold it, so an n-gram that a third of
all documents hold costs its range one entry a load.  Ranges answer each load with
the exact number of holders of its n-grams.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetseg.llm.components import connected_components
from fleetseg.llm.packing import packed, unpacked
from fleetseg.llm.prefix_tree import similar_links
from fleetseg.llm.stored import stored
from fleetseg.llm.text_arrays import mixed, shingle_hashes, slices, word_hashes

#: n-grams of a load, of a hash range and of a group of blocks.
HELD_GRAMS, RANGE_GRAMS, GROUP_GRAMS = 500_000, 500_000, 150_000
#: A key that more than one in so many rows have is looked up in every task; there are fewer than this many.
HOT_KEYS = 1000
#: The first look for n-grams of a document's own takes those in one of so many parts of the hash values.
SAMPLED = 3
#: Stands for the holder of an n-gram that several documents hold.
NOBODY = np.uint16(2**16 - 1)


def gram_sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """The row number and the sorted set of n-gram hashes of every text of a batch."""
    row = 0
    for part, data, at in slices(batch):
        grams, first = shingle_hashes(*word_hashes(data, at), size)
        for k in range(part.num_rows):
            yield row, np.unique(grams[first[k] : first[k + 1]])
            row += 1


def jaccard_groups(docs: DataFrame, percent: int = 80, size: int = 5, group_grams: int = GROUP_GRAMS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs(doc_id, text, ...)``.

    Two documents link when their sets of ``size``-word n-grams have a Jaccard
    similarity of ``percent`` or more; ``component_id`` is the smallest
    ``doc_id`` that links reach.  A text of fewer words is one n-gram; a null or
    empty text, or one of white space only, has none and links with nothing.
    Rows that share a ``doc_id`` belong to one component; rows without a
    ``doc_id`` are left out.  Other columns are ignored.
    """
    texts = docs.where(docs["doc_id"].isNotNull()).select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [s for _, s in gram_sets(batch, size)]
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "same": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary())})

    sets = stored(texts.mapInArrow(described, "doc_id long, n_shingles long, same binary"), "gram-sets")
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0
    firsts = stored(sets.where("same is not null").groupBy("same").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"), F.count("doc_id").alias("copies")), "first-sets")
    held = stored(sharing_documents(texts, size, percent, total).join(firsts, F.col("id") == F.col("first_id")).select("id", "n"), "sharing")
    texts = stored(texts.join(held, texts["doc_id"] == held["id"], "left_semi"), "sharing-texts")
    blocks = connected_components(prefix_links(texts, size, percent, held.agg(F.sum("n")).first()[0] or 0))
    members = stored(blocks.join(held, "id").select("component", "id", "n"), "block-members")
    sizes = stored(members.groupBy("component").agg(F.sum("n").alias("grams"), F.count("id").alias("documents")), "block-sizes")
    members = stored(joined_to_groups(members, sizes, "component", "documents").where("documents > 1").select(
        "id", F.col("component").alias("block"), F.ceil(F.col("grams") / group_grams).alias("chunks"), "n"), "blocks")
    groups = connected_components(block_links(texts, members, size, percent, group_grams))
    named = stored(firsts.join(groups, firsts["first_id"] == groups["id"], "left").select(
        "same", "copies", F.coalesce("component", "first_id").alias("component_id")), "set-groups")
    return joined_to_groups(sets, named, "same", "copies").select("doc_id", "n_shingles", "component_id").union(
        sets.where("same is null").select("doc_id", "n_shingles", "doc_id"))


def joined_to_groups(rows: DataFrame, groups: DataFrame, key: str, count: str) -> DataFrame:
    """``rows`` with the columns of ``groups``, which has one row for each ``key`` and in ``count`` the number of its rows.

    Keys with very many rows are sent to every task, so their rows do not meet in one.
    """
    often = F.col(count) * HOT_KEYS > (groups.agg(F.sum(count)).first()[0] or 0)
    hot = groups.where(often)
    return rows.join(F.broadcast(hot), key).union(
        rows.join(F.broadcast(hot.select(key)), key, "left_anti").join(groups.where(~often), key))


def keep_one_of_each_group(docs: DataFrame, percent: int = 80, size: int = 5) -> DataFrame:
    """The document with the smallest ``doc_id`` of every group of near copies, with all its columns.

    Rows without a ``doc_id`` stay; of rows that repeat a ``doc_id``, one stays.
    """
    groups = jaccard_groups(docs, percent, size)
    firsts = groups.where("doc_id = component_id").select("doc_id").distinct()
    return docs.where("doc_id is not null").join(firsts, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns).union(
        docs.where("doc_id is null"))


def sharing_documents(texts: DataFrame, size: int, percent: int, total: int, sampled: int = SAMPLED) -> DataFrame:
    """``id`` of the documents that may be similar to another one of ``texts``.

    ``percent`` of a document's n-grams must occur in the other, so a document
    with more n-grams of its own than the rest allows is left out.  Only
    n-grams in the first of ``sampled`` equal parts of the hash values are
    looked up; that can keep too many documents, never too few.  An n-gram that
    several documents of a load hold is sent once, in the name of none of them.
    """
    ranges = max(1, -(-total // sampled // RANGE_GRAMS))
    end = np.uint64(2**64 // sampled - 1)

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId() << 32
        held, ids, free, n = [], [], [], 0

        def looked_up() -> Iterator[pa.RecordBatch]:
            grams = np.concatenate(held)
            rows = np.repeat(np.arange(len(held), dtype=np.uint16), [len(h) for h in held])
            if len(grams):
                grams, first, counts = np.unique(grams, return_index=True, return_counts=True)
                yield packed(grams, ranges, {"grams": grams, "held": np.where(counts == 1, rows[first], NOBODY)}, turn=turn, spread=sampled)
            listed = np.array([ids, free], np.int64).tobytes()
            yield pa.record_batch({"part": [turn % ranges], "grams": pa.array([None], pa.binary()), "held": [listed], "turn": [turn]})

        for batch in batches:
            names = batch.column("doc_id").to_numpy()
            for row, grams in gram_sets(batch, size):
                if len(grams):
                    held.append(grams[: np.searchsorted(grams, end, "right")])
                    ids.append(names[row])
                    free.append(len(grams) - -(-percent * len(grams) // 100))
                    n += len(held[-1])
                if n >= HELD_GRAMS or len(held) == NOBODY:
                    yield from looked_up()
                    held, ids, free, n, turn = [], [], [], 0, turn + 1
        if held:
            yield from looked_up()

    def alone(part: pd.DataFrame) -> pd.DataFrame:
        """For each sender, the documents of the n-grams that occur once; lists of documents pass through."""
        lists, part = part[part["grams"].isna()], part[part["grams"].notna()]
        found = []
        if len(part):
            grams = unpacked(part["grams"], np.uint64)
            order = np.argsort(grams, kind="stable")
            differ = grams[order][1:] != grams[order][:-1]
            once = np.zeros(len(grams), bool)
            once[order] = np.r_[True, differ] & np.r_[differ, True]
            cuts = np.cumsum([len(g) // 8 for g in part["grams"]])[:-1]
            found = [np.frombuffer(h, np.uint16)[o].tobytes() for h, o in zip(part["held"], np.split(once, cuts))]
        return pd.DataFrame({"turn": [*part["turn"], *lists["turn"]], "once": [*found, *[None] * len(lists)], "listed": [*[None] * len(part), *lists["held"]]})

    def may_link(sender: pd.DataFrame) -> pd.DataFrame:
        ids, free = np.frombuffer(sender["listed"].dropna().iloc[0], np.int64).reshape(2, -1)
        own = np.bincount(unpacked(sender["once"].dropna(), np.uint16), minlength=len(ids))[: len(ids)]
        return pd.DataFrame({"id": ids[own <= free]})

    looked_up = texts.mapInArrow(sent, "part long, grams binary, held binary, turn long").groupBy("part").applyInPandas(
        alone, "turn long, once binary, listed binary")
    return looked_up.groupBy("turn").applyInPandas(may_link, "id long").distinct()


def first_holders(grams: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The different n-grams, the smallest id that holds each, and links from all other holders to it."""
    order = np.lexsort((ids, grams))
    grams, ids = grams[order], ids[order]
    new = np.r_[True, grams[1:] != grams[:-1]][: len(grams)]
    first = ids[new][np.cumsum(new) - 1]
    pairs = np.unique(np.stack([ids, first], 1)[ids != first], axis=0)
    return grams[new], ids[new], pairs[:, 0], pairs[:, 1]


def prefix_links(texts: DataFrame, size: int, percent: int, total: int) -> DataFrame:
    """``src, dst``: links that connect all documents with a common prefix n-gram.

    Loads of documents ask the hash ranges how many documents hold each of their
    n-grams.  With the answers, documents with too many n-grams of their own are
    left out, and the others put theirs in order, rare ones first.  A document
    links with the smallest ``doc_id`` that holds a prefix n-gram, first within a
    load and then over all, so a hot n-gram costs a link for each holder and no
    pairs.  ``texts`` must be a stored table, so that a repeated task forms the
    same loads; ``total`` is about the number of its n-grams.
    """
    ranges = max(1, -(-total // RANGE_GRAMS))

    def asked(held: list[np.ndarray], ids: list[int], turn: int) -> Iterator[pa.RecordBatch]:
        grams, which, counts = np.unique(np.concatenate(held), return_inverse=True, return_counts=True)
        yield packed(grams, ranges, {"grams": grams, "counts": counts.astype(np.uint32)}, turn=turn, listed=b"")
        listed = np.array([ids, [len(h) for h in held]], np.int64).tobytes()
        yield pa.record_batch({"part": [turn % ranges], "grams": pa.array([None], pa.binary()), "counts": [which.astype(np.uint32).tobytes()], "turn": [turn], "listed": [listed]})

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId() << 32
        held, ids, n = [], [], 0
        for batch in batches:
            names = batch.column("doc_id").to_numpy()
            for row, grams in gram_sets(batch, size):
                if not len(grams):
                    continue
                held.append(grams)
                ids.append(names[row])
                n += len(grams)
                if n >= HELD_GRAMS:
                    yield from asked(held, ids, turn)
                    held, ids, n, turn = [], [], 0, turn + 1
        if n:
            yield from asked(held, ids, turn)

    def answered(part: pd.DataFrame) -> pd.DataFrame:
        """The rows of all loads, with the holders of each n-gram counted over all of them."""
        lists, part = part[part["grams"].isna()], part[part["grams"].notna()]
        if len(part):
            _, which = np.unique(unpacked(part["grams"], np.uint64), return_inverse=True)
            holders = np.bincount(which, unpacked(part["counts"], np.uint32))[which]
            cuts = np.cumsum([len(g) // 8 for g in part["grams"]])[:-1]
            part = part.assign(counts=[h.tobytes() for h in np.split(np.minimum(holders, 2**32 - 1).astype(np.uint32), cuts)])
        return pd.concat([part, lists])

    def linked(load: pd.DataFrame) -> pd.DataFrame:
        lists, load = load[load["grams"].isna()].iloc[0], load[load["grams"].notna()].sort_values("part")
        grams, holders = unpacked(load["grams"], np.uint64), unpacked(load["counts"], np.uint32)
        ids, sizes = np.frombuffer(lists["listed"], np.int64).reshape(2, -1)
        which = np.frombuffer(lists["counts"], np.uint32)
        owner = np.repeat(np.arange(len(ids)), sizes)
        free = sizes - -(-percent * sizes // 100)
        order = np.lexsort((which, holders[which], owner))
        place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        # A document with more n-grams of its own than it may keep has none left in its prefix.
        first = order[(place <= free[owner]) & (holders[which[order]] > 1)]
        # Prefixes hold small hashes; scrambled again they spread over all ranges.
        found, firsts, src, dst = first_holders(mixed(~grams[which[first]]), ids[owner[first]])
        rows = packed(found, ranges, {"grams": found, "ids": firsts}, linked=False).to_pandas()
        links = pd.DataFrame({"part": [lists["turn"] % ranges], "grams": [src.tobytes()], "ids": [dst.tobytes()], "linked": [True]})
        return pd.concat([rows, links]) if len(rows) else links

    def joined(part: pd.DataFrame) -> pd.DataFrame:
        done, rest = part[part["linked"]], part[~part["linked"]]
        _, _, src, dst = first_holders(unpacked(rest["grams"], np.uint64), unpacked(rest["ids"], np.int64))
        return pd.DataFrame({"src": np.r_[src, unpacked(done["grams"], np.int64)], "dst": np.r_[dst, unpacked(done["ids"], np.int64)]})

    loads = texts.mapInArrow(sent, "part long, grams binary, counts binary, turn long, listed binary").groupBy("part").applyInPandas(
        answered, "part long, grams binary, counts binary, turn long, listed binary")
    return loads.groupBy("turn").applyInPandas(linked, "part long, grams binary, ids binary, linked boolean").groupBy("part").applyInPandas(
        joined, "src long, dst long")


def block_links(texts: DataFrame, members: DataFrame, size: int, percent: int, group_grams: int) -> DataFrame:
    """``src, dst``: links that connect the similar sets of every block of ``members(id, block, chunks, n)``.

    Small blocks go through the prefix tree several at a time.  A block too
    large for one task is dealt into chunks, twice with different neighbours,
    which connects nearly all of a large group of copies.  What is not part of
    the block's largest group by then meets every chunk, two chunks at a time,
    so no link is missed.
    """

    def in_tree(part: pa.Table) -> pa.Table:
        src, dst = [], []
        part = part.combine_chunks().sort_by("key")
        batch = pa.record_batch({c: part[c].combine_chunks() if part[c].num_chunks else pa.array([], part[c].type) for c in ("doc_id", "key", "text")})
        ids, keys = batch.column("doc_id").to_numpy(), batch.column("key").to_numpy()
        begin = 0
        sets: dict[bytes, np.ndarray] = {}
        names: list[int] = []
        for row, grams in gram_sets(batch, size):
            if keys[row] != keys[begin]:
                found = similar_links([*sets.values()], percent) if len(sets) > 1 else []
                src += [names[a] for a, _ in found]
                dst += [names[b] for _, b in found]
                begin, sets, names = row, {}, []
            if (held := grams.tobytes()) and held not in sets:
                sets[held] = grams
                names.append(ids[row])
        found = similar_links([*sets.values()], percent) if len(sets) > 1 else []
        src += [names[a] for a, _ in found]
        dst += [names[b] for _, b in found]
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    def links(chunked: DataFrame) -> DataFrame:
        """Of ``chunked(id, key, bin)``."""
        return chunked.join(texts, chunked["id"] == texts["doc_id"]).select("doc_id", "key", "bin", "text").groupBy("bin").applyInArrow(in_tree, "src long, dst long")

    bins = max(1, -(-(members.agg(F.sum("n")).first()[0] or 0) // group_grams))
    small = members.where("chunks = 1").select("id", F.col("block").alias("key"), F.pmod(F.xxhash64("block"), F.lit(bins)).alias("bin"))
    found = stored(links(small), "set-links")
    large = members.where("chunks > 1")
    if large.isEmpty():
        return found
    for turn in range(2):
        key = F.xxhash64("block", F.pmod(F.xxhash64("id", F.lit(turn)), F.col("chunks")))
        found = stored(found.union(links(large.select("id", key.alias("key"), key.alias("bin")))), "set-links")
    groups = connected_components(found)
    placed = large.join(groups, "id", "left").select("block", "id", "chunks", F.coalesce("component", "id").alias("component"))
    largest = placed.groupBy("block", "component").count().groupBy("block").agg(F.max_by("component", F.struct("count", "component")).alias("largest"))
    chunk = F.pmod(F.xxhash64("id", F.lit(0)), F.col("chunks"))
    own = large.select("id", "block", chunk.alias("one"))
    others = stored(placed.join(largest, "block").where("component <> largest").select("id", "block", chunk.alias("other"), "chunks"), "other-sets")
    met = others.select("id", "block", "other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("one")).union(
        own.join(others.select("block", "other").distinct(), "block").select("id", "block", "other", "one"))
    key = F.xxhash64("block", "other", "one")
    last = met.select("id", key.alias("key"), key.alias("bin")).distinct()
    return found.union(links(last))


def near_duplicate_groups(spark, folder: str) -> DataFrame:
    """Near-duplicate groups of the documents in ``folder``."""
    return jaccard_groups(spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet"))
