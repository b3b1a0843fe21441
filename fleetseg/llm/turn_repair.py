"""Repair of conversations whose turns are missing, damaged or out of order.

A repaired conversation is empty, or an optional system turn followed by pairs
of user and assistant turns.  The cheapest edits are found turn by turn with a
Viterbi search over the four places where such a conversation can stand.  The
best way to each place is a leaf of a tree; as soon as all leaves share an
ancestor, the edits up to it are final and leave the memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
START, SYSTEM, USER, ASSISTANT = range(4)
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED_COST = 5
#: What a conversation still needs to be complete, by where it stands.
ENDINGS = {START: "", SYSTEM: INSERT * 2, USER: INSERT, ASSISTANT: ""}
#: What it costs at most to go on from a first place (row) as one could from a second (column), so that hopeless ways can end early.
INSTEAD = ((0, 0, 5, 0), (10, 0, 5, 10), (7, 5, 0, 5), (2, 0, 5, 0))
SPACE = " \t\n\x0b\f\r"


def after(place: int) -> int:
    """Where a conversation stands after the turn that an inserted or re-roled row becomes."""
    return ASSISTANT if place == USER else USER


def kept(place: int, initial: str) -> int | None:
    """Where a conversation stands after a row with this role; None where the role does not fit."""
    return {"s": SYSTEM if place == START else None, "u": None if place == USER else USER, "a": ASSISTANT if place == USER else None}.get(initial)


@lru_cache
def ways(initial: str, fault: str | None) -> tuple[dict[int, tuple[int, str]], ...]:
    """For each place before a row, the places after it with the cost and letters of the best edits.

    Turns may be inserted before the row; of equally cheap edits the first in ASCII order is taken.
    """
    found: tuple[dict, ...] = ({}, {}, {}, {})
    for begin, best in enumerate(found):
        place = begin
        for inserted in range(3):
            edits = {DELETE: place}
            if fault not in (BLANK, DUPLICATE):
                edits |= {REROLE: after(place), KEEP: kept(place, initial)}
            for letter, end in edits.items():
                if end is not None:
                    cost = COSTS[INSERT] * inserted + COSTS[letter] + (TRUNCATED_COST if fault == TRUNCATED and letter != DELETE else 0)
                    best[end] = min(best.get(end, (cost, "~")), (cost, INSERT * inserted + letter))
            place = after(place)
    return found


class Edits:
    """A node of the tree: the edits made at one row, and the nodes that build on them."""

    __slots__ = "parent", "children", "letters", "row"

    def __init__(self, parent: Edits | None, letters: str, row: object):
        self.parent, self.children, self.letters, self.row = parent, [], letters, row


class Repair:
    """The search through one conversation, fed row by row.

    ``leaves`` are kept in ASCII order of all their edits so far.  No leaf's edits
    begin another's, so that order also decides between equally cheap ways later on.
    """

    def __init__(self):
        self.root = Edits(None, "", None)
        self.leaves = [(START, 0, self.root)]

    def add(self, row: object, initial: str, fault: str | None) -> Iterator[Edits]:
        """Takes the next row; gives the edits that have become final, in order."""
        best: dict[int, tuple[tuple[int, int, str], Edits]] = {}
        steps = ways(initial, fault)
        for order, (place, cost, leaf) in enumerate(self.leaves):
            for end, (more, letters) in steps[place].items():
                way = (cost + more, order, letters)
                if end not in best or way < best[end][0]:
                    best[end] = way, leaf
        old, self.leaves = self.leaves, []
        for end, ((cost, _, letters), leaf) in sorted(best.items(), key=lambda b: b[1][0][1:]):
            if any(other + INSTEAD[start][end] < cost for start, ((other, _, _), _) in best.items()):
                continue
            leaf.children.append(Edits(leaf, letters, row))
            self.leaves.append((end, cost, leaf.children[-1]))
        for _, _, leaf in old:
            while not leaf.children and leaf.parent:
                leaf.parent.children.remove(leaf)
                leaf = leaf.parent
        while len(self.root.children) == 1:
            self.root = self.root.children[0]
            self.root.parent = None
            yield self.root

    def finish(self) -> Iterator[Edits]:
        """The edits of the cheapest way that are still open."""
        place, _, leaf = min(self.leaves, key=lambda s: s[1] + COSTS[INSERT] * len(ENDINGS[s[0]]))
        open_edits = [Edits(None, ENDINGS[place], None)]
        while leaf is not self.root:
            open_edits.append(leaf)
            leaf = leaf.parent
        yield from reversed(open_edits)


def faulty_turns(turns: DataFrame) -> DataFrame:
    """``turns(conv_id, turn, role, text, ...)`` in order within each conversation, with the first ``fault`` of each row.

    Rows are ordered by turn (null first), role and text; null roles and texts count
    as empty.  Other columns are left out.  All rows of a conversation are in one task's
    sorted stream.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    bare = F.rtrim("text", F.lit(SPACE))
    fault = F.when(bare == "", BLANK).when(F.col("seen"), DUPLICATE).when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
    return rows.withColumn("seen", seen).select("conv_id", "turn", "role", "text", fault.alias("fault")).sortWithinPartitions("conv_id", "turn", "role", "text")


def repair_turns(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation, one row for each edit.

    ``edit`` is K (keep), R (give another role), D (delete) or I (insert an empty
    turn).  The repaired conversation consists of ``new_role`` and ``text`` of the rows
    that have a ``new_role``.  Blank and repeated turns are always deleted.  The rows of
    a conversation follow each other in order.  Memory holds the texts of the open edits
    only, usually a few turns.
    """
    rows = faulty_turns(turns)
    schema = pa.schema([("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string()), ("edit", pa.string()), ("new_role", pa.string())])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None
        out: list[tuple] = []

        def flushed() -> pa.RecordBatch:
            columns = [*zip(*out)]
            out.clear()
            return pa.record_batch([pa.array(columns[0], kind), *(pa.array(c, f.type) for c, f in zip(columns[1:], schema))], names=["conv_id", *schema.names])

        def rows_of() -> Iterator[dict]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field("conv_id").type
                for begin in range(0, batch.num_rows, 1000):
                    yield from batch.slice(begin, 1000).to_pylist()

        for conversation, held in groupby(rows_of(), lambda r: r["conv_id"]):
            search, place = Repair(), START

            def written(edits: Edits) -> None:
                nonlocal place
                for letter in edits.letters:
                    row = {"turn": None, "role": None, "text": "", "fault": None} if letter == INSERT else edits.row
                    role = row["role"]
                    if letter == KEEP:
                        place = kept(place, role[:1])
                    elif letter != DELETE:
                        place = after(place)
                        role = "assistant" if place == ASSISTANT else "user"
                    out.append((conversation, row["turn"], row["role"], row["text"], row["fault"], letter, None if letter == DELETE else role))

            for row in held:
                for edits in search.add(row, row["role"][:1], row["fault"]):
                    written(edits)
                if len(out) >= 1000:
                    yield flushed()
            for edits in search.finish():
                written(edits)
        if out:
            yield flushed()

    kind = turns.schema["conv_id"].dataType.simpleString()
    return rows.withColumn("turn", F.col("turn").cast("long")).mapInArrow(repaired, f"conv_id {kind}, turn long, role string, text string, fault string, edit string, new_role string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row for each conversation: its faults, the cost and letters of its repair, and a digest of the repaired turns.

    ``gaps`` counts the turn numbers missing between the first and the last,
    ``illegal`` the neighbours whose roles do not follow each other.  The digest is taken
    while the rows of :func:`repair_turns` pass, so no conversation is held whole.
    """
    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = None
        out: list[dict] = []

        def flushed() -> pa.RecordBatch:
            ids = pa.array([r.pop("conv_id") for r in out], kind)
            others = pa.RecordBatch.from_pylist(out)
            out.clear()
            return pa.record_batch([ids, *others.columns], names=["conv_id", *others.schema.names])

        def rows_of() -> Iterator[dict]:
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field("conv_id").type
                yield from batch.to_pylist()

        for conversation, edits in groupby(rows_of(), lambda r: r["conv_id"]):
            counts = dict.fromkeys(("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"), 0)
            digest, audit, role, turn, begun = sha256(), [], None, None, False
            for row in edits:
                audit.append(row["edit"])
                counts["cost"] += COSTS[row["edit"]]
                if row["edit"] != INSERT:
                    if row["fault"]:
                        counts[row["fault"]] += 1
                    if row["fault"] == TRUNCATED and row["edit"] != DELETE:
                        counts["cost"] += TRUNCATED_COST
                    if role is not None and role + row["role"][:1] not in ("su", "ua", "au"):
                        counts["illegal"] += 1
                    if turn is not None and row["turn"] != turn:
                        counts["gaps"] += row["turn"] - turn - 1
                    role, turn = row["role"][:1], row["turn"]
                if row["new_role"] is not None:
                    digest.update(("\n" if begun else "").encode() + f"{row['new_role']}:{row['text']}".encode())
                    begun = True
            out.append({"conv_id": conversation, **counts, "audit": "".join(audit), "repaired_sha256": digest.hexdigest()})
            if len(out) >= 1000:
                yield flushed()
        if out:
            yield flushed()

    kind = turns.schema["conv_id"].dataType.simpleString()
    return repair_turns(turns).mapInArrow(
        reported, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
