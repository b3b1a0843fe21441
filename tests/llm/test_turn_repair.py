"""Conversation repair against a search through all edits, over made-up turns."""

import heapq
import random
import re
from hashlib import sha256

from fleetseg.llm.turn_repair import Repair, repair_report, repair_turns

WELL_FORMED = re.compile(r"(s?(ua)+)?")


def plain_report(rows):
    """Everything from the definition, with the cheapest and ASCII-least edits found best-first over whole edit strings."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = []
    for k, (_, role, text) in enumerate(rows):
        bare = text.rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in [r[1:] for r in rows[:k]] else None if bare[-1] in ".!?" else "truncated")
    initials = "".join(r[1][:1] or "-" for r in rows)
    queue, done = [(0, "", 0, ())], set()
    while True:
        cost, audit, k, kept = heapq.heappop(queue)
        roles = "".join(r[:1] for r, _ in kept)
        if k == len(rows) and WELL_FORMED.fullmatch(roles):
            break
        state = (k, roles[-1:], roles == "s")
        if state in done or not re.fullmatch(r"s?(ua)*u?", roles):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 5, audit + "I", k, (*kept, (role, ""))))
        if k < len(rows):
            _, role, text = rows[k]
            heapq.heappush(queue, (cost + 2, audit + "D", k + 1, kept))
            if faults[k] not in ("blank", "duplicate"):
                more = 5 if faults[k] else 0
                if role:
                    heapq.heappush(queue, (cost + more, audit + "K", k + 1, (*kept, (role, text))))
                for new in ("user", "assistant"):
                    heapq.heappush(queue, (cost + more + 1, audit + "R", k + 1, (*kept, (new, text))))
    turns = {r[0] for r in rows} - {None}
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(initials[i : i + 2] not in ("su", "ua", "au") for i in range(len(rows) - 1)), cost, audit, sha256("\n".join(f"{r}:{x}" for r, x in kept).encode()).hexdigest())


def test_reports_match_a_search_through_all_edits(spark):
    rng = random.Random(3)
    made = {k: [(rng.choice([None, *range(6)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", None]),
                 rng.choice(["Yes.", "No!", "And", "", " \n", "Why? ", f"Text {rng.random()}.", None])) for _ in range(rng.randrange(1, 9))] for k in range(600)}
    rows = [(k, *r, "x") for k, held in made.items() for r in held]
    got = repair_report(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, fault string")).collect()
    assert {r.conv_id: tuple(r)[1:] for r in got} == {k: plain_report(held) for k, held in made.items()}


def test_edits_leave_memory_once_they_are_final():
    search, given = Repair(), 0
    for k in range(10_000):
        given += len([*search.add(k, "ua"[k % 2], None)])
        assert k - given < 8
    assert "".join(e.letters for e in search.finish()) == "K" * (10_000 - given)


def test_a_long_conversation_and_an_empty_table(spark):
    schema = "conv_id string, turn long, role string, text string"
    rows = [("long", k, "user", f"Question {k}.") for k in range(5001)]
    edits = repair_turns(spark.createDataFrame(rows, schema)).collect()
    assert "".join(e.edit for e in edits) == "D" + "KR" * 2500 and [e.turn for e in edits] == [*range(5001)]
    assert repair_report(spark.createDataFrame([], schema)).collect() == []
