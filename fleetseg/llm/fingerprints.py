"""Document fingerprints made of closed syncmers, as built-in functions only.

A run of ``RUN`` units (words, or characters in texts of few words) is an anchor where the smallest hash among its inner
runs of two units stands at one of its edges.  That depends on the run alone,
so an unchanged passage has the same anchors in every text, wherever it
stands.  A fingerprint holds the anchors with the smallest hashes and the unit
at which each first occurs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetseg.llm.quality_rules import SPACE, bound

RUN, HELD, DRIFT, FEW_WORDS = 5, 64, 100, 20


def anchors(text: Column, held: int = HELD) -> Column:
    """Up to ``held`` anchors of a whole text: 32 bits of hash above 32 bits of unit number, ascending.

    Words are runs of characters other than ASCII white space, in lower case.
    A text of fewer than ``FEW_WORDS`` words is read by its characters instead,
    and one of fewer than ``RUN`` characters is a single anchor.  A null text or
    one without words has none.
    """
    def inner(units: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(units) - 2), lambda i: F.xxhash64(F.get(units, i), F.get(units, i + 1)))

    def chosen(units: Column, pairs: Column) -> Column:
        at_edge = F.filter(F.sequence(F.lit(0), F.size(units) - RUN), lambda i: F.least(F.get(pairs, i), F.get(pairs, i + 3)) <= F.least(F.get(pairs, i + 1), F.get(pairs, i + 2)))
        return F.transform(at_edge, lambda i: packed(F.xxhash64(F.get(pairs, i), F.get(pairs, i + 2), F.get(units, i + 4)), i))

    def packed(value: Column, place: Column) -> Column:
        return value.bitwiseAND(F.lit(-1 << 32)).bitwiseOR(place.cast("long"))

    def first_places(found: Column) -> Column:
        # The full search for repeated hashes is only needed where the smallest ones repeat.
        every = F.slice(F.filter(found, lambda a, i: (i == 0) | (hash_of(a) != hash_of(F.get(found, i - 1)))), 1, held)
        return bound(F.slice(found, 1, held), lambda first: F.when(F.size(F.array_distinct(F.transform(first, hash_of))) == F.size(first), first).otherwise(every))

    def of_units(units: Column) -> Column:
        found = F.when(F.size(units) < RUN, F.array(packed(F.xxhash64(units), F.lit(0)))).otherwise(bound(inner(units), lambda pairs: chosen(units, pairs)))
        return bound(F.sort_array(found), first_places)

    trimmed = F.btrim(F.lower(text), F.lit(" \t\n\x0b\f\r"))
    units = bound(F.split(trimmed, SPACE), lambda words: F.when(F.size(words) < FEW_WORDS, F.split(trimmed, "")).otherwise(words))
    return F.when(F.coalesce(trimmed, F.lit("")) == "", F.array().cast("array<long>")).otherwise(bound(F.transform(units, lambda u: F.xxhash64(u)), of_units))


def hash_of(anchor: Column) -> Column:
    return F.shiftright(anchor, 32)


def printed(held: Column) -> Column:
    """A fingerprint as text: hash and unit number of each anchor."""
    return F.array_join(F.transform(held, lambda a: F.concat(F.substring(F.hex(hash_of(a)), -8, 8), F.lit("@"), a.bitwiseAND(F.lit((1 << 32) - 1)).cast("string"))), " ")


def likeness(one: Column, other: Column, held: int = HELD, drift: int = DRIFT) -> Column:
    """The share of anchors that two fingerprints have in common and in line, from 0 to 1.

    Of the ``held`` smallest hashes of both, those count that both hold, if their
    shift lies within ``drift`` units of the median shift.  Two empty
    fingerprints are alike.
    """
    def place(anchor: Column) -> Column:
        return anchor.bitwiseAND(F.lit((1 << 32) - 1))

    def compared(a: Column, b: Column) -> Column:
        smallest = F.slice(F.array_sort(F.array_union(a, b)), 1, held)
        shifts = F.transform(F.filter(smallest, lambda h: F.array_contains(a, h) & F.array_contains(b, h)),
                             lambda h: place(F.get(one, F.array_position(a, h).cast("int") - 1)) - place(F.get(other, F.array_position(b, h).cast("int") - 1)))
        in_line = bound(F.array_sort(shifts), lambda s: F.size(F.filter(s, lambda x: F.abs(x - F.get(s, F.floor(F.size(s) / 2).cast("int"))) <= drift)))
        return in_line / F.size(smallest)

    hashes = [F.transform(held_by, hash_of) for held_by in (one, other)]
    return F.when(F.size(one) + F.size(other) == 0, 1.0).otherwise(bound(hashes[0], lambda a: bound(hashes[1], lambda b: compared(a, b))))
