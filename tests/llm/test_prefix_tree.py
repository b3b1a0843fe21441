"""The prefix tree connects the same sets as comparing all pairs does."""

from __future__ import annotations

import random

import numpy as np
import pytest

from fleetseg.llm.prefix_tree import similar_links


def components(n: int, links: list[tuple[int, int]]) -> list[int]:
    root = list(range(n))
    for a, b in links:
        low, high = sorted((root[a], root[b]))
        root = [low if r == high else r for r in root]
    return root


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_links_connect_what_all_pairs_would(percent):
    draw = random.Random(percent)
    for _ in range(300):
        bases = [draw.sample(range(60), draw.randint(1, 25)) for _ in range(3)]
        held = set()
        for _ in range(draw.randint(1, 14)):
            near = {*draw.choice(bases), *draw.sample(range(100), draw.randint(0, 4))}
            held.add(frozenset(list(near)[draw.randint(0, min(3, len(near) - 1)):]))
        held = list(held)
        pairs = [(i, j) for i in range(len(held)) for j in range(i) if 100 * len(held[i] & held[j]) >= percent * len(held[i] | held[j])]
        found = similar_links([np.array(sorted(s), np.uint64) for s in held], percent)
        assert components(len(held), found) == components(len(held), pairs)
