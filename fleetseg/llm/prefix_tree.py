"""Links between similar sets of one bounded group, found in a prefix tree."""

from __future__ import annotations

from bisect import bisect_right

import numpy as np


class Node:
    """A run of elements shared by all sets below it."""

    __slots__ = ("elements", "last", "depth", "children", "end", "member", "shortest", "longest", "group")

    def __init__(self, elements: list[int], depth: int, lengths: list[int], end: int):
        self.elements = frozenset(elements)
        self.last = elements[-1] if elements else -1
        self.depth = depth
        self.children: list[Node] = []
        self.end = end
        self.member: int | None = None
        self.shortest, self.longest = min(lengths), max(lengths)
        self.group: int | None = None


def ordered(sets: list[np.ndarray]) -> list[list[int]]:
    """The sets with every element replaced by its place in one order: most frequent first.

    Similar sets then begin alike and share their path in the tree.
    """
    _, which, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    place = np.empty(len(counts), np.int64)
    place[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    cuts = np.cumsum([len(s) for s in sets])[:-1]
    return [np.sort(s).tolist() for s in np.split(place[which], cuts)]


def tree(sets: list[list[int]]) -> Node:
    """The prefix tree of different, sorted sets; a node's sets end before number ``end``."""
    root = Node([], 0, [len(s) for s in sets], len(sets))
    todo = [(root, 0, len(sets))]
    while todo:
        node, low, high = todo.pop()
        if len(sets[low]) == node.depth:
            node.member = low
            node.group = low if low + 1 == high else None
            low += 1
        while low < high:
            first = sets[low]
            end = low + 1
            while end < high and sets[end][node.depth] == first[node.depth]:
                end += 1
            other, depth = sets[end - 1], node.depth + 1
            while depth < min(len(first), len(other)) and first[depth] == other[depth]:
                depth += 1
            child = Node(first[node.depth : depth], depth, [len(s) for s in sets[low:end]], end)
            node.children.append(child)
            todo.append((child, low, end))
            low = end
    return root


def joined(above: Node, nodes: list[Node], group: int) -> Node:
    """One node over connected children of ``above``, so that a set of their group passes them in one step."""
    node = Node([], above.depth, [n for c in nodes for n in (c.shortest, c.longest)], max(c.end for c in nodes))
    node.last, node.group = above.last, group
    node.children = [n for c in nodes for n in (c.children if not c.elements else [c])]
    return node


def candidate_groups(sets: list[np.ndarray], percent: int) -> list[list[int]]:
    """Numbers of the sets that may be similar, directly or through others; sets on their own are left out.

    Counted among these sets alone, elements are ordered rare first.  Similar sets share
    one of their first elements, as many as the similarity lets a set keep to itself, and one.
    """
    sizes = np.array([len(s) for s in sets])
    _, which, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.lexsort((which, counts[which], owner))
    place = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = order[place <= np.repeat(sizes - -(-percent * sizes // 100), sizes)]
    first = first[np.argsort(which[first], kind="stable")]
    same = which[first][1:] == which[first][:-1]
    pairs = np.unique(np.stack([owner[first][:-1][same], owner[first][1:][same]], 1), axis=0)
    parent = list(range(len(sets)))

    def find(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    for a, b in pairs.tolist():
        parent[find(a)] = find(b)
    groups: dict[int, list[int]] = {}
    for k in range(len(sets)):
        groups.setdefault(find(k), []).append(k)
    return [g for g in groups.values() if len(g) > 1]


def similar_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the sets exactly as all pairs with a Jaccard similarity of ``percent`` or more would.

    The sets must differ from each other and hold an element at least.
    """
    return [(group[a], group[b]) for group in candidate_groups(sets, percent) for a, b in tree_links([sets[k] for k in group], percent)]


def tree_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between the sets of one group of candidates.

    Every set walks the tree, counting the elements that it shares with the
    path.  A subtree is left when even all remaining elements could not reach
    the similarity, or when all its sets are already connected with the walking
    set.
    """
    sets = ordered(sets)
    rank = sorted(range(len(sets)), key=sets.__getitem__)
    sets = [sets[r] for r in rank]
    root = tree(sets)
    parent = list(range(len(sets)))

    def find(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    links = []
    for me, mine in enumerate(sets):
        own, size, todo, seen = frozenset(mine), len(mine), [(root, 0)], []
        while todo:
            node, shared = todo.pop()
            if node.end <= me or node.group is not None and find(node.group) == find(me):
                continue
            shared += len(own & node.elements)
            left = min(size - bisect_right(mine, node.last), node.longest - node.depth)
            if (shared + left) * (100 + percent) < percent * (size + node.shortest):
                continue
            seen.append(node)
            if (other := node.member) is not None and shared * (100 + percent) >= percent * (size + node.depth) and find(other) != find(me):
                links.append((rank[me], rank[other]))
                parent[find(other)] = find(me)
            todo += [(child, shared) for child in node.children]
        for node in reversed(seen):
            below: dict[int | None, list[Node]] = {}
            for child in node.children:
                below.setdefault(None if child.group is None else find(child.group), []).append(child)
            groups = {*below} if node.member is None else {*below, find(node.member)}
            node.group = groups.pop() if len(groups) == 1 else None
            if node.group is None and any(group is not None and len(held) > 1 for group, held in below.items()):
                node.children = [n for group, held in below.items() for n in (held if group is None or len(held) == 1 else [joined(node, held, group)])]
    return links
