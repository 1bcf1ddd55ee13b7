"""Signature trees: groups of similar sets found by comparing whole branches at once.

A leaf is a set of 64-bit hashes, described by its size and a bitmap of its elements. A
node above combines the bitmaps of its children by OR and spans their sizes. From that
follows how much any set below one node can have in common with any set below another. If
that is too little, or if all their sets are in one group already, the pair of nodes is done.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 8
#: Pairs of nodes tested at once, and elements of sets looked up at once.
PAIRS = 1 << 14
ELEMENTS = 1 << 21
#: Bits of all bitmaps of a tree together.
TREE_BITS = 1 << 26


class Nodes(NamedTuple):
    """Nodes of one level: the range of their sets' sizes, their bitmaps, and ``spare``.

    ``spare`` is the most elements that any set of a node has beyond its number of bits.
    """

    smallest: np.ndarray
    largest: np.ndarray
    spare: np.ndarray
    bits: np.ndarray

    def parents(self) -> Nodes:
        firsts = np.arange(0, len(self.smallest), FANOUT)
        return Nodes(
            np.minimum.reduceat(self.smallest, firsts),
            np.maximum.reduceat(self.largest, firsts),
            np.maximum.reduceat(self.spare, firsts),
            np.bitwise_or.reduceat(self.bits, firsts, axis=0),
        )

    def may_link(self, i: np.ndarray, j: np.ndarray, similarity: Fraction) -> np.ndarray:
        """Whether a set below node ``i`` can be similar to one below node ``j``."""
        shared = np.bitwise_count(self.bits[i] & self.bits[j]).sum(axis=1, dtype=np.int64)
        most = np.minimum(shared + np.minimum(self.spare[i], self.spare[j]), np.minimum(self.largest[i], self.largest[j]))
        share, whole = similarity.numerator, similarity.denominator
        return (share + whole) * most >= share * (self.smallest[i] + self.smallest[j])


class Sets:
    """Sorted, distinct hashes of several non-empty sets."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sizes = np.array([len(own) for own in sets])
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.owners = np.repeat(np.arange(len(sets)), self.sizes)
        distinct, self.elements, self.held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.range = len(distinct)
        self.places = self.owners * self.range + self.elements  # ascends, since every set does

    def leaves(self) -> tuple[Nodes, bool]:
        """The sets as leaves, and whether their bitmaps tell exactly what they have in common.

        Only elements of several sets get a bit, each its own if there is room.
        """
        shared = self.held > 1
        count = int(shared.sum())
        width = 64 * max(1, min(-(-count // 64), TREE_BITS // 64 // len(self.sizes)))
        bit = (np.cumsum(shared) - 1) % width
        mine = shared[self.elements]
        flags = np.zeros(width * len(self.sizes), bool)
        flags[self.owners[mine] * width + bit[self.elements[mine]]] = True
        flags = flags.reshape(-1, width)
        spare = np.bincount(self.owners[mine], minlength=len(self.sizes)) - flags.sum(axis=1)
        return Nodes(self.sizes, self.sizes, spare, np.packbits(flags, axis=1).view(np.uint64)), count <= width

    def similar(self, i: np.ndarray, j: np.ndarray, similarity: Fraction) -> np.ndarray:
        """Whether sets ``i`` and ``j`` have at least this Jaccard similarity."""
        swap = self.sizes[i] > self.sizes[j]
        small, large = np.where(swap, j, i), np.where(swap, i, j)
        both = np.zeros(len(i), np.int64)
        ends = np.cumsum(self.sizes[small])
        start = 0
        while start < len(i):
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + ELEMENTS, side="right")))
            sizes = self.sizes[small[start:stop]]
            pair = np.repeat(np.arange(stop - start), sizes)
            within = np.arange(len(pair)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            wanted = large[start:stop][pair] * self.range + self.elements[self.firsts[small[start:stop]][pair] + within]
            at = np.minimum(np.searchsorted(self.places, wanted), len(self.places) - 1)
            both[start:stop] = np.bincount(pair[self.places[at] == wanted], minlength=stop - start)
            start = stop
        return similarity.denominator * both >= similarity.numerator * (self.sizes[i] + self.sizes[j] - both)


def groups(
    leaves: Nodes, similarity: Fraction, confirm: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None
) -> np.ndarray:
    """For each leaf, the first leaf of its group.

    Leaves are linked if they may be similar and ``confirm`` (if given) agrees; links join
    groups. Every link counts, but pairs within a group needn't be looked at. Similar
    leaves should stand close together.
    """
    n = len(leaves.smallest)
    label = np.arange(n)

    def link(i: np.ndarray, j: np.ndarray) -> None:
        for start in range(0, len(i), PAIRS):
            a, b = i[start : start + PAIRS], j[start : start + PAIRS]
            apart = label[a] != label[b]
            a, b = a[apart], b[apart]
            possible = leaves.may_link(a, b, similarity)
            a, b = a[possible], b[possible]
            if confirm and len(a):
                linked = confirm(a, b)
                a, b = a[linked], b[linked]
            for x, y in zip(a.tolist(), b.tolist(), strict=True):
                low, high = sorted((label[x], label[y]))
                if low != high:
                    label[label == high] = low

    # Comparing every leaf with the first of its node joins most large groups at once.
    step = 1
    while step < n:
        at = np.arange(0, n, step)
        head = at - at % (step * FANOUT)
        link(head[head != at], at[head != at])
        step *= FANOUT

    levels = [leaves]
    while len(levels[-1].smallest) > 1:
        levels.append(levels[-1].parents())
    waiting = [(len(levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while waiting:
        depth, i, j = waiting.pop()
        if depth == 0:
            link(i[i != j], j[i != j])
            continue
        if len(i) > PAIRS:
            waiting.append((depth, i[PAIRS:], j[PAIRS:]))
            i, j = i[:PAIRS], j[:PAIRS]
        firsts = np.arange(0, n, FANOUT**depth)
        low, high = np.minimum.reduceat(label, firsts), np.maximum.reduceat(label, firsts)
        one_group = np.minimum(low[i], low[j]) == np.maximum(high[i], high[j])
        open_pairs = ~one_group & ((i == j) | levels[depth].may_link(i, j, similarity))
        i, j = i[open_pairs], j[open_pairs]
        child = np.arange(FANOUT)
        a = np.repeat(i[:, None] * FANOUT + child, FANOUT, axis=1).ravel()
        b = np.tile(j[:, None] * FANOUT + child, (1, FANOUT)).ravel()
        real = (a <= b) & (b < len(levels[depth - 1].smallest))
        if real.any():
            waiting.append((depth - 1, a[real], b[real]))
    return label


def similar_groups(sets: list[np.ndarray], similarity: Fraction) -> np.ndarray:
    """For each non-empty set of sorted hashes, the first set of its group in some fixed order."""
    if not sets:
        return np.zeros(0, np.int64)
    # Near copies mostly share their least hash.
    order = np.lexsort(([len(own) for own in sets], [own[0] for own in sets]))
    known = Sets([sets[i] for i in order])
    leaves, exact = known.leaves()
    label = groups(leaves, similarity, None if exact else lambda i, j: known.similar(i, j, similarity))
    found = np.empty(len(sets), np.int64)
    found[order] = order[label]
    return found
