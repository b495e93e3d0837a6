"""An R-tree over group counts of sets, joined with itself to find sets that may overlap enough.

The tokens of a set are hashed into ``GROUPS`` groups, and the counts per
group are its point.  Two sets share at most the sum of the lesser counts,
so a pair of boxes whose upper corners do not reach the needed overlap has
no pair of sets to offer and is dropped with everything inside.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

GROUPS = 256
LEAF, FANOUT = 16, 8
PAIRS_AT_ONCE = 256


def group_counts(tokens: np.ndarray) -> np.ndarray:
    """How many of a set's tokens (integers that are hashes) fall into each group, in as few bytes as the counts need."""
    counts = np.bincount((tokens % np.uint64(GROUPS)).astype(np.int64), minlength=GROUPS)
    return counts.astype(np.min_scalar_type(int(counts.max())))


def stacked_counts(packed: Sequence[bytes]) -> np.ndarray:
    """The bytes of many sets' counts as one matrix, as wide as the widest of them."""
    widths = {len(counts) // GROUPS for counts in packed}
    if len(widths) == 1:
        return np.frombuffer(b"".join(packed), dtype=f"u{widths.pop()}").reshape(-1, GROUPS)
    return np.stack([np.frombuffer(counts, dtype=f"u{len(counts) // GROUPS}") for counts in packed])


@dataclass(frozen=True)
class Boxes:
    """One level of the tree: what holds for the points ``start`` to ``end`` of every node."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    last: np.ndarray
    least: np.ndarray
    corner: np.ndarray
    label_low: np.ndarray
    label_high: np.ndarray


def _boxes(start: np.ndarray, block: np.ndarray, size: np.ndarray, counts: np.ndarray, label: np.ndarray) -> Boxes:
    end = np.append(start[1:], len(block))
    return Boxes(start, end, block[start], block[end - 1], np.minimum.reduceat(size, start),
                 np.maximum.reduceat(counts, start), np.minimum.reduceat(label, start), np.maximum.reduceat(label, start))


def _possible(at: Boxes, u: np.ndarray, v: np.ndarray, percent: int) -> np.ndarray:
    """Which node pairs may hold two sets of one block and of different labels with enough in common."""
    keep = at.last[u] >= at.first[v]
    keep &= (at.label_low[u] != at.label_high[v]) | (at.label_high[u] != at.label_low[v])
    live = np.flatnonzero(keep)
    shared = np.minimum(at.corner[u[live]], at.corner[v[live]]).sum(axis=1, dtype=np.int64)
    keep[live] = (100 + percent) * shared >= percent * (at.least[u[live]] + at.least[v[live]])
    return keep


def _below(u: np.ndarray, v: np.ndarray, above: Boxes, below: Boxes) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of children of the node pairs, each pair once."""
    a0, b0 = (np.searchsorted(below.start, above.start[x]) for x in (u, v))
    a1, b1 = (np.searchsorted(below.start, above.end[x]) for x in (u, v))
    wide = b1 - b0
    count = (a1 - a0) * wide
    pair = np.repeat(np.arange(len(u)), count)
    at = np.arange(len(pair)) - np.repeat(np.cumsum(count) - count, count)
    left, right = a0[pair] + at // wide[pair], b0[pair] + at % wide[pair]
    return left, right


def overlapping_pairs(block: np.ndarray, size: np.ndarray, counts: np.ndarray, label: np.ndarray, percent: int,
                      one_each: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of the pairs of sets that may have ``percent`` of their union in common.

    Only sets of the same ``block`` and of different ``label`` are paired.
    No pair that reaches the similarity is missed.  ``one_each``: every set
    is paired with one earlier set of its block at most, which is enough to
    tie a crowd of near copies together without all its pairs.
    """
    order = np.lexsort((label, size, block))
    block, size, counts, label = block[order], size[order].astype(np.int64), counts[order], label[order]
    n = len(order)
    if not n:
        return
    levels, step = [_boxes(np.arange(n), block, size, counts, label)], LEAF
    while len(levels[-1].start) > FANOUT:
        levels.append(_boxes(np.arange(0, n, step), block, size, counts, label))
        step *= FANOUT
    top = len(levels[-1].start)
    u, v = np.triu_indices(top)
    waiting, stack = np.ones(n, dtype=bool), [(len(levels) - 1, u, v)]
    while stack:
        level, u, v = stack.pop()
        at = levels[level]
        if one_each:
            open_before = np.concatenate([[0], np.cumsum(waiting)])
            some = open_before[at.end[v]] > open_before[at.start[v]]
            u, v = u[some], v[some]
        if not level:
            u, v = u[u < v], v[u < v]
        keep = _possible(at, u, v, percent)
        u, v = u[keep], v[keep]
        if level:
            u, v = _below(u, v, at, levels[level - 1])
            u, v = u[u <= v], v[u <= v]
            in_turn = np.lexsort((v, u))
            u, v = u[in_turn], v[in_turn]
            width = PAIRS_AT_ONCE if level > 1 else len(u)
            for i in reversed(range(0, len(u), max(width, 1))):
                stack.append((level - 1, u[i:i + width], v[i:i + width]))
        elif len(u):
            if one_each:
                v, first = np.unique(v, return_index=True)
                u = u[first]
                waiting[v] = False
            yield order[u], order[v]
