"""Metric trees by the anchors hierarchy, and nearest-entry search for whole balls of points.

A set of points gets about as many anchors as the root of its size, each
the point farthest from the anchors before it, which takes over the points
nearer to it.  The anchors' balls are merged upwards, nearest ones first,
and each anchor's own points are divided downwards in the same way: the
tree grows from its middle.  Every ball keeps the sum and number of its
points, so a ball that belongs to one codebook entry as a whole is counted
without looking at its points.

The trees of all parts of a block of vectors form one forest, which is
searched level by level for all balls at once.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np

LEAF = 24
# Room for rounding in distances of floating-point numbers; points within it are compared exactly.
SLACK = 1e-6


@dataclass
class Forest:
    """Trees over the parts of a block of vectors.

    ``points`` and ``row`` have the parts in order, and inside each part
    the points in tree order, with the row of the vector each belongs to.
    The other arrays have an entry for every ball: the part, where its
    points begin and end, its two halves (-1: a leaf), sum, and radius around
    their mean.
    """

    points: np.ndarray
    row: np.ndarray
    part: np.ndarray
    start: np.ndarray
    end: np.ndarray
    left: np.ndarray
    right: np.ndarray
    total: np.ndarray
    radius: np.ndarray

    def to_bytes(self) -> bytes:
        """The forest as one value of a stored table."""
        buffer = io.BytesIO()
        np.savez(buffer, **{f.name: getattr(self, f.name) for f in fields(self)})
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Forest:
        with np.load(io.BytesIO(data)) as arrays:
            return cls(**arrays)


def _anchors(points: np.ndarray) -> np.ndarray:
    """For every point, the number of the anchor that owns it."""
    owner = np.zeros(len(points), dtype=np.int64)
    distance = ((points - points[0]) ** 2).sum(axis=1)
    for number in range(1, int(np.ceil(np.sqrt(len(points))))):
        farthest = int(distance.argmax())
        if not distance[farthest]:
            break
        own = ((points - points[farthest]) ** 2).sum(axis=1)
        nearer = own < distance
        owner[nearer], distance[nearer] = number, own[nearer]
    return owner


def _merge_order(centres: np.ndarray, radii: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pairs of balls to merge, each time the two that fit into the smallest ball; the second one goes."""
    span = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(axis=2)) + radii[:, None] + radii[None]
    np.fill_diagonal(span, np.inf)
    for _ in range(len(centres) - 1):
        keep, gone = divmod(int(span.argmin()), len(span))
        yield keep, gone
        # The merged ball reaches as far as the farther of both from any third one.
        span[keep] = span[:, keep] = np.maximum(span[keep], span[gone])
        span[gone] = span[:, gone] = np.inf
        span[keep, keep] = np.inf


def _grow(points: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, list[tuple[int, int, int, int]]]:
    """Rows in tree order, and the balls ``(start, end, left, right)``, each after its halves."""
    if len(rows) <= LEAF or (points == points[0]).all():
        return rows, [(0, len(rows), -1, -1)]
    owner = _anchors(points)
    groups = [np.flatnonzero(owner == number) for number in range(owner.max() + 1)]
    groups = [group for group in groups if len(group)]
    centres = np.stack([points[g].mean(axis=0) for g in groups])
    radii = np.array([np.sqrt(((points[g] - c) ** 2).sum(axis=1).max()) for g, c in zip(groups, centres)])
    trees = [_grow(points[g], rows[g]) for g in groups]
    for keep, gone in _merge_order(centres, radii):
        (left_rows, left), (right_rows, right) = trees[keep], trees[gone]
        after, balls = len(left_rows), len(left)
        moved = [(s + after, e + after, a + balls if a >= 0 else a, b + balls if b >= 0 else b) for s, e, a, b in right]
        top = (0, after + len(right_rows), balls - 1, balls + len(right) - 1)
        trees[keep] = np.concatenate([left_rows, right_rows]), [*left, *moved, top]
        root = keep
    return trees[root]


def plant(vectors: np.ndarray, parts: int) -> Forest:
    """The forest of a block of integer vectors, cut into equal parts."""
    rows, width = len(vectors), vectors.shape[1] // parts
    pieces = vectors.reshape(rows, parts, width).swapaxes(0, 1)
    orders, balls = [], []
    for part, points in enumerate(pieces):
        order, tree = _grow(points.astype(np.float64), np.arange(rows))
        moved = np.array(tree, dtype=np.int64)
        moved[:, :2] += part * rows
        moved[:, 2:] += np.where(moved[:, 2:] >= 0, sum(map(len, balls)), 0)
        orders.append(order)
        balls.append(np.column_stack([np.full(len(moved), part), moved]))
    row = np.concatenate(orders)
    points = np.concatenate([piece[order] for piece, order in zip(pieces, orders)])
    part, start, end, left, right = np.concatenate(balls).T
    sums = np.concatenate([np.zeros((1, width), dtype=np.int64), np.cumsum(points, axis=0, dtype=np.int64)])
    total = sums[end] - sums[start]
    centre = total / (end - start)[:, None]
    radius = np.array([np.sqrt(((points[s:e] - c) ** 2).sum(axis=1).max()) for s, e, c in zip(start, end, centre)])
    return Forest(points.astype(np.int32), row.astype(np.int32), part, start, end, left, right, total, radius)


def _roots(forest: Forest) -> np.ndarray:
    """The last ball of every part is its root."""
    return np.flatnonzero(np.append(forest.part[1:] != forest.part[:-1], True))


def _candidates(forest: Forest, balls: np.ndarray, open_entries: np.ndarray, books: np.ndarray) -> np.ndarray:
    """Which of the inherited entries may be nearest to some point of each ball.

    An entry goes when the whole ball lies on the other side of the plane
    halfway to the entry nearest to the ball's centre.
    """
    entries = books[forest.part[balls]]
    centre = forest.total[balls] / (forest.end - forest.start)[balls][:, None]
    distance = ((entries - centre[:, None]) ** 2).sum(axis=2)
    distance[~open_entries] = np.inf
    at = np.arange(len(balls))
    best = distance.argmin(axis=1)
    apart = np.sqrt(((entries - entries[at, best][:, None]) ** 2).sum(axis=2))
    nearest = distance[at, best][:, None]
    reach = 2 * apart * forest.radius[balls][:, None] + SLACK * (1 + nearest + apart ** 2)
    keep = open_entries & ~(distance - nearest > reach)
    keep[at, best] = True
    return keep


def search(forest: Forest, codebooks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None, np.ndarray | None]]:
    """Assign every point to its part's nearest entry, the first one of equals.

    Gives ``(balls, entries, None, None)`` for balls that belong to one
    entry as a whole, and ``(parts, entries, positions, distances)`` for
    single points.  ``codebooks``: parts x entries x components, integers.
    """
    books = codebooks.astype(np.float64)
    # An entry equal to an earlier one never wins.
    equal = (codebooks[:, :, None] == codebooks[:, None]).all(axis=3)
    first = equal.argmax(axis=2) == np.arange(codebooks.shape[1])
    balls = _roots(forest)
    open_entries = first[forest.part[balls]]
    while len(balls):
        open_entries = _candidates(forest, balls, open_entries, books)
        owned = open_entries.sum(axis=1) == 1
        if owned.any():
            yield balls[owned], open_entries[owned].argmax(axis=1), None, None
        leaf = ~owned & (forest.left[balls] < 0)
        if leaf.any():
            ends, sizes = balls[leaf], (forest.end - forest.start)[balls[leaf]]
            ball = np.repeat(np.arange(len(ends)), sizes)
            position = np.arange(len(ball)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + forest.start[ends][ball]
            part = forest.part[ends][ball]
            distance = ((codebooks[part] - forest.points[position][:, None]) ** 2).sum(axis=2)
            distance[~open_entries[leaf][ball]] = np.iinfo(np.int64).max
            entry = distance.argmin(axis=1)
            yield part, entry, position, distance[np.arange(len(entry)), entry]
        inner = ~owned & ~leaf
        balls = np.concatenate([forest.left[balls[inner]], forest.right[balls[inner]]])
        open_entries = np.concatenate([open_entries[inner]] * 2)


def entry_sums(forest: Forest, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sum and number of the points nearest to each entry, by part and entry."""
    parts, entries, width = codebooks.shape
    sums, counts = np.zeros((parts, entries, width), dtype=np.int64), np.zeros((parts, entries), dtype=np.int64)
    for where, entry, position, _ in search(forest, codebooks):
        if position is None:
            np.add.at(sums, (forest.part[where], entry), forest.total[where])
            np.add.at(counts, (forest.part[where], entry), (forest.end - forest.start)[where])
        else:
            np.add.at(sums, (where, entry), forest.points[position])
            np.add.at(counts, (where, entry), 1)
    return sums, counts


def encode(forest: Forest, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every part (a row per vector), and the squared distances summed over the parts."""
    parts = len(codebooks)
    codes = np.zeros((len(forest.row) // parts, parts), dtype=np.uint8)
    error = np.zeros(len(codes), dtype=np.int64)
    for where, entry, position, distance in search(forest, codebooks):
        if position is None:
            sizes = (forest.end - forest.start)[where]
            ball = np.repeat(np.arange(len(where)), sizes)
            position = np.arange(len(ball)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + forest.start[where][ball]
            where, entry = forest.part[where][ball], entry[ball]
            distance = ((codebooks[where, entry] - forest.points[position]) ** 2).sum(axis=1)
        codes[forest.row[position], where] = entry
        np.add.at(error, forest.row[position], distance)
    return codes, error
