"""Lasting level shifts in a series of daily counts."""

from __future__ import annotations

import math

import numpy as np


def level_segments(counts, min_days: int = 7, penalty: float = 2.0) -> list[int]:
    """Where the segments of a series start, by the cheapest split into constant levels.

    A split costs its squared deviations from the segment means, and for
    each segment ``penalty * noise * ln(days)``, where the noise is half
    the mean squared difference of neighbouring days.  Every segment has
    at least ``min_days`` days; a shorter series is one segment.  Of
    equally cheap splits the one with the fewest segments wins, then the
    one with the earliest boundaries.  Multiplying all counts by a
    constant moves no boundary.
    """
    x = np.asarray(counts, dtype=float)
    n = len(x)
    if n < 2 * min_days:
        return [0]
    x = x - np.round(x.mean())
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    fee = penalty * float(np.mean(np.diff(x) ** 2)) / 2 * math.log(n)
    same = 1e-9 * squares[-1]  # rounding, far below any real difference in cost
    # From the end: the cheapest split of the days from i on, its number of segments, and its first boundary.
    cost, parts, following = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int), np.full(n + 1, n)
    cost[n] = 0
    for i in range(n - min_days, -1, -1):
        ends = np.arange(i + min_days, n + 1)
        total = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i) + fee + cost[ends]
        cheap = ends[total <= total.min() + same]
        end = cheap[np.argmin(parts[cheap])]
        cost[i], parts[i], following[i] = total[end - i - min_days], parts[end] + 1, end
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts
