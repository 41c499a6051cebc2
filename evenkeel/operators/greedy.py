"""Arithmetic of greedy placement for runs of equal-sized items.

Kept in a module of its own so that it can be shipped by value to Python
workers with the pandas UDF that uses it.
"""

from __future__ import annotations

import numpy as np


def pairs_below(v: np.ndarray, loads: np.ndarray, c: np.ndarray) -> np.ndarray:
    """How many pairs (L_p + t*c) are strictly below v, summed over p."""
    d = v[:, None] - loads
    return np.where(d > 0, (d - 1) // c[:, None] + 1, 0).sum(axis=1)


def pick(j: np.ndarray, c: np.ndarray, loads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For run start loads and item size c, the j-th (0-based) greedy pick.

    Items of equal size go, one after another, to the lightest partition
    (ties to the lowest id); the j-th item lands on the j-th smallest pair
    (L_p + t*c, p).  Returns the partition and the pair's value.
    """
    lo = loads.min(axis=1)
    hi = lo + (j + 1) * c
    while True:
        active = lo < hi
        if not active.any():
            break
        mid = (lo + hi) // 2
        enough = pairs_below(mid + 1, loads, c) > j
        hi = np.where(active & enough, mid, hi)
        lo = np.where(active & ~enough, mid + 1, lo)
    v = lo
    r = j - pairs_below(v, loads, c)
    d = v[:, None] - loads
    at_v = (d >= 0) & (d % c[:, None] == 0)
    order = np.cumsum(at_v, axis=1)
    pid = np.argmax(at_v & (order == (r + 1)[:, None]), axis=1)
    return pid, v


def run_start_loads(runs: list[tuple[int, int]], partitions: int) -> tuple[list, np.ndarray]:
    """Loads before each run of equal counts, and the final loads."""
    loads = np.zeros(partitions, dtype=np.int64)
    starts = []
    for c, m in runs:
        starts.append(loads.copy())
        cc = np.array([c], dtype=np.int64)
        L = loads[None, :]
        last = np.array([m - 1], dtype=np.int64)
        pid, v = pick(last, cc, L)
        d = v[0] - loads
        below = np.where(d > 0, (d - 1) // c + 1, 0)
        at_v = (d >= 0) & (d % c == 0)
        ties = np.cumsum(at_v) <= np.cumsum(at_v)[pid[0]]
        loads = loads + (below + (at_v & ties)) * c
    return starts, loads
