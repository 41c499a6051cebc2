"""The run arithmetic of greedy placement equals a plain greedy loop."""

from __future__ import annotations

import random

import numpy as np

from evenkeel.operators.greedy import pick, run_start_loads


def test_runs_match_item_by_item_greedy():
    rng = random.Random(7)
    for _ in range(300):
        parts = rng.choice([1, 2, 3, 5, 12])
        counts = sorted((rng.choice([1, 1, 1, 2, 2, 3, 5, 7, 40]) for _ in range(rng.randint(1, 80))), reverse=True)
        loads = [0] * parts
        want = []
        for c in counts:
            p = min(range(parts), key=lambda i: (loads[i], i))
            want.append(p)
            loads[p] += c
        runs: list[list[int]] = []
        for c in counts:
            if runs and runs[-1][0] == c:
                runs[-1][1] += 1
            else:
                runs.append([c, 1])
        starts, final = run_start_loads([(c, m) for c, m in runs], parts)
        got = []
        for (c, m), start in zip(runs, starts):
            j = np.arange(m)
            pid, _ = pick(j, np.full(m, c), np.tile(start, (m, 1)))
            got += [int(x) for x in pid]
        assert got == want
        assert [int(x) for x in final] == loads
