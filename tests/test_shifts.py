"""Changes of failure rates against all ways to cut, and planted breakdowns."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np

from shroud.operators.shifts import best_cuts, failure_rate_shifts


def stretch_cost(failed: int, events: int) -> float:
    return -2 * sum(x * math.log(x / events) for x in (failed, events - failed) if x)


def by_trial(failed, events, price):
    """The cheapest of all ways to cut, then the one with fewest and earliest cuts."""
    n, ways = len(failed), []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            edges = [0, *cuts, n]
            cost = sum(stretch_cost(sum(failed[a:b]), sum(events[a:b])) for a, b in zip(edges, edges[1:]))
            ways.append((round(cost + price * k, 6), k, list(cuts)))
    return min(ways)[2]


def test_cuts_equal_trial_of_all_ways():
    rng = random.Random(5)
    found = 0
    for _ in range(300):
        events = [rng.randint(1, 4) for _ in range(rng.randint(1, 9))]
        failed = [rng.choice([0, n, rng.randint(0, n)]) for n in events]
        price = rng.choice([0.5, 2.0, 5.0])
        want = by_trial(failed, events, price)
        assert best_cuts(np.array(failed), np.array(events), price) == want, (failed, events, price)
        found += bool(want)
    assert found > 50


def test_ties_take_the_earliest_cut():
    failed, events = [0, 0, 0, 1, 2, 2, 2], [2, 2, 2, 2, 2, 2, 2]
    assert best_cuts(np.array(failed), np.array(events), 5.0) == by_trial(failed, events, 5.0) == [3]


def test_planted_breakdown(spark):
    start, rng = datetime(2026, 1, 1), random.Random(1)
    rows = []
    for h in range(600):
        for campaign, rate in ((1, 0.6 if 200 <= h < 400 else 0.1), (2, 0.1), (3, 0.0)):
            for m in range(3):
                status = "Failure" if rng.random() < rate else "success"
                rows.append((campaign, str(start + timedelta(hours=h, minutes=m)), status))
    rows += [(1, None, "failure"), (1, "2026-13-01 00:00:00", "failure"), (4, str(start), None), (4, str(start), "failure")] * 50
    rng.shuffle(rows)
    events = spark.createDataFrame(rows, "campaign_id long, dt string, status string")
    got = sorted(tuple(r) for r in failure_rate_shifts(events).collect())
    assert [r[0] for r in got] == [1, 1]
    for (_, at, before, after), hour, rates in zip(got, (200, 400), ((0.1, 0.6), (0.6, 0.1))):
        assert abs((at - start) / timedelta(hours=1) - hour) <= 5
        assert abs(before - rates[0]) < 0.1 and abs(after - rates[1]) < 0.1
    assert failure_rate_shifts(events.limit(0)).collect() == []
