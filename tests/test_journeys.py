"""Edge durations and class factors learned from journeys, against plain calculations."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from cairn.plans import journeys

START = datetime(2024, 9, 2, tzinfo=timezone.utc)
CLASSES = {1: "primary", 2: "primary", 3: "residential", 4: "residential", 5: "trunk"}
TRUE = {"primary": 1.5, "residential": 0.8}


@pytest.fixture(scope="module")
def driven(spark):
    """Made-up journeys over four edges; the fifth is never used."""
    rng, steps, arrivals = random.Random(7), [], []
    for request in range(400):
        total = seconds = 0.0
        for seq, edge in enumerate(rng.sample([1, 2, 3, 4], rng.randint(1, 4)), start=1):
            cost = rng.uniform(20, 900)
            steps.append((request, seq, 0, edge, cost, total))
            total, seconds = total + cost, seconds + cost * TRUE[CLASSES[edge]]
        steps.append((request, seq + 1, 0, -1, 0.0, total))
        departed = START + timedelta(seconds=rng.uniform(0, 2 * 86400))
        seconds *= 20 if request % 50 == 0 else rng.uniform(0.9, 1.1)
        arrivals.append((request, departed, departed + timedelta(seconds=seconds)))
    odd = [arrivals[0], (1000, START, START + timedelta(hours=1)), (None, START, None), (1001, None, START)]
    arrivals[5] = (5, START, START - timedelta(seconds=5))
    edges = [(e, c, 10.0, -1.0 if e == 1 else 10.0) for e, c in CLASSES.items()]
    return (steps, arrivals,
            spark.createDataFrame(steps, "request_id long, seq int, node long, edge long, cost double, agg_cost double"),
            spark.createDataFrame(arrivals + odd, "request_id long, departed_at timestamp, arrived_at timestamp"),
            spark.createDataFrame(edges, "edge_id long, class string, cost double, reverse_cost double"))


def test_profile_equals_a_plain_calculation(driven):
    steps, arrivals, step_rows, arrival_rows, _ = driven
    totals = {r: agg for r, _, _, edge, _, agg in steps if edge == -1}
    times = {r: (a, (b - a).total_seconds()) for r, a, b in arrivals if b > a}
    seen = defaultdict(list)
    for r, _, _, edge, cost, agg in steps:
        if edge > 0 and r in times:
            departed, seconds = times[r]
            ratio = seconds / totals[r]
            seen[edge, (departed + timedelta(seconds=agg * ratio)).hour].append(cost * ratio)
    got = journeys.edge_speed_profile(journeys.observed_journeys(arrival_rows, step_rows), step_rows).collect()
    assert {(r[0], r[1]): r[2] for r in got} == {k: len(v) for k, v in seen.items()}
    for row in got:
        assert np.allclose(row[3:], np.quantile(seen[row[0], row[1]], [0.1, 0.5, 0.9]))


def test_factors_are_found_despite_outliers(driven):
    _, _, steps, arrivals, edges = driven
    observed = journeys.observed_journeys(arrivals, steps)
    factors = journeys.class_factors(observed, steps, edges)
    found = dict(map(tuple, factors.collect()))
    assert found["primary"] == pytest.approx(1.5, rel=0.08) and found["residential"] == pytest.approx(0.8, rel=0.08)
    assert 0.8 < found["trunk"] < 1.5
    costs = {r["edge_id"]: (r["cost"], r["reverse_cost"]) for r in journeys.corrected_edges(edges, factors).collect()}
    assert costs[1] == (10 * found["primary"], -1.0) and costs[3] == (10 * found["residential"],) * 2


def test_without_journeys_costs_stay(driven):
    _, _, steps, arrivals, edges = driven
    none = journeys.observed_journeys(arrivals.limit(0), steps)
    assert {r["factor"] for r in journeys.class_factors(none, steps, edges).collect()} == {1.0}
