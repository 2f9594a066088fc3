"""Assignments: brute force over all plans of small made-up cases, and the sample tables."""

import os
from itertools import permutations

import numpy as np
import pytest

from helpers import DATA_ROOT, MEDIUM
from lakemill.operators.transport import cheapest_flow
from lakemill.plans import assignment as a


def least(cost, supply, demand):
    """Least cost over every way to pair single units."""
    one, two = np.repeat(np.arange(len(supply)), supply), np.repeat(np.arange(len(demand)), demand)
    if len(one) > len(two):
        return least(cost.T, demand, supply)
    return min(sum(cost[i, j] for i, j in zip(one, pick)) for pick in permutations(two, len(one)))


def test_flow_is_cheapest():
    rng = np.random.default_rng(3)
    for _ in range(150):
        n, m = rng.integers(1, 5, 2)
        cost = rng.integers(0, 9, (n, m)).astype(float)
        supply, demand = rng.multinomial(rng.integers(0, 6), np.ones(n) / n), rng.multinomial(rng.integers(0, 7), np.ones(m) / m)
        flow = cheapest_flow(cost, supply, demand)
        assert (flow >= 0).all() and (flow.sum(1) <= supply).all() and (flow.sum(0) <= demand).all()
        assert flow.sum() == min(supply.sum(), demand.sum())
        assert (flow * cost).sum() == pytest.approx(least(cost, supply, demand))


def test_large_flow_has_no_cheaper_detour():
    rng = np.random.default_rng(4)
    cost = a.great_circle(rng.uniform(-80, 80, (150, 2)), rng.uniform(-80, 80, (140, 2)))
    supply, demand = rng.integers(0, 10**9, 150), rng.integers(0, 10**9, 140)
    flow = cheapest_flow(cost, supply, demand)
    assert flow.sum() == min(supply.sum(), demand.sum())
    # Moving a unit of one row to another's column and back, in a circle of any length, never saves anything.
    used = flow > 0
    swap = np.array([np.where(used[i], cost[:, :] - cost[i], np.inf).min(axis=1) for i in range(150)])
    for k in range(150):
        swap = np.minimum(swap, swap[:, k, None] + swap[None, k])
    assert swap.diagonal().min() > -1e-6


@pytest.mark.parametrize("folder", [MEDIUM, os.path.join(DATA_ROOT, "odd")], ids=["medium", "odd"])
def test_sample_tables(spark, folder, tmp_path):
    rows = a.logistics_assignment_plan(spark, folder, str(tmp_path)).collect()
    places = {r.city for r in a.city_positions(spark.read.parquet(f"{folder}/cities.parquet")).collect()}
    placed = lambda table, column: [r for r in spark.read.parquet(f"{tmp_path}/{table}").collect() if (r[column] or "").strip(" ").lower() in places]
    drivers, pending = placed("drivers", "hub_location"), placed("pending", "source_city")
    assert len(rows) == min(len(drivers), len(pending)) > 0
    assert {(r.driver_id, r.staff_full_name, r.hub_location) for r in rows} <= {tuple(d) for d in drivers}
    assert {(r.shipment_id, r.source_city) for r in rows} <= {tuple(p) for p in pending}
    assert len({r.shipment_id for r in rows}) == len({(r.driver_id, r.staff_full_name, r.hub_location) for r in rows}) == len(rows)
