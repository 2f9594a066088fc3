"""Reporting trees: hand-worked chains, circles and gaps, and random forests by brute force."""

import random

from helpers import SMALL, assert_same_rows
from lakemill.operators import hierarchy
from lakemill.operators.hierarchy import tree_totals
from lakemill.plans import employees


def totals(spark, rows):
    df = spark.createDataFrame(rows, "id bigint, boss bigint, pay int")
    return {r[0]: tuple(r)[1:] for r in tree_totals(df, "id", "boss", "pay").collect()}


def by_hand(rows):
    """Every node's chain of bosses followed one step at a time."""
    boss, pay = {i: b for i, b, _ in rows}, {i: p or 0 for i, _, p in rows}
    above = {}
    for i in boss:
        chain, at = [], boss[i]
        while at in boss and at not in chain:
            chain.append(at)
            at = boss[at]
        above[i] = (chain, at in boss)
    out = {}
    for i, (chain, circle) in above.items():
        team = [j for j, (up, _) in above.items() if i in up and i != j]
        out[i] = (None if circle else len(chain) + 1, None if circle else (chain or [i])[-1], len(team), sum(pay[j] for j in team))
    return out


def test_chain_circle_and_missing_manager(spark):
    chain = [(i, i - 1 if i > 1 else None, 1) for i in range(1, 38)]
    # 100 to 102 form a circle with 103 below it, 200 manages itself, the manager of 300 is unknown.
    rows = chain + [(100, 101, 5), (101, 102, None), (102, 100, 7), (103, 101, 11), (200, 200, 3), (201, 200, 4), (300, 999, 2), (301, 300, None)]
    found = totals(spark, rows)
    assert found[37] == (37, 1, 0, 0) and found[1] == (1, 1, 36, 36)
    assert found[100] == (None, None, 3, 18) and found[101] == (None, None, 3, 23) and found[103] == (None, None, 0, 0)
    assert found[200] == (None, None, 1, 4) and found[201] == (None, None, 0, 0)
    assert found[300] == (1, 300, 1, 0) and found[301] == (2, 300, 0, 0)
    assert found == by_hand(rows)


def test_random_references_equal_a_step_by_step_walk(spark):
    r = random.Random(11)
    for n in (1, 12, 60):
        rows = [(i, r.choice([None, 500, r.randrange(n), r.randrange(max(i, 1))]), r.choice([None, 1, 20])) for i in range(n)]
        assert totals(spark, rows) == by_hand(rows)
    assert totals(spark, []) == {}


def test_rounds_grow_with_the_logarithm_of_the_depth(spark, monkeypatch):
    rounds, double = [], hierarchy._double
    monkeypatch.setattr(hierarchy, "_double", lambda s: rounds.append(1) or double(s))
    assert totals(spark, [(i, i - 1, 1) for i in range(1, 201)])[200][0] == 200
    assert len(rounds) == 8


def test_org_chart_equals_recursive_sql(spark):
    assert_same_rows(employees.employee_org_chart(spark, SMALL), employees.ORG_CHART_SQL, SMALL)
