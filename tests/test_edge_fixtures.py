"""Small hand-made fixtures with hand-worked answers: NULLs, duplicate keys, ties, sets.

All rows here are made up for the tests.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakemill.operators.changes import snapshot
from lakemill.operators.profile import drop_nulls_rule, null_policy_counts
from lakemill.operators.relational import (
    audit_columns,
    join_frames,
    merge_frames,
    null_safe_on,
    union_frames,
)
from lakemill.operators.windows import rank_within
from lakemill.plans.reviews import constraint_violations


@pytest.fixture()
def people(spark):
    return spark.createDataFrame(
        [(1, "a", 30), (2, "b", 40), (3, "c", 50), (4, "d", 20), (5, "e", 25), (6, "f", 35)],
        "id int, name string, age int")


@pytest.fixture()
def cities(spark):
    return spark.createDataFrame([(1, "x"), (2, "y"), (7, "z"), (8, "w")], "id int, city string")


def test_null_ladder(spark):
    rows = [(None, None, None), (8, "k", 1), (None, "m", None), (9, "n", 2), (None, None, None), (None, "p", 4), (7, None, None)]
    df = spark.createDataFrame(rows, "id int, name string, age int")
    cols = ["id", "name", "age"]
    got = {r["policy"]: r["rows_kept"] for r in null_policy_counts(df, {
        "any": drop_nulls_rule(cols, "any"), "all": drop_nulls_rule(cols, "all"),
        "thresh2": drop_nulls_rule(cols, thresh=2)}).collect()}
    assert got == {"any": 2, "all": 5, "thresh2": 3}
    assert df.dropna(how="any").count() == 2 and df.dropna(how="all").count() == 5
    assert df.dropna(thresh=2).count() == 3


def test_join_counts(people, cities):
    counts = {how: join_frames(people, cities, "id", how).count()
              for how in ["inner", "left", "right", "full_outer", "semi", "anti"]}
    assert counts == {"inner": 2, "left": 6, "right": 4, "full_outer": 8, "semi": 2, "anti": 4}
    with pytest.raises(ValueError):
        join_frames(people, cities, "id", "sideways")


def test_null_keys(spark, people, cities):
    p = people.union(spark.createDataFrame([(None, "n", 1)], people.schema))
    c = cities.union(spark.createDataFrame([(None, "q")], cities.schema))
    assert p.join(c, "id", "left").count() == 7
    assert p.join(c, p["id"] == c["id"]).count() == 2
    assert p.join(c, null_safe_on(p, c, ["id"])).count() == 3


def test_duplicate_keys_multiply(spark, people, cities):
    p = people.union(people.filter("id = 1"))
    c = cities.union(cities.filter("id = 2"))
    assert p.join(c, "id").count() == 4 and p.join(c, "id", "left").count() == 8


def test_ties(spark):
    rows = [("q", "north", 7), ("r", "north", 7), ("s", "north", 7), ("t", "north", 4), ("u", "north", 4), ("v", "north", 1),
            ("w", "south", None), ("x", "south", None), ("y", "south", -3)]
    df = spark.createDataFrame(rows, "name string, dept string, salary int")
    r = {x["name"]: x for x in rank_within(df, ["dept"], "salary", ["name"]).collect()}
    assert [r[n]["rnk"] for n in "qrstuv"] == [1, 1, 1, 4, 4, 6]
    assert [r[n]["drnk"] for n in "qrstuv"] == [1, 1, 1, 2, 2, 3]
    assert [r[n]["rn"] for n in "qrstuv"] == [1, 2, 3, 4, 5, 6]
    assert [r[n]["rnk"] for n in "ywx"] == [1, 2, 2]


def test_sets(spark):
    a = spark.createDataFrame([(1,), (2,), (3,)], "v int")
    b = spark.createDataFrame([(3,), (4,), (5,)], "v int")
    assert union_frames(a, b).count() == 6 and union_frames(a, b, distinct=True).count() == 5
    assert a.intersect(b).count() == 1 and a.subtract(b).count() == 2
    wide = spark.createDataFrame([(9, "x")], "v int, w string")
    merged = merge_frames(a, wide)
    assert merged.count() == 4 and merged.filter("w IS NULL").count() == 3


def test_constraint_batch(spark):
    good = spark.createDataFrame([(1, 5, 0)], "uniqueid bigint, rating int, usefulcount int")
    bad = spark.createDataFrame([(1, 5, -100), (None, 11, 3)], "uniqueid bigint, rating int, usefulcount int")
    assert sum(r["violations"] for r in constraint_violations(good).collect()) == 0
    v = {r["constraint_name"]: r["violations"] for r in constraint_violations(bad).collect()}
    assert v == {"uniqueid_not_null": 1, "rating_range": 1, "usefulcount_nonneg": 1}


def test_audit_columns(spark, people):
    out = audit_columns(people, "system1", "job-7")
    assert set(out.columns) >= {"source", "job_id", "load_date", "load_ts"}
    assert out.filter("source = 'system1' AND job_id = 'job-7'").count() == 6


def test_incremental_history(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [(i, i, f"n{i}", "INSERT", t0, 1) for i in range(1, 6)]
    rows += [(6, 6, "n6", "INSERT", t0 + dt.timedelta(days=1), 2)]
    rows += [(7, 6, "n6b", "UPDATE", t0 + dt.timedelta(days=2), 3)]
    ch = spark.createDataFrame(rows, "change_id bigint, id bigint, name string, op string, updated_at timestamp, v bigint")
    assert ch.count() == 7
    current = snapshot(ch, "id", ["name"], "v", "change_id")
    assert current.count() == 6
    assert current.filter("id = 6").first()["name"] == "n6b"


def test_cluster_settings_scale():
    from lakemill.config import cluster_settings

    big = cluster_settings(100 * 2**40, executors=1000)
    assert int(big["spark.sql.shuffle.partitions"]) == 409600
    small = cluster_settings(10 * 2**20, executors=2)
    assert int(small["spark.sql.shuffle.partitions"]) == 16
