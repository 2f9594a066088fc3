"""Property tests of the table-change operators on random made-up change feeds."""

import datetime as dt
import os
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lakemill.operators.changes import merge, restore_rows, retention_split, snapshot

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
T0 = dt.datetime(2024, 1, 1)


@st.composite
def change_feeds(draw):
    """Random feeds: per key an INSERT, then UPDATEs, maybe a final DELETE; 1-8 versions."""
    rows, cid = [], 0
    for key in range(draw(st.integers(1, 6))):
        version = draw(st.integers(1, 4))
        ops = ["INSERT"] + ["UPDATE"] * draw(st.integers(0, 3)) + (["DELETE"] if draw(st.booleans()) else [])
        for op in ops:
            cid += 1
            payload = None if op == "DELETE" else draw(st.sampled_from(["a", "b", "c", None]))
            rows.append((cid, key, op, payload, version, T0 + dt.timedelta(days=version)))
            version += draw(st.integers(0, 2))
    return rows


SCHEMA = "change_id bigint, k bigint, op string, p string, v bigint, ts timestamp"


def _state(rows, version):
    latest = {}
    for cid, k, op, p, v, _ in sorted(rows, key=lambda r: (r[4], r[0])):
        if v <= version:
            latest[k] = (op, p)
    return {k: p for k, (op, p) in latest.items() if op != "DELETE"}


def _snap(df, version):
    return {r["k"]: r["p"] for r in snapshot(df, "k", ["p"], "v", "change_id", version).collect()}


@SETTINGS
@given(change_feeds(), st.integers(0, 12))
def test_snapshot_matches_replay(spark, rows, version):
    df = spark.createDataFrame(rows, SCHEMA)
    assert _snap(df, version) == _state(rows, version)


@SETTINGS
@given(change_feeds(), st.integers(1, 12))
def test_retention_keeps_states_from_cutoff(spark, rows, cut_version):
    df = spark.createDataFrame(rows, SCHEMA)
    cutoff = T0 + dt.timedelta(days=cut_version)
    kept = retention_split(df, "k", "v", "change_id", "ts", F.lit(cutoff)).filter(~F.col("__purge")) \
        .drop("__purge")
    for version in sorted({r[4] for r in rows if r[5] >= cutoff}):
        assert _snap(kept, version) == _state(rows, version)


@SETTINGS
@given(change_feeds(), st.integers(0, 12))
def test_restore_reproduces_the_old_state(spark, rows, restore_to):
    df = spark.createDataFrame(rows, SCHEMA)
    current = max(r[4] for r in rows)
    old = snapshot(df, "k", ["p"], "v", "change_id", restore_to)
    new = snapshot(df, "k", ["p"], "v", "change_id", current)
    comp = restore_rows(old, new, "k", ["p"]).select(
        (F.lit(10**6) + F.monotonically_increasing_id()).alias("change_id"), "k", "op", "p",
        F.lit(current + 1).alias("v"), F.lit(T0).alias("ts"))
    assert _snap(df.unionByName(comp), current + 1) == _state(rows, restore_to)


@SETTINGS
@given(st.dictionaries(st.integers(0, 20), st.sampled_from(["x", "y", None]), max_size=12),
       st.dictionaries(st.integers(0, 20), st.sampled_from(["u", "w", None]), max_size=12),
       st.booleans())
def test_merge_matches_dictionary_merge(spark, target, source, sync):
    schema = "id bigint, val string, other string"
    t = spark.createDataFrame([(k, v, f"keep{k}") for k, v in target.items()], schema)
    s = spark.createDataFrame([(k, v, f"src{k}") for k, v in source.items()], schema)
    got = {r["id"]: (r["val"], r["other"]) for r in
           merge(t, s, "id", ["val"], delete_unmatched_target=sync).filter("__action <> 'deleted'").collect()}
    want = {} if sync else {k: (v, f"keep{k}") for k, v in target.items()}
    for k, v in source.items():
        want[k] = (v, f"keep{k}" if k in target else f"src{k}")
    assert got == want


def test_library_and_tests_stand_alone():
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    pattern = re.compile(r"^\s*(from|import)\s+(_checks|__spark_entry__)\b", re.M)
    for folder in ("lakemill", "tests"):
        for dirpath, _, files in os.walk(os.path.join(root, folder)):
            for f in files:
                if f.endswith(".py"):
                    with open(os.path.join(dirpath, f)) as fh:
                        assert not pattern.search(fh.read()), f
