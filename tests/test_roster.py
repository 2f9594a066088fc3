import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import SMALL, _key, assert_same_rows, duck, rows_of
from lakemill.operators.changes import apply_changes, restore_rows, visible
from lakemill.plans import roster as ro

CASES = [
    (ro.roster_snapshot_as_of, ro.SNAPSHOT_SQL),
    (ro.roster_cdc_apply, ro.CDC_APPLY_SQL),
    (ro.roster_scd2_history, ro.SCD2_SQL),
    (ro.roster_change_history, ro.CHANGE_HISTORY_SQL),
    (ro.roster_delete_missing, ro.DELETE_MISSING_SQL),
    (ro.roster_superseded_versions, ro.SUPERSEDED_SQL),
    (ro.roster_history_retention, ro.RETENTION_SQL),
    (ro.roster_restore_version, ro.RESTORE_SQL),
    (ro.roster_role_history, ro.ROLE_HISTORY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, fn, sql):
    assert_same_rows(fn(spark, SMALL), sql, SMALL)


def _snap(df):
    return sorted(rows_of(df), key=lambda r: r[0])


def test_retention_keeps_every_state_from_cutoff(spark):
    ch = ro.changes(spark, SMALL)
    kept = ro.roster_history_retention(spark, SMALL)
    purged = ro.roster_history_retention(spark, SMALL, dry_run=True)
    assert kept.count() + purged.count() == ch.count()
    cutoff = ch.select(F.max("commit_ts")).first()[0] - dt.timedelta(hours=168)
    versions = [r[0] for r in ch.filter(F.col("commit_ts") >= cutoff).select("commit_version").distinct().collect()]
    for v in versions:
        assert _snap(ro.snapshot_as_of(kept, v)) == _snap(ro.snapshot_as_of(ch, v))


def test_restore_law(spark):
    comp = ro.roster_restore_version(spark, SMALL, restore_to=20)
    ch = ro.changes(spark, SMALL)
    appended = comp.withColumn("change_id", F.lit(10**12) + F.monotonically_increasing_id()) \
        .withColumn("commit_ts", F.current_timestamp())
    after = ch.unionByName(appended)
    assert _snap(ro.snapshot_as_of(after, 61)) == _snap(ro.snapshot_as_of(ch, 20))


def test_cdc_apply_is_idempotent_in_any_batching(spark):
    ch = ro.changes(spark, SMALL)
    order = ["updated_at", "change_id"]
    whole = apply_changes(None, ch, "shipment_id", ro.PAYLOAD, order)
    late = ch.filter("commit_version > 30")
    early = ch.filter("commit_version <= 30")
    batched = apply_changes(apply_changes(None, late, "shipment_id", ro.PAYLOAD, order), early,
                            "shipment_id", ro.PAYLOAD, order)
    again = apply_changes(whole, ch, "shipment_id", ro.PAYLOAD, order)
    want = _snap(visible(whole, "shipment_id", ro.PAYLOAD))
    assert _snap(visible(batched, "shipment_id", ro.PAYLOAD)) == want
    assert _snap(visible(again, "shipment_id", ro.PAYLOAD)) == want


def test_incremental_load_matches_sequential_loads(spark):
    """The closed form equals running the 60 loads one after another."""
    got = sorted(rows_of(ro.roster_jdbc_incremental_load(spark, SMALL)), key=_key)
    con = duck(SMALL)
    target, mark = [], dt.datetime(1970, 1, 1)
    for v in range(1, 61):
        src = con.execute(f"WITH ch AS (SELECT DISTINCT * FROM roster_changes) SELECT * FROM "
                          + ro._SNAP.format(v=v)).fetchall()
        new = [r for r in src if r[5] > mark]
        target += [(*r[:5], r[5].isoformat(sep=" "), v) for r in new]
        if new:
            mark = max(mark, max(r[5] for r in new))
    assert got == sorted(target, key=_key)


def test_snapshot_by_time(spark):
    ch = ro.changes(spark, SMALL)
    t = ch.filter("commit_version = 30").select("commit_ts").first()[0]
    assert _snap(ro.snapshot_as_of(ch, at=t)) == _snap(ro.snapshot_as_of(ch, 30))


def test_restored_deletes_carry_the_time_of_the_removed_row(spark):
    columns = "shipment_id bigint, role string, updated_at string"
    old = spark.createDataFrame([(1, "pilot", "mon"), (2, None, "mon"), (3, "clerk", "mon")], columns)
    new = spark.createDataFrame([(1, "pilot", "mon"), (2, "clerk", "mon"), (4, "cook", "tue")], columns)
    found = restore_rows(old, new, "shipment_id", ["role", "updated_at"], keep=("updated_at",)).collect()
    assert sorted(map(tuple, found)) == [(2, "UPDATE", None, "mon"), (3, "INSERT", "clerk", "mon"), (4, "DELETE", None, "tue")]


def test_erasing_leavers_keeps_the_history_usable(spark, tmp_path):
    assert_same_rows(ro.roster_erase_leavers(spark, SMALL), ro.ERASE_LEAVERS_SQL, SMALL)
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(days=n)
    # Made-up staff: 1 left 14 days before the last commit, 2 a little later, 3 came back, 4 stays.
    rows = [(1, 1, "Al", 30, "INSERT", 1, day(0)), (2, 2, "Bo", 31, "INSERT", 1, day(0)), (3, 3, "Cy", 32, "INSERT", 1, day(0)), (4, 1, None, None, "DELETE", 2, day(1)),
            (5, 3, None, None, "DELETE", 2, day(1)), (6, 2, None, None, "DELETE", 3, day(2)), (7, 3, "Cy", 33, "INSERT", 3, day(2)), (8, 4, "Di", 34, "INSERT", 4, day(15))]
    history = spark.createDataFrame([(i, k, n, n and "X", n and "pilot", a, op, ts, v, ts) for i, k, n, a, op, v, ts in rows],
                                    "change_id bigint, shipment_id bigint, first_name string, last_name string, role string, age int, op string, "
                                    "updated_at timestamp, commit_version bigint, commit_ts timestamp")
    once = ro.erase_leavers(history, 14, str(tmp_path / "a"))
    assert [(r.first_name, r.last_name, r.role, r.age) for r in once.orderBy("change_id").collect()] == [
        (None, None, "pilot", None), *[(n, n and "X", n and "pilot", a) for _, _, n, a, *_ in rows[1:]]]
    assert [r.shipment_id for r in spark.read.parquet(str(tmp_path / "a/erased")).collect()] == [1]
    again = ro.erase_leavers(once, 14, str(tmp_path / "b"))
    assert sorted(rows_of(again), key=str) == sorted(rows_of(once), key=str)
