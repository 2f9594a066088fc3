import pytest

from helpers import SMALL, assert_same_rows
from lakemill.plans import employees as e
from lakemill.plans import transactions as t

CASES = [
    (t.txn_rank_in_category, t.RANK_IN_CATEGORY_SQL),
    (t.txn_global_rank, t.GLOBAL_RANK_SQL),
    (t.txn_top_per_category, t.TOP_PER_CATEGORY_SQL),
    (t.txn_nth_highest, t.NTH_HIGHEST_SQL),
    (t.txn_spend_gaps, t.SPEND_GAPS_SQL),
    (t.txn_running_total, t.RUNNING_TOTAL_SQL),
    (t.txn_share_of_category, t.SHARE_OF_CATEGORY_SQL),
    (t.txn_rollup, t.ROLLUP_SQL),
    (t.txn_cube, t.CUBE_SQL),
    (t.txn_pivot_channel, t.PIVOT_CHANNEL_SQL),
    (t.txn_monthly_counts, t.MONTHLY_COUNTS_SQL),
    (t.txn_customer_recency, t.CUSTOMER_RECENCY_SQL),
    (e.employee_hierarchy, e.HIERARCHY_SQL),
    (e.employee_salary_rank, e.SALARY_RANK_SQL),
    (e.employee_dob_render, e.DOB_RENDER_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, fn, sql):
    assert_same_rows(fn(spark, SMALL), sql, SMALL)


def _odd():
    import os
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("fn,sql", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_matches_sql_on_odd_rows(spark, fn, sql):
    assert_same_rows(fn(spark, _odd()), sql, _odd())


def test_rank_with_small_id_blocks(spark):
    from pyspark.sql import functions as F

    from lakemill.operators.windows import rank_within

    txns = t.card_txns(spark, SMALL).select("txnid", "cat", "amt")
    ranked = rank_within(txns, ["cat"], "amt", ["txnid"], block=F.floor(F.col("txnid") / 7))
    assert_same_rows(ranked.select("txnid", "cat", "amt", "rn", "rnk", "drnk"), t.RANK_IN_CATEGORY_SQL, SMALL)


def test_spend_gaps_by_hand(spark, tmp_path):
    # Made-up purchases; the second one has no amount.
    rows = [(1, "01-05-2024", 9, 10.0), (2, "01-05-2024", 9, None), (3, "01-07-2024", 9, 30.0), (4, "02-01-2024", 9, 40.0), (5, None, 9, 5.0)]
    spark.createDataFrame(rows, "txnid long, txndt string, custid long, amt float").write.parquet(str(tmp_path / "card_txns.parquet"))
    got = {r["txnid"]: tuple(r)[4:] for r in t.txn_spend_gaps(spark, str(tmp_path)).collect()}
    assert got == {
        5: (None, 10.0, 0.0, None, 5.0), 1: (5.0, None, 0.0, 30.0, 5.0), 2: (10.0, 30.0, 5.0, 40.0, 5.0),
        3: (None, 40.0, 10.0, 0.0, 5.0), 4: (30.0, None, None, 0.0, 5.0),
    }


def test_neighbours_with_small_id_blocks(spark):
    from pyspark.sql import functions as F

    from lakemill.operators.windows import neighbours

    txns = t.with_txn_date(t.card_txns(spark, SMALL)).select(
        "custid", "txnid", "txn_date", "amt", F.floor(F.col("txnid") / 5).alias("blk"))
    nb = neighbours(txns, ["custid"], ["txn_date", "blk"], ["txnid"], "amt")
    out = nb.select("custid", "txnid", "txn_date", "amt", "prev1", "next1", "prev2", "next2", "first")
    sql = t.SPEND_GAPS_SQL.replace(", 2, 0::FLOAT)", ", 2)")
    assert_same_rows(out, sql, SMALL, check_names=False)
