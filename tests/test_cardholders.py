"""Unusual spending and recommendations: SQL on the sample tables and hand-worked rows."""

import datetime as dt
import os

import pytest

from helpers import DATA_ROOT, MEDIUM, SMALL, assert_same_rows
from lakemill.plans import cardholders as c

TXN = "txnid bigint, txndt string, custid bigint, amt float, cat string, prod string, city string, state string, spendby string"


@pytest.mark.parametrize("folder", [SMALL, MEDIUM, os.path.join(DATA_ROOT, "odd")], ids=["small", "medium", "odd"])
@pytest.mark.parametrize("fn,sql", [(c.txn_unusual_spend, c.UNUSUAL_SPEND_SQL), (c.txn_product_recommendations, c.PRODUCT_RECOMMENDATIONS_SQL)],
                         ids=["unusual_spend", "product_recommendations"])
def test_matches_sql(spark, fn, sql, folder):
    assert_same_rows(fn(spark, folder), sql, folder)


def txns(spark, rows):
    """Transactions made up for the test from (id, day of the year 2024, customer, amount)."""
    day = lambda n: None if n is None else (dt.date(2024, 1, 1) + dt.timedelta(n)).strftime("%m-%d-%Y")
    return spark.createDataFrame([(i, day(n), who, amt, "c", "p", "t", "s", "cash") for i, n, who, amt in rows], TXN)


def test_unusual_spend_looks_back_90_days(spark):
    usual = [(i, i % 3, 1, 10.0 + i % 2) for i in range(6)]
    odd = [(10, 3, 1, 1000.0), (10, 3, 1, 1000.0),  # a repeat counts once
           (11, 3, 1, 900.0),  # the same day doesn't count
           (12, 91, 1, 50000.0),  # day 1 is 90 days back, day 0 is not: six rows are left
           (13, 200, 1, 99999.0),  # nothing in the last 90 days
           (14, 3, 2, 1000.0), (15, None, 1, 1000.0), (16, 3, 1, float("nan")), (17, 3, 1, None), (18, 3, 1, float("inf"))]
    found = {r.txnid: r for r in c.unusual_spend(txns(spark, usual + odd)).collect()}
    assert found.keys() == {10, 11, 12}
    assert found[10].past_count == 6 and found[10].past_mean == 10.5
    assert found[10].past_stddev == pytest.approx(0.3 ** 0.5)
    assert found[12].past_count == 6


def test_equal_large_amounts_have_no_spread(spark):
    rows = [(i, i // 50, 1, 1234567.875) for i in range(500)]
    last = c.unusual_spend(txns(spark, [*rows, (900, 11, 1, 1234580.0)])).collect()
    assert [r.txnid for r in last] == [900] and last[0].past_stddev < 1.3


def test_recommendations_by_hand(spark):
    # Made-up purchases: bread is bought by 1, 2, 3 and butter by 1, 2; 4 buys only salt, which nobody else does.
    bought = [(1, "bread"), (1, "butter"), (1, "butter"), (2, "bread"), (2, "butter"), (2, "jam"), (3, "bread"), (4, "salt"), (5, None)]
    found = {(r.custid, r["rank"]): (r["prod"], r.score) for r in c.recommendations(spark.createDataFrame(bought, "custid bigint, prod string")).collect()}
    assert found == {(1, 1): ("jam", round(1 / 3 ** 0.5 + 1 / 2 ** 0.5, 6)),
                     (3, 1): ("butter", round(2 / 6 ** 0.5, 6)), (3, 2): ("jam", round(1 / 3 ** 0.5, 6))}


def test_sets_are_scored_where_they_are(spark, monkeypatch):
    monkeypatch.setattr(c, "TASK_SCORES", 50)
    found = c.txn_product_recommendations(spark, SMALL)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(one" not in plan and "hashpartitioning(prod" not in plan and "hashpartitioning(bought" in plan
    assert_same_rows(found, c.PRODUCT_RECOMMENDATIONS_SQL, SMALL)
