import pytest

from helpers import MEDIUM, SMALL, assert_same_rows
from lakemill.plans import retail
from lakemill.plans import retail as r

CASES = [
    (r.retail_load, r.RETAIL_LOAD_SQL),
    (r.retail_category_monthly, r.CATEGORY_MONTHLY_SQL),
    (r.retail_top_customers, r.TOP_CUSTOMERS_SQL),
    (r.retail_value_tiers, r.VALUE_TIERS_SQL),
    (r.retail_gender_spend, r.GENDER_SPEND_SQL),
    (r.retail_payment_mix, r.PAYMENT_MIX_SQL),
    (r.retail_orphan_sales, r.ORPHAN_SALES_SQL),
    (r.retail_age_segments, r.AGE_SEGMENTS_SQL),
    (r.retail_winback, r.WINBACK_SQL),
    (r.retail_master, r.MASTER_SQL),
    (r.retail_gender_category, r.GENDER_CATEGORY_SQL),
    (r.retail_year_revenue, r.YEAR_REVENUE_SQL),
    (r.retail_mall_monthly, r.MALL_MONTHLY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_retail_matches_sql(spark, fn, sql):
    assert_same_rows(fn(spark, SMALL), sql, SMALL)


def test_top_customers_medium(spark):
    df = r.retail_top_customers(spark, MEDIUM)
    assert [row["rank"] for row in df.collect()] == [1, 2, 3, 4, 5]
    assert_same_rows(df, r.TOP_CUSTOMERS_SQL, MEDIUM)


def test_result_types(spark):
    df = r.retail_top_customers(spark, SMALL)
    assert dict(df.dtypes) == {
        "rank": "int", "customer_id": "string", "revenue": "decimal(31,2)",
        "tot_price": "decimal(20,2)", "tot_quantity": "bigint",
    }


def test_master_revenue_type(spark):
    assert dict(r.retail_master(spark, SMALL).dtypes)["total_revenue"] == "decimal(31,2)"


def _made_up_shop(spark, root):
    """Made-up shoppers and sales, worked out by hand in the tests below."""
    spark.createDataFrame([("C1", "F", 30, "Cash"), ("C2", None, None, None), ("C3", "M", 70, "Cash")],
                          "customer_id string, gender string, age int, payment_method string").write.parquet(f"{root}/shoppers.parquet")
    rows = [("I1", "C1", "Toys", 2, 500.0, "05-01-2023"), ("I2", "C1", "BOOKS", 1, 1000.0, "20-03-2023"), ("I3", "C1", None, 1, 9000.0, None),
            ("I4", "C2", "toys", None, 5.0, "31-01-2023"), ("I5", "C9", "toys", 1, 1.0, "30-06-2023"), ("I6", None, "toys", 1, 1.0, "01-01-2021")]
    spark.createDataFrame(rows, "invoice_no string, customer_id string, category string, quantity int, price double, invoice_date string").selectExpr(
        "invoice_no", "customer_id", "category", "quantity", "cast(price as decimal(10,2)) price", "invoice_date", "'m' shopping_mall").write.parquet(f"{root}/invoices.parquet")


def test_cohorts_by_hand(spark, tmp_path):
    _made_up_shop(spark, tmp_path)
    got = sorted((r["months_since"], r["cohort_size"], r["active"], r["retention"], float(r["revenue"]))
                 for r in retail.retail_cohort_retention(spark, str(tmp_path)).collect())
    assert got == [(0, 2, 2, 1.0, 1000.0), (2, 2, 1, 0.5, 1000.0)]


def test_customer_profiles_by_hand(spark, tmp_path):
    _made_up_shop(spark, tmp_path)
    got = {r["customer_id"]: (r["sales"], float(r["revenue"]), r["tier"], str(r["last_date"]), r["is_winback"], r["top_category"])
           for r in retail.retail_customer_360(spark, str(tmp_path)).collect()}
    assert got == {"C1": (3, 11000.0, "High", "2023-03-20", True, "books"), "C2": (1, 0.0, "Low", "2023-01-31", True, "toys"),
                   "C3": (0, 0.0, "Low", "None", False, None)}
