import pytest

from helpers import SMALL, assert_same_rows, duck
from lakemill.operators.profile import text_profile
from lakemill.plans import quality as qa

CASES = [
    (qa.profile_uniqueness, qa.UNIQUENESS_SQL),
    (qa.profile_duplicate_keys, qa.DUPLICATE_KEYS_SQL),
    (qa.staff_null_policies, qa.NULL_POLICIES_SQL),
    (qa.staff_fill_nulls, qa.FILL_NULLS_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, fn, sql):
    assert_same_rows(fn(spark, SMALL), sql, SMALL)


def test_summary_exact_parts_and_quartile_ranks(spark):
    df = qa.profile_summary(spark, SMALL)
    assert_same_rows(df.drop("p25", "p50", "p75"), qa.SUMMARY_EXACT_SQL, SMALL)
    con = duck(SMALL)
    for r in df.collect():
        values = sorted(v[0] for v in con.execute(
            f"SELECT {r['column_name']}::DOUBLE FROM {r['table_name']} WHERE {r['column_name']} IS NOT NULL"
        ).fetchall())
        n = len(values)
        for q, got in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            assert got in values
            lo = values.index(got)
            hi = n - 1 - values[::-1].index(got)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_text_profile_of_odd_columns(spark):
    big = str(2**40)
    rows = [("7", "1", "1.5", " 3", None, "9" * 30, "b", "2024-01-01"), ("-3", big, "2", "4", "", "1e3", "É", "2024-01-02"), ("7", None, "", "5", None, ".5", "Z", None)]
    df = spark.createDataFrame(rows, "i string, l string, d string, spaced string, none string, huge string, t string, day string")
    found = {r.column_name: tuple(r)[1:] for r in text_profile(df).collect()}
    assert found["i"] == ("int", 3, 0, -3.0, 7.0, 11 / 3, pytest.approx(5.7735, abs=1e-4), None, None)
    assert found["l"][:3] == ("bigint", 2, 1) and found["d"][:5] == ("double", 2, 1, 1.5, 2.0) and found["huge"][:5] == ("double", 3, 0, 0.5, 1e30)
    assert found["spaced"] == ("string", 3, 0, None, None, None, None, " 3", "5") and found["none"][:3] == ("string", 0, 3)
    assert found["t"][-2:] == ("Z", "É") and found["day"] == ("string", 2, 1, None, None, None, None, "2024-01-01", "2024-01-02")


def test_feeds_are_profiled_as_they_are(spark):
    con = duck(SMALL)
    found = {(r.table_name, r.column_name): r for r in qa.raw_feed_profile(spark, SMALL).collect()}
    numbers = {("shipments", "shipment_id"): "int", ("shipments", "shipment_cost"): "double", ("shipments", "shipment_weight_kg"): "double",
               ("invoices", "price"): "double",
               ("invoices", "quantity"): "int", ("shoppers", "age"): "int"}
    assert {k for k, r in found.items() if r.data_type != "string"} == set(numbers)
    for (table, column), r in found.items():
        is_number = (table, column) in numbers
        value = f"{column}::DOUBLE" if is_number else f"nullif({column}, '')"
        filled, low, high = con.execute(f"SELECT count({value}), min({value}), max({value}) FROM {table}").fetchone()
        assert (r.filled, r.min_value if is_number else r.min_text, r.max_value if is_number else r.max_text) == (filled, low, high)
        assert r.data_type == numbers.get((table, column), "string")
        assert r.filled + r.missing == con.execute(f"SELECT count(*) FROM {table}").fetchone()[0]
