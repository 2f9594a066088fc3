from decimal import Decimal

import number_words
import pytest
from pyspark.sql import functions as F

from helpers import SMALL
from lakemill.functions import udfs
from lakemill.functions.udfs import number_in_words
from lakemill.plans import  quality


def test_udfs_match_builtins(spark):
    # Made-up rows including NULLs.
    df = spark.createDataFrame([("Pilot", 17), (None, None), ("nurse", 55), ("Chef", 56)], "p string, age int")
    udfs.register(spark)
    df.createOrReplaceTempView("udf_rows")
    got = spark.sql("SELECT upper_dollar_lower(p) u, square(age) sq, age_group(age) g, upper_or_null(p) up, "
                    "double_age(age) d FROM udf_rows").collect()
    want = df.select(
        F.concat(F.upper("p"), F.lit("$"), F.lower("p")).alias("u"), (F.col("age").cast("bigint") ** 2).cast("bigint"),
        F.when(F.col("age") < 18, "minor").when(F.col("age") <= 55, "midage").when(F.col("age") > 55, "senior"),
        F.upper("p"), (F.col("age") * 2).cast("bigint"),
    ).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in want]


def test_profile_describe(spark):
    d = {(r["table_name"], r["column_name"], r["summary"]): r["value"] for r in quality.profile_describe(spark, SMALL).collect()}
    s = {(r["table_name"], r["column_name"]): r for r in quality.profile_summary(spark, SMALL).collect()}
    for (t, c), r in s.items():
        assert int(d[(t, c, "count")]) == r["count"]
        assert float(d[(t, c, "max")]) == pytest.approx(r["max"])


def test_numbers_in_words_read_back():
    for n in [*range(1100), 10**6, 10**9 + 1, 999_999_999_999, 20_000_019_000, 110_000]:
        assert number_words.parse(number_in_words(n)) == n
