"""Stored table versions: what each holds, what failed steps leave, and checked appends."""

import pytest
from pyspark.sql import functions as F

from lakemill.operators.versions import CHANGE, TableVersions
from lakemill.plans.reviews import append_checked, change_reviews

COLUMNS = "uniqueid bigint, drugname string, condition string, rating int, review_date date, usefulcount int"


def reviews(spark, *rows):
    return spark.createDataFrame([(i, f"drug{i}", c, r, None, u) for i, c, r, u in rows], COLUMNS)


def content(table, version=None):
    return sorted(((r.uniqueid, r.condition, r.rating, r.usefulcount) for r in table.read(version).collect()), key=str)


def test_every_version_stays_readable(spark, tmp_path):
    table = TableVersions(spark, str(tmp_path))
    assert table.latest is None
    table.replace(reviews(spark, (1, "Migraine", 5, 1), (2, "Gout", 3, 1), (3, None, None, 1), (4, "Acne", 9, 1)), "create")
    # The batch updates 1, adds 5 and a row without a key.
    change_reviews(table, reviews(spark, (1, "Flu", 8, 7), (5, "Flu", 2, 0), (None, None, 1, 0)))
    history = [tuple(r) for r in table.history(rating_sum=F.col("rating")).orderBy("version").collect()]
    assert history == [
        (0, "create", 4, 0, 0, 4, 17),
        (1, "update", 0, 1, 0, 4, 16),
        (2, "delete", 0, 0, 1, 3, 13),
        (3, "merge", 2, 1, 0, 5, 16),
        (4, "sync", 1, 2, 3, 3, 7),
    ]
    assert content(table, 1) == [(1, "Migraine", 4, 1), (2, "Gout", 3, 1), (3, None, None, 1), (4, "Acne", 9, 1)]
    assert content(table, 3) == [(1, "Flu", 4, 7), (3, None, None, 1), (4, "Acne", 9, 1), (5, "Flu", 2, 0), (None, None, 1, 0)]
    assert content(TableVersions(spark, str(tmp_path))) == [(1, "Flu", 4, 7), (5, "Flu", 2, 0), (None, None, 1, 0)]


def test_a_failed_step_leaves_no_version(spark, tmp_path):
    table = TableVersions(spark, str(tmp_path))
    table.replace(reviews(spark, (1, "Flu", 5, 1)), "create")
    broken = table.read().withColumn("rating", F.raise_error(F.lit("stop here")).cast("int"))
    with pytest.raises(Exception, match="stop here"):
        table.replace(broken, "update")
    twice = reviews(spark, (1, "Flu", 8, 7), (1, "Flu", 9, 7))
    with pytest.raises(Exception, match="several source rows"):
        change_reviews(table, twice)
    again = TableVersions(spark, str(tmp_path))
    assert again.latest == 2 and content(again) == [(1, "Flu", 5, 1)]
    assert again.replace(again.read(), "touch") == 3
    with pytest.raises(ValueError, match="no version 9"):
        again.read(9)


def test_appends_share_files_and_may_widen_the_table(spark, tmp_path):
    table = TableVersions(spark, str(tmp_path))
    table.append(spark.createDataFrame([(1,)], "id bigint"))
    table.append(spark.createDataFrame([(2, "x")], "id bigint, tag string"))
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, None), (2, "x")] and CHANGE not in table.read().columns
    assert [tuple(r)[2:] for r in table.history().orderBy("version").collect()] == [(1, 0, 0, 1), (1, 0, 0, 2)]
    assert len(table.entries[1].folders) == 2 and table.entries[0].folders[0] == table.entries[1].folders[0]


def test_a_batch_is_appended_whole_or_not_at_all(spark, tmp_path):
    table = TableVersions(spark, str(tmp_path))
    table.replace(reviews(spark, (1, "Flu", 5, 1)), "create")
    report, accepted = append_checked(table, reviews(spark, (2, None, 10, 0), (3, "Flu", 11, 0)))
    assert not accepted and content(table) == [(1, "Flu", 5, 1)] and table.latest == 0
    assert {r.constraint_name: r.violations for r in report.collect()} == {"uniqueid_not_null": 0, "rating_range": 1, "usefulcount_nonneg": 0}
    report, accepted = append_checked(table, reviews(spark, (2, None, 10, 0), (3, "Flu", None, 4)))
    assert accepted and content(table) == [(1, "Flu", 5, 1), (2, None, 10, 0), (3, "Flu", None, 4)]
