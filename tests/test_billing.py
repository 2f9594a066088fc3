"""Streamed billing: SQL on the sample tables, and any order and split of made-up arrivals."""

import datetime as dt
import os
import random

import pytest

from helpers import DATA_ROOT, SMALL, assert_same_rows
from lakemill.operators.versions import TableVersions
from lakemill.streaming import billing as b

SILVER = "order_id string, shipment_id bigint, source_city string, shipment_date date, shipment_cost double"
MAY, JUNE = dt.date(2024, 5, 9), dt.date(2024, 6, 1)
# Made-up shipments: order A moves to another city and month, B loses its price, C has no date, D comes twice.
ROWS = [("A", 1, "Pune ", MAY, 10.1), ("A", 5, "Goa", JUNE, 20.2), ("A", 3, "Pune", MAY, 11.0), ("B", 2, "goa", JUNE, 5.0), ("B", 6, "GOA", JUNE, None),
        ("C", 4, "Pune", None, None), ("D", 7, "Agra", MAY, 0.3), ("D", 7, "Agra", MAY, 0.3)]
EXPECTED = {("goa", JUNE, 2, 2, 20.2), ("pune", None, 1, 0, None), ("agra", dt.date(2024, 5, 1), 1, 0, 0.3)}


@pytest.mark.parametrize("folder", [SMALL, os.path.join(DATA_ROOT, "odd")], ids=["small", "odd"])
def test_matches_sql(spark, folder):
    assert_same_rows(b.logistics_stream_billing(spark, folder), b.STREAM_BILLING_SQL, folder)


def land(spark, root, rows):
    spark.createDataFrame(rows, SILVER).coalesce(1).write.mode("append").parquet(f"{root}/in")


def bill(spark, root):
    """Bill what has landed, with tables opened anew as after a restart."""
    source = spark.readStream.schema(SILVER).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
    bills = TableVersions(spark, f"{root}/bills")
    b.bill_shipments(source, TableVersions(spark, f"{root}/orders"), bills, f"{root}/checkpoint")
    return {tuple(r) for r in b.billing(bills).collect()}


def test_order_and_split_of_arrivals_change_nothing(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(b, "MAX_PARTS", 2)
    rows = random.Random(5).sample(ROWS, len(ROWS))
    for cut in (rows[:3], rows[3:4], rows[4:], rows[:2]):
        land(spark, tmp_path, cut)
        found = bill(spark, tmp_path)
    assert found == EXPECTED


def test_right_after_each_batch_and_after_a_failure(spark, tmp_path, monkeypatch):
    land(spark, tmp_path, ROWS[:1])
    assert bill(spark, tmp_path) == {("pune", dt.date(2024, 5, 1), 1, 0, 10.1)}
    land(spark, tmp_path, ROWS[1:])
    store = b._store

    def fail_on_orders(table, *args):
        if table.root.endswith("orders"):
            raise OSError("no space")
        store(table, *args)

    monkeypatch.setattr(b, "_store", fail_on_orders)
    with pytest.raises(Exception, match="no space"):
        bill(spark, tmp_path)
    monkeypatch.setattr(b, "_store", store)
    assert bill(spark, tmp_path) == EXPECTED


def test_a_batch_is_read_once(spark, tmp_path):
    reads = spark.sparkContext.accumulator(0)

    def count(rows):
        for r in rows:
            reads.add(r.num_rows)
            yield r

    land(spark, tmp_path, ROWS)
    source = spark.readStream.schema(SILVER).parquet(f"{tmp_path}/in").mapInArrow(count, SILVER)
    bills = TableVersions(spark, f"{tmp_path}/bills")
    b.bill_shipments(source, TableVersions(spark, f"{tmp_path}/orders"), bills, f"{tmp_path}/checkpoint")
    assert {tuple(r) for r in b.billing(bills).collect()} == EXPECTED
    assert reads.value == len(ROWS)
