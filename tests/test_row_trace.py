"""Lost rows: SQL over the layers, the gold core itself, and hand-worked rows."""

import json
import os

import pytest

from helpers import DATA_ROOT, SMALL, assert_same_rows
from lakemill.plans import row_trace as r
from number_words import register

STAFF = "shipment_id string, first_name string, last_name string, age string, role string, hub_location string, vehicle_type string"


@pytest.mark.parametrize("folder", [SMALL, os.path.join(DATA_ROOT, "odd")], ids=["small", "odd"])
def test_matches_sql(spark, folder):
    assert_same_rows(r.logistics_row_trace(spark, folder), r.ROW_TRACE_SQL, folder, setup=register)


def test_first_step_that_loses_a_row_counts(spark):
    # Made-up rows: one for each outcome, and repeats that must not multiply.
    staff = [("1", "A", None, "3", "driver", "pune", None), ("1", "A", None, "3", "driver", "pune", None), ("two", None, "B", "3", "x", "atlantis", None),
             ("junk", "C", "D", "3", "x", "pune", None), ("9", "E", "F", "3", "x", "pune", None), ("1", None, None, "3", "x", "atlantis", None)]
    loads = [(1, 5.0, 10.0), (1, 0.0, 1.0), (2, 1.0, 2.5), (2, 1.0, None), (3, 1.0, 4.0), (None, 1.0, None), (3, None, 8.0)]
    cities = spark.createDataFrame([("Pune", "india", 1.0, 2.0), ("PUNE", "india", 3.0, 4.0)], "city_name string, country string, latitude double, longitude double")
    trace = r.trace_rows({"staff": spark.createDataFrame(staff, STAFF)},
                         spark.createDataFrame(loads, "shipment_id bigint, shipment_weight_kg double, shipment_cost double"), cities)
    found = {tuple(x) for x in r.outcome_report(trace, ["staff"]).collect()}
    assert found == {("staff", "incomplete", 1, None), ("staff", "bad_id", 1, None), ("staff", "unknown_hub", 1, None), ("staff", "no_shipment", 1, None),
                     ("staff", "in_gold", 2, None), ("shipments", "no_weight", 2, 9.0), ("shipments", "no_staff", 2, 4.0),
                     ("shipments", "staff_dropped", 2, 2.5), ("shipments", "in_gold", 1, 10.0)}
    lost = [json.loads(x.record) for x in trace.where("outcome = 'unknown_hub'").collect()]
    assert lost == [dict(zip(("shipment_id", "first_name", "last_name", "age", "role", "hub_location", "vehicle_type"), staff[2]))]
