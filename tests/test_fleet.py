"""Vehicle plans and staff as of a day: SQL on the sample tables and hand-worked rows."""

import datetime as dt

from helpers import SMALL, assert_same_rows
from lakemill.plans import fleet, logistics


def test_fleet_plan(spark):
    assert_same_rows(fleet.logistics_fleet_plan(spark, SMALL), fleet.FLEET_PLAN_SQL, SMALL)
    # Made-up fleet: two vans of equal size, a truck, one of unknown size; a cart that the master lacks.
    vehicles = spark.createDataFrame([("van b", 100.0), ("van a", 100.0), ("truck", 900.0), ("odd", None)], "vehicle_type string, capacity_kg double")
    loads = [("van b", 100.0), ("van b", 101.0), ("cart", 5.0), (None, 5000.0), ("odd", 900.0)]
    found = fleet.fleet_plan(spark.createDataFrame(loads, "vehicle_type string, shipment_weight_kg double"), vehicles)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == {
        "van a": (100.0, 0, 0, 2, 105.0), "van b": (100.0, 2, 1, 0, 0.0), "truck": (900.0, 0, 0, 2, 1001.0),
        "odd": (None, 1, 0, 0, 0.0), "cart": (None, 1, 0, 0, 0.0), None: (None, 1, 0, 1, 5000.0)}


def test_staff_as_of(spark):
    assert_same_rows(fleet.logistics_staff_as_of(spark, SMALL), fleet.STAFF_AS_OF_SQL, SMALL)
    day = dt.datetime(2024, 5, 2)
    hours = lambda h: day + dt.timedelta(hours=h)
    # Made-up staff: 1 is renamed at midnight and later that day, 2 left the day before, 3 starts too late.
    history = [(1, 1, hours(-9), "INSERT", "A"), (2, 1, day, "UPDATE", "B"), (3, 1, hours(1), "UPDATE", "C"),
               (4, 2, hours(-9), "INSERT", "D"), (5, 2, hours(-1), "DELETE", None), (6, 3, hours(1), "INSERT", "E")]
    changes = spark.createDataFrame([(*h, None, None, None) for h in history], "change_id bigint, shipment_id bigint, updated_at timestamp, op string, "
                                    "first_name string, last_name string, role string, age int")
    ships = spark.createDataFrame([(1, day.date(), 1.0), (2, day.date(), 1.0), (3, day.date(), None), (4, day.date(), 1.0), (5, None, 1.0)],
                                  "shipment_id bigint, shipment_date date, shipment_cost double")
    found = {r.shipment_id: (r.first_name, r.staff_status) for r in fleet.staff_as_of(ships, changes).collect()}
    assert found == {1: ("B", "valid"), 2: (None, "left"), 3: (None, "not_started"), 4: (None, "not_started"), 5: (None, "undated")}


def test_large_staff_ids_stay_apart(spark):
    rows = [(str(3 * 10**9 + i), "Al", "B", "x", "30", "h", "v", "s") for i in (0, 0, 1)]
    df = spark.createDataFrame(rows, "shipment_id string, first_name string, last_name string, role string, age string, hub_location string, vehicle_type string, source string")
    assert sorted(r.shipment_id for r in logistics.conform_staff(df).collect()) == [3 * 10**9, 3 * 10**9 + 1]
