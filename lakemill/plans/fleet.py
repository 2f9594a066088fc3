"""Fleet and staffing reports over silver shipments: vehicle plans, and staff as they were on the day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.operators.relational import join_frames
from lakemill.plans.logistics import SILVER_SHIPMENTS_CTE, silver_shipments
from lakemill.plans.roster import changes
from lakemill.sources.tables import read_table


def fleet_plan(shipments: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Today's use of each vehicle type beside a plan that takes the smallest vehicle able to carry each shipment.

    ``vehicles`` has one row per type, so its capacities fit into one sorted list, in which each
    shipment looks up its vehicle.
    """
    able = vehicles.where("capacity_kg IS NOT NULL AND vehicle_type IS NOT NULL")
    sizes = able.agg(F.array_sort(F.collect_list(F.struct("capacity_kg", "vehicle_type")))).scalar()
    fitting = F.get(F.filter(F.col("sizes"), lambda v: v.capacity_kg >= F.col("shipment_weight_kg")), 0)
    # Every shipment stays, also one whose type the master lacks.
    used = join_frames(vehicles.select("vehicle_type", "capacity_kg"), shipments.select("vehicle_type", "shipment_weight_kg"), "vehicle_type", "right")
    weight = F.col("shipment_weight_kg")
    uses = used.withColumn("sizes", sizes).select(weight, F.explode(F.array(
        F.struct(F.col("vehicle_type"), F.lit(False).alias("planned"), F.coalesce(weight > F.col("capacity_kg"), F.lit(False)).alias("over")),
        F.struct(fitting.vehicle_type.alias("vehicle_type"), F.lit(True).alias("planned"), F.lit(False).alias("over")))).alias("use"))
    per_type = uses.groupBy(F.col("use.vehicle_type").alias("type")).agg(
        F.count_if(~F.col("use.planned")).alias("shipments"), F.count_if("use.over").alias("overloaded"),
        F.count_if("use.planned").alias("planned"), F.sum(F.when(F.col("use.planned"), weight)).alias("planned_kg"))
    both = join_frames(per_type, vehicles.select("vehicle_type", "capacity_kg"), F.col("type") == F.col("vehicle_type"), "full")
    return both.select(F.coalesce("type", "vehicle_type").alias("vehicle_type"), "capacity_kg",
                       *[F.coalesce(c, F.lit(0)).alias(c) for c in ("shipments", "overloaded", "planned")],
                       F.coalesce("planned_kg", F.lit(0.0)).alias("planned_kg"))


def logistics_fleet_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shipments, overloads and planned shipments of every vehicle type."""
    shipments = silver_shipments(spark, data_dir).dropDuplicates(["shipment_id"])
    return fleet_plan(shipments, read_table(spark, data_dir, "vehicles"))


def staff_as_of(shipments: DataFrame, history: DataFrame) -> DataFrame:
    """Each shipment with its staff record valid at the start of its shipping day, and why there is none.

    The record is the last change up to that moment.  Both sides are matched on the shipment id
    and reduced to one row per shipment by an aggregate, so no key is collected.
    """
    past = F.col("updated_at") <= F.col("shipment_date").cast("timestamp")
    last = F.max(F.when(past, F.struct("updated_at", "change_id", "op", "first_name", "last_name", "role", "age")))
    keys = ["shipment_id", "shipment_date", "shipment_cost"]
    found = shipments.select(*keys).join(history, "shipment_id", "left").groupBy(*keys).agg(last.alias("s"))
    valid = F.col("s.op") != "DELETE"
    status = (F.when(F.col("shipment_date").isNull(), "undated").when(F.col("s").isNull(), "not_started")
              .when(valid, "valid").otherwise("left"))
    return found.select(*keys, *[F.when(valid, F.col(f"s.{c}")).alias(c) for c in ("first_name", "last_name", "role", "age")],
                        status.alias("staff_status"))


def logistics_staff_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shipment with the staff data of its own day, which later changes leave as they are."""
    return staff_as_of(silver_shipments(spark, data_dir).dropDuplicates(["shipment_id"]), changes(spark, data_dir))


FLEET_PLAN_SQL = f"""WITH {SILVER_SHIPMENTS_CTE},
s AS (SELECT DISTINCT shipment_id, vehicle_type, shipment_weight_kg AS kg FROM ss),
p AS (SELECT s.*, (SELECT v.vehicle_type FROM vehicles v WHERE v.capacity_kg >= s.kg
                   ORDER BY v.capacity_kg, v.vehicle_type LIMIT 1) AS plan FROM s),
t AS (SELECT vehicle_type FROM vehicles UNION SELECT vehicle_type FROM p UNION SELECT plan FROM p)
SELECT t.vehicle_type, v.capacity_kg,
       (SELECT count(*) FROM p WHERE p.vehicle_type IS NOT DISTINCT FROM t.vehicle_type) AS shipments,
       (SELECT count(*) FROM p WHERE p.vehicle_type = t.vehicle_type AND p.kg > v.capacity_kg) AS overloaded,
       (SELECT count(*) FROM p WHERE p.plan IS NOT DISTINCT FROM t.vehicle_type) AS planned,
       (SELECT coalesce(sum(kg), 0) FROM p WHERE p.plan IS NOT DISTINCT FROM t.vehicle_type) AS planned_kg
FROM t LEFT JOIN vehicles v ON t.vehicle_type = v.vehicle_type"""

STAFF_AS_OF_SQL = f"""WITH {SILVER_SHIPMENTS_CTE},
s AS (SELECT DISTINCT shipment_id, shipment_date, shipment_cost FROM ss),
c AS (SELECT DISTINCT * FROM roster_changes),
h AS (SELECT *, lead(updated_at) OVER (PARTITION BY shipment_id ORDER BY updated_at, change_id) AS until FROM c)
SELECT s.*, h.first_name, h.last_name, h.role, h.age,
       CASE WHEN s.shipment_date IS NULL THEN 'undated' WHEN h.change_id IS NOT NULL THEN 'valid'
            WHEN EXISTS (SELECT 1 FROM c WHERE c.shipment_id = s.shipment_id AND c.updated_at <= s.shipment_date) THEN 'left'
            ELSE 'not_started' END AS staff_status
FROM s LEFT JOIN h ON h.shipment_id = s.shipment_id AND h.op <> 'DELETE' AND h.updated_at <= s.shipment_date
                  AND (h.until > s.shipment_date OR h.until IS NULL)"""
