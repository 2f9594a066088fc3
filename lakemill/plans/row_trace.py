"""Where raw staff and shipment rows are lost on their way to the gold core."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.config import run_dir
from lakemill.functions.text import words_to_number
from lakemill.plans.logistics import GEOTAG_CTE, SILVER_SHIPMENTS_CTE, SILVER_STAFF_CTE, complete_staff, staff_feeds, standardize_geotag
from lakemill.sources.files import write_parquet
from lakemill.sources.tables import read_table

# Outcomes in the order in which they are tried; the last one is that of rows which get through.
STAFF_OUTCOMES = ["incomplete", "bad_id", "unknown_hub", "no_shipment", "in_gold"]
SHIPMENT_OUTCOMES = ["no_weight", "no_staff", "staff_dropped", "in_gold"]


def _first_failed(outcomes: list[str], passed: list[Column]) -> Column:
    """The outcome of the first test that a row doesn't pass (NULL is no pass)."""
    failed = [F.when(~F.coalesce(p, F.lit(False)), o) for o, p in zip(outcomes, passed)]
    return F.coalesce(*failed, F.lit(outcomes[-1]))


def trace_rows(staff: dict[str, DataFrame], shipments: DataFrame, cities: DataFrame) -> DataFrame:
    """Every raw row as ``table_name, outcome, shipment_cost, record``; ``record`` is the row as JSON if it was lost.

    ``staff`` maps a table's name to its rows, with the columns of the newer feed.  The two sides
    meet as one row per id, so a repeated id multiplies nothing.
    """
    hubs = standardize_geotag(cities).select(F.col("city_name").alias("hub"), F.lit(True).alias("known")).distinct()
    feeds = None
    for name, rows in staff.items():
        feed = rows.select(F.lit(name).alias("table_name"), F.struct(*rows.columns).alias("row"), *rows.columns)
        feeds = feed if feeds is None else feeds.unionByName(feed, allowMissingColumns=True)
    people = feeds.select("table_name", "row", complete_staff().alias("complete"), words_to_number("shipment_id").alias("id"),
                          F.initcap("hub_location").alias("hub")).join(hubs, "hub", "left").drop("hub")
    silver_ids = people.where("complete AND id IS NOT NULL").groupBy("id").agg(F.coalesce(F.max("known"), F.lit(False)).alias("located"))
    shipped = shipments.where("shipment_weight_kg > 0 AND shipment_id IS NOT NULL").select(
        F.col("shipment_id").alias("id"), F.lit(True).alias("shipped")).distinct()

    def traced(rows: DataFrame, table: Column, outcome: Column, cost: Column) -> DataFrame:
        lost = F.when(outcome != "in_gold", F.to_json("row", {"ignoreNullFields": "false"}))
        return rows.select(table.alias("table_name"), outcome.alias("outcome"), cost.cast("double").alias("shipment_cost"), lost.alias("record"))

    staff_tests = [F.col("complete"), F.col("id").isNotNull(), F.col("known"), F.col("shipped")]
    loads = shipments.select(F.struct(*shipments.columns).alias("row"), F.col("shipment_id").alias("id")).join(silver_ids, "id", "left")
    load_tests = [F.col("row.shipment_weight_kg") > 0, F.col("located").isNotNull(), F.col("located")]
    return traced(people.join(shipped, "id", "left"), F.col("table_name"), _first_failed(STAFF_OUTCOMES, staff_tests), F.lit(None)).unionByName(
        traced(loads, F.lit("shipments"), _first_failed(SHIPMENT_OUTCOMES, load_tests), F.col("row.shipment_cost")))


def outcome_report(trace: DataFrame, staff: list[str]) -> DataFrame:
    """Rows and cost for every outcome a table can have, zero where there are none."""
    possible = [(t, o) for t in staff for o in STAFF_OUTCOMES] + [("shipments", o) for o in SHIPMENT_OUTCOMES]
    found = trace.groupBy("table_name", "outcome").agg(F.count(F.lit(1)).alias("rows"), F.sum("shipment_cost").alias("cost"))
    return trace.sparkSession.createDataFrame(possible, "table_name string, outcome string").join(found, ["table_name", "outcome"], "left").select(
        "table_name", "outcome", F.coalesce("rows", F.lit(0)).alias("rows"),
        F.when(F.col("table_name") == "shipments", F.coalesce("cost", F.lit(0.0))).alias("total_cost"))


def logistics_row_trace(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """How many raw rows reach the gold core, and at which step the others are lost.

    The trace is stored first, with each lost row in full, and the report is counted from it.
    """
    staff = dict(zip(("staff_feed1", "staff_feed2"), staff_feeds(spark, data_dir)))
    trace = trace_rows(staff, read_table(spark, data_dir, "shipments"), read_table(spark, data_dir, "cities"))
    return outcome_report(write_parquet(trace, f"{out_root or run_dir(spark, 'row_trace')}/trace"), list(staff))


# Counted backwards from the layers themselves: what each step leaves of the one before.
ROW_TRACE_SQL = f"""WITH {SILVER_STAFF_CTE}, {GEOTAG_CTE}, {SILVER_SHIPMENTS_CTE},
feed AS (SELECT 'staff_feed1' AS t, 'system1' AS source, count(*) AS n FROM staff_feed1
         UNION ALL SELECT 'staff_feed2', 'system2', count(*) FROM staff_feed2),
gl AS (SELECT * FROM st WHERE hub_location IN (SELECT city_name FROM geo WHERE city_name IS NOT NULL)),
k AS (SELECT t, n, (SELECT count(*) FROM st WHERE st.source = feed.source) AS clean,
        (SELECT count(shipment_id) FROM st WHERE st.source = feed.source) AS with_id,
        (SELECT count(shipment_id) FROM gl WHERE gl.source = feed.source) AS placed,
        (SELECT count(*) FROM gl WHERE gl.source = feed.source AND EXISTS (SELECT 1 FROM ss WHERE ss.shipment_id = gl.shipment_id)) AS gold
      FROM feed),
s AS (SELECT shipment_cost, CASE WHEN shipment_weight_kg > 0 IS NOT TRUE THEN 'no_weight'
        WHEN NOT EXISTS (SELECT 1 FROM st WHERE st.shipment_id = shipments.shipment_id) THEN 'no_staff'
        WHEN NOT EXISTS (SELECT 1 FROM gl WHERE gl.shipment_id = shipments.shipment_id) THEN 'staff_dropped' ELSE 'in_gold' END AS outcome
      FROM shipments)
SELECT t AS table_name, unnest(['incomplete', 'bad_id', 'unknown_hub', 'no_shipment', 'in_gold']) AS outcome,
       unnest([n - clean, clean - with_id, with_id - placed, placed - gold, gold]) AS rows, NULL::DOUBLE AS total_cost FROM k
UNION ALL SELECT 'shipments', o, count(s.outcome), coalesce(sum(shipment_cost), 0)
FROM (SELECT unnest(['no_weight', 'no_staff', 'staff_dropped', 'in_gold']) AS o) LEFT JOIN s ON s.outcome = o GROUP BY o"""
