"""Pending shipments assigned to drivers so that drivers travel as little as possible."""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.config import run_dir
from lakemill.operators.transport import cheapest_flow
from lakemill.operators.windows import rank_within
from lakemill.plans.logistics import silver_shipments, silver_staff
from lakemill.sources.files import write_parquet
from lakemill.sources.tables import read_table

log = logging.getLogger(__name__)

PARTS = 1024  # parts in which the rows of one city are numbered, so that a busy hub is spread over many tasks


def city_key(column: str):
    return F.lower(F.trim(column))


def city_positions(cities: DataFrame) -> DataFrame:
    """One position per city: that of its southernmost, then westernmost valid row."""
    return cities.where("latitude > -90 AND latitude < 90 AND longitude IS NOT NULL").groupBy(city_key("city_name").alias("city")).agg(
        F.min(F.struct(F.col("latitude").cast("double"), F.col("longitude").cast("double"))).alias("at"))


def great_circle(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Kilometres from each (latitude, longitude) of ``a`` to each of ``b`` on a sphere of radius 6371 km."""
    (lat1, lon1), (lat2, lon2) = np.radians(a).T[:, :, None], np.radians(b).T[:, None, :]
    half = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(half, 1.0)))


def _numbered(rows: DataFrame, ids: list[str]) -> DataFrame:
    """Add ``number``, the position of a row among those of its city, from 1."""
    parted = rows.withColumn("part", F.pmod(F.xxhash64(*ids), F.lit(PARTS)))
    return rank_within(parted, ["city"], "part", ids).withColumnRenamed("rn", "number").drop("part", "rnk", "drnk")


def _per_city(rows: DataFrame, positions: DataFrame) -> list:
    return rows.groupBy("city").count().join(positions, "city").orderBy("city").collect()


def assign(drivers: DataFrame, shipments: DataFrame, cities: DataFrame) -> DataFrame:
    """Pairs of a driver and a shipment with the least total distance from hub to source city.

    ``drivers`` has ``driver_id, staff_full_name, hub_location``, ``shipments`` has ``shipment_id,
    source_city``; rows are distinct and both tables are read more than once.  Every driver and
    shipment is used at most once, and the smaller side completely.  Those in cities without a
    position take no part.

    All drivers of a hub are equally far from a city.  So only the counts per city, no more rows
    than the city master has, are planned in one place; the plan says how many drivers of which
    hub go where.  Drivers and shipments are numbered within their cities and meet by number.
    """
    positions = city_positions(cities)
    drivers = drivers.withColumn("city", city_key("hub_location"))
    shipments = shipments.withColumn("city", city_key("source_city"))
    hubs, sources = _per_city(drivers, positions), _per_city(shipments, positions)
    plan = []
    if hubs and sources:
        km = great_circle(np.array([r["at"] for r in hubs]), np.array([r["at"] for r in sources]))
        flow = cheapest_flow(km, np.array([r["count"] for r in hubs]), np.array([r["count"] for r in sources]))
        log.info("assigned %d shipments, %.1f km in total", flow.sum(), (flow * km).sum())
        before_hub, before_source = flow.cumsum(axis=1) - flow, flow.cumsum(axis=0) - flow
        plan = [(hubs[i].city, sources[j].city, int(flow[i, j]), int(before_hub[i, j]), int(before_source[i, j]), float(km[i, j]))
                for i, j in np.argwhere(flow)]
    routes = drivers.sparkSession.createDataFrame(
        plan, "city string, to_city string, units bigint, before_hub bigint, before_source bigint, distance_km double")
    sent = _numbered(drivers, ["driver_id", "staff_full_name", "hub_location"]).join(routes, "city").where(
        "number > before_hub AND number <= before_hub + units").select(
        "driver_id", "staff_full_name", "hub_location", "distance_km", F.col("to_city").alias("city"),
        (F.col("number") - F.col("before_hub") + F.col("before_source")).alias("number"))
    return sent.join(_numbered(shipments, ["shipment_id"]), ["city", "number"]).select(
        "driver_id", "staff_full_name", "hub_location", "shipment_id", "source_city", "distance_km")


def logistics_assignment_plan(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """A pending shipment for each driver, or a driver for each shipment, with the least travel."""
    root = out_root or run_dir(spark, "assignment")
    drivers = silver_staff(spark, data_dir).where("role = 'driver' AND shipment_id IS NOT NULL").select(
        F.col("shipment_id").alias("driver_id"), "staff_full_name", "hub_location").distinct()
    pending = silver_shipments(spark, data_dir).where("shipment_status = 'PENDING' AND shipment_id IS NOT NULL").groupBy("shipment_id").agg(
        F.max("source_city").alias("source_city"))
    return assign(write_parquet(drivers, f"{root}/drivers"), write_parquet(pending, f"{root}/pending"), read_table(spark, data_dir, "cities"))
