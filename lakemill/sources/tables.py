"""Typed loads of the raw Parquet tables.

Every table lives in ``<data_dir>/<name>.parquet``.  Parquet carries its own
schema, so nothing is inferred; the only adjustment is that timestamps stored
without a zone (loaded as ``timestamp_ntz``) are exposed as session-zone
``timestamp`` values, which is what downstream tables and reports use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load one raw table, with ``timestamp_ntz`` columns cast to ``timestamp``."""
    df = spark.read.parquet(table_path(data_dir, name))
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    if not ntz:
        return df
    return df.withColumns({c: F.col(c).cast("timestamp") for c in ntz})


# Declared schemas of the raw tables, used where data is re-read from text formats.
SCHEMAS = {
    "shipments": (
        "shipment_id bigint, order_id string, source_city string, destination_city string, "
        "shipment_status string, cargo_type string, vehicle_type string, payment_mode string, "
        "shipment_weight_kg double, shipment_cost double, shipment_date string"
    ),
    "staff_feed1": "shipment_id string, first_name string, last_name string, age string, role string",
    "staff_feed2": (
        "shipment_id string, first_name string, last_name string, age string, role string, "
        "hub_location string, vehicle_type string"
    ),
    "cities": "city_name string, country string, latitude decimal(10,4), longitude decimal(10,4)",
    "card_txns": (
        "txnid bigint, txndt string, custid bigint, amt float, cat string, prod string, "
        "city string, state string, spendby string"
    ),
    "drug_reviews": (
        "uniqueid bigint, drugname string, condition string, rating int, review_date date, "
        "usefulcount int"
    ),
}
