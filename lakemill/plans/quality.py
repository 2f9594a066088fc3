"""Data-quality reports over the raw tables: uniqueness, duplicates, summaries, NULL policies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.config import run_dir
from lakemill.operators.profile import (
    drop_nulls_rule,
    duplicate_keys,
    null_policy_counts,
    numeric_summary,
    text_profile,
    uniqueness,
)
from lakemill.sources.files import read_csv_exact, write_csv_exact
from lakemill.sources.tables import read_table

# The raw keyed tables and their business keys.
KEYED_TABLES = {"card_txns": "txnid", "invoices": "invoice_no", "shipments": "shipment_id"}
# The main numeric measures.
MEASURES = [("card_txns", "amt"), ("shipments", "shipment_weight_kg"), ("shipments", "shipment_cost")]
STAFF2_COLUMNS = ["shipment_id", "first_name", "last_name", "age", "role", "hub_location", "vehicle_type"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def profile_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, distinct rows, distinct and NULL keys of each raw keyed table."""
    return _union([
        uniqueness(read_table(spark, data_dir, t), k).select(F.lit(t).alias("table_name"), "*")
        for t, k in KEYED_TABLES.items()
    ])


def profile_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values found in more than one row of each raw keyed table."""
    return _union([
        duplicate_keys(read_table(spark, data_dir, t), k).select(
            F.lit(t).alias("table_name"), F.col(k).cast("string").alias("key_value"), "occurrences"
        )
        for t, k in KEYED_TABLES.items()
    ])


def profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min, quartiles and max of the main numeric measures."""
    return _union([
        numeric_summary(read_table(spark, data_dir, t), c).select(
            F.lit(t).alias("table_name"), F.lit(c).alias("column_name"), "*"
        )
        for t, c in MEASURES
    ])


def profile_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark's ``describe()`` of the main measures: count, mean, stddev, min, max as text."""
    frames = []
    for t, c in MEASURES:
        d = read_table(spark, data_dir, t).select(c).describe()
        frames.append(d.select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                               "summary", F.col(c).alias("value")))
    return _union(frames)


FEEDS = ("shipments", "invoices", "shoppers", "staff_feed1", "staff_feed2")


def raw_feed_profile(spark: SparkSession, data_dir: str, feeds: tuple[str, ...] = FEEDS, out_root: str | None = None) -> DataFrame:
    """Type, gaps and range of every column of feeds that are landed as text without a schema."""
    root = out_root or run_dir(spark, "raw_feeds")
    found = []
    for feed in feeds:
        write_csv_exact(read_table(spark, data_dir, feed), f"{root}/{feed}", sep="|")
        found.append(text_profile(read_csv_exact(spark, f"{root}/{feed}", sep="|")).select(F.lit(feed).alias("table_name"), "*"))
    return _union(found)


def staff_null_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw staff rows each NULL-dropping policy keeps (empty text is not NULL)."""
    staff = read_table(spark, data_dir, "staff_feed2")
    return null_policy_counts(staff, {
        "drop_any": drop_nulls_rule(STAFF2_COLUMNS, "any"),
        "drop_all": drop_nulls_rule(STAFF2_COLUMNS, "all"),
        "thresh_2": drop_nulls_rule(STAFF2_COLUMNS, thresh=2),
        "subset_id_role": drop_nulls_rule(["shipment_id", "role"], "any"),
        "subset_names_all": drop_nulls_rule(["first_name", "last_name"], "all"),
    })


def staff_fill_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column NULL defaults on raw staff rows, then role ``driver`` -> ``Driver``."""
    staff = read_table(spark, data_dir, "staff_feed2").select(*STAFF2_COLUMNS)
    filled = staff.fillna({"age": "0", "hub_location": "NA", "vehicle_type": "UNKNOWN"})
    return filled.replace("driver", "Driver", subset=["role"])


# ---------------------------------------------------------------------------------
# DuckDB statements of the same results.

UNIQUENESS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows,
          (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows,
          count(DISTINCT {k}) + max(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END) AS distinct_keys,
          count(*) FILTER (WHERE {k} IS NULL) AS null_keys FROM {t}"""
    for t, k in KEYED_TABLES.items()
)

DUPLICATE_KEYS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, {k}::VARCHAR AS key_value, count(*) AS occurrences
        FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1"""
    for t, k in KEYED_TABLES.items()
)

NULL_POLICIES_SQL = """
WITH f AS (SELECT (shipment_id IS NOT NULL)::INT + (first_name IS NOT NULL)::INT + (last_name IS NOT NULL)::INT
                + (age IS NOT NULL)::INT + (role IS NOT NULL)::INT + (hub_location IS NOT NULL)::INT
                + (vehicle_type IS NOT NULL)::INT AS n, * FROM staff_feed2)
SELECT 'drop_any' AS policy, count(*) FILTER (WHERE n = 7) AS rows_kept FROM f
UNION ALL SELECT 'drop_all', count(*) FILTER (WHERE n >= 1) FROM f
UNION ALL SELECT 'thresh_2', count(*) FILTER (WHERE n >= 2) FROM f
UNION ALL SELECT 'subset_id_role', count(*) FILTER (WHERE shipment_id IS NOT NULL AND role IS NOT NULL) FROM f
UNION ALL SELECT 'subset_names_all', count(*) FILTER (WHERE first_name IS NOT NULL OR last_name IS NOT NULL) FROM f"""

FILL_NULLS_SQL = """
SELECT shipment_id, first_name, last_name, coalesce(age, '0') AS age,
       CASE WHEN role = 'driver' THEN 'Driver' ELSE role END AS role,
       coalesce(hub_location, 'NA') AS hub_location, coalesce(vehicle_type, 'UNKNOWN') AS vehicle_type
FROM staff_feed2"""

SUMMARY_EXACT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count({c}) AS count, avg({c}::DOUBLE) AS mean,
          stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM {t}"""
    for t, c in MEASURES
)
