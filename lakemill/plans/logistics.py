"""Logistics pipeline: raw staff feeds, shipments and a city master to bronze, silver, gold.

Layers are plain ``DataFrame -> DataFrame`` functions, so the same code serves batch
jobs and streams (see ``lakemill.streaming``):

* bronze - ``bronze_staff``: both staff feeds as text, aligned by name, tagged by system;
* silver - ``cleanse_staff`` -> ``standardize_staff``, ``standardize_geotag``,
  ``standardize_shipments`` (parsed dates, flags, cost figures, order parts);
* gold   - ``geo_lookup``, ``gold_core`` (masked wide table), rankings and subtotals.

``*_from`` functions take DataFrames; the query functions take ``(spark, data_dir)``.
Hubs are skewed (one hub holds about a tenth of the staff), so per-hub rankings use
the balanced ``top_distinct_values`` and joins to the small city lookup are left
to the planner's size-checked broadcast.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemill.config import run_dir
from lakemill.functions.dates import parse_short_or_iso
from lakemill.functions.text import is_plain_digits, mask_name, rupee_text, words_to_number
from lakemill.operators.relational import add_literal_columns, merge_frames
from lakemill.operators.windows import global_position, neighbours, top_distinct_values
from lakemill.sources.files import ensure_schema, save_table, write_parquet
from lakemill.sources.tables import read_table

STAFF_COLUMNS = ["shipment_id", "first_name", "last_name", "age", "role", "hub_location", "vehicle_type"]
# Reporting date that shipment ages are measured to; pass ``as_of`` to move it.
REPORT_DATE = _dt.date(2025, 1, 1)


# ----------------------------------------------------------------------------- bronze

def staff_feeds(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The legacy (5 columns) and new (7 columns) staff feeds, every column as text."""
    f1 = read_table(spark, data_dir, "staff_feed1")
    f2 = read_table(spark, data_dir, "staff_feed2")
    return (
        f1.select(*[F.col(c).cast("string") for c in STAFF_COLUMNS[:5]]),
        f2.select(*[F.col(c).cast("string") for c in STAFF_COLUMNS]),
    )


def bronze_staff_from(feed1: DataFrame, feed2: DataFrame) -> DataFrame:
    """Both feeds aligned by column name (feed 1 gets NULL hub and vehicle), tagged by system."""
    a = add_literal_columns(feed1, {"source": "system1"})
    b = add_literal_columns(feed2, {"source": "system2"})
    return merge_frames(a, b).select(*STAFF_COLUMNS, "source")


def bronze_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze_staff_from(*staff_feeds(spark, data_dir))


def logistics_bronze_ingest(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Land the merged staff feeds, shipments and cities unchanged as bronze tables.

    Returns the bronze staff table as stored.
    """
    root = out_root or run_dir(spark, "bronze")
    write_parquet(read_table(spark, data_dir, "shipments"), f"{root}/shipments")
    write_parquet(read_table(spark, data_dir, "cities"), f"{root}/cities")
    return write_parquet(bronze_staff(spark, data_dir), f"{root}/staff")


def logistics_source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed, rows whose shipment id or age is present but not plain digits."""
    f1, f2 = staff_feeds(spark, data_dir)

    def counts(df: DataFrame, feed: str) -> DataFrame:
        bad_id = F.col("shipment_id").isNotNull() & ~is_plain_digits(F.col("shipment_id"))
        bad_age = F.col("age").isNotNull() & ~is_plain_digits(F.col("age"))
        agg = df.agg(F.count_if(bad_id).alias("non_numeric_id"), F.count_if(bad_age).alias("non_numeric_age"))
        return agg.select(
            F.lit(feed).alias("feed"),
            F.expr("stack(2, 'non_numeric_id', non_numeric_id, 'non_numeric_age', non_numeric_age)")
            .alias("issue", "rows"),
        )

    return counts(f1, "system1").unionByName(counts(f2, "system2"))


def logistics_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff ids (exact text) present in both feeds; NULL ids are not reported."""
    f1, f2 = staff_feeds(spark, data_dir)
    ids1 = f1.select("shipment_id").filter(F.col("shipment_id").isNotNull())
    ids2 = f2.select("shipment_id").filter(F.col("shipment_id").isNotNull())
    return ids1.intersect(ids2)


def logistics_new_hires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct staff ids of the new feed absent from the legacy feed (set difference)."""
    f1, f2 = staff_feeds(spark, data_dir)
    return f2.select("shipment_id").subtract(f1.select("shipment_id"))


def staff_cross_feed_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of feed 1 and feed 2 rows equal on id, first and last name, NULL equal to NULL."""
    f1, f2 = staff_feeds(spark, data_dir)
    a, b = f1.alias("a"), f2.alias("b")
    keys = ["shipment_id", "first_name", "last_name"]
    cond = None
    for k in keys:
        c = F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
        cond = c if cond is None else cond & c
    return a.join(b, cond, "inner").select(
        *[F.col(f"a.{k}").alias(k) for k in keys],
        F.col("a.age").alias("age_1"), F.col("a.role").alias("role_1"),
        F.col("b.age").alias("age_2"), F.col("b.role").alias("role_2"),
        F.col("b.hub_location").alias("hub_location"),
    )


# ----------------------------------------------------------------------------- silver

def complete_staff() -> Column:
    """Whether a raw staff row has an id, a role and at least one name."""
    return (
        F.col("shipment_id").isNotNull()
        & F.col("role").isNotNull()
        & (F.col("first_name").isNotNull() | F.col("last_name").isNotNull())
    )


def cleanse_staff(staff: DataFrame) -> DataFrame:
    """Required fields, age placeholders and vehicle codes on merged text staff rows.

    Drops rows without an id, without a role, or without both names.  Age NULL, empty
    or ``ten`` becomes ``-1``; vehicle NULL -> ``UNKNOWN``, ``truck`` -> ``LMV``,
    ``bike`` -> ``TwoWheeler``.  Case-sensitive, nothing trimmed.
    """
    age = F.when(F.col("age").isNull() | F.col("age").isin("ten", ""), F.lit("-1")).otherwise(F.col("age"))
    vehicle = (
        F.when(F.col("vehicle_type").isNull(), "UNKNOWN")
        .when(F.col("vehicle_type") == "truck", "LMV")
        .when(F.col("vehicle_type") == "bike", "TwoWheeler")
        .otherwise(F.col("vehicle_type"))
    )
    return staff.filter(complete_staff()).withColumns({"age": age, "vehicle_type": vehicle})


def standardize_staff(cleansed: DataFrame, load_ts: Column | None = None) -> DataFrame:
    """Numeric id and age (digits or number words), lower role, capitalised hub, full name."""
    hub = F.initcap(F.col("hub_location"))
    return cleansed.select(
        words_to_number("shipment_id").alias("shipment_id"),
        words_to_number("age").try_cast("int").alias("age"),
        F.lower("role").alias("role"),
        hub.alias("hub_location"),
        "vehicle_type",
        "source",
        hub.alias("origin_hub_city"),
        F.concat_ws(" ", "first_name", "last_name").alias("staff_full_name"),
        (load_ts if load_ts is not None else F.current_timestamp()).alias("load_dt"),
    )


def standardize_geotag(cities: DataFrame) -> DataFrame:
    """City master as a lookup: capitalised city and country, one row per distinct result."""
    return cities.select(
        F.initcap("city_name").alias("city_name"),
        F.initcap("country").alias("masked_hub_location"),
        "latitude",
        "longitude",
    ).distinct()


def standardize_shipments(shipments: DataFrame, as_of: _dt.date | None = None) -> DataFrame:
    """Silver shipments: weight > 0, parsed date, rounded cost, flags and derived parts.

    The same function is applied to batch tables and to each streaming micro-batch.
    ``as_of`` fixes the clock for ``days_since_shipment`` (today when omitted).
    """
    today = F.lit(as_of) if as_of is not None else F.current_date()
    base = shipments.filter(F.col("shipment_weight_kg") > 0).withColumns({
        "shipment_date": parse_short_or_iso(F.col("shipment_date")),
        "shipment_cost": F.round(F.col("shipment_cost"), 2),
        "shipment_weight_kg": F.col("shipment_weight_kg").cast("double"),
    })
    d, cost, weight = F.col("shipment_date"), F.col("shipment_cost"), F.col("shipment_weight_kg")
    src, dst = F.col("source_city"), F.col("destination_city")
    return base.select(
        "shipment_id", "order_id", "source_city", "destination_city", "shipment_status",
        "cargo_type", "vehicle_type", "payment_mode", "shipment_weight_kg", "shipment_cost",
        "shipment_date",
        F.lit("Logistics").alias("domain"),
        F.current_timestamp().alias("ingestion_timestamp"),
        F.concat_ws("-", src, dst).alias("route_segment"),
        F.concat_ws("_", F.col("vehicle_type"), F.col("shipment_id").cast("string")).alias("vehicle_identifier"),
        F.year(d).alias("shipment_year"),
        F.month(d).alias("shipment_month"),
        F.coalesce(F.dayofweek(d).isin(1, 7), F.lit(False)).alias("is_weekend"),
        F.coalesce(F.col("shipment_status").isin("IN_TRANSIT", "DELIVERED"), F.lit(False)).alias("is_expedited"),
        F.round(F.try_divide(cost, weight), 2).alias("cost_per_kg"),
        # Cost is already in cents, so the 18% tax is rounded from the exact decimal product.
        F.round(cost.cast("decimal(20,2)") * F.lit(0.18).cast("decimal(3,2)"), 2).cast("double").alias("tax_amount"),
        F.datediff(today, d).alias("days_since_shipment"),
        F.coalesce(cost > 50000, F.lit(False)).alias("is_high_value"),
        F.substring("order_id", 1, 3).alias("order_prefix"),
        F.substring("order_id", 4, 10).alias("order_sequence"),
        F.dayofmonth(d).alias("ship_day"),
        F.concat_ws("->", src, dst).alias("route_lane"),
    )


def silver_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_staff(cleanse_staff(bronze_staff(spark, data_dir)))


def silver_geotag(spark: SparkSession, data_dir: str) -> DataFrame:
    return standardize_geotag(read_table(spark, data_dir, "cities"))


def silver_shipments(spark: SparkSession, data_dir: str, as_of: _dt.date = REPORT_DATE) -> DataFrame:
    return standardize_shipments(read_table(spark, data_dir, "shipments"), as_of)


def logistics_staff_cleanse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansing rules applied to the merged bronze staff (all columns stay text)."""
    return cleanse_staff(bronze_staff(spark, data_dir))


def logistics_words_to_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct raw id or age text of both feeds with its numeric value (or NULL)."""
    f1, f2 = staff_feeds(spark, data_dir)
    texts = (
        f1.select(F.col("shipment_id").alias("raw_text"))
        .union(f1.select("age"))
        .union(f2.select("shipment_id"))
        .union(f2.select("age"))
        .filter(F.col("raw_text").isNotNull())
        .distinct()
    )
    return texts.withColumn("value", words_to_number("raw_text"))


def logistics_silver_staff(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write and return the silver staff table."""
    return write_parquet(silver_staff(spark, data_dir), f"{out_root or run_dir(spark, 'silver')}/staff")


def logistics_silver_geotag(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write and return the silver geotag lookup."""
    return write_parquet(silver_geotag(spark, data_dir), f"{out_root or run_dir(spark, 'silver')}/geotag")


def logistics_silver_shipments(
    spark: SparkSession, data_dir: str, as_of: _dt.date = REPORT_DATE, out_root: str | None = None
) -> DataFrame:
    """Write and return the silver shipments table."""
    return write_parquet(
        silver_shipments(spark, data_dir, as_of), f"{out_root or run_dir(spark, 'silver')}/shipments"
    )


def conform_staff(cleansed: DataFrame, load_ts: Column | None = None) -> DataFrame:
    """Conformed staff: typed id and age, lower role, capitalised hub renamed to
    ``origin_hub_city``, names renamed, one row per staff id.

    Ids and ages may be written as number words.  Of several rows with one id the greatest
    (age, names, role, hub, vehicle, source) survives, so the choice is deterministic; the
    aggregate combines map-side.  Rows without an id are different people
    and stay, exact copies counted once.
    """
    typed = cleansed.select(
        words_to_number("shipment_id").alias("shipment_id"),
        F.col("first_name").alias("staff_first_name"),
        F.col("last_name").alias("staff_last_name"),
        F.lower("role").alias("role"),
        F.initcap("hub_location").alias("origin_hub_city"),
        words_to_number("age").try_cast("int").alias("age"),
        "vehicle_type", "source",
    )
    rest = ["age", "staff_first_name", "staff_last_name", "role", "origin_hub_city", "vehicle_type", "source"]
    person = F.when(F.col("shipment_id").isNull(), F.struct(*rest)).alias("__person")
    one = typed.groupBy("shipment_id", person).agg(F.max(F.struct(*rest)).alias("__w")).select("shipment_id", "__w.*")
    return one.select(
        "shipment_id", "staff_first_name", "staff_last_name", "role", "origin_hub_city", "age",
        "vehicle_type", "source",
        (load_ts if load_ts is not None else F.current_timestamp()).alias("ingestion_timestamp"),
    )


def conform_shipments(shipments: DataFrame) -> DataFrame:
    """Conformed shipments: upper vehicle type, parsed date, cost as decimal(10,2), weight as
    double, domain and flag columns, one row per order (the latest shipment id, i.e. the
    correction, wins)."""
    typed = shipments.select(
        "shipment_id", "order_id", "source_city", "destination_city", "shipment_status", "cargo_type",
        F.upper("vehicle_type").alias("vehicle_type"), "payment_mode",
        F.col("shipment_weight_kg").cast("double").alias("shipment_weight_kg"),
        F.col("shipment_cost").try_cast("decimal(10,2)").alias("shipment_cost"),
        parse_short_or_iso(F.col("shipment_date")).alias("shipment_date"),
    )
    rest = [c for c in typed.columns if c != "order_id"]
    one = typed.groupBy("order_id").agg(F.max(F.struct(*rest)).alias("__w")).select("order_id", "__w.*")
    return one.select(
        "shipment_id", "order_id", *[c for c in rest if c != "shipment_id"],
        F.lit("logistics").alias("domain"),
        F.current_timestamp().alias("ingestion_timestamp"),
        F.coalesce(F.col("shipment_status").isin("IN_TRANSIT", "DELIVERED"), F.lit(False)).alias("is_expedited"),
    )


def logistics_conform_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleansed staff conformed to the canonical staff layout, one row per staff id."""
    return conform_staff(cleanse_staff(bronze_staff(spark, data_dir)))


def logistics_conform_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw shipments conformed to the canonical shipment layout, one row per order."""
    return conform_shipments(read_table(spark, data_dir, "shipments"))


def bonus_projection_from(staff: DataFrame) -> DataFrame:
    """Bonus rate (0.15 drivers over 50, 0.05 drivers under 30, else 0.00) and masked name."""
    driver = F.col("role") == "driver"
    rate = (
        F.when(driver & (F.col("age") > 50), F.lit("0.15"))
        .when(driver & (F.col("age") < 30), F.lit("0.05"))
        .otherwise(F.lit("0.00"))
        .cast("decimal(10,2)")
    )
    return staff.select(
        "shipment_id", "staff_full_name", "role", "age", "origin_hub_city",
        rate.alias("projected_bonus"),
        mask_name(F.col("staff_full_name")).alias("masked_full_name"),
    )


def logistics_bonus_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    return bonus_projection_from(silver_staff(spark, data_dir))


def latitude_violation(c: str = "latitude") -> Column:
    """The data-quality rule ``valid_latitude`` broken: latitude not strictly within +-90."""
    return ~F.coalesce((F.col(c) > -90) & (F.col(c) < 90), F.lit(False))


def geotag_expectations_from(geotag: DataFrame) -> DataFrame:
    """The expectation report of a geotag table: rows checked and rows breaking the rule."""
    return geotag.agg(
        F.count(F.lit(1)).alias("rows_checked"),
        F.count_if(latitude_violation()).alias("violations"),
    ).select(F.lit("valid_latitude").alias("expectation"), "rows_checked", "violations")


def logistics_geotag_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct silver geotag rows break ``valid_latitude`` (rows are kept, not dropped)."""
    return geotag_expectations_from(silver_geotag(spark, data_dir))


# ----------------------------------------------------------------------------- reports on silver

def logistics_problem_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delayed or returned shipments with rupee cost text and upper-case source city."""
    s = silver_shipments(spark, data_dir).filter(F.col("shipment_status").isin("DELAYED", "RETURNED"))
    return s.select(
        "shipment_id", "order_id", F.upper("source_city").alias("source_city"), "shipment_status",
        "shipment_cost", rupee_text(F.col("shipment_cost")).alias("formatted_cost"), "shipment_date",
    )


def logistics_senior_staff(spark: SparkSession, data_dir: str, older_than: int = 50) -> DataFrame:
    """Staff older than ``older_than`` with masked names and home hub."""
    b = logistics_bonus_projection(spark, data_dir).filter(F.col("age") > older_than)
    return b.select("shipment_id", "staff_full_name", "masked_full_name", "age", "origin_hub_city")


def logistics_staff_per_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_staff(spark, data_dir).groupBy("hub_location").agg(F.count(F.lit(1)).alias("staff_count"))


def logistics_weight_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver_shipments(spark, data_dir).groupBy("vehicle_type").agg(
        F.sum("shipment_weight_kg").alias("total_weight")
    )


def logistics_top_delays(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` costliest delayed shipments, ranked (ties by shipment id)."""
    s = silver_shipments(spark, data_dir).filter(
        (F.col("shipment_status") == "DELAYED") & F.col("shipment_cost").isNotNull()
    )
    order = [F.col("shipment_cost").desc(), F.col("shipment_id").asc()]
    top = s.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "shipment_id", "order_id", "source_city", "destination_city", "shipment_cost", "shipment_date",
    )


def logistics_dispatch_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dispatch schedule: every shipment ranked by date (unknown dates last), then the
    costliest first, then shipment id.  The rank comes from a range-partitioned sort, so
    no single task sees the whole table."""
    s = silver_shipments(spark, data_dir).select(
        "shipment_id", "order_id", "shipment_date", "source_city", "destination_city", "shipment_cost"
    )
    order = [F.col("shipment_date").asc_nulls_last(), F.col("shipment_cost").desc_nulls_last(),
             F.col("shipment_id").asc()]
    return global_position(s, order, name="dispatch_rank")


def logistics_idle_staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver staff rows whose id matches no silver shipment (NULL ids are idle)."""
    staff = silver_staff(spark, data_dir)
    ships = silver_shipments(spark, data_dir).select("shipment_id")
    return staff.join(ships, "shipment_id", "left_anti").select(
        "shipment_id", "staff_full_name", "role", "hub_location", "source"
    )


def logistics_orphan_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver shipments whose id matches no staff member."""
    staff = silver_staff(spark, data_dir).select("shipment_id").filter(F.col("shipment_id").isNotNull())
    ships = silver_shipments(spark, data_dir)
    return ships.join(staff, "shipment_id", "left_anti").select(
        "shipment_id", "order_id", "shipment_status", "shipment_cost"
    )


def logistics_reconcile_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer match of staff and shipments by id: assigned, idle staff, unassigned shipment."""
    staff = silver_staff(spark, data_dir).select(
        F.col("shipment_id").alias("staff_shipment_id"), "staff_full_name", F.lit(True).alias("__st")
    )
    ships = silver_shipments(spark, data_dir).select(
        "shipment_id", "shipment_status", "shipment_cost", F.lit(True).alias("__sh")
    )
    both = staff.join(ships, F.col("staff_shipment_id") == F.col("shipment_id"), "full_outer")
    status = (
        F.when(F.col("__st") & F.col("__sh"), "assigned")
        .when(F.col("__st"), "idle_staff")
        .otherwise("unassigned_shipment")
    )
    return both.select(
        "staff_shipment_id", "staff_full_name", "shipment_id", "shipment_status", "shipment_cost",
        status.alias("status"),
    )


def logistics_peer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hub: distinct staff ids and how many unordered peer pairs they form.

    The pair count is n*(n-1)/2 from one aggregate, so the busiest hub costs one row
    instead of a quadratic list of pairs.
    """
    staff = silver_staff(spark, data_dir).filter(
        F.col("hub_location").isNotNull() & F.col("shipment_id").isNotNull()
    )
    per_hub = staff.groupBy("hub_location").agg(F.count_distinct("shipment_id").alias("staff"))
    return per_hub.withColumn("peer_pairs", F.expr("staff * (staff - 1) DIV 2"))


def logistics_candidate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity planning figures: drivers, pending shipments and possible assignments.

    Drivers are distinct (id, name, hub) of silver staff with role ``driver``; pending
    shipments are distinct ids of silver shipments with status ``PENDING``.  The number
    of possible assignments is their product, computed without listing the pairs.
    """
    drivers = silver_staff(spark, data_dir).filter(
        (F.col("role") == "driver") & F.col("shipment_id").isNotNull()
    ).select("shipment_id", "staff_full_name", "hub_location").distinct()
    pending = silver_shipments(spark, data_dir).filter(F.col("shipment_status") == "PENDING") \
        .select("shipment_id").distinct()
    d = drivers.select(F.count(F.lit(1))).scalar()
    p = pending.select(F.count(F.lit(1))).scalar()
    return spark.range(1).select(
        d.alias("drivers"), p.alias("pending_shipments"), (d * p).alias("candidate_pairs")
    )


def logistics_route_delay_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per route lane and month: shipments, delayed, returned, and the share of the two.

    One aggregation, combined map-side, so a busy lane costs no more than a quiet one.
    """
    s = silver_shipments(spark, data_dir)
    status = F.col("shipment_status")
    per = s.groupBy("route_lane", "shipment_year", "shipment_month").agg(
        F.count(F.lit(1)).alias("shipments"),
        F.count_if(status == "DELAYED").alias("delayed"),
        F.count_if(status == "RETURNED").alias("returned"),
    )
    return per.withColumn("problem_rate", (F.col("delayed") + F.col("returned")) / F.col("shipments"))


def logistics_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost total, shipment count and mean weight per source city."""
    return silver_shipments(spark, data_dir).groupBy("source_city").agg(
        F.sum("shipment_cost").alias("total_cost"),
        F.count("shipment_id").alias("total_shipments"),
        F.avg("shipment_weight_kg").alias("avg_weight"),
    )


# ----------------------------------------------------------------------------- gold

def geo_lookup_from(staff: DataFrame, geotag: DataFrame) -> DataFrame:
    """Staff rows whose hub is a known city, once per matching city row, with coordinates."""
    g = geotag.select(F.col("city_name").alias("__city"), "latitude", "longitude")
    out = staff.join(g, F.col("hub_location") == F.col("__city"), "inner")
    return out.select(
        "shipment_id", "staff_full_name", "role", "age", "hub_location", "origin_hub_city",
        "vehicle_type", "latitude", "longitude",
    )


def gold_core_from(geo: DataFrame, shipments: DataFrame) -> DataFrame:
    """Wide masked table: geo-validated staff joined with silver shipments on shipment id."""
    ship_cols = [
        "shipment_cost", "shipment_year", "shipment_month", "route_segment", "cost_per_kg",
        "tax_amount", "ingestion_timestamp", "is_expedited", "is_weekend", "is_high_value",
        "order_prefix", "order_sequence", "ship_day", "route_lane",
    ]
    st = geo.select(
        F.col("shipment_id").alias("__sid"),
        mask_name(F.col("staff_full_name")).alias("masked_staff_name"),
        "role", "origin_hub_city", "latitude", "longitude",
    )
    sh = shipments.select("shipment_id", *ship_cols)
    out = st.join(sh, F.col("__sid") == F.col("shipment_id"), "inner")
    return out.select(
        "shipment_id", "masked_staff_name", "role", "origin_hub_city", "latitude", "longitude", *ship_cols
    )


def top_drivers_from(core: DataFrame, k: int = 3) -> DataFrame:
    """Rows whose cost is among the ``k`` highest distinct costs of their hub, ties kept."""
    c = core.select("origin_hub_city", "shipment_id", "masked_staff_name", "shipment_cost")
    return top_distinct_values(c, ["origin_hub_city"], "shipment_cost", k, name="rank").select(
        "origin_hub_city", "shipment_id", "masked_staff_name", "shipment_cost", "rank"
    )


def cost_cube_from(core: DataFrame) -> DataFrame:
    """Cost per hub plus a grand-total row flagged ``is_total``."""
    return core.rollup("origin_hub_city").agg(
        (F.grouping("origin_hub_city") == 1).alias("is_total"),
        F.sum("shipment_cost").alias("total_cost"),
    ).select("origin_hub_city", "is_total", "total_cost")


def gold_core(spark: SparkSession, data_dir: str) -> DataFrame:
    geo = geo_lookup_from(silver_staff(spark, data_dir), silver_geotag(spark, data_dir))
    return gold_core_from(geo, silver_shipments(spark, data_dir))


def logistics_geo_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return geo_lookup_from(silver_staff(spark, data_dir), silver_geotag(spark, data_dir))


def logistics_gold_core(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write and return the gold core table."""
    return write_parquet(gold_core(spark, data_dir), f"{out_root or run_dir(spark, 'gold')}/core")


def logistics_top_drivers(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write and return the top-three costs per hub."""
    return write_parquet(
        top_drivers_from(gold_core(spark, data_dir)), f"{out_root or run_dir(spark, 'gold')}/top_drivers"
    )


def logistics_cost_cube(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write and return cost per hub with a grand total."""
    return write_parquet(
        cost_cube_from(gold_core(spark, data_dir)), f"{out_root or run_dir(spark, 'gold')}/cost_cube"
    )


def logistics_idle_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since each driver's previous shipment (drivers identified by unmasked full name).

    The previous date comes from the balanced ``neighbours`` operator, bucketed by
    shipment date, so a driver name with many shipments is still spread over tasks.
    """
    staff = silver_staff(spark, data_dir).filter(
        (F.col("role") == "driver") & F.col("staff_full_name").isNotNull()
    ).select(F.col("shipment_id").alias("__sid"), "staff_full_name")
    ships = silver_shipments(spark, data_dir).filter(F.col("shipment_date").isNotNull()).select(
        "shipment_id", "shipment_date"
    )
    pairs = staff.join(ships, F.col("__sid") == F.col("shipment_id"), "inner").select(
        "staff_full_name", "shipment_id", "shipment_date"
    ).distinct()
    nb = neighbours(pairs, ["staff_full_name"], "shipment_date", ["shipment_id"], "shipment_date")
    return nb.select(
        "staff_full_name", "shipment_id", "shipment_date",
        F.col("prev1").alias("prev_shipment_date"),
        F.datediff(F.col("shipment_date"), F.col("prev1")).alias("days_since_prev"),
    )


def logistics_wide_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalised history: each shipment with its staff member, its vehicle's data and how full that was.

    Shipments whose vehicle type the master lacks stay, without vehicle data.
    """
    ships = silver_shipments(spark, data_dir)
    staff = silver_staff(spark, data_dir).select(
        F.col("shipment_id").alias("__sid"), "staff_full_name", "role", "age", "hub_location",
        F.col("vehicle_type").alias("staff_vehicle_type"), "source",
    )
    vehicles = read_table(spark, data_dir, "vehicles").select("vehicle_type", "vehicle_class", "capacity_kg", "fuel_type")
    wide = ships.join(staff, F.col("shipment_id") == F.col("__sid"), "left").drop("__sid").join(vehicles, "vehicle_type", "left")
    load = F.try_divide(F.col("shipment_weight_kg"), F.col("capacity_kg"))
    return wide.select(*ships.columns, *[c for c in wide.columns if c not in ships.columns], load.alias("load_share"))


# ----------------------------------------------------------------------------- whole flow

def logistics_medallion(
    spark: SparkSession,
    data_dir: str,
    catalog: str = "spark_catalog",
    schema: str = "logistics",
    location_root: str | None = None,
    as_of: _dt.date = REPORT_DATE,
) -> DataFrame:
    """Raw feeds -> bronze -> silver -> gold as catalog tables; returns the gold core.

    Every layer reads the previous layer's stored tables, as a scheduled flow would.
    The tables of one layer do not depend on each other, so they are written by
    concurrent Spark jobs.  Tables are created or replaced, so a rerun gives the same
    rows, never copies.
    """
    root = location_root or run_dir(spark, "medallion")
    ensure_schema(spark, schema, root, catalog)

    def layer(frames: dict[str, DataFrame]) -> dict[str, DataFrame]:
        with ThreadPoolExecutor(max_workers=len(frames)) as pool:
            futures = {n: pool.submit(save_table, df, n, schema, root, catalog) for n, df in frames.items()}
            return {n: f.result() for n, f in futures.items()}

    bronze = layer({
        "bronze_staff": bronze_staff(spark, data_dir),
        "bronze_shipments": read_table(spark, data_dir, "shipments"),
        "bronze_cities": read_table(spark, data_dir, "cities"),
    })
    silver = layer({
        "silver_staff": standardize_staff(cleanse_staff(bronze["bronze_staff"])),
        "silver_geotag": standardize_geotag(bronze["bronze_cities"]),
        "silver_shipments": standardize_shipments(bronze["bronze_shipments"], as_of),
    })
    core = layer({"gold_core": gold_core_from(
        geo_lookup_from(silver["silver_staff"], silver["silver_geotag"]), silver["silver_shipments"]
    )})["gold_core"]
    layer({"gold_top_drivers": top_drivers_from(core), "gold_cost_cube": cost_cube_from(core)})
    return core.select("shipment_id", "masked_staff_name", "role", "origin_hub_city", "shipment_cost", "route_lane")


# ---------------------------------------------------------------------------------
# DuckDB statements of the same results.  Statements over staff ids and ages call
# ``words_to_number(text)``, which a DuckDB session must provide as a function.

_SHIP_DATE = """CASE WHEN regexp_full_match(shipment_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime('20' || shipment_date, '%Y-%m-%d')::DATE
                     WHEN regexp_full_match(shipment_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(shipment_date, '%Y-%m-%d')::DATE END"""

# Half-up rounding of a double to cents as Spark does it: on the shortest decimal text
# of the value (5927.1449999999995 -> 5927.14, 2.675 -> 2.68).
_ROUND2 = "round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38,17)), 2)::DOUBLE"

SILVER_SHIPMENTS_CTE = f"""
ss0 AS (SELECT shipment_id, order_id, source_city, destination_city, shipment_status, cargo_type,
           vehicle_type, payment_mode, shipment_weight_kg::DOUBLE AS shipment_weight_kg,
           {_ROUND2.format(x='shipment_cost')} AS shipment_cost, {_SHIP_DATE} AS shipment_date
        FROM shipments WHERE shipment_weight_kg > 0),
ss AS (SELECT *, 'Logistics' AS domain,
          concat_ws('-', source_city, destination_city) AS route_segment,
          concat_ws('_', vehicle_type, shipment_id::VARCHAR) AS vehicle_identifier,
          year(shipment_date)::INT AS shipment_year, month(shipment_date)::INT AS shipment_month,
          coalesce(dayofweek(shipment_date) IN (0, 6), false) AS is_weekend,
          coalesce(shipment_status IN ('IN_TRANSIT', 'DELIVERED'), false) AS is_expedited,
          {_ROUND2.format(x='shipment_cost / shipment_weight_kg')} AS cost_per_kg,
          round(shipment_cost::DECIMAL(20,2) * 0.18, 2)::DOUBLE AS tax_amount,
          date_diff('day', shipment_date, DATE '2025-01-01')::INT AS days_since_shipment,
          coalesce(shipment_cost > 50000, false) AS is_high_value,
          substring(order_id, 1, 3) AS order_prefix, substring(order_id, 4, 10) AS order_sequence,
          day(shipment_date)::INT AS ship_day,
          concat_ws('->', source_city, destination_city) AS route_lane
       FROM ss0)"""

_BRONZE_STAFF = """
bs AS (SELECT shipment_id, first_name, last_name, age, role, NULL::VARCHAR AS hub_location,
              NULL::VARCHAR AS vehicle_type, 'system1' AS source FROM staff_feed1
       UNION ALL
       SELECT shipment_id, first_name, last_name, age, role, hub_location, vehicle_type, 'system2'
       FROM staff_feed2),
cl AS (SELECT shipment_id, first_name, last_name,
              CASE WHEN age IS NULL OR age IN ('ten', '') THEN '-1' ELSE age END AS age, role,
              hub_location,
              CASE WHEN vehicle_type IS NULL THEN 'UNKNOWN' WHEN vehicle_type = 'truck' THEN 'LMV'
                   WHEN vehicle_type = 'bike' THEN 'TwoWheeler' ELSE vehicle_type END AS vehicle_type,
              source
       FROM bs WHERE shipment_id IS NOT NULL AND role IS NOT NULL
                 AND (first_name IS NOT NULL OR last_name IS NOT NULL))"""

_INITCAP = """CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform(string_split({c}, ' '),
              lambda w: upper(substring(w, 1, 1)) || lower(substring(w, 2))), ' ') END"""

SILVER_STAFF_CTE = _BRONZE_STAFF + f""",
st AS (SELECT words_to_number(shipment_id) AS shipment_id, TRY_CAST(words_to_number(age) AS INT) AS age,
              lower(role) AS role, {_INITCAP.format(c='hub_location')} AS hub_location, vehicle_type,
              source, {_INITCAP.format(c='hub_location')} AS origin_hub_city,
              concat_ws(' ', first_name, last_name) AS staff_full_name
       FROM cl)"""

GEOTAG_CTE = f"""
geo AS (SELECT DISTINCT {_INITCAP.format(c='city_name')} AS city_name,
               {_INITCAP.format(c='country')} AS masked_hub_location, latitude, longitude FROM cities)"""

_MASK = "substring({c}, 1, 2) || '****' || substring({c}, length({c}), 1)"

SILVER_SHIPMENTS_SQL = f"WITH {SILVER_SHIPMENTS_CTE} SELECT * FROM ss"

BRONZE_STAFF_SQL = f"WITH {_BRONZE_STAFF} SELECT * FROM bs"

STAFF_CLEANSE_SQL = f"WITH {_BRONZE_STAFF} SELECT * FROM cl"

SILVER_GEOTAG_SQL = f"WITH {GEOTAG_CTE} SELECT * FROM geo"

SOURCE_AUDIT_SQL = """
WITH f AS (SELECT 'system1' AS feed, shipment_id, age FROM staff_feed1
           UNION ALL SELECT 'system2', shipment_id, age FROM staff_feed2)
SELECT feed, 'non_numeric_id' AS issue,
       count(*) FILTER (WHERE shipment_id IS NOT NULL AND NOT regexp_full_match(shipment_id, '[0-9]+')) AS rows
FROM f GROUP BY feed
UNION ALL
SELECT feed, 'non_numeric_age',
       count(*) FILTER (WHERE age IS NOT NULL AND NOT regexp_full_match(age, '[0-9]+')) FROM f GROUP BY feed
"""

FEED_OVERLAP_SQL = """
SELECT shipment_id FROM staff_feed1 WHERE shipment_id IS NOT NULL
INTERSECT SELECT shipment_id FROM staff_feed2 WHERE shipment_id IS NOT NULL
"""

NEW_HIRES_SQL = "SELECT shipment_id FROM staff_feed2 EXCEPT SELECT shipment_id FROM staff_feed1"

CROSS_FEED_MATCH_SQL = """
SELECT a.shipment_id, a.first_name, a.last_name, a.age AS age_1, a.role AS role_1,
       b.age AS age_2, b.role AS role_2, b.hub_location
FROM staff_feed1 a JOIN staff_feed2 b
  ON a.shipment_id IS NOT DISTINCT FROM b.shipment_id AND a.first_name IS NOT DISTINCT FROM b.first_name
 AND a.last_name IS NOT DISTINCT FROM b.last_name
"""

PROBLEM_SHIPMENTS_SQL = f"""WITH {SILVER_SHIPMENTS_CTE}
SELECT shipment_id, order_id, upper(source_city) AS source_city, shipment_status, shipment_cost,
       CASE WHEN shipment_cost IS NOT NULL THEN '₹' || format('{{:,.2f}}', shipment_cost) END AS formatted_cost,
       shipment_date
FROM ss WHERE shipment_status IN ('DELAYED', 'RETURNED')"""

WEIGHT_PER_VEHICLE_SQL = f"""WITH {SILVER_SHIPMENTS_CTE}
SELECT vehicle_type, sum(shipment_weight_kg) AS total_weight FROM ss GROUP BY 1"""

TOP_DELAYS_SQL = f"""WITH {SILVER_SHIPMENTS_CTE}
SELECT row_number() OVER (ORDER BY shipment_cost DESC, shipment_id) AS rank, shipment_id, order_id,
       source_city, destination_city, shipment_cost, shipment_date
FROM ss WHERE shipment_status = 'DELAYED' AND shipment_cost IS NOT NULL
ORDER BY shipment_cost DESC, shipment_id LIMIT 10"""

DISPATCH_SCHEDULE_SQL = f"""WITH {SILVER_SHIPMENTS_CTE}
SELECT shipment_id, order_id, shipment_date, source_city, destination_city, shipment_cost,
       row_number() OVER (ORDER BY shipment_date ASC NULLS LAST, shipment_cost DESC NULLS LAST, shipment_id)
         AS dispatch_rank
FROM ss"""

ROUTE_DELAY_RATE_SQL = f"""WITH {SILVER_SHIPMENTS_CTE}
SELECT route_lane, shipment_year, shipment_month, count(*) AS shipments,
       count(*) FILTER (WHERE shipment_status = 'DELAYED') AS delayed,
       count(*) FILTER (WHERE shipment_status = 'RETURNED') AS returned,
       (count(*) FILTER (WHERE shipment_status IN ('DELAYED', 'RETURNED')))::DOUBLE / count(*) AS problem_rate
FROM ss GROUP BY 1, 2, 3"""

CITY_STATS_SQL = f"""WITH {SILVER_SHIPMENTS_CTE}
SELECT source_city, sum(shipment_cost) AS total_cost, count(shipment_id) AS total_shipments,
       avg(shipment_weight_kg) AS avg_weight FROM ss GROUP BY 1"""

WORDS_TO_NUMBER_SQL = """
SELECT DISTINCT raw_text, words_to_number(raw_text) AS value FROM (
  SELECT shipment_id AS raw_text FROM staff_feed1 UNION ALL SELECT age FROM staff_feed1
  UNION ALL SELECT shipment_id FROM staff_feed2 UNION ALL SELECT age FROM staff_feed2)
WHERE raw_text IS NOT NULL"""

SILVER_STAFF_SQL = f"WITH {SILVER_STAFF_CTE} SELECT * FROM st"

BONUS_PROJECTION_SQL = f"""WITH {SILVER_STAFF_CTE}
SELECT shipment_id, staff_full_name, role, age, origin_hub_city,
       CASE WHEN role = 'driver' AND age > 50 THEN 0.15 WHEN role = 'driver' AND age < 30 THEN 0.05
            ELSE 0.00 END::DECIMAL(10,2) AS projected_bonus,
       {_MASK.format(c='staff_full_name')} AS masked_full_name
FROM st"""

SENIOR_STAFF_SQL = f"""WITH {SILVER_STAFF_CTE}
SELECT shipment_id, staff_full_name, {_MASK.format(c='staff_full_name')} AS masked_full_name, age,
       origin_hub_city FROM st WHERE age > 50"""

STAFF_PER_HUB_SQL = f"WITH {SILVER_STAFF_CTE} SELECT hub_location, count(*) AS staff_count FROM st GROUP BY 1"

IDLE_STAFF_SQL = f"""WITH {SILVER_STAFF_CTE}, {SILVER_SHIPMENTS_CTE}
SELECT shipment_id, staff_full_name, role, hub_location, source FROM st
WHERE NOT EXISTS (SELECT 1 FROM ss WHERE ss.shipment_id = st.shipment_id)"""

ORPHAN_SHIPMENTS_SQL = f"""WITH {SILVER_STAFF_CTE}, {SILVER_SHIPMENTS_CTE}
SELECT shipment_id, order_id, shipment_status, shipment_cost FROM ss
WHERE NOT EXISTS (SELECT 1 FROM st WHERE st.shipment_id = ss.shipment_id)"""

RECONCILE_AUDIT_SQL = f"""WITH {SILVER_STAFF_CTE}, {SILVER_SHIPMENTS_CTE}
SELECT st.shipment_id AS staff_shipment_id, st.staff_full_name, ss.shipment_id, ss.shipment_status,
       ss.shipment_cost,
       CASE WHEN st.src AND ss.src THEN 'assigned' WHEN st.src THEN 'idle_staff'
            ELSE 'unassigned_shipment' END AS status
FROM (SELECT *, true AS src FROM st) st FULL OUTER JOIN (SELECT *, true AS src FROM ss) ss
  ON st.shipment_id = ss.shipment_id"""

GEO_LOOKUP_SQL = f"""WITH {SILVER_STAFF_CTE}, {GEOTAG_CTE}
SELECT st.shipment_id, st.staff_full_name, st.role, st.age, st.hub_location, st.origin_hub_city,
       st.vehicle_type, geo.latitude, geo.longitude
FROM st JOIN geo ON st.hub_location = geo.city_name"""

_GOLD_CORE = f"""{SILVER_STAFF_CTE}, {GEOTAG_CTE}, {SILVER_SHIPMENTS_CTE},
gl AS (SELECT st.*, geo.latitude, geo.longitude FROM st JOIN geo ON st.hub_location = geo.city_name),
core AS (SELECT ss.shipment_id, {_MASK.format(c='gl.staff_full_name')} AS masked_staff_name, gl.role,
                gl.origin_hub_city, gl.latitude, gl.longitude, ss.shipment_cost, ss.shipment_year,
                ss.shipment_month, ss.route_segment, ss.cost_per_kg, ss.tax_amount, ss.is_expedited,
                ss.is_weekend, ss.is_high_value, ss.order_prefix, ss.order_sequence, ss.ship_day,
                ss.route_lane
         FROM gl JOIN ss ON gl.shipment_id = ss.shipment_id)"""

GOLD_CORE_SQL = f"WITH {_GOLD_CORE} SELECT * FROM core"

TOP_DRIVERS_SQL = f"""WITH {_GOLD_CORE}
SELECT origin_hub_city, shipment_id, masked_staff_name, shipment_cost, rank FROM (
  SELECT *, dense_rank() OVER (PARTITION BY origin_hub_city ORDER BY shipment_cost DESC) AS rank
  FROM core WHERE shipment_cost IS NOT NULL) WHERE rank <= 3"""

COST_CUBE_SQL = f"""WITH {_GOLD_CORE}
SELECT origin_hub_city, grouping(origin_hub_city) = 1 AS is_total, sum(shipment_cost) AS total_cost
FROM core GROUP BY ROLLUP (origin_hub_city)"""

IDLE_DAYS_SQL = f"""WITH {SILVER_STAFF_CTE}, {SILVER_SHIPMENTS_CTE},
p AS (SELECT DISTINCT st.staff_full_name, ss.shipment_id, ss.shipment_date
      FROM st JOIN ss ON st.shipment_id = ss.shipment_id
      WHERE st.role = 'driver' AND st.staff_full_name IS NOT NULL AND ss.shipment_date IS NOT NULL)
SELECT staff_full_name, shipment_id, shipment_date,
       lag(shipment_date) OVER w AS prev_shipment_date,
       date_diff('day', lag(shipment_date) OVER w, shipment_date)::INT AS days_since_prev
FROM p WINDOW w AS (PARTITION BY staff_full_name ORDER BY shipment_date, shipment_id)"""

GEOTAG_EXPECTATIONS_SQL = f"""WITH {GEOTAG_CTE}
SELECT 'valid_latitude' AS expectation, count(*) AS rows_checked,
       count(*) FILTER (WHERE NOT coalesce(latitude > -90 AND latitude < 90, false)) AS violations FROM geo"""

CONFORM_STAFF_SQL = f"""WITH {_BRONZE_STAFF},
t AS (SELECT words_to_number(shipment_id) AS shipment_id, first_name AS staff_first_name,
             last_name AS staff_last_name, lower(role) AS role, {_INITCAP.format(c='hub_location')} AS origin_hub_city,
             words_to_number(age)::INTEGER AS age, vehicle_type, source FROM cl)
SELECT DISTINCT shipment_id, staff_first_name, staff_last_name, role, origin_hub_city, age, vehicle_type, source FROM (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY age DESC NULLS LAST,
      staff_first_name DESC NULLS LAST, staff_last_name DESC NULLS LAST, role DESC NULLS LAST,
      origin_hub_city DESC NULLS LAST, vehicle_type DESC NULLS LAST, source DESC NULLS LAST) AS r FROM t)
WHERE r = 1 OR shipment_id IS NULL"""

CONFORM_SHIPMENTS_SQL = f"""
SELECT shipment_id, order_id, source_city, destination_city, shipment_status, cargo_type, vehicle_type,
       payment_mode, shipment_weight_kg, shipment_cost, shipment_date, 'logistics' AS domain,
       coalesce(shipment_status IN ('IN_TRANSIT', 'DELIVERED'), false) AS is_expedited FROM (
  SELECT shipment_id, order_id, source_city, destination_city, shipment_status, cargo_type,
         upper(vehicle_type) AS vehicle_type, payment_mode, shipment_weight_kg::DOUBLE AS shipment_weight_kg,
         TRY_CAST(shipment_cost AS DECIMAL(10,2)) AS shipment_cost, {_SHIP_DATE} AS shipment_date,
         row_number() OVER (PARTITION BY order_id ORDER BY shipment_id DESC) AS r
  FROM shipments) WHERE r = 1"""

WIDE_HISTORY_SQL = f"""WITH {SILVER_STAFF_CTE}, {SILVER_SHIPMENTS_CTE}
SELECT ss.*, st.staff_full_name, st.role, st.age, st.hub_location, st.vehicle_type AS staff_vehicle_type,
       st.source, v.vehicle_class, v.capacity_kg, v.fuel_type, ss.shipment_weight_kg / nullif(v.capacity_kg, 0) AS load_share
FROM ss LEFT JOIN st ON ss.shipment_id = st.shipment_id LEFT JOIN vehicles v ON ss.vehicle_type = v.vehicle_type"""

PEER_COUNTS_SQL = f"""WITH {SILVER_STAFF_CTE}
SELECT hub_location, count(DISTINCT shipment_id) AS staff,
       (count(DISTINCT shipment_id) * (count(DISTINCT shipment_id) - 1) / 2)::BIGINT AS peer_pairs
FROM st WHERE hub_location IS NOT NULL AND shipment_id IS NOT NULL GROUP BY 1"""

CANDIDATE_COUNTS_SQL = f"""WITH {SILVER_STAFF_CTE}, {SILVER_SHIPMENTS_CTE},
d AS (SELECT DISTINCT shipment_id, staff_full_name, hub_location FROM st
      WHERE role = 'driver' AND shipment_id IS NOT NULL),
p AS (SELECT DISTINCT shipment_id FROM ss WHERE shipment_status = 'PENDING')
SELECT (SELECT count(*) FROM d) AS drivers, (SELECT count(*) FROM p) AS pending_shipments,
       (SELECT count(*) FROM d) * (SELECT count(*) FROM p) AS candidate_pairs"""

MEDALLION_SQL = f"""WITH {_GOLD_CORE}
SELECT shipment_id, masked_staff_name, role, origin_hub_city, shipment_cost, route_lane FROM core"""
