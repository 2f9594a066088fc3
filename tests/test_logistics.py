import pytest
from pyspark.sql import functions as F

import number_words
from helpers import SMALL, assert_same_rows
from lakemill.functions.text import words_to_number
from lakemill.plans import logistics as lg

PLAIN = [
    (lg.logistics_bronze_ingest, lg.BRONZE_STAFF_SQL),
    (lg.logistics_staff_cleanse, lg.STAFF_CLEANSE_SQL),
    (lg.logistics_silver_geotag, lg.SILVER_GEOTAG_SQL),
    (lg.logistics_source_audit, lg.SOURCE_AUDIT_SQL),
    (lg.logistics_feed_overlap, lg.FEED_OVERLAP_SQL),
    (lg.logistics_new_hires, lg.NEW_HIRES_SQL),
    (lg.staff_cross_feed_match, lg.CROSS_FEED_MATCH_SQL),
    (lg.logistics_problem_shipments, lg.PROBLEM_SHIPMENTS_SQL),
    (lg.logistics_weight_per_vehicle, lg.WEIGHT_PER_VEHICLE_SQL),
    (lg.logistics_top_delays, lg.TOP_DELAYS_SQL),
    (lg.logistics_city_stats, lg.CITY_STATS_SQL),
    (lg.logistics_geotag_expectations, lg.GEOTAG_EXPECTATIONS_SQL),
    (lg.logistics_dispatch_schedule, lg.DISPATCH_SCHEDULE_SQL),
    (lg.logistics_route_delay_rate, lg.ROUTE_DELAY_RATE_SQL),
]

WITH_WORDS = [
    (lg.logistics_words_to_number, lg.WORDS_TO_NUMBER_SQL),
    (lg.logistics_bonus_projection, lg.BONUS_PROJECTION_SQL),
    (lg.logistics_senior_staff, lg.SENIOR_STAFF_SQL),
    (lg.logistics_staff_per_hub, lg.STAFF_PER_HUB_SQL),
    (lg.logistics_idle_staff, lg.IDLE_STAFF_SQL),
    (lg.logistics_orphan_shipments, lg.ORPHAN_SHIPMENTS_SQL),
    (lg.logistics_reconcile_audit, lg.RECONCILE_AUDIT_SQL),
    (lg.logistics_geo_lookup, lg.GEO_LOOKUP_SQL),
    (lg.logistics_top_drivers, lg.TOP_DRIVERS_SQL),
    (lg.logistics_cost_cube, lg.COST_CUBE_SQL),
    (lg.logistics_idle_days, lg.IDLE_DAYS_SQL),
    (lg.logistics_medallion, lg.MEDALLION_SQL),
    (lg.logistics_peer_counts, lg.PEER_COUNTS_SQL),
    (lg.logistics_candidate_counts, lg.CANDIDATE_COUNTS_SQL),
]


@pytest.mark.parametrize("fn,sql", PLAIN, ids=[c[0].__name__ for c in PLAIN])
def test_matches_sql(spark, fn, sql):
    assert_same_rows(fn(spark, SMALL), sql, SMALL)


@pytest.mark.parametrize("fn,sql", WITH_WORDS, ids=[c[0].__name__ for c in WITH_WORDS])
def test_matches_sql_with_number_words(spark, fn, sql):
    assert_same_rows(fn(spark, SMALL), sql, SMALL, setup=number_words.register)


def test_silver_tables(spark):
    assert_same_rows(lg.logistics_silver_shipments(spark, SMALL), lg.SILVER_SHIPMENTS_SQL, SMALL,
                     drop=["ingestion_timestamp"])
    assert_same_rows(lg.logistics_silver_staff(spark, SMALL), lg.SILVER_STAFF_SQL, SMALL,
                     setup=number_words.register, drop=["load_dt"])
    assert_same_rows(lg.logistics_gold_core(spark, SMALL), lg.GOLD_CORE_SQL, SMALL,
                     setup=number_words.register, drop=["ingestion_timestamp"])


def test_words_to_number_cases(spark):
    cases = {
        "twenty thousand two hundred and one": 20201, "fifty-five": 55, "forty two": 42,
        " 123 ": 123, "-1": -1, "ten": 10, "zero": 0, "": None, "abc": None, "4O": None, "-": None,
        "n/a": None, "hundred": None, "twenty twenty": None, "one thousand thousand": None,
        "seven hundred million five hundred ninety-two thousand nine hundred sixty-three": 700592963,
        "Nineteen": 19, "one hundred and six thousand": 106000, "zero one": None,
        "five hundred hundred": None, "ninety nine billion": 99_000_000_000,
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "t string")
    got = {r["t"]: r["v"] for r in df.select("t", words_to_number("t").alias("v")).collect()}
    for text, want in cases.items():
        assert got[text] == want == number_words.parse(text), text
    assert got[None] is None


def test_medallion_rerun_replaces(spark, tmp_path):
    root = str(tmp_path / "wh")
    first = lg.logistics_medallion(spark, SMALL, schema="lm_rerun", location_root=root).count()
    again = lg.logistics_medallion(spark, SMALL, schema="lm_rerun", location_root=root).count()
    assert first == again == spark.table("spark_catalog.lm_rerun.gold_core").count()
    for t in ["bronze_staff", "silver_staff", "silver_geotag", "silver_shipments", "gold_top_drivers",
              "gold_cost_cube"]:
        assert spark.table(f"spark_catalog.lm_rerun.{t}").count() > 0


def test_conform_staff(spark):
    df = lg.logistics_conform_staff(spark, SMALL).drop("ingestion_timestamp")
    assert_same_rows(df, lg.CONFORM_STAFF_SQL, SMALL, setup=number_words.register)


def test_conform_shipments(spark):
    df = lg.logistics_conform_shipments(spark, SMALL).drop("ingestion_timestamp")
    assert_same_rows(df, lg.CONFORM_SHIPMENTS_SQL, SMALL)


def test_wide_history(spark):
    df = lg.logistics_wide_history(spark, SMALL).drop("ingestion_timestamp")
    assert_same_rows(df, lg.WIDE_HISTORY_SQL, SMALL, setup=number_words.register)


def test_cost_rounding_is_half_up_on_the_shortest_decimal(spark):
    # Made-up costs sitting on the half-cent edge.
    df = spark.createDataFrame([(2.675,), (5927.1449999999995,), (1.005,), (-2.675,)], "c double")
    got = [r[0] for r in df.select(F.round("c", 2)).collect()]
    assert got == [2.68, 5927.14, 1.01, -2.68]


def test_mask_name_options(spark):
    from lakemill.functions.text import mask_name

    # Made-up names, including a short one and one with accents.
    df = spark.createDataFrame([("Jo",), ("Zöthå Nira",), (None,)], "n string")
    got = df.select(mask_name(F.col("n")).alias("a"), mask_name(F.col("n"), keep_short=True).alias("b")).collect()
    assert [tuple(r) for r in got] == [("Jo****o", "Jo"), ("Zö****a", "Zö****a"), (None, None)]


def test_conformed_staff_reads_worded_ids(spark):
    # Made-up staff: one id in words and in digits, and two people without an id.
    rows = [("one hundred and six", "Al", "B", "Driver", "forty two"), ("106", "Al", "B", "Driver", "41"), (None, "Cy", "D", "x", "30"), ("junk", "Ed", "F", "x", "30")]
    df = spark.createDataFrame(rows, "shipment_id string, first_name string, last_name string, role string, age string")
    out = lg.conform_staff(df.selectExpr("*", "'h' hub_location", "'v' vehicle_type", "'s' source")).collect()
    assert sorted((r["shipment_id"] or 0, r["staff_first_name"], r["age"]) for r in out) == [(0, "Cy", 30), (0, "Ed", 30), (106, "Al", 42)]
