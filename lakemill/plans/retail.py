"""Retail analytics over raw invoice lines and the shopper master.

Revenue is always ``sum(price * quantity)`` in exact decimals.  Sales that feed the
customer reports are invoice lines whose ``customer_id`` is in ``shoppers``; the
join is left to the planner, which broadcasts the shopper side only when its
measured size is under the broadcast threshold and otherwise shuffles both sides
on ``customer_id`` (with adaptive skew splitting).

Every public function takes ``(spark, data_dir, ...)`` and returns a lazy DataFrame.
The ``*_SQL`` constants state the same results in DuckDB SQL over the raw tables;
the test-suite compares both.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemill.config import run_dir
from lakemill.functions.dates import parse_dmy_dash
from lakemill.sources.tables import read_table


def _revenue():
    return F.col("price") * F.col("quantity")


def retail_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales lines: ``invoice_date`` parsed from ``dd-MM-yyyy`` text (NULL if not a real day)."""
    inv = read_table(spark, data_dir, "invoices")
    return inv.select(
        "invoice_no",
        "customer_id",
        "category",
        F.col("quantity").cast("int").alias("quantity"),
        F.col("price").cast("decimal(10,2)").alias("price"),
        parse_dmy_dash(F.col("invoice_date")).alias("invoice_date"),
        "shopping_mall",
    )


def _shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "shoppers")


def customer_sales(spark: SparkSession, data_dir: str, *cols: str) -> DataFrame:
    """Sales joined to their shopper row; ``cols`` picks shopper columns to carry."""
    shoppers = _shoppers(spark, data_dir).select("customer_id", *cols)
    return retail_load(spark, data_dir).join(shoppers, "customer_id", "inner")


def retail_category_monthly(spark: SparkSession, data_dir: str, category: str = "Clothing") -> DataFrame:
    """Monthly revenue, quantity and price totals of one category (any case), years pooled."""
    sales = retail_load(spark, data_dir).filter(F.lower("category") == category.lower())
    return sales.groupBy(F.month("invoice_date").alias("month")).agg(
        F.sum(_revenue()).alias("revenue"),
        F.sum("quantity").alias("tot_quantity"),
        F.sum("price").alias("tot_price"),
    )


def retail_top_customers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` customers with the highest revenue, ranked 1..k (ties broken by id)."""
    sales = retail_load(spark, data_dir).join(
        _shoppers(spark, data_dir).select("customer_id"), "customer_id", "left_semi"
    )
    per_customer = sales.groupBy("customer_id").agg(
        F.sum(_revenue()).alias("revenue"),
        F.sum("price").alias("tot_price"),
        F.sum("quantity").alias("tot_quantity"),
    )
    order = [F.col("revenue").desc_nulls_last(), F.col("customer_id").asc()]
    top = per_customer.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "customer_id", "revenue", "tot_price", "tot_quantity",
    )


def retail_value_tiers(
    spark: SparkSession, data_dir: str, high: float = 5000, mid: float = 1000
) -> DataFrame:
    """Each customer with sales labelled High (>= high), Mid (>= mid) or Low."""
    per_customer = customer_sales(spark, data_dir).groupBy("customer_id").agg(
        F.sum(_revenue()).alias("revenue")
    )
    tier = (
        F.when(F.col("revenue") >= F.lit(high), "High")
        .when(F.col("revenue") >= F.lit(mid), "Mid")
        .otherwise("Low")
    )
    return per_customer.withColumn("tier", tier)


def retail_gender_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gender: mean unit price, revenue and number of sale lines."""
    return customer_sales(spark, data_dir, "gender").groupBy("gender").agg(
        F.avg("price").alias("average_price"),
        F.sum(_revenue()).alias("revenue"),
        F.count(F.lit(1)).alias("transaction_count"),
    )


def retail_payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines per (category, payment method), flagging each category's most used method(s)."""
    counts = customer_sales(spark, data_dir, "payment_method").groupBy(
        "category", "payment_method"
    ).agg(F.count(F.lit(1)).alias("transaction_count"))
    # The window runs over the small aggregated table, not over sale lines.
    best = F.max("transaction_count").over(Window.partitionBy("category"))
    return counts.withColumn("is_top", F.col("transaction_count") == best)


def retail_orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines whose customer is not in the shopper master, counted per customer id."""
    inv = read_table(spark, data_dir, "invoices").select("customer_id")
    orphans = inv.join(_shoppers(spark, data_dir).select("customer_id"), "customer_id", "left_anti")
    return orphans.groupBy("customer_id").agg(F.count(F.lit(1)).alias("sales"))


def segment_age(age, teen_below: int = 20, young_to: int = 35, adult_to: int = 50):
    """Age bands: Teenager < 20, Young Adults 20-35, Adults 36-50, otherwise Senior."""
    return (
        F.when(age < teen_below, "Teenager")
        .when(age <= young_to, "Young Adults")
        .when(age <= adult_to, "Adults")
        .otherwise("Senior")
    )


def retail_age_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per age segment (NULL age is Senior), marking the best-earning segment."""
    seg = customer_sales(spark, data_dir, "age").groupBy(
        segment_age(F.col("age")).alias("age_group")
    ).agg(F.sum(_revenue()).alias("revenue"))
    best = F.row_number().over(
        Window.orderBy(F.col("revenue").desc_nulls_last(), F.col("age_group"))
    )
    return seg.withColumn("is_best", best == 1)


def retail_winback(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Customers whose last purchase is more than ``days`` before the newest invoice date.

    The newest date is a scalar subquery over all sale lines, so the whole report is
    one plan with no value pulled back to the driver.
    """
    newest = retail_load(spark, data_dir).select(F.max("invoice_date")).scalar()
    last = customer_sales(spark, data_dir).groupBy("customer_id").agg(
        F.max("invoice_date").alias("latest_invoice_date")
    )
    return last.filter(F.datediff(newest, F.col("latest_invoice_date")) > days)


def retail_master(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Revenue by age group, month and weekday, overwritten as a Parquet dataset.

    NULL age counts as 0 (so Teenager) and NULL price or quantity as 0.  Returns the
    dataset read back from ``out_path`` (a fresh folder under the shared folder by
    default).
    """
    out_path = out_path or run_dir(spark, "retail_master")
    sales = customer_sales(spark, data_dir, "age")
    master = sales.groupBy(
        segment_age(F.coalesce(F.col("age"), F.lit(0))).alias("age_group"),
        F.month("invoice_date").alias("month"),
        F.dayofweek("invoice_date").alias("day_of_week"),
    ).agg(
        F.sum(
            F.coalesce(F.col("price"), F.lit(0).cast("decimal(10,2)")) * F.coalesce(F.col("quantity"), F.lit(0))
        ).alias("total_revenue")
    )
    master.write.mode("overwrite").parquet(out_path)
    return spark.read.parquet(out_path)


def retail_gender_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale lines per (gender, category)."""
    return customer_sales(spark, data_dir, "gender").groupBy("gender", "category").agg(
        F.count(F.lit(1)).alias("transaction_count")
    )


def retail_year_revenue(spark: SparkSession, data_dir: str, year: int = 2022) -> DataFrame:
    """Total revenue of one calendar year, as a date range so it prunes like a range."""
    lo, hi = _dt.date(year, 1, 1), _dt.date(year + 1, 1, 1)
    sales = customer_sales(spark, data_dir).filter(
        (F.col("invoice_date") >= F.lit(lo)) & (F.col("invoice_date") < F.lit(hi))
    )
    return sales.agg(F.sum(_revenue()).alias("revenue"))


def _amount():
    """Revenue of a line; a missing price or quantity adds nothing."""
    return F.coalesce(_revenue(), F.lit(0).cast("decimal(21,2)"))


def retail_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers come back, by month of first purchase and months since then.

    Sales are reduced to one row per customer and month before customers meet their cohort.
    """
    monthly = customer_sales(spark, data_dir).where("invoice_date IS NOT NULL").groupBy(
        "customer_id", F.trunc("invoice_date", "month").alias("month")).agg(F.sum(_amount()).alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cells = monthly.withColumn("cohort_month", first).groupBy("cohort_month", months.cast("int").alias("months_since")).agg(
        F.count("*").alias("active"), F.sum("revenue").cast("decimal(31,2)").alias("revenue"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return cells.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"), "revenue")


def retail_customer_360(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """Every customer in the master with spending, tier, purchase dates and favourite category.

    Sales are summed per customer and category first, so a customer's rows are combined
    before any shuffle.  Of categories with equal revenue the first by name is the favourite.
    """
    sales = retail_load(spark, data_dir)
    newest = sales.select(F.max("invoice_date")).scalar()
    per_category = sales.where("customer_id IS NOT NULL").groupBy("customer_id", F.lower("category").alias("category")).agg(
        F.count("*").alias("sales"), F.sum(_amount()).alias("revenue"), F.min("invoice_date").alias("first_date"), F.max("invoice_date").alias("last_date"))
    best = F.min(F.when(F.col("category").isNotNull(), F.struct((-F.col("revenue")).alias("r"), "category")))
    spent = per_category.groupBy("customer_id").agg(
        F.sum("sales").alias("sales"), F.sum("revenue").alias("revenue"), F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"), best.alias("best"))
    revenue = F.coalesce("revenue", F.lit(0)).cast("decimal(31,2)")
    return _shoppers(spark, data_dir).join(spent, "customer_id", "left").select(
        "customer_id", "gender", "payment_method", segment_age(F.coalesce("age", F.lit(0))).alias("age_group"),
        F.coalesce("sales", F.lit(0)).cast("long").alias("sales"), revenue.alias("revenue"),
        F.when(revenue >= 5000, "High").when(revenue >= 1000, "Mid").otherwise("Low").alias("tier"), "first_date", "last_date",
        F.coalesce(F.datediff(newest, "last_date") > days, F.lit(False)).alias("is_winback"), F.col("best.category").alias("top_category"))


def retail_mall_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shopping mall and calendar month: revenue, quantity and distinct customers.

    All sale lines count, matched to the shopper master or not; lines without a date form
    one group per mall with NULL year and month.
    """
    sales = retail_load(spark, data_dir)
    return sales.groupBy(
        "shopping_mall", F.year("invoice_date").alias("year"), F.month("invoice_date").alias("month")
    ).agg(
        F.sum(_revenue()).alias("revenue"),
        F.sum("quantity").alias("quantity"),
        F.count_distinct("customer_id").alias("customers"),
    )


# ---------------------------------------------------------------------------------
# The same results stated in DuckDB SQL over the raw tables.

_SALES_SQL = """
WITH sales AS (
  SELECT invoice_no, customer_id, category, quantity, price,
         CASE WHEN regexp_full_match(invoice_date, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
              THEN try_strptime(invoice_date, '%d-%m-%Y')::DATE END AS invoice_date,
         shopping_mall
  FROM invoices),
cs AS (SELECT s.*, c.gender, c.age, c.payment_method
       FROM sales s JOIN shoppers c ON s.customer_id = c.customer_id)
"""

RETAIL_LOAD_SQL = _SALES_SQL + "SELECT * FROM sales"

CATEGORY_MONTHLY_SQL = _SALES_SQL + """
SELECT month(invoice_date) AS month, sum(price * quantity) AS revenue,
       sum(quantity) AS tot_quantity, sum(price) AS tot_price
FROM sales WHERE lower(category) = 'clothing' GROUP BY 1
"""

TOP_CUSTOMERS_SQL = _SALES_SQL + """
SELECT row_number() OVER (ORDER BY revenue DESC NULLS LAST, customer_id) AS rank, *
FROM (SELECT customer_id, sum(price * quantity) AS revenue, sum(price) AS tot_price,
             sum(quantity) AS tot_quantity FROM cs GROUP BY 1)
ORDER BY revenue DESC NULLS LAST, customer_id LIMIT 5
"""

VALUE_TIERS_SQL = _SALES_SQL + """
SELECT customer_id, revenue,
       CASE WHEN revenue >= 5000 THEN 'High' WHEN revenue >= 1000 THEN 'Mid' ELSE 'Low' END AS tier
FROM (SELECT customer_id, sum(price * quantity) AS revenue FROM cs GROUP BY 1)
"""

GENDER_SPEND_SQL = _SALES_SQL + """
SELECT gender, avg(price) AS average_price, sum(price * quantity) AS revenue,
       count(*) AS transaction_count FROM cs GROUP BY 1
"""

PAYMENT_MIX_SQL = _SALES_SQL + """
SELECT category, payment_method, n AS transaction_count,
       n = max(n) OVER (PARTITION BY category) AS is_top
FROM (SELECT category, payment_method, count(*) AS n FROM cs GROUP BY 1, 2)
"""

ORPHAN_SALES_SQL = """
SELECT customer_id, count(*) AS sales FROM invoices i
WHERE NOT EXISTS (SELECT 1 FROM shoppers s WHERE s.customer_id = i.customer_id)
GROUP BY 1
"""

_SEGMENT = """CASE WHEN {a} < 20 THEN 'Teenager' WHEN {a} <= 35 THEN 'Young Adults'
                   WHEN {a} <= 50 THEN 'Adults' ELSE 'Senior' END"""

AGE_SEGMENTS_SQL = _SALES_SQL + f"""
SELECT age_group, revenue,
       row_number() OVER (ORDER BY revenue DESC NULLS LAST, age_group) = 1 AS is_best
FROM (SELECT {_SEGMENT.format(a='age')} AS age_group, sum(price * quantity) AS revenue
      FROM cs GROUP BY 1)
"""

WINBACK_SQL = _SALES_SQL + """
SELECT customer_id, max(invoice_date) AS latest_invoice_date FROM cs GROUP BY 1
HAVING date_diff('day', max(invoice_date), (SELECT max(invoice_date) FROM sales)) > 90
"""

MASTER_SQL = _SALES_SQL + f"""
SELECT {_SEGMENT.format(a='coalesce(age, 0)')} AS age_group, month(invoice_date) AS month,
       dayofweek(invoice_date) + 1 AS day_of_week,
       sum(coalesce(price, 0) * coalesce(quantity, 0)) AS total_revenue
FROM cs GROUP BY 1, 2, 3
"""

GENDER_CATEGORY_SQL = _SALES_SQL + """
SELECT gender, category, count(*) AS transaction_count FROM cs GROUP BY 1, 2
"""

YEAR_REVENUE_SQL = _SALES_SQL + """
SELECT sum(price * quantity) AS revenue FROM cs WHERE year(invoice_date) = 2022
"""

MALL_MONTHLY_SQL = _SALES_SQL + """
SELECT shopping_mall, year(invoice_date)::INT AS year, month(invoice_date)::INT AS month,
       sum(price * quantity) AS revenue, sum(quantity) AS quantity, count(DISTINCT customer_id) AS customers
FROM sales GROUP BY 1, 2, 3
"""
