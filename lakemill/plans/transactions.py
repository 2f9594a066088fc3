"""Card transaction reports: rankings, neighbours, running totals, subtotals and pivots.

``card_txns`` is skewed: one customer holds about a tenth of all rows and categories
are few.  Rankings and per-customer windows therefore go through the balanced
operators of ``lakemill.operators.windows`` instead of one window partition per
customer or category.  ``*_SQL`` constants state the results in DuckDB SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemill.config import run_dir
from lakemill.functions.dates import parse_mdy_dash
from lakemill.operators.windows import (
    join_null_safe,
    global_position,
    neighbours,
    rank_within,
    running_total,
    top_distinct_values,
)
from lakemill.sources.files import write_parquet
from lakemill.sources.tables import read_table


def card_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_txns")


def with_txn_date(df: DataFrame) -> DataFrame:
    """``txn_date``: ``txndt`` read as ``MM-dd-yyyy`` naming a real day, else NULL."""
    return df.withColumn("txn_date", parse_mdy_dash(F.col("txndt")))


# Transactions per id block: hot (customer, day) or (category, amount) pairs are split
# into blocks of consecutive ids, which keeps every window partition bounded.
ID_BLOCK = 1 << 20


def id_block(column: str = "txnid"):
    return F.floor(F.col(column) / ID_BLOCK)


def txn_rank_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction's row number, rank and dense rank by amount within its category."""
    t = card_txns(spark, data_dir).select("txnid", "cat", "amt")
    ranked = rank_within(t, ["cat"], "amt", tiebreak=["txnid"], descending=True, block=id_block())
    return ranked.select("txnid", "cat", "amt", "rn", "rnk", "drnk")


def txn_global_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position of every transaction in one order: amount descending (NULL last), then id."""
    t = card_txns(spark, data_dir).select("txnid", "amt")
    return global_position(t, [F.col("amt").desc_nulls_last(), F.col("txnid").asc()])


def txn_top_per_category(spark: SparkSession, data_dir: str, top: int = 3) -> DataFrame:
    """Transactions whose amount is among the ``top`` distinct amounts of their category.

    The dense rank is computed on distinct (category, amount) pairs, aggregated
    map-side; the few winning amounts are then joined back to the rows.
    """
    t = card_txns(spark, data_dir).select("cat", "txnid", "custid", "amt")
    return top_distinct_values(t, ["cat"], "amt", top).select("cat", "txnid", "custid", "amt", "drnk")


def txn_nth_highest(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The nth highest distinct amount per category and how many rows carry it."""
    counts = card_txns(spark, data_dir).filter(F.col("amt").isNotNull()).groupBy("cat", "amt").agg(
        F.count(F.lit(1)).alias("rows_at_amt")
    )
    w = Window.partitionBy("cat").orderBy(F.col("amt").desc())
    nth = counts.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") == n)
    return nth.select("cat", F.col("amt").alias("nth_amt"), "rows_at_amt")


def txn_spend_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous, next and first purchase amount beside every transaction, per customer.

    Order within a customer is ``txn_date`` (NULL first) then ``txnid``.  Where there is no
    row two places away its amount is 0; a row that has no amount leaves it NULL.
    """
    t = with_txn_date(card_txns(spark, data_dir)).select(
        "custid", "txnid", "txn_date", "amt", id_block().alias("id_block"), F.struct("amt").alias("row")
    )
    nb = neighbours(t, ["custid"], ["txn_date", "id_block"], ["txnid"], "row")
    two_away = lambda c: F.when(F.col(c).isNull(), F.lit(0).cast("float")).otherwise(F.col(f"{c}.amt"))
    return nb.select(
        "custid", "txnid", "txn_date", "amt",
        F.col("prev1.amt").alias("prev_amt"),
        F.col("next1.amt").alias("next_amt"),
        two_away("prev2").alias("prev2_amt"),
        two_away("next2").alias("next2_amt"),
        F.col("first.amt").alias("first_amt"),
    )


def txn_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative spend per customer by transaction date; same-day rows share a total."""
    t = with_txn_date(card_txns(spark, data_dir)).select("custid", "txnid", "txn_date", "amt")
    out = running_total(t, ["custid"], "txn_date", "amt", "cum_sale",
                        block=F.year("txn_date") * 100 + F.month("txn_date"))
    return out.select("custid", "txnid", "txn_date", "amt", "cum_sale")


def txn_customer_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: transactions, first and last date, longest and mean gap in days
    between consecutive distinct transaction dates (NULL with fewer than two dates).

    Dates are made distinct per customer first (map-side), so the gap window holds at
    most one row per calendar day even for the customer with a tenth of all rows.
    """
    t = with_txn_date(card_txns(spark, data_dir))
    counts = t.groupBy("custid").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )
    days = t.filter(F.col("txn_date").isNotNull()).select("custid", "txn_date").distinct()
    w = Window.partitionBy("custid").orderBy("txn_date")
    gaps = days.select("custid", F.datediff("txn_date", F.lag("txn_date").over(w)).alias("gap"))
    per = gaps.groupBy("custid").agg(F.max("gap").alias("longest_gap_days"), F.avg("gap").alias("mean_gap_days"))
    return counts.join(per, "custid", "left").select(
        "custid", "transactions", "first_date", "last_date", "longest_gap_days", "mean_gap_days"
    )


def txn_share_of_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category min, max, total and mean amount on every transaction.

    The figures per category are stored first.  The planner then knows their size before it
    plans the join, and broadcasts them instead of shuffling all transactions on a few categories.
    """
    t = card_txns(spark, data_dir).select("txnid", "cat", "amt")
    stats = t.groupBy("cat").agg(
        F.min("amt").alias("cat_min"),
        F.max("amt").alias("cat_max"),
        F.sum("amt").alias("cat_sum"),
        F.avg("amt").alias("cat_avg"),
    )
    stats = write_parquet(stats, f"{run_dir(spark, 'category_figures')}/figures")
    return join_null_safe(t, stats, ["cat"]).select(
        "txnid", "cat", "amt", "cat_min", "cat_max", "cat_sum", "cat_avg"
    )


def txn_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend by (state, city) with state subtotals (level 1) and a grand total (level 2)."""
    t = card_txns(spark, data_dir)
    return t.rollup("state", "city").agg(
        (F.grouping("state") + F.grouping("city")).cast("int").alias("level"),
        F.sum("amt").alias("total_amt"),
        F.count(F.lit(1)).alias("txn_count"),
    ).select("state", "city", "level", "total_amt", "txn_count")


def txn_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend for every combination of state and channel with subtotals and a grand total."""
    t = card_txns(spark, data_dir)
    return t.cube("state", "spendby").agg(
        F.grouping_id("state", "spendby").cast("int").alias("grouping_id"),
        F.sum("amt").alias("total_amt"),
        F.count(F.lit(1)).alias("txn_count"),
    ).select("state", "spendby", "grouping_id", "total_amt", "txn_count")


def txn_pivot_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per (state, city) with one column per payment channel.

    The channel values are listed, so the pivot needs no extra pass to discover them.
    """
    t = card_txns(spark, data_dir)
    return t.groupBy("state", "city").pivot("spendby", ["credit", "cash"]).agg(F.sum("amt"))


def txn_monthly_counts(spark: SparkSession, data_dir: str, min_count: int = 1) -> DataFrame:
    """Transactions and spend per calendar (year, month), keeping months with >= min_count rows."""
    t = with_txn_date(card_txns(spark, data_dir))
    agg = t.groupBy(F.year("txn_date").alias("year"), F.month("txn_date").alias("month")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amt").alias("total_amt")
    )
    return agg.filter(F.col("txn_count") >= min_count)


# ---------------------------------------------------------------------------------
# DuckDB statements of the same results.

TXN_DATE_SQL = """CASE WHEN regexp_full_match(txndt, '[0-9]{2}-[0-9]{2}-[0-9]{4}')
               THEN try_strptime(txndt, '%m-%d-%Y')::DATE END"""

RANK_IN_CATEGORY_SQL = """
SELECT txnid, cat, amt,
  row_number() OVER (PARTITION BY cat ORDER BY amt DESC NULLS LAST, txnid) AS rn,
  rank() OVER (PARTITION BY cat ORDER BY amt DESC NULLS LAST) AS rnk,
  dense_rank() OVER (PARTITION BY cat ORDER BY amt DESC NULLS LAST) AS drnk
FROM card_txns
"""

GLOBAL_RANK_SQL = """
SELECT txnid, amt, row_number() OVER (ORDER BY amt DESC NULLS LAST, txnid) AS position
FROM card_txns
"""

TOP_PER_CATEGORY_SQL = """
SELECT cat, txnid, custid, amt, drnk FROM (
  SELECT cat, txnid, custid, amt, dense_rank() OVER (PARTITION BY cat ORDER BY amt DESC) AS drnk
  FROM card_txns WHERE amt IS NOT NULL) WHERE drnk <= 3
"""

NTH_HIGHEST_SQL = """
SELECT cat, amt AS nth_amt, n AS rows_at_amt FROM (
  SELECT cat, amt, n, row_number() OVER (PARTITION BY cat ORDER BY amt DESC) AS r
  FROM (SELECT cat, amt, count(*) AS n FROM card_txns WHERE amt IS NOT NULL GROUP BY 1, 2))
WHERE r = 2
"""

SPEND_GAPS_SQL = f"""
WITH t AS (SELECT custid, txnid, {TXN_DATE_SQL} AS txn_date, amt FROM card_txns)
SELECT custid, txnid, txn_date, amt,
  lag(amt) OVER w AS prev_amt, lead(amt) OVER w AS next_amt,
  lag(amt, 2, 0::FLOAT) OVER w AS prev2_amt, lead(amt, 2, 0::FLOAT) OVER w AS next2_amt,
  first_value(amt) OVER w AS first_amt
FROM t WINDOW w AS (PARTITION BY custid ORDER BY txn_date ASC NULLS FIRST, txnid)
"""

RUNNING_TOTAL_SQL = f"""
WITH t AS (SELECT custid, txnid, {TXN_DATE_SQL} AS txn_date, amt FROM card_txns),
d AS (SELECT custid, txn_date, sum(amt) AS s FROM t GROUP BY 1, 2),
c AS (SELECT custid, txn_date, sum(s) OVER (PARTITION BY custid ORDER BY txn_date ASC NULLS FIRST
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_sale FROM d)
SELECT t.custid, t.txnid, t.txn_date, t.amt, c.cum_sale
FROM t JOIN c ON t.custid = c.custid AND t.txn_date IS NOT DISTINCT FROM c.txn_date
"""

SHARE_OF_CATEGORY_SQL = """
SELECT txnid, cat, amt,
  min(amt) OVER (PARTITION BY cat) AS cat_min, max(amt) OVER (PARTITION BY cat) AS cat_max,
  sum(amt::DOUBLE) OVER (PARTITION BY cat) AS cat_sum, avg(amt::DOUBLE) OVER (PARTITION BY cat) AS cat_avg
FROM card_txns
"""

ROLLUP_SQL = """
SELECT state, city, (grouping(state) + grouping(city))::INT AS level,
       sum(amt::DOUBLE) AS total_amt, count(*) AS txn_count
FROM card_txns GROUP BY ROLLUP (state, city)
"""

CUBE_SQL = """
SELECT state, spendby, grouping(state, spendby)::INT AS grouping_id,
       sum(amt::DOUBLE) AS total_amt, count(*) AS txn_count
FROM card_txns GROUP BY CUBE (state, spendby)
"""

PIVOT_CHANNEL_SQL = """
SELECT state, city,
  sum(CASE WHEN spendby = 'credit' THEN amt::DOUBLE END) AS credit,
  sum(CASE WHEN spendby = 'cash' THEN amt::DOUBLE END) AS cash
FROM card_txns GROUP BY 1, 2
"""

MONTHLY_COUNTS_SQL = f"""
SELECT year(d)::INT AS year, month(d)::INT AS month, count(*) AS txn_count, sum(amt::DOUBLE) AS total_amt
FROM (SELECT {TXN_DATE_SQL} AS d, amt FROM card_txns) GROUP BY 1, 2 HAVING count(*) >= 1
"""

CUSTOMER_RECENCY_SQL = f"""
WITH t AS (SELECT custid, {TXN_DATE_SQL} AS txn_date FROM card_txns),
c AS (SELECT custid, count(*) AS transactions, min(txn_date) AS first_date, max(txn_date) AS last_date
      FROM t GROUP BY 1),
d AS (SELECT DISTINCT custid, txn_date FROM t WHERE txn_date IS NOT NULL),
g AS (SELECT custid, date_diff('day', lag(txn_date) OVER (PARTITION BY custid ORDER BY txn_date), txn_date) AS gap
      FROM d),
p AS (SELECT custid, max(gap) AS longest_gap_days, avg(gap) AS mean_gap_days FROM g GROUP BY 1)
SELECT c.custid, transactions, first_date, last_date, longest_gap_days, mean_gap_days
FROM c LEFT JOIN p ON c.custid = p.custid"""
