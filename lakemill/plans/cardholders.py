"""What card transactions say about single customers: unusual spending and product recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemill.config import run_dir
from lakemill.plans.transactions import TXN_DATE_SQL, card_txns, with_txn_date
from lakemill.sources.files import write_parquet


TASK_SCORES = 1_000_000  # scores that one task works out, at most about


def unusual_spend(txns: DataFrame, days: int = 90, least: int = 5, deviations: float = 3.0) -> DataFrame:
    """Transactions above the mean plus ``deviations`` standard deviations of the customer's last ``days`` days.

    The day itself doesn't count, and ``least`` earlier transactions are needed.  Exact repeats
    count once; rows without a date or a finite amount take no part.

    Amounts are summed per customer and day first, so the window over a customer holds one row per
    day, however many transactions the customer has.  Spreads within the days and between them are
    added up apart, which keeps the deviation exact where amounts are large and nearly equal.
    """
    rows = with_txn_date(txns.distinct()).where(F.col("txn_date").isNotNull() & (F.abs("amt") < float("inf")))
    amt = F.col("amt").cast("double")
    per_day = rows.groupBy("custid", "txn_date").agg(
        F.count(amt).alias("n"), F.sum(amt).alias("total"), (F.var_pop(amt) * F.count(amt)).alias("within"))
    past = Window.partitionBy("custid").orderBy(F.unix_date("txn_date")).rangeBetween(-days, -1)
    seen = per_day.select(
        "custid", "txn_date", F.sum("n").over(past).alias("past_count"), F.sum("total").over(past).alias("total"),
        F.sum(F.col("within") + F.col("total") * F.col("total") / F.col("n")).over(past).alias("squares"),
    ).where(F.col("past_count") >= max(least, 2))
    mean = F.col("total") / F.col("past_count")
    spread = F.greatest(F.col("squares") - F.col("total") * mean, F.lit(0.0))
    limits = seen.select("custid", "txn_date", "past_count", mean.alias("past_mean"),
                         F.sqrt(spread / (F.col("past_count") - 1)).alias("past_stddev"))
    return rows.join(limits, ["custid", "txn_date"]).where(amt > F.col("past_mean") + deviations * F.col("past_stddev")).select(
        "txnid", "custid", "txn_date", "amt", "past_count", "past_mean", "past_stddev")


def txn_unusual_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Card transactions far above what the same customer spent in the weeks before, for fraud review."""
    return unusual_spend(card_txns(spark, data_dir))


def recommendations(txns: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` products each customer hasn't bought that go best with those bought.

    Two products are as similar as the cosine of their sets of buyers, and a product scores the
    sum of its similarities to all that the customer has bought.

    Customers who bought the same products get the same advice, so all work is done once per
    distinct set of products.  Pairs of products are counted before they are shuffled; what
    leaves a task grows with the catalogue, not with the customers.

    The sets and the similarities are stored first.  Spark then knows the size of the similarities
    and sends them to the sets where they are few, so that a set is scored in the task that holds it.
    Tasks are as many as the scores need, which take far more room than the sets.
    """
    root = run_dir(txns.sparkSession, "recommendations")
    customers = txns.where("custid IS NOT NULL AND prod IS NOT NULL").groupBy("custid").agg(
        F.array_sort(F.collect_set("prod")).alias("bought"))
    customers = write_parquet(customers, f"{root}/customers")
    baskets = write_parquet(customers.groupBy("bought").agg(F.count(F.lit(1)).alias("buyers")), f"{root}/baskets")
    pairs = baskets.select("buyers", "bought", F.explode("bought").alias("one")).select(
        "buyers", "one", F.explode("bought").alias("other")).groupBy("one", "other").agg(F.sum("buyers").alias("both"))
    pairs = write_parquet(pairs, f"{root}/pairs")
    single = pairs.where("one = other")
    alike = pairs.where("one <> other").join(single.select("one", F.col("both").alias("n_one")), "one").join(
        single.select("other", F.col("both").alias("n_other")), "other").select(
        "one", "other", (F.col("both") / F.sqrt(F.col("n_one").cast("double") * F.col("n_other"))).alias("likeness"))
    alike = write_parquet(alike, f"{root}/alike")
    parts = 1 + baskets.count() * single.count() // TASK_SCORES
    scores = baskets.select("bought").repartition(parts, "bought").select("bought", F.explode("bought").alias("one")).join(alike, "one").where(
        ~F.array_contains("bought", F.col("other"))).groupBy("bought", F.col("other").alias("prod")).agg(
        F.round(F.sum("likeness"), 6).alias("score")).where("score > 0")
    rank = F.row_number().over(Window.partitionBy("bought").orderBy(F.desc("score"), "prod"))
    best = scores.withColumn("rank", rank).where(F.col("rank") <= top)
    return customers.join(best, "bought").select("custid", "rank", "prod", "score")


def txn_product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three products for each customer that go best with those bought so far."""
    return recommendations(card_txns(spark, data_dir).select("custid", "prod"))


UNUSUAL_SPEND_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM card_txns),
d AS (SELECT txnid, custid, {TXN_DATE_SQL} AS txn_date, amt FROM t WHERE isfinite(amt)),
p AS (SELECT *, count(*) OVER w AS past_count, avg(amt::DOUBLE) OVER w AS past_mean, stddev_samp(amt::DOUBLE) OVER w AS past_stddev
      FROM d WHERE txn_date IS NOT NULL
      WINDOW w AS (PARTITION BY custid ORDER BY txn_date RANGE BETWEEN INTERVAL 90 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT * FROM p WHERE past_count >= 5 AND amt > past_mean + 3 * past_stddev
"""

PRODUCT_RECOMMENDATIONS_SQL = """
WITH b AS (SELECT DISTINCT custid, prod FROM card_txns),
n AS (SELECT prod, count(*) AS n FROM b GROUP BY 1),
s AS (SELECT x.prod AS one, y.prod AS other, count(*) / sqrt(any_value(nx.n) * any_value(ny.n)) AS likeness
      FROM b x JOIN b y ON x.custid = y.custid AND x.prod <> y.prod JOIN n nx ON nx.prod = x.prod JOIN n ny ON ny.prod = y.prod
      GROUP BY 1, 2),
c AS (SELECT custid, other AS prod, round(sum(likeness), 6) AS score FROM b JOIN s ON b.prod = s.one
      WHERE NOT EXISTS (SELECT 1 FROM b o WHERE o.custid = b.custid AND o.prod = s.other) GROUP BY 1, 2)
SELECT custid, rank, prod, score FROM (
  SELECT *, row_number() OVER (PARTITION BY custid ORDER BY score DESC, prod)::INT AS rank FROM c WHERE score > 0) WHERE rank <= 3
"""
