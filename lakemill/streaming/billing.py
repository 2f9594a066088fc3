"""Billed cost per city and month, kept up to date while shipments and their corrections arrive.

Two stored tables carry the work from batch to batch.  ``orders`` holds what is known of each
order; ``bills`` holds signed changes, which add up to the billing table.  A batch looks up its
own orders only, takes back what they were billed before and adds what they cost now.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.config import run_dir
from lakemill.operators.versions import TableVersions
from lakemill.plans.logistics import SILVER_SHIPMENTS_CTE, standardize_shipments
from lakemill.sources.tables import read_table
from lakemill.streaming.files import drain

ORDER_SCHEMA = "order_id string, first_id bigint, newest struct<shipment_id:bigint,source_city:string,month:date,cost:decimal(20,2)>"
BLOCK_BYTES = 8 << 20  # row groups of a landed file, which tasks share
MAX_PARTS = 16  # parts of a stored table before the next batch merges them into one


def known_orders(shipments: DataFrame) -> DataFrame:
    """Silver shipments as orders: the smallest shipment id and the row with the greatest."""
    newest = F.struct("shipment_id", F.lower(F.trim("source_city")).alias("source_city"),
                      F.trunc("shipment_date", "month").alias("month"), F.col("shipment_cost").cast("decimal(20,2)").alias("cost"))
    return merge_orders(shipments.select("order_id", F.col("shipment_id").alias("first_id"), newest.alias("newest")))


def merge_orders(parts: DataFrame) -> DataFrame:
    """One row per order from any number of parts, whatever their order or repeats."""
    return parts.groupBy("order_id").agg(F.min("first_id").alias("first_id"), F.max("newest").alias("newest"))


def merge_bills(parts: DataFrame) -> DataFrame:
    """Sum of signed changes per city and month; amounts are decimals, so what is taken back leaves nothing."""
    return parts.groupBy("source_city", "month").agg(
        *[F.sum(c).alias(c) for c in ("orders", "corrected", "priced")], F.sum("cost").cast("decimal(38,2)").alias("cost"))


def _bills(orders: DataFrame, sign: int) -> DataFrame:
    counts = {"orders": F.lit(True), "corrected": F.col("first_id") < F.col("newest.shipment_id"), "priced": F.col("newest.cost").isNotNull()}
    return orders.select("newest.source_city", "newest.month",
                         *[F.when(c, sign).otherwise(0).cast("bigint").alias(n) for n, c in counts.items()],
                         (F.coalesce("newest.cost", F.lit(0)) * sign).cast("decimal(38,2)").alias("cost"))


def _store(table: TableVersions, rows: DataFrame, merge: Callable[[DataFrame], DataFrame], step: str) -> None:
    if table.entries and len(table.entries[-1].folders) >= MAX_PARTS:
        table.replace(merge(table.read().unionByName(rows)), step)
    else:
        table.append(rows, step)


def bill_shipments(shipments: DataFrame, orders: TableVersions, bills: TableVersions, checkpoint: str) -> None:
    """Bring the billing up to date with a stream of silver shipments.

    A batch is billed before its orders are stored.  If it is run again after a failure, it skips
    what it had stored, so nothing is billed twice.
    """
    def update(batch: DataFrame, batch_id: int) -> None:
        step, spark = f"batch {batch_id}", batch.sparkSession
        new = known_orders(batch).persist()
        try:
            if step not in {e.operation for e in bills.entries}:
                ids = new.select(F.col("order_id").alias("id"))
                stored = orders.read() if orders.entries else spark.createDataFrame([], ORDER_SCHEMA)
                old = merge_orders(stored.join(ids, F.col("order_id").eqNullSafe(F.col("id")), "left_semi")).persist()
                try:
                    _store(bills, merge_bills(_bills(old, -1).unionByName(_bills(merge_orders(old.unionByName(new)), 1))), merge_bills, step)
                finally:
                    old.unpersist()
            if step not in {e.operation for e in orders.entries}:
                _store(orders, new, merge_orders, step)
        finally:
            new.unpersist()

    drain(shipments.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def billing(bills: TableVersions) -> DataFrame:
    """The billing table: ``source_city, month, orders, corrected, total_cost``, without groups that lost all orders."""
    return merge_bills(bills.read()).where("orders > 0").select(
        "source_city", "month", "orders", "corrected", F.when(F.col("priced") > 0, F.col("cost").cast("double")).alias("total_cost"))


def logistics_stream_billing(spark: SparkSession, data_dir: str, out_root: str | None = None, arrivals: int = 4) -> DataFrame:
    """Billed cost per city and month from shipments that land in ``arrivals`` files, corrections later than what they correct.

    The stream takes one file per batch and is then started again, which adds nothing.
    """
    root = out_root or run_dir(spark, "billing")
    landed = read_table(spark, data_dir, "shipments")
    landed.repartitionByRange(arrivals, "shipment_id").write.option("parquet.block.size", BLOCK_BYTES).parquet(f"{root}/landed")
    source = spark.readStream.schema(landed.schema).option("maxFilesPerTrigger", 1).parquet(f"{root}/landed")
    bills = TableVersions(spark, f"{root}/bills")
    for _ in range(2):
        bill_shipments(standardize_shipments(source), TableVersions(spark, f"{root}/orders"), bills, f"{root}/checkpoint")
    return billing(bills)


STREAM_BILLING_SQL = f"""WITH {SILVER_SHIPMENTS_CTE},
o AS (SELECT order_id, count(DISTINCT shipment_id) AS ids, arg_max(ss, shipment_id) AS s FROM ss GROUP BY 1)
SELECT lower(trim(s.source_city)) AS source_city, date_trunc('month', s.shipment_date)::DATE AS month,
       count(*) AS orders, count(*) FILTER (ids > 1) AS corrected, sum(s.shipment_cost) AS total_cost
FROM o GROUP BY 1, 2"""
