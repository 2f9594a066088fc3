"""Review table maintenance: update, delete, merge, constraints, soft delete, clone, append.

The review table is ``drug_reviews`` (key ``uniqueid``); ``review_updates`` is an
incoming batch.  Each job computes the next table state with DataFrame operators and
writes it to a new folder (a new table version), so the previous version stays
readable; none rewrites the folder it reads.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.config import run_dir
from lakemill.operators.changes import merge, merge_counts_observed
from lakemill.operators.versions import CHANGE, TableVersions
from lakemill.sources.files import write_parquet
from lakemill.sources.tables import read_table

log = logging.getLogger(__name__)

COLUMNS = ["uniqueid", "drugname", "condition", "rating", "review_date", "usefulcount"]
MERGE_UPDATES = ["usefulcount", "drugname", "condition"]


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "drug_reviews").select(*COLUMNS)


def updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_updates").select(*COLUMNS)


def update_where(df: DataFrame, cond, assignments: dict) -> DataFrame:
    """``UPDATE ... SET col = expr WHERE cond`` in one projection; NULL cond leaves the row."""
    hit = F.coalesce(cond, F.lit(False))
    return df.select(*[
        (F.when(hit, assignments[c]).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
        for c in df.columns
    ])


def delete_where(df: DataFrame, cond) -> DataFrame:
    """``DELETE ... WHERE cond``: rows whose condition is true go; NULL keeps the row."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def reviews_update_where(
    spark: SparkSession, data_dir: str, cond_value: str = "Migraine", out_root: str | None = None
) -> DataFrame:
    """Lower the rating by one on rows whose condition equals ``cond_value``."""
    r = reviews(spark, data_dir)
    nxt = update_where(r, F.col("condition") == cond_value, {"rating": F.col("rating") - 1})
    return write_parquet(nxt, f"{out_root or run_dir(spark, 'reviews')}/v_update")


def reviews_delete_where(
    spark: SparkSession, data_dir: str, cond_value: str = "Gout", out_root: str | None = None
) -> DataFrame:
    """Drop rows whose condition equals ``cond_value`` (NULL conditions stay)."""
    nxt = delete_where(reviews(spark, data_dir), F.col("condition") == cond_value)
    return write_parquet(nxt, f"{out_root or run_dir(spark, 'reviews')}/v_delete")


def _write_merge(merged: DataFrame, path: str, name: str) -> tuple[DataFrame, dict]:
    observed, obs = merge_counts_observed(merged, name)
    observed.filter(F.col("__action") != "deleted").drop("__action").write.mode("overwrite").parquet(path)
    counts = obs.get
    log.info("%s: %s", name, counts)
    return merged.sparkSession.read.parquet(path), counts


def merge_reviews(spark: SparkSession, data_dir: str, sync: bool, out_root: str | None = None):
    """Merge the batch into the table; returns (new state, counts of updated/inserted/deleted)."""
    merged = merge(reviews(spark, data_dir), updates(spark, data_dir), "uniqueid", MERGE_UPDATES,
                   delete_unmatched_target=sync)
    path = f"{out_root or run_dir(spark, 'reviews')}/v_{'sync' if sync else 'merge'}"
    return _write_merge(merged, path, "merge_sync" if sync else "merge_upsert")


def reviews_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert: matched keys take usefulcount, drugname and condition; new keys are inserted."""
    return merge_reviews(spark, data_dir, sync=False)[0]


def reviews_merge_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert, and delete table rows whose key is not in the batch."""
    return merge_reviews(spark, data_dir, sync=True)[0]


def constraint_violations(batch: DataFrame) -> DataFrame:
    """One row per table constraint with the number of batch rows breaking it."""
    rating, useful = F.col("rating"), F.col("usefulcount")
    agg = batch.agg(
        F.count_if(F.col("uniqueid").isNull()).alias("uniqueid_not_null"),
        F.count_if(~F.coalesce(rating.isNull() | rating.between(1, 10), F.lit(False))).alias("rating_range"),
        F.count_if(~F.coalesce(useful >= 0, F.lit(False))).alias("usefulcount_nonneg"),
    )
    return agg.select(F.expr(
        "stack(3, 'uniqueid_not_null', uniqueid_not_null, 'rating_range', rating_range, "
        "'usefulcount_nonneg', usefulcount_nonneg)"
    ).alias("constraint_name", "violations"))


def append_checked(table: TableVersions, batch: DataFrame) -> tuple[DataFrame, bool]:
    """Append ``batch`` to a table only if no row breaks a constraint; returns the report and the decision.

    The three violation counts (one small aggregate) are the only values brought to the
    driver.  A rejected batch leaves the table at the version it had.
    """
    counts = constraint_violations(batch).collect()
    accepted = all(r["violations"] == 0 for r in counts)
    if accepted:
        table.append(batch)
    report = batch.sparkSession.createDataFrame(
        [(r["constraint_name"], r["violations"], accepted) for r in counts],
        "constraint_name string, violations bigint, batch_accepted boolean",
    )
    return report, accepted


def reviews_check_constraints(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Offer the batch to the review table, which takes it whole or not at all."""
    table = TableVersions(spark, out_root or run_dir(spark, "reviews_checked"))
    table.replace(reviews(spark, data_dir), "create")
    return append_checked(table, updates(spark, data_dir))[0]


def change_reviews(table: TableVersions, batch: DataFrame, lowered: str = "Migraine", dropped: str = "Gout") -> None:
    """Take a review table through an update, a delete, a merge and a synchronization with ``batch``."""
    hit = F.coalesce(F.col("condition") == lowered, F.lit(False))
    marked = table.read().withColumn(CHANGE, F.when(hit, "updated").otherwise("kept"))
    table.replace(update_where(marked, hit, {"rating": F.col("rating") - 1}), "update")
    table.replace(delete_where(table.read(), F.col("condition") == dropped), "delete")
    for operation, sync in (("merge", False), ("sync", True)):
        merged = merge(table.read(), batch, "uniqueid", MERGE_UPDATES, delete_unmatched_target=sync)
        table.replace(merged.where("__action <> 'deleted'").withColumnRenamed("__action", CHANGE), operation)


def reviews_version_history(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Every version of the review table, from its creation to the last change, as it reads now."""
    table = TableVersions(spark, out_root or run_dir(spark, "reviews_versions"))
    table.replace(reviews(spark, data_dir), "create")
    change_reviews(table, updates(spark, data_dir))
    return table.history(rating_sum=F.col("rating"))


def reviews_soft_delete(
    spark: SparkSession, data_dir: str, cond_value: str = "Gout", out_root: str | None = None,
    purge: bool = False,
) -> DataFrame:
    """Delete by recording the keys in a tombstone table; readers anti-join it away.

    The base data files are not touched.  With ``purge`` the table is rewritten to a new
    folder without the tombstoned rows, which readers then see directly.
    """
    root = out_root or run_dir(spark, "reviews_soft_delete")
    base = reviews(spark, data_dir)
    tomb = write_parquet(
        base.filter(F.col("condition") == cond_value).select("uniqueid").distinct(), f"{root}/tombstones"
    )
    seen = base.join(tomb, "uniqueid", "left_anti")
    if purge:
        return write_parquet(seen, f"{root}/purged")
    return seen


def reviews_clone_subset(
    spark: SparkSession, data_dir: str, min_rating: int = 8, out_root: str | None = None
) -> DataFrame:
    """Create or replace an independent full copy and a highly rated subset; returns the subset."""
    root = out_root or run_dir(spark, "reviews_clone")
    write_parquet(reviews(spark, data_dir), f"{root}/full_copy")
    return write_parquet(
        reviews(spark, data_dir).filter(F.col("rating") >= min_rating), f"{root}/high_rated"
    )


def reviews_append_evolve(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Append a batch carrying a new ``batch_tag`` column; the table schema widens.

    Existing files are left as written; the new column appears through schema merging on
    read, with NULL on earlier rows.
    """
    path = f"{out_root or run_dir(spark, 'reviews_evolve')}/table"
    reviews(spark, data_dir).write.mode("errorifexists").parquet(path)
    updates(spark, data_dir).withColumn("batch_tag", F.lit("incoming")).write.mode("append").parquet(path)
    return spark.read.option("mergeSchema", "true").parquet(path).select(*COLUMNS, "batch_tag")


# ---------------------------------------------------------------------------------
# DuckDB statements of the same results.

UPDATE_WHERE_SQL = """
SELECT uniqueid, drugname, condition,
       CASE WHEN condition = 'Migraine' THEN rating - 1 ELSE rating END AS rating, review_date, usefulcount
FROM drug_reviews"""

DELETE_WHERE_SQL = """
SELECT * FROM drug_reviews WHERE NOT coalesce(condition = 'Gout', false)"""

MERGE_UPSERT_SQL = """
SELECT coalesce(t.uniqueid, s.uniqueid) AS uniqueid,
  CASE WHEN s.p THEN s.drugname ELSE t.drugname END AS drugname,
  CASE WHEN s.p THEN s.condition ELSE t.condition END AS condition,
  CASE WHEN t.p THEN t.rating ELSE s.rating END AS rating,
  CASE WHEN t.p THEN t.review_date ELSE s.review_date END AS review_date,
  CASE WHEN s.p THEN s.usefulcount ELSE t.usefulcount END AS usefulcount
FROM (SELECT *, true AS p FROM drug_reviews) t FULL OUTER JOIN (SELECT *, true AS p FROM review_updates) s
  ON t.uniqueid = s.uniqueid"""

MERGE_SYNC_SQL = """
SELECT s.uniqueid, s.drugname, s.condition, CASE WHEN t.p THEN t.rating ELSE s.rating END AS rating,
  CASE WHEN t.p THEN t.review_date ELSE s.review_date END AS review_date, s.usefulcount
FROM review_updates s LEFT JOIN (SELECT *, true AS p FROM drug_reviews) t ON t.uniqueid = s.uniqueid"""

CHECK_CONSTRAINTS_SQL = """
WITH c AS (SELECT count(*) FILTER (WHERE uniqueid IS NULL) AS a,
                  count(*) FILTER (WHERE NOT coalesce(rating IS NULL OR rating BETWEEN 1 AND 10, false)) AS b,
                  count(*) FILTER (WHERE NOT coalesce(usefulcount >= 0, false)) AS d FROM review_updates)
SELECT 'uniqueid_not_null' AS constraint_name, a AS violations, a + b + d = 0 AS batch_accepted FROM c
UNION ALL SELECT 'rating_range', b, a + b + d = 0 FROM c
UNION ALL SELECT 'usefulcount_nonneg', d, a + b + d = 0 FROM c"""

VERSION_HISTORY_SQL = """
WITH v0 AS (SELECT * FROM drug_reviews),
v1 AS (SELECT uniqueid, drugname, condition, CASE WHEN condition = 'Migraine' THEN rating - 1 ELSE rating END AS rating FROM v0),
v2 AS (SELECT * FROM v1 WHERE condition IS DISTINCT FROM 'Gout'),
m AS (SELECT s.uniqueid, t.uniqueid IS NOT NULL AS hit, CASE WHEN t.uniqueid IS NOT NULL THEN t.rating ELSE s.rating END AS rating
      FROM review_updates s LEFT JOIN v2 t ON s.uniqueid = t.uniqueid),
rest AS (SELECT rating FROM v2 WHERE uniqueid NOT IN (SELECT uniqueid FROM review_updates WHERE uniqueid IS NOT NULL)),
n AS (SELECT (SELECT count(*) FROM v0) AS n0, (SELECT count(*) FROM v0 WHERE condition = 'Migraine') AS u1, (SELECT count(*) FROM v2) AS n2,
             (SELECT count(*) FROM m WHERE hit) AS hits, (SELECT count(*) FROM m) AS s, (SELECT count(*) FROM m WHERE uniqueid IS NULL) AS nokey,
             (SELECT count(*) FROM rest) AS others, (SELECT sum(rating) FROM m) AS sm, (SELECT sum(rating) FROM rest) AS sr)
SELECT 0 AS version, 'create' AS operation, n0 AS inserted, 0 AS updated, 0 AS deleted, n0 AS row_count,
       (SELECT sum(rating)::BIGINT FROM v0) AS rating_sum FROM n
UNION ALL SELECT 1, 'update', 0, u1, 0, n0, (SELECT sum(rating)::BIGINT FROM v1) FROM n
UNION ALL SELECT 2, 'delete', 0, 0, n0 - n2, n2, (SELECT sum(rating)::BIGINT FROM v2) FROM n
UNION ALL SELECT 3, 'merge', s - hits, hits, 0, others + s, (sm + coalesce(sr, 0))::BIGINT FROM n
UNION ALL SELECT 4, 'sync', nokey, s - nokey, others + nokey, s, sm::BIGINT FROM n"""

SOFT_DELETE_SQL = DELETE_WHERE_SQL

CLONE_SUBSET_SQL = "SELECT * FROM drug_reviews WHERE rating >= 8"

APPEND_EVOLVE_SQL = """
SELECT *, NULL::VARCHAR AS batch_tag FROM drug_reviews
UNION ALL SELECT *, 'incoming' FROM review_updates"""
