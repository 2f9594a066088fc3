"""Staff roster history from a change feed: snapshots, CDC apply, SCD2, retention, restore.

``roster_changes`` holds one row per change of a source staff table: key
``shipment_id``, payload, ``op``, source modification time ``updated_at``, load batch
``commit_version`` and its ``commit_ts``.  Replayed rows repeat a ``change_id`` and
are dropped first.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemill.config import run_dir
from lakemill.operators.changes import (
    apply_changes,
    latest_per_key,
    restore_rows,
    retention_split,
    snapshot,
    version_at_time,
    visible,
)
from lakemill.sources.files import write_parquet
from lakemill.sources.tables import read_table

log = logging.getLogger(__name__)

KEY = "shipment_id"
PAYLOAD = ["first_name", "last_name", "role", "age", "updated_at"]
CHANGE_COLUMNS = ["change_id", "shipment_id", "op", "first_name", "last_name", "role", "age",
                  "updated_at", "commit_version", "commit_ts"]


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed as it is.  Enough where only the latest change counts: a copy changes no maximum."""
    return read_table(spark, data_dir, "roster_changes")


def changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed with replayed rows (same ``change_id``) counted once."""
    return feed(spark, data_dir).dropDuplicates(["change_id"])


def snapshot_as_of(ch: DataFrame, version=None, at: _dt.datetime | None = None) -> DataFrame:
    """Table state at a version, or at the last version committed by time ``at``."""
    if at is not None:
        version = version_at_time(ch, "commit_version", "commit_ts", at)
    return snapshot(ch, KEY, PAYLOAD, "commit_version", "change_id", version)


def roster_snapshot_as_of(
    spark: SparkSession, data_dir: str, as_of_version: int | None = 30, as_of_time: _dt.datetime | None = None
) -> DataFrame:
    """State of the staff table as of a version (default 30) or a commit time."""
    return snapshot_as_of(feed(spark, data_dir), as_of_version if as_of_time is None else None, as_of_time)


def roster_cdc_apply(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Current staff table from the change feed by modification time, applied idempotently.

    The state (with delete tombstones) is written to a fresh folder; the returned rows
    are the visible table.
    """
    state = apply_changes(None, feed(spark, data_dir), KEY, PAYLOAD, ["updated_at", "change_id"])
    stored = write_parquet(state, f"{out_root or run_dir(spark, 'roster_cdc')}/state")
    return visible(stored, KEY, PAYLOAD)


def roster_scd2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 history: every non-DELETE version with its validity range and current flag.

    ``valid_to`` is the next change's ``updated_at`` within the key.
    """
    following = F.lead("updated_at").over(Window.partitionBy(KEY).orderBy("updated_at", "change_id"))
    rows = changes(spark, data_dir).withColumn("next1", following).filter(F.col("op") != "DELETE")
    return rows.select(
        "shipment_id", "change_id", "first_name", "last_name", "role", "age",
        F.col("updated_at").alias("valid_from"),
        F.col("next1").alias("valid_to"),
        F.col("next1").isNull().alias("is_current"),
    )


def roster_role_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per staff id, each role it took on and when: the changes (in ``updated_at``,
    ``change_id`` order) whose role differs from the previous change's role."""
    previous = F.lag("role").over(Window.partitionBy(KEY).orderBy("updated_at", "change_id"))
    began = changes(spark, data_dir).withColumn("prev1", previous).filter((F.col("op") != "DELETE") & ~F.col("role").eqNullSafe(F.col("prev1")))
    return began.select("shipment_id", "role", F.col("updated_at").alias("began_at"), "change_id")


def roster_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per version: commit time and counts of inserts, updates and deletes."""
    op = F.col("op")
    return changes(spark, data_dir).groupBy("commit_version").agg(
        F.max("commit_ts").alias("commit_ts"),
        F.count_if(op == "INSERT").alias("inserts"),
        F.count_if(op == "UPDATE").alias("updates"),
        F.count_if(op == "DELETE").alias("deletes"),
        F.count(F.lit(1)).alias("changes"),
    )


def roster_delete_missing(
    spark: SparkSession, data_dir: str, loaded_version: int = 30, source_version: int = 60
) -> DataFrame:
    """A loaded table (state at ``loaded_version``) minus keys gone from the source state."""
    ch = feed(spark, data_dir)
    target = snapshot_as_of(ch, loaded_version)
    source = snapshot_as_of(ch, source_version).select(KEY)
    return target.join(source, KEY, "left_semi")


def roster_superseded_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Changes that are no longer their key's latest (newest = rank 1 is left out)."""
    ch = changes(spark, data_dir).select("change_id", "shipment_id", "op", "updated_at")
    newest = Window.partitionBy(KEY).orderBy(F.desc_nulls_last("updated_at"), F.desc("change_id"))
    return ch.withColumn("rn", F.row_number().over(newest)).filter(F.col("rn") > 1).select(
        "change_id", "shipment_id", "op", "updated_at", F.col("rn").alias("version_rank")
    )


def roster_history_retention(
    spark: SparkSession, data_dir: str, cutoff: _dt.datetime | None = None, retain_hours: int = 168,
    dry_run: bool = False, out_root: str | None = None,
) -> DataFrame:
    """Purge changes superseded before the cutoff (default: 168 h before the last commit).

    Returns the retained changes, written to a fresh folder; with ``dry_run`` returns the
    purgeable rows instead and writes nothing.
    """
    ch = changes(spark, data_dir)
    if cutoff is None:
        last = ch.select(F.max("commit_ts")).scalar()
        cut = last - F.expr(f"INTERVAL {int(retain_hours)} HOURS")
    else:
        cut = F.lit(cutoff)
    flagged = retention_split(ch, KEY, "commit_version", "change_id", "commit_ts", cut)
    if dry_run:
        return flagged.filter("__purge").select(*CHANGE_COLUMNS)
    kept = flagged.filter(~F.col("__purge")).select(*CHANGE_COLUMNS)
    return write_parquet(kept, f"{out_root or run_dir(spark, 'roster_retention')}/changes")


def roster_restore_version(
    spark: SparkSession, data_dir: str, restore_to: int = 20, out_root: str | None = None
) -> DataFrame:
    """Compensating changes that make the state at ``restore_to`` current again.

    They form a new version (current + 1).  As change rows they go to ``changes``, a folder
    to read beside the history, which stays as it is.  Returns the compensating rows.
    """
    ch = feed(spark, data_dir)
    current = ch.select(F.max("commit_version")).scalar()
    old = snapshot_as_of(ch, restore_to)
    new = snapshot_as_of(ch, current)
    comp = restore_rows(old, new, KEY, PAYLOAD, keep=("updated_at",)).withColumn("commit_version", current + 1)
    root = out_root or run_dir(spark, "roster_restore")
    comp = write_parquet(comp, f"{root}/compensating")
    base_id = ch.select(F.max("change_id")).scalar()
    appended = comp.select(
        (base_id + 1 + F.monotonically_increasing_id()).alias("change_id"),
        "shipment_id", "op", "first_name", "last_name", "role", "age", "updated_at", "commit_version",
        F.current_timestamp().alias("commit_ts"),
    )
    write_parquet(appended, f"{root}/changes")
    return comp


def erase_leavers(history: DataFrame, days: int, root: str) -> DataFrame:
    """``history`` without the names and ages of staff who left at least ``days`` days before its last commit.

    Every change stays, with all its other values, so counts and versions are as before.  The
    ids of the erased staff are stored in ``root``/erased, their number is logged, and no
    file below ``root`` holds an erased value.
    """
    spark = history.sparkSession
    newest = history.select(F.max("commit_ts")).scalar()
    last = latest_per_key(history, KEY, ["commit_version", "change_id"], ["op", "commit_ts"])
    left = last.where((F.col("op") == "DELETE") & (F.col("commit_ts") <= newest - F.expr(f"INTERVAL {24 * int(days)} HOURS")))
    gone = write_parquet(left.select(KEY), f"{root}/erased")
    log.info("erased %d staff", gone.count())
    marked = history.join(gone.withColumn("__left", F.lit(True)), KEY, "left")
    kept = F.col("__left").isNull()
    erased = marked.withColumns({c: F.when(kept, F.col(c)) for c in ("first_name", "last_name", "age")})
    erased.select(*history.columns).write.mode("errorifexists").parquet(f"{root}/changes")
    return spark.read.parquet(f"{root}/changes")


def roster_erase_leavers(spark: SparkSession, data_dir: str, days: int = 14, out_root: str | None = None) -> DataFrame:
    """The change history written anew without the personal data of staff who left."""
    history = changes(spark, data_dir).select(
        "change_id", "shipment_id", "first_name", "last_name", "role", "age", "op", "updated_at", "commit_version", "commit_ts")
    return erase_leavers(history, days, out_root or run_dir(spark, "roster_erased"))


def roster_jdbc_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """High-water-mark loads after every version, computed for all versions at once.

    The source at version v is ``snapshot_as_of(v)``.  Load v appends the source rows
    whose ``updated_at`` is above the target's greatest ``updated_at`` (1970 at first).
    A row of the source at v that was already there at v-1 was within an earlier
    mark, so each load appends only changes committed at v that survive in that
    version (highest change id of their key, not a DELETE) and beat the running mark:
    the mark before v is the running maximum of those survivors' ``updated_at`` over
    earlier versions.  One aggregate, one small window over versions and one join.
    """
    ch = feed(spark, data_dir)
    survivors = ch.groupBy(KEY, "commit_version").agg(
        F.max(F.struct("change_id", "op", *PAYLOAD)).alias("__w")
    ).select(KEY, "commit_version", "__w.*").filter(F.col("op") != "DELETE")
    per_version = survivors.groupBy("commit_version").agg(F.max("updated_at").alias("__m"))
    w = Window.orderBy("commit_version").rowsBetween(Window.unboundedPreceding, -1)
    epoch = F.lit(_dt.datetime(1970, 1, 1)).cast("timestamp")
    marks = per_version.select(
        F.col("commit_version").alias("__v"),
        F.greatest(F.coalesce(F.max("__m").over(w), epoch), epoch).alias("__mark"),
    )
    loaded = survivors.join(F.broadcast(marks), F.col("commit_version") == F.col("__v")).filter(
        F.col("updated_at") > F.col("__mark")
    )
    return loaded.select(KEY, "first_name", "last_name", "role", "age", "updated_at",
                         F.col("commit_version").alias("load_version"))


# ---------------------------------------------------------------------------------
# DuckDB statements of the same results.

_DEDUP = "ch AS (SELECT DISTINCT * FROM roster_changes)"

_SNAP = """(SELECT shipment_id, first_name, last_name, role, age, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY commit_version DESC, change_id DESC) AS r
  FROM ch WHERE commit_version <= {v}) WHERE r = 1 AND op <> 'DELETE')"""

SNAPSHOT_SQL = f"WITH {_DEDUP} SELECT * FROM {_SNAP.format(v=30)}"

CDC_APPLY_SQL = f"""WITH {_DEDUP}
SELECT shipment_id, first_name, last_name, role, age, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC, change_id DESC) AS r FROM ch)
WHERE r = 1 AND op <> 'DELETE'"""

SCD2_SQL = f"""WITH {_DEDUP}, h AS (
  SELECT *, lead(updated_at) OVER (PARTITION BY shipment_id ORDER BY updated_at, change_id) AS valid_to FROM ch)
SELECT shipment_id, change_id, first_name, last_name, role, age, updated_at AS valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM h WHERE op <> 'DELETE'"""

CHANGE_HISTORY_SQL = f"""WITH {_DEDUP}
SELECT commit_version, max(commit_ts) AS commit_ts, count(*) FILTER (WHERE op = 'INSERT') AS inserts,
       count(*) FILTER (WHERE op = 'UPDATE') AS updates, count(*) FILTER (WHERE op = 'DELETE') AS deletes,
       count(*) AS changes
FROM ch GROUP BY 1"""

DELETE_MISSING_SQL = f"""WITH {_DEDUP}
SELECT * FROM {_SNAP.format(v=30)} t
WHERE t.shipment_id IN (SELECT shipment_id FROM {_SNAP.format(v=60)})"""

SUPERSEDED_SQL = f"""WITH {_DEDUP}
SELECT change_id, shipment_id, op, updated_at, version_rank FROM (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY updated_at DESC, change_id DESC) AS version_rank
  FROM ch) WHERE version_rank > 1"""

RETENTION_SQL = f"""WITH {_DEDUP},
cut AS (SELECT max(commit_ts) - INTERVAL 168 HOUR AS c FROM ch),
lastb AS (SELECT shipment_id, max((commit_version, change_id)) AS l FROM ch, cut
          WHERE commit_ts <= cut.c GROUP BY 1)
SELECT change_id, ch.shipment_id, op, first_name, last_name, role, age, updated_at, commit_version, commit_ts
FROM ch LEFT JOIN lastb ON ch.shipment_id = lastb.shipment_id
WHERE NOT coalesce((commit_version, change_id) < lastb.l
                   OR ((commit_version, change_id) = lastb.l AND op = 'DELETE'), false)"""

RESTORE_SQL = f"""WITH {_DEDUP}, o AS {_SNAP.format(v=20)}, n AS {_SNAP.format(v=60)}
SELECT coalesce(o.shipment_id, n.shipment_id) AS shipment_id,
       CASE WHEN o.shipment_id IS NULL THEN 'DELETE' WHEN n.shipment_id IS NULL THEN 'INSERT' ELSE 'UPDATE' END AS op,
       o.first_name, o.last_name, o.role, o.age,
       CASE WHEN o.shipment_id IS NULL THEN n.updated_at ELSE o.updated_at END AS updated_at, 61::BIGINT AS commit_version
FROM o FULL OUTER JOIN n ON o.shipment_id = n.shipment_id
WHERE o.shipment_id IS NULL OR n.shipment_id IS NULL
   OR o.first_name IS DISTINCT FROM n.first_name OR o.last_name IS DISTINCT FROM n.last_name
   OR o.role IS DISTINCT FROM n.role OR o.age IS DISTINCT FROM n.age OR o.updated_at IS DISTINCT FROM n.updated_at"""

ERASE_LEAVERS_SQL = f"""WITH {_DEDUP},
gone AS (SELECT shipment_id FROM ch GROUP BY shipment_id
         HAVING arg_max(op, (commit_version, change_id)) = 'DELETE'
            AND arg_max(commit_ts, (commit_version, change_id)) <= (SELECT max(commit_ts) FROM ch) - INTERVAL 336 HOURS)
SELECT ch.change_id, ch.shipment_id, CASE WHEN g.shipment_id IS NULL THEN first_name END AS first_name,
       CASE WHEN g.shipment_id IS NULL THEN last_name END AS last_name, role, CASE WHEN g.shipment_id IS NULL THEN age END AS age,
       op, updated_at, commit_version, commit_ts
FROM ch LEFT JOIN gone g ON ch.shipment_id = g.shipment_id"""

ROLE_HISTORY_SQL = f"""WITH {_DEDUP},
h AS (SELECT *, lag(role) OVER (PARTITION BY shipment_id ORDER BY updated_at, change_id) AS prev FROM ch)
SELECT shipment_id, role, updated_at AS began_at, change_id FROM h
WHERE op <> 'DELETE' AND role IS DISTINCT FROM prev"""
