"""A table kept as successive versions, each readable after later changes.

Every step writes its rows to a folder of their own.  One more file of the log then names
the folders that make up the new version.  A step that fails writes no log entry,
so its version never exists, and no step touches the folders of earlier versions.  An append
adds a folder to those of the version before; other steps store the whole next state.

Rows carry what the step did with them in ``_change`` (inserted, updated or kept).  The
history counts these from the stored files, so a task that ran twice is not counted twice.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHANGE = "_change"
LOG_SCHEMA = "version int, operation string, folders array<string>, committed_at timestamp"


class TableVersions:
    """Versions of one table below ``root``; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.entries = self._read_log()

    def _read_log(self) -> list:
        """Log entries by version: a few values each, one per step ever taken."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(f"{self.root}/log").orderBy("version").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    @property
    def latest(self) -> int | None:
        return self.entries[-1].version if self.entries else None

    def read(self, version: int | None = None) -> DataFrame:
        """Rows of a version, by default the latest; columns that came later are NULL in older rows."""
        known = {e.version: e for e in self.entries}
        wanted = self.latest if version is None else version
        if wanted not in known:
            raise ValueError(f"no version {wanted} of {self.root}")
        return self._rows(known[wanted].folders).drop(CHANGE)

    def _rows(self, folders: list[str]) -> DataFrame:
        return self.spark.read.option("mergeSchema", "true").parquet(*[f"{self.root}/data/{f}" for f in folders])

    def _write(self, rows: DataFrame, operation: str, change: str, before: list[str]) -> int:
        if CHANGE not in rows.columns:
            rows = rows.withColumn(CHANGE, F.lit(change))
        folder, version = uuid.uuid4().hex, 0 if self.latest is None else self.latest + 1
        rows.write.parquet(f"{self.root}/data/{folder}")
        entry = self.spark.createDataFrame([(version, operation, [*before, folder])], "version int, operation string, folders array<string>")
        entry.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{self.root}/log")
        self.entries = self._read_log()
        return version

    def replace(self, rows: DataFrame, operation: str) -> int:
        """Store ``rows`` as the next version; those without ``_change`` were kept, or inserted if it is the first."""
        return self._write(rows, operation, "inserted" if self.latest is None else "kept", [])

    def append(self, rows: DataFrame, operation: str = "append") -> int:
        """Store ``rows`` beside those of the latest version, whose files stay as they are."""
        return self._write(rows, operation, "inserted", self.entries[-1].folders if self.entries else [])

    def history(self, **measures: Column) -> DataFrame:
        """``version, operation, inserted, updated, deleted, row_count`` and sums of ``measures``, from the stored rows."""
        folders = sorted({f for e in self.entries for f in e.folders})
        counts = {c: F.count_if(F.col(CHANGE) == c) for c in ("inserted", "updated")}
        sums = {n: F.sum(m) for n, m in measures.items()}
        stored = self._rows(folders).groupBy(F.regexp_extract(F.col("_metadata.file_path"), r"/data/([0-9a-f]{32})/", 1).alias("folder")).agg(
            F.count(F.lit(1)).alias("row_count"), *[c.alias(n) for n, c in (counts | sums).items()])
        parts = [(e.version, e.operation, f, f not in (self.entries[i - 1].folders if i else []))
                 for i, e in enumerate(self.entries) for f in e.folders]
        log = self.spark.createDataFrame(parts, "version int, operation string, folder string, added boolean")
        found = log.join(stored, "folder", "left").groupBy("version", "operation").agg(
            *[F.coalesce(F.sum(F.when(F.col("added"), F.col(c))), F.lit(0)).alias(c) for c in counts],
            F.coalesce(F.sum("row_count"), F.lit(0)).alias("row_count"), *[F.sum(n).alias(n) for n in sums])
        before = found.select((F.col("version") + 1).alias("version"), F.col("row_count").alias("__before"))
        deleted = F.coalesce("__before", F.lit(0)) + F.col("inserted") - F.col("row_count")
        return found.join(before, "version", "left").select(
            "version", "operation", "inserted", "updated", deleted.alias("deleted"), "row_count", *measures)
