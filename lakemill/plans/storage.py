"""Storage jobs: format round trips, CSV dialects, partitioned writes and file layouts.

Each job writes below a fresh folder of the shared folder and returns what it reads
back, so the returned rows are the stored rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemill.config import run_dir
from lakemill.operators.layout import cluster, compact, file_count, file_report, sorted_file_count, zorder
from lakemill.sources.files import CSV_NULL, RECORD_END, read_csv_exact, read_file, write_csv_exact, write_file
from lakemill.sources.tables import SCHEMAS, read_table

# Writer and reader options per format for an exact round trip.
ROUNDTRIP_OPTIONS = {
    "csv": (
        {"header": True, "nullValue": CSV_NULL, "ignoreLeadingWhiteSpace": False,
         "ignoreTrailingWhiteSpace": False, "lineSep": RECORD_END},
        {"header": True, "nullValue": CSV_NULL, "lineSep": RECORD_END},
    ),
    "json": ({}, {}),
    "xml": ({"rowTag": "shipment"}, {"rowTag": "shipment", "ignoreSurroundingSpaces": False}),
    "parquet": ({}, {}),
    "orc": ({}, {}),
}


FILE_ROWS = 200_000  # rows of an exported file: one task reads an XML file whole


def multiset_fingerprint(df: DataFrame) -> DataFrame:
    """One row: the row count and order-insensitive sums of two independent row hashes.

    A single aggregation pass (combined map-side, no shuffle of the rows); two frames with
    the same multiset of rows always agree, and different ones collide with a
    probability of about 2**-64.  The hash functions pass over NULLs, so each column's NULL
    flag is hashed too: a value that has moved into the next column changes the result.
    """
    cols = [x for c in df.columns for x in (F.col(c).isNull(), F.col(c))]
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.xxhash64(F.lit("salt"), *cols).cast("decimal(38,0)")).alias("h2"),
    )


def same_multiset(a: DataFrame, b: DataFrame) -> bool:
    """True when both frames hold the same rows with the same multiplicities."""
    return tuple(multiset_fingerprint(a).first()) == tuple(multiset_fingerprint(b).first())


def format_roundtrip(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write shipments in every supported format, read each back with the declared schema."""
    root = out_root or run_dir(spark, "format_roundtrip")
    ships = read_table(spark, data_dir, "shipments")
    written = ships.count()
    results = []
    for fmt, (wopts, ropts) in ROUNDTRIP_OPTIONS.items():
        path = f"{root}/{fmt}"
        write_file(ships, fmt, path, mode="error", maxRecordsPerFile=FILE_ROWS, **wopts)
        back = read_file(spark, fmt, path, schema=SCHEMAS["shipments"], **ropts)
        results.append((fmt, written, back.count(), same_multiset(ships, back)))
    return spark.createDataFrame(results, "format string, rows_written bigint, rows_read bigint, same_rows boolean")


# CSV dialect: single-quote quoting, tilde escape, pipe separator.
DIALECT = {"quote": "'", "escape": "~", "sep": "|"}


def csv_dialect_roundtrip(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Write raw staff rows in the CSV dialect and read them back as text, '#' marking comment lines.

    Every field is quoted on write, so no data row can start with the comment mark, and
    surrounding spaces are kept.  Rows end at a separator of their own, so values may hold line breaks.
    """
    path = f"{out_root or run_dir(spark, 'csv_dialect')}/staff"
    write_csv_exact(read_table(spark, data_dir, "staff_feed2"), path, **DIALECT)
    return read_csv_exact(spark, path, SCHEMAS["staff_feed2"], comment="#", **DIALECT)


def partitioned_write_prune(
    spark: SparkSession, data_dir: str, state: str = "Brisca", out_root: str | None = None
) -> DataFrame:
    """Write transactions with one folder per state, then read one state's folder only.

    The filter is on the partition column, so the scan lists and reads only the
    ``state=<value>`` folder (``PartitionFilters`` in the plan).
    """
    path = f"{out_root or run_dir(spark, 'txn_by_state')}/card_txns"
    txns = read_table(spark, data_dir, "card_txns")
    # By state and id: each file holds one or few states, and a large state gets several files.
    write_file(txns.repartitionByRange("state", "txnid"), "parquet", path, mode="error", partition_by="state")
    table = read_file(spark, "parquet", path, schema=SCHEMAS["card_txns"])
    return table.filter(F.col("state") == state).select(*read_table(spark, data_dir, "card_txns").columns)


def compact_files(
    spark: SparkSession, data_dir: str, target_bytes: int = 1 << 30, small_bytes: int = 32 << 20,
    least_files: int = 16, out_root: str | None = None,
) -> DataFrame:
    """Land transactions as ``least_files`` small files or more, of about ``small_bytes``, then compact them into files near the target.

    The table is a catalog table; the compacted copy is written to its own folder and the
    table is pointed at it only after the write has finished.
    """
    root = out_root or run_dir(spark, "compact")
    small = f"{root}/small"
    txns = read_table(spark, data_dir, "card_txns")
    txns.repartition(max(least_files, file_count(txns, small_bytes))).write.parquet(small)
    name = f"lakemill_txn_{root.rsplit('/', 1)[-1]}"
    spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{small}'")
    compacted = f"{root}/compacted"
    compact(spark.table(name), compacted, target_bytes)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{compacted}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def zorder_layout(spark: SparkSession, data_dir: str, target_bytes: int = 256 << 20, out_root: str | None = None) -> DataFrame:
    """Rewrite transactions along a Z-curve over (custid, cat) into files near ``target_bytes``."""
    path = f"{out_root or run_dir(spark, 'zorder')}/card_txns"
    txns = read_table(spark, data_dir, "card_txns")
    zorder(txns, ["custid", "cat"], sorted_file_count(txns, target_bytes), path, spread_by="txnid")
    return spark.read.parquet(path)


def cluster_layout(spark: SparkSession, data_dir: str, target_bytes: int = 256 << 20, out_root: str | None = None) -> DataFrame:
    """Rewrite transactions into files holding contiguous (state, city) ranges, no folders.

    The id comes last in the order, so that one large city may fill several files.
    """
    path = f"{out_root or run_dir(spark, 'cluster')}/card_txns"
    txns = read_table(spark, data_dir, "card_txns")
    cluster(txns, ["state", "city", "txnid"], sorted_file_count(txns, target_bytes), path)
    return spark.read.parquet(path)


def layout_report(spark: SparkSession, data_dir: str, out_root: str | None = None) -> DataFrame:
    """Files of the state-clustered transaction table with size, rows and txnid range."""
    return file_report(cluster_layout(spark, data_dir, out_root=out_root), "txnid")


SAME_AS_CARD_TXNS_SQL = "SELECT * FROM card_txns"
PRUNE_SQL = "SELECT * FROM card_txns WHERE state = 'Brisca'"
CSV_DIALECT_SQL = "SELECT * FROM staff_feed2"
