"""File layout jobs: compaction, Z-order and range clustering, and layout reports.

All of them rewrite a table into a **new** folder and never touch the files they read.
Rows are redistributed by Spark's own range partitioning, and
Parquet records per-file min/max statistics, which is what lets later filters skip
files.
"""

from __future__ import annotations

import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from lakemill.operators.windows import global_position


def table_bytes(df: DataFrame) -> int:
    """Total size on storage of the files behind a file-based DataFrame; no file is opened."""
    files = df.inputFiles()
    if not files:
        return 0
    sizes = df.sparkSession.read.format("binaryFile").load([re.sub(r"([\[\]{}*?\\])", r"\\\1", f) for f in files]).select("length")
    return int(sizes.agg(F.sum("length")).first()[0] or 0)


def file_count(df: DataFrame, target_bytes: int) -> int:
    """Files of about ``target_bytes`` that the stored table fills."""
    return max(1, math.ceil(table_bytes(df) / target_bytes))


def sorted_file_count(df: DataFrame, target_bytes: int, file_rows: int = 1_000_000) -> int:
    """Files of about ``target_bytes``, or more of them where such a file would hold over ``file_rows`` rows.

    One task sorts the rows of a file in memory, where well-compressed rows take many times their stored size.
    """
    return max(file_count(df, target_bytes), math.ceil(df.count() / file_rows))


def compact(df: DataFrame, out_path: str, target_bytes: int) -> int:
    """Rewrite ``df`` (a file-based table) into files near ``target_bytes``; returns the file count.

    Small files are joined where they are read, without a shuffle.
    """
    n = file_count(df, target_bytes)
    df.coalesce(n).write.mode("errorifexists").parquet(out_path)
    return n


def order_code(df: DataFrame, column: str, bits: int = 16) -> tuple[DataFrame, Column]:
    """An order-preserving integer code of ``column`` in ``[0, 2**bits)``.

    Numbers are scaled linearly between their minimum and maximum (two scalar
    subqueries).  Text is coded by its place among the distinct values, which a
    range-partitioned sort numbers, however many there are.
    """
    top = (1 << bits) - 1
    c = F.col(column)

    def scaled(code: Column, frame: DataFrame) -> Column:
        lo = frame.select(F.min(code).cast("double")).scalar()
        hi = frame.select(F.max(code).cast("double")).scalar()
        span = F.greatest(hi - lo, F.lit(1e-300))
        return F.coalesce(F.floor((code.cast("double") - lo) / span * top).cast("long"), F.lit(0).cast("long"))

    if isinstance(df.schema[column].dataType, NumericType):
        return df, scaled(c, df)
    values = df.where(c.isNotNull()).select(c.alias(f"__v_{column}")).distinct()
    ranked = global_position(values, [F.col(f"__v_{column}")], f"__c_{column}")
    joined = df.join(ranked, c == F.col(f"__v_{column}"), "left").drop(f"__v_{column}")
    return joined, scaled(F.col(f"__c_{column}"), ranked)


def interleave(codes: list[Column], bits: int = 16) -> Column:
    """Z-order value: the bits of the codes interleaved, most significant first."""
    k = len(codes)
    terms = []
    for i in range(bits):
        for j, c in enumerate(codes):
            terms.append(F.shiftleft(F.shiftright(c, i).bitwiseAND(F.lit(1)), i * k + (k - 1 - j)))
    return reduce(lambda a, b: a.bitwiseOR(b), terms)


def zorder(df: DataFrame, columns: list[str], files: int, out_path: str, bits: int = 16, spread_by: str | None = None) -> None:
    """Rewrite ``df`` into ``files`` files ordered along a Z-curve over ``columns``.

    Rows with one place on the curve are ordered by ``spread_by`` and may fill several files.
    """
    cols = list(df.columns)
    codes = []
    for c in columns:
        df, code = order_code(df, c, bits)
        codes.append(code)
    z = df.withColumn("__z", interleave(codes, bits))
    order = ["__z", *([spread_by] if spread_by else [])]
    out = z.repartitionByRange(files, *order).sortWithinPartitions(*order).select(*cols)
    out.write.mode("errorifexists").parquet(out_path)


def cluster(df: DataFrame, columns: list[str], files: int, out_path: str) -> None:
    """Rewrite ``df`` into ``files`` files, each a contiguous, sorted range of ``columns``.

    No partition folders are created; range partitioning keeps files' key ranges
    disjoint except at boundary values.
    """
    out = df.repartitionByRange(files, *columns).sortWithinPartitions(*columns)
    out.write.mode("errorifexists").parquet(out_path)


def file_report(df: DataFrame, key: str) -> DataFrame:
    """One row per data file: path, size on storage, rows, and min/max of ``key``."""
    return df.groupBy(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("size_bytes")
    ).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(key).alias(f"min_{key}"),
        F.max(key).alias(f"max_{key}"),
    )
