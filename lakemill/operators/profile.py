"""Profiling and NULL-handling operators.

Each profile is a single aggregation pass (or two, for distinct rows), so it costs one
scan of the table however many statistics it reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def uniqueness(df: DataFrame, key: str) -> DataFrame:
    """Rows, distinct whole rows, distinct keys (NULL counted once) and NULL keys.

    Whole rows are grouped once; every figure is then read off that grouped table, so
    the job is one shuffle on the full row plus a small aggregation.
    """
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
    k = F.col(key)
    return grouped.agg(
        F.sum("__n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        (F.count_distinct(k) + F.max(k.isNull().cast("int"))).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("__n"))), F.lit(0)).alias("null_keys"),
    )


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Non-NULL key values occurring in more than one row, with their row counts."""
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(
        F.count(F.lit(1)).alias("occurrences")
    ).filter(F.col("occurrences") > 1)


def numeric_summary(df: DataFrame, column: str, accuracy: int = 100_000) -> DataFrame:
    """count, mean, sample stddev, min, quartiles and max of the non-NULL values.

    Quartiles come from ``percentile_approx``; with this accuracy the rank error is at
    most count/accuracy, far inside 1% of the count, and memory stays bounded.
    """
    c = F.col(column).cast("double")
    q = F.percentile_approx(c, [0.25, 0.5, 0.75], accuracy)
    return df.filter(c.isNotNull()).agg(
        F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"), q.alias("__q"), F.max(c).alias("max"),
    ).select("count", "mean", "stddev", "min", F.col("__q")[0].alias("p25"),
             F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p75"), "max")


def null_policy_counts(df: DataFrame, policies: dict) -> DataFrame:
    """Rows each NULL-dropping policy keeps, in one pass: ``policies`` maps name -> keep predicate."""
    agg = df.agg(*[F.count_if(cond).alias(name) for name, cond in policies.items()])
    pairs = ", ".join(f"'{name}', `{name}`" for name in policies)
    return agg.select(F.expr(f"stack({len(policies)}, {pairs})").alias("policy", "rows_kept"))


def non_null_count(cols: list[str]):
    """Number of non-NULL values among ``cols`` in a row."""
    return reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in cols])


def drop_nulls_rule(cols: list[str], how: str = "any", thresh: int | None = None):
    """The keep predicate of ``DataFrame.dropna(how, thresh, subset=cols)``."""
    n = non_null_count(cols)
    if thresh is not None:
        return n >= thresh
    return n == len(cols) if how == "any" else n >= 1


INTEGER = r"^-?[0-9]+$"
DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def text_profile(df: DataFrame) -> DataFrame:
    """Type, gaps and range of every column of a feed read as text, from one aggregation over all rows.

    One row per column.  ``data_type`` is the first of int, bigint, double and string that fits
    every value; NULL and empty text are missing.  A column of numbers has ``min_value``,
    ``max_value``, ``mean`` and ``stddev``, any other has ``min_text`` and ``max_text``.
    """
    aggregates = []
    for i, c in enumerate(df.columns):
        value = F.when(F.col(c) != "", F.col(c))
        whole, number = F.when(value.rlike(INTEGER), value), F.when(value.rlike(DECIMAL), value).try_cast("double")
        aggregates.append(F.struct(
            F.lit(c).alias("column_name"), F.count(value).alias("filled"), F.count_if(value.isNull()).alias("missing"),
            F.count(whole.try_cast("int")).alias("ints"), F.count(whole.try_cast("bigint")).alias("bigints"), F.count(number).alias("numbers"),
            F.min(number).alias("min_value"), F.max(number).alias("max_value"), F.avg(number).alias("mean"), F.stddev_samp(number).alias("stddev"),
            F.min(value).alias("min_text"), F.max(value).alias("max_text")).alias(f"c{i}"))
    found = df.agg(*aggregates).select(F.explode(F.array(*[f"c{i}" for i in range(len(df.columns))])).alias("c")).select("c.*")
    fits = [F.when((F.col("filled") > 0) & (F.col(n) == F.col("filled")), t) for n, t in (("ints", "int"), ("bigints", "bigint"), ("numbers", "double"))]
    typed = found.withColumn("data_type", F.coalesce(*fits, F.lit("string")))
    is_text = F.col("data_type") == "string"
    return typed.select("column_name", "data_type", "filled", "missing",
                        *[F.when(~is_text, F.col(c)).alias(c) for c in ("min_value", "max_value", "mean", "stddev")],
                        *[F.when(is_text, F.col(c)).alias(c) for c in ("min_text", "max_text")])
