"""Helpers shared by the text operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemill.config import run_dir

# A word is a run of characters other than ASCII white space (bytes.split() cuts the same way).
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder all executors share, and read back.

    This cuts the lineage: a lost executor costs a read of files, not a recomputation.
    """
    path = run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: str | Column) -> Column:
    """Number of words of a text; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def spread(key: Column | str, parts: int) -> Column:
    """A stable bucket from 0 to ``parts - 1`` for each key."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")
