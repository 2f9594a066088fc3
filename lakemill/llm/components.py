"""Connected components of a large edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.llm.common import stored


def _round(edges: DataFrame) -> DataFrame:
    """Hang every node's larger, then its smaller neighbours below the smallest it knows."""
    both = edges.union(edges.select("b", "a")).toDF("u", "v")
    low = both.groupBy("u").agg(F.least(F.min("v"), "u").alias("m"))
    large = both.where("v > u").join(low, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
    low = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(low, "a").where("b > m").select("b", "m")
    return small.union(low).toDF("a", "b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges`` but the roots themselves.

    ``edges`` has two long columns; order, repeats and loops don't matter, and rows with a
    NULL end are left out.  The root is the smallest node reachable.  No step gathers the
    neighbours of a node, so a node may have any number of them.
    """
    a, b = (F.col(c) for c in edges.columns)
    now = stored(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(a != b).distinct(), "components")
    state = _state(now)
    while state[0]:
        now, before = stored(_round(now), "components"), state
        state = _state(now)
        if state == before:
            break
    return now.toDF("node", "root")
