"""Trees stored as parent references: levels, roots and totals below every node.

Pointers to ancestors double their reach each round, so a tree of any depth takes a number
of joins that grows with the logarithm of its depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemill.config import ensure_checkpoint_dir


def _reach(state: DataFrame) -> tuple:
    """Figures that stay the same from one round to the next only when no pointer can learn more."""
    return tuple(state.where("up IS NOT NULL").agg(
        F.count("up"), F.count_distinct("up"), F.sum(F.col("low").cast("decimal(38,0)"))).first())


def _double(state: DataFrame) -> DataFrame:
    """Pointers that reach twice as far, and totals over twice as many levels below."""
    above = state.select(F.col("node").alias("up"), F.col("up").alias("up2"), F.col("depth").alias("depth2"),
                         F.col("root").alias("root2"), F.col("low").alias("low2"))
    # Sums of nodes in a circle, which are replaced in the end, may outgrow their type.
    below = state.where("up IS NOT NULL").groupBy(F.col("up").alias("node")).agg(
        F.try_sum("size").alias("size2"), F.try_sum("total").alias("total2"))
    return state.join(above, "up", "left").join(below, "node", "left").select(
        "node", "parent", "value", F.col("up2").alias("up"),
        (F.col("depth") + F.coalesce("depth2", F.lit(0))).alias("depth"),
        F.coalesce("root2", "root").alias("root"), F.least("low", "low2").alias("low"),
        F.try_add("size", F.coalesce("size2", F.lit(0))).alias("size"),
        F.try_add("total", F.coalesce("total2", F.lit(0))).alias("total"))


def _circles(state: DataFrame) -> DataFrame:
    """``node, size, total`` for the nodes that lie on a circle: all of the circle and below it, once each."""
    on = state.join(state.where("up IS NOT NULL").select(F.col("up").alias("node")).distinct(), "node", "left_semi")
    off = state.where("up IS NOT NULL").join(on.select("node"), "node", "left_anti")
    hanging = off.join(on.select(F.col("node").alias("parent"), F.col("low").alias("circle")), "parent")
    members = on.select(F.col("low").alias("circle"), F.lit(1).cast("long").alias("size"), F.col("value").alias("total"))
    whole = members.unionByName(hanging.select("circle", "size", "total")).groupBy("circle").agg(
        F.sum("size").alias("size"), F.sum("total").alias("total"))
    return on.select("node", F.col("low").alias("circle")).join(whole, "circle").select("node", "size", "total")


def tree_totals(df: DataFrame, key: str, parent: str, value: str) -> DataFrame:
    """``key, level, root, below, value_below`` for every row of ``df``; ``key`` is unique and never NULL.

    A row whose ``parent`` is NULL or matches no key is a root, at level 1.  ``below`` counts the
    rows under it at any depth, each once and never itself, and ``value_below`` sums their
    ``value``, NULL counting as 0.  Rows on a circle, and all below one, have NULL level and root.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.select(F.col(key).alias("node"), F.col(parent).alias("parent"), F.coalesce(F.col(value).cast("long"), F.lit(0)).alias("value"))
    known = rows.select(F.col("node").alias("parent"), F.col("node").alias("up"))
    state = rows.join(known, "parent", "left").select(
        "node", F.col("up").alias("parent"), "value", "up", F.when(F.col("up").isNull(), 0).otherwise(1).cast("long").alias("depth"),
        F.coalesce("up", "node").alias("root"), F.col("node").alias("low"), F.lit(1).cast("long").alias("size"),
        F.col("value").alias("total")).checkpoint()
    reach, before = _reach(state), None
    while reach[0] and reach != before:
        state = _double(state).checkpoint()
        reach, before = _reach(state), reach
    size, total = F.col("size"), F.col("total")
    if reach[0]:
        circles = _circles(state).select("node", F.col("size").alias("size3"), F.col("total").alias("total3"))
        state = state.join(circles, "node", "left")
        size, total = F.coalesce("size3", "size"), F.coalesce("total3", "total")
    in_tree = F.col("up").isNull()
    return state.select(
        F.col("node").alias(key), F.when(in_tree, F.col("depth") + 1).cast("int").alias("level"), F.when(in_tree, F.col("root")).alias("root"),
        (size - 1).alias("below"), (total - F.col("value")).alias("value_below"))
