"""Window-style operators that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task, so a key
holding a tenth of a 100 TB table becomes one 10 TB task.  The operators here split
the work into fine-grained partitions and carry the cross-boundary information in
small aggregated tables:

* ``rank_within``     - row_number / rank / dense_rank from per-(group, value) counts;
* ``global_position`` - a total order's 1-based position from a range-partitioned sort
  plus per-partition offsets (the DataFrame form of ``zipWithIndex``);
* ``neighbours``      - lag/lead/first within a key, computed per (key, bucket) and
  stitched across buckets through a per-bucket summary;
* ``running_total``   - cumulative sums where tied order values share one total;
* ``top_distinct_values`` - rows whose value is among the k best of their group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemill.config import ensure_checkpoint_dir


def join_null_safe(big: DataFrame, small: DataFrame, cols: list[str]) -> DataFrame:
    """Equi-join on ``cols`` where NULL matches NULL; keeps ``big``'s key columns."""
    renamed = small.select(*[F.col(c).alias(f"__k_{c}") for c in cols],
                           *[c for c in small.columns if c not in cols])
    cond = reduce(lambda a, b: a & b, [big[c].eqNullSafe(renamed[f"__k_{c}"]) for c in cols])
    out = big.join(renamed, cond, "inner")
    return out.drop(*[f"__k_{c}" for c in cols])


def rank_within(
    df: DataFrame, group: list[str], value: str, tiebreak: list, descending: bool = True,
    block: Column | None = None,
) -> DataFrame:
    """Add ``rn``, ``rnk`` and ``drnk`` of ``value`` within ``group`` (NULL value last).

    ``rnk`` is 1 + rows with a strictly better value, ``drnk`` 1 + distinct better
    values, ``rn`` the position when ties are broken by ``tiebreak``.  The only window
    over a whole group runs on the (group, value) count table; the row-level window is
    partitioned by (group, value), so a hot group is spread over its values.

    ``block`` splits a hot (group, value) pair further: a coarse, order-preserving
    form of the tie-break that never decreases along it (e.g. ``floor(id / 2**20)``).
    Rows are then numbered inside (group, value, block) and each block is offset by the
    rows of earlier blocks.
    """
    v = F.col(value)
    vorder = v.desc_nulls_last() if descending else v.asc_nulls_last()
    blk = block if block is not None else F.lit(0)
    rows = df.withColumn("__blk", blk)
    per_block = rows.groupBy(*group, value, "__blk").agg(F.count(F.lit(1)).alias("__nb"))
    bw = Window.partitionBy(*group, value).orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    per_block = per_block.withColumn("__before", F.coalesce(F.sum("__nb").over(bw), F.lit(0)))
    counts = per_block.groupBy(*group, value).agg(F.sum("__nb").alias("__n"))
    g = Window.partitionBy(*group).orderBy(vorder)
    ranked = counts.select(
        *group, value,
        F.row_number().over(g).alias("drnk"),
        (F.sum("__n").over(g.rowsBetween(Window.unboundedPreceding, Window.currentRow))
         - F.col("__n") + 1).alias("rnk"),
    )
    offsets = join_null_safe(per_block.select(*group, value, "__blk", "__before"), ranked, [*group, value])
    offsets = offsets.select(F.struct(*group, value, "__blk").alias("__part"), "__before", "rnk", "drnk")
    numbered = rows.withColumn("__part", F.struct(*group, value, "__blk")).withColumn(
        "__pos", F.row_number().over(Window.partitionBy("__part").orderBy(*tiebreak)))
    out = numbered.join(offsets, "__part").drop("__part")
    return out.withColumns({
        "rn": (F.col("rnk") + F.col("__before") + F.col("__pos") - 1).cast("int"),
        "rnk": F.col("rnk").cast("int"),
        "drnk": F.col("drnk").cast("int"),
    }).drop("__pos", "__blk", "__before")


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in one total order over the whole table.

    The sort is range-partitioned, so it is spread over all tasks however skewed the
    sort key is.  Rows are numbered inside each sorted partition, the sorted result is
    checkpointed to the shared folder (so both passes see the same partitions, and a
    lost executor recomputes nothing), and each partition's offset comes from a table
    with one row per partition, small by construction and safe to broadcast.
    """
    ensure_checkpoint_dir(df.sparkSession)
    numbered = df.orderBy(*order).withColumn("__mid", F.monotonically_increasing_id())
    numbered = numbered.checkpoint(eager=True)
    part = F.shiftright(F.col("__mid"), 33)
    local = F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = numbered.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.select(
        "__part",
        (F.sum("__size").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("__offset"),
    )
    out = numbered.join(F.broadcast(offsets), part == F.col("__part"))
    pos = F.coalesce(F.col("__offset"), F.lit(0)) + local + 1
    return out.withColumn(name, pos.cast("bigint")).drop("__mid", "__part", "__offset")


def neighbours(
    df: DataFrame, key: list[str], bucket: str | list[str], tiebreak: list[str], value: str
) -> DataFrame:
    """Add prev/next values one and two rows away and the first value within ``key``.

    Rows are ordered by the ``bucket`` column(s) (each ascending, NULL first), then
    ``tiebreak``.  Adds ``prev1``, ``prev2``, ``next1``, ``next2`` (NULL when absent)
    and ``first``.

    Work is partitioned by (key, bucket) - e.g. (customer, day), or (customer, day, id
    block) when single days can be hot - so a hot key is spread over its buckets.  Each
    bucket's first two and last two values and its size go into a summary with one row
    per (key, bucket); a window over that small summary supplies the values that sit
    across bucket boundaries.
    """
    buckets = [bucket] if isinstance(bucket, str) else list(bucket)
    kb = [*key, *buckets]
    # A struct is never NULL and equals another field by field, NULLs included, so the
    # window and the join below share one shuffle of the rows.
    w = Window.partitionBy("__part").orderBy(*tiebreak)
    v = F.col(value)
    rows = df.withColumn("__part", F.struct(*kb)).select(
        "*",
        F.row_number().over(w).alias("__rn"),
        F.count(F.lit(1)).over(Window.partitionBy("__part")).alias("__cnt"),
        F.lag(v, 1).over(w).alias("__l1"),
        F.lag(v, 2).over(w).alias("__l2"),
        F.lead(v, 1).over(w).alias("__n1"),
        F.lead(v, 2).over(w).alias("__n2"),
    )
    rn, cnt = F.col("__rn"), F.col("__cnt")
    edge = rows.filter((rn <= 2) | (rn >= cnt - 1))
    summary = edge.groupBy("__part").agg(
        F.max("__cnt").alias("__bcnt"),
        F.max(F.when(rn == 1, v)).alias("__f1"),
        F.max(F.when(rn == 2, v)).alias("__f2"),
        F.max(F.when(rn == cnt, v)).alias("__e1"),
        F.max(F.when(rn == cnt - 1, v)).alias("__e2"),
    ).select("*", "__part.*")
    bw = Window.partitionBy(*key).orderBy(*[F.col(b).asc_nulls_first() for b in buckets])
    lag_cnt = F.lag("__bcnt", 1).over(bw)
    lead_cnt = F.lead("__bcnt", 1).over(bw)
    across = summary.select(
        "__part",
        F.lag("__e1", 1).over(bw).alias("__p1"),
        F.when(lag_cnt >= 2, F.lag("__e2", 1).over(bw)).otherwise(F.lag("__e1", 2).over(bw)).alias("__p2"),
        F.lead("__f1", 1).over(bw).alias("__q1"),
        F.when(lead_cnt >= 2, F.lead("__f2", 1).over(bw)).otherwise(F.lead("__f1", 2).over(bw)).alias("__q2"),
        F.first("__f1").over(bw).alias("first"),
    )
    out = rows.join(across, "__part")
    return out.select(
        *df.columns,
        F.when(rn > 1, F.col("__l1")).otherwise(F.col("__p1")).alias("prev1"),
        F.when(rn > 2, F.col("__l2")).when(rn == 2, F.col("__p1")).otherwise(F.col("__p2")).alias("prev2"),
        F.when(rn < cnt, F.col("__n1")).otherwise(F.col("__q1")).alias("next1"),
        F.when(rn < cnt - 1, F.col("__n2")).when(rn == cnt - 1, F.col("__q1")).otherwise(F.col("__q2"))
        .alias("next2"),
        "first",
    )


def running_total(
    df: DataFrame, key: list[str], order: str, value: str, name: str, block: Column | None = None
) -> DataFrame:
    """Add the sum of ``value`` over rows of the same key whose ``order`` is <= this row's.

    Rows sharing an ``order`` value share one total; NULL ``order`` sorts first.  The
    per-(key, order) sums are aggregated map-side first, the cumulative window runs on
    that small table, and the totals are joined back on (key, order).

    ``block`` (a coarse form of ``order`` that never decreases along it, e.g. the month
    of a date) bounds that window for keys with very many order values: sums run inside
    (key, block) and each block adds the total of the blocks before it (a NULL block,
    as NULL ``order`` values give, comes first).
    """
    blk = block if block is not None else F.lit(0)
    per = df.groupBy(*key, order).agg(F.sum(value).alias("__s")).withColumn("__blk", blk)
    inner = Window.partitionBy(*key, "__blk").orderBy(F.col(order).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    per = per.withColumn("__cum", F.sum("__s").over(inner))
    if block is None:
        cum = per.select(*key, order, F.col("__cum").alias(name))
    else:
        totals = per.groupBy(*key, "__blk").agg(F.sum("__s").alias("__bt"))
        before = Window.partitionBy(*key).orderBy(F.col("__blk").asc_nulls_first()).rowsBetween(
            Window.unboundedPreceding, -1)
        offsets = totals.select(*key, "__blk", F.sum("__bt").over(before).alias("__off"))
        with_off = join_null_safe(per, offsets, [*key, "__blk"])
        total = F.when(F.col("__off").isNull(), F.col("__cum")).when(F.col("__cum").isNull(), F.col("__off")) \
            .otherwise(F.col("__off") + F.col("__cum"))
        cum = with_off.select(*key, order, total.alias(name))
    return join_null_safe(df, cum, [*key, order])


def top_distinct_values(
    df: DataFrame, group: list[str], value: str, k: int, name: str = "drnk"
) -> DataFrame:
    """Rows whose ``value`` is among the ``k`` highest distinct values of their group.

    Adds the dense rank as ``name``; ties are all kept and NULL values are dropped.  The
    dense rank is computed over distinct (group, value) pairs - a map-side aggregate -
    and the few winning pairs are joined back to the rows, so a hot group never lands
    in a single window task.
    """
    rows = df.filter(F.col(value).isNotNull())
    pairs = rows.select(*group, value).distinct()
    w = Window.partitionBy(*group).orderBy(F.col(value).desc())
    best = pairs.withColumn(name, F.dense_rank().over(w).cast("int")).filter(F.col(name) <= k)
    return join_null_safe(rows, best, [*group, value])
