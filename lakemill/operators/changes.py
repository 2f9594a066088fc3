"""Table changes and history as DataFrame operators, without a transaction log.

A versioned table is an ordinary table of change rows: a key, the payload, an ``op``
(INSERT / UPDATE / DELETE), a version and a commit time.  Every operator returns the
next state as a DataFrame; callers write it to a **new** location, so readers of the
old state are never disturbed.

"Latest change per key" is always a ``max(struct(order..., payload...))`` aggregate:
it combines map-side, needs no window over a whole key, and is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: list[str], keep: list[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple, carrying ``keep``."""
    packed = F.max(F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)],
                            *[F.col(c) for c in keep])).alias("__w")
    return df.groupBy(key).agg(packed).select(key, *[F.col(f"__w.{c}").alias(c) for c in keep])


def snapshot(
    changes: DataFrame, key: str, payload: list[str], version_col: str, seq_col: str,
    as_of_version: Column | int | None = None, op_col: str = "op",
) -> DataFrame:
    """State at a version: each key's latest change up to it, with deleted keys removed."""
    c = changes
    if as_of_version is not None:
        c = c.filter(F.col(version_col) <= (as_of_version if isinstance(as_of_version, Column)
                                            else F.lit(as_of_version)))
    last = latest_per_key(c, key, [version_col, seq_col], [op_col, *payload])
    return last.filter(F.col(op_col) != "DELETE").select(key, *payload)


def version_at_time(changes: DataFrame, version_col: str, ts_col: str, at) -> Column:
    """Scalar subquery: the greatest version committed at or before ``at`` (NULL if none)."""
    return changes.filter(F.col(ts_col) <= F.lit(at)).select(F.max(version_col)).scalar()


def apply_changes(
    state: DataFrame | None, changes: DataFrame, key: str, payload: list[str], order: list[str],
    op_col: str = "op",
) -> DataFrame:
    """Idempotent change application: the new state keeps each key's winning change.

    ``state`` is a previous result of this function (it keeps DELETE tombstones, so an
    old insert replayed later cannot bring a deleted key back).  The winner is the
    greatest ``order`` tuple, so applying the same changes again, in any batching or
    order, yields the same state.  ``visible`` drops the tombstones.
    """
    rest = [c for c in payload if c not in order]
    cols = [key, *order, op_col, *rest]
    rows = changes.select(*cols)
    if state is not None:
        rows = state.select(*cols).unionByName(rows)
    return latest_per_key(rows, key, order, [*order, op_col, *rest])


def visible(state: DataFrame, key: str, payload: list[str], op_col: str = "op") -> DataFrame:
    return state.filter(F.col(op_col) != "DELETE").select(key, *payload)


def retention_split(
    changes: DataFrame, key: str, version_col: str, seq_col: str, ts_col: str, cutoff: Column,
    op_col: str = "op",
) -> DataFrame:
    """Flag changes (``__purge``) that no state at or after ``cutoff`` can need.

    A change is purgeable when its key has a later change committed at or before the
    cutoff, or when it is a DELETE committed at or before the cutoff and nothing later
    exists.  Each key's last change at or before the cutoff is an aggregate joined
    back on the key.
    """
    before = changes.filter(F.col(ts_col) <= cutoff).groupBy(key).agg(
        F.max(F.struct(F.col(version_col).alias("v"), F.col(seq_col).alias("s"))).alias("__last")
    )
    me = F.struct(F.col(version_col).alias("v"), F.col(seq_col).alias("s"))
    j = changes.join(before.withColumnRenamed(key, "__k"), F.col(key) == F.col("__k"), "left")
    purge = F.coalesce(
        (me < F.col("__last")) | ((me == F.col("__last")) & (F.col(op_col) == "DELETE")), F.lit(False)
    )
    return j.withColumn("__purge", purge).drop("__k", "__last")


def restore_rows(old: DataFrame, new: DataFrame, key: str, payload: list[str], keep: tuple[str, ...] = ()) -> DataFrame:
    """Compensating changes that turn state ``new`` back into state ``old``.

    One row per key whose rows differ (NULL equal to NULL): DELETE when the key is absent
    from ``old``, INSERT when absent from ``new``, else UPDATE, both carrying ``old``'s payload.
    A DELETE has a NULL payload but for the ``keep`` columns, which are those of the removed row.
    """
    o = old.select(F.col(key).alias("__ok"), *[F.col(c).alias(f"__o_{c}") for c in payload])
    n = new.select(F.col(key).alias("__nk"), *[F.col(c).alias(f"__n_{c}") for c in payload])
    j = o.join(n, F.col("__ok") == F.col("__nk"), "full_outer")
    same = F.lit(True)
    for c in payload:
        same = same & F.col(f"__o_{c}").eqNullSafe(F.col(f"__n_{c}"))
    gone = F.col("__ok").isNull()
    differs = gone | F.col("__nk").isNull() | ~same
    op = F.when(gone, "DELETE").when(F.col("__nk").isNull(), "INSERT").otherwise("UPDATE")
    return j.filter(differs).select(
        F.coalesce("__ok", "__nk").alias(key), op.alias("op"),
        *[(F.when(gone, F.col(f"__n_{c}")).otherwise(F.col(f"__o_{c}")) if c in keep else F.col(f"__o_{c}")).alias(c) for c in payload],
    )


def merge(
    target: DataFrame, source: DataFrame, key: str, update_cols: list[str],
    delete_unmatched_target: bool = False,
) -> DataFrame:
    """MERGE as a full outer join with presence flags.

    Matched keys take ``update_cols`` from the source (NULLs included) and keep the
    other columns; unmatched source rows are inserted whole (NULL keys never match);
    unmatched target rows stay, or are dropped when ``delete_unmatched_target``.  Two
    source rows matching one target row fail the job inside the plan.  Adds ``__action``
    (updated / inserted / kept / deleted) for counting; drop it before writing.
    """
    cols = target.columns
    t = target.select(*[F.col(c).alias(f"__t_{c}") for c in cols], F.lit(True).alias("__tp"))
    per_key = Window.partitionBy("__s_" + key)
    s = source.select(*[F.col(c).alias(f"__s_{c}") for c in cols], F.lit(True).alias("__sp"))
    keyed = F.col("__s_" + key).isNotNull()  # rows without a key match nothing, so they need no count
    s = s.where(keyed).withColumn("__n", F.count(F.lit(1)).over(per_key)).unionByName(
        s.where(~keyed).withColumn("__n", F.lit(1).cast("long")))
    j = t.join(s, F.col(f"__t_{key}") == F.col(f"__s_{key}"), "full_outer")
    tp, sp = F.col("__tp").isNotNull(), F.col("__sp").isNotNull()
    matched = tp & sp
    fail = F.raise_error(F.concat(F.lit("merge: several source rows match target key "),
                                  F.col(f"__t_{key}").cast("string")))
    out = []
    for c in cols:
        if c == key:
            v = F.when(tp, F.col(f"__t_{c}")).otherwise(F.col(f"__s_{c}"))
            v = F.when(matched & (F.col("__n") > 1), fail.cast(target.schema[c].dataType)).otherwise(v)
        elif c in update_cols:
            v = F.when(sp, F.col(f"__s_{c}")).otherwise(F.col(f"__t_{c}"))
        else:
            v = F.when(tp, F.col(f"__t_{c}")).otherwise(F.col(f"__s_{c}"))
        out.append(v.alias(c))
    action = F.when(matched, "updated").when(sp, "inserted").when(F.lit(delete_unmatched_target), "deleted") \
        .otherwise("kept")
    merged = j.select(*out, action.alias("__action"))
    return merged


def merge_counts_observed(merged: DataFrame, name: str):
    """Attach an observation counting merge actions; read ``obs.get`` after an action."""
    from pyspark.sql import Observation

    obs = Observation(name)
    a = F.col("__action")
    observed = merged.observe(
        obs,
        F.count_if(a == "updated").alias("updated"),
        F.count_if(a == "inserted").alias("inserted"),
        F.count_if(a == "deleted").alias("deleted"),
    )
    return observed, obs
