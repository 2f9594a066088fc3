"""Small relational helpers shared by the jobs: checked joins, unions and audit columns."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

JOIN_TYPES = ("inner", "left", "right", "full", "left_semi", "left_anti", "cross")


def join_frames(left: DataFrame, right: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join with a checked join type; ``on`` is column name(s) (merged key) or a condition."""
    how = how.lower().replace("outer", "").strip("_") or "full"
    aliases = {"semi": "left_semi", "anti": "left_anti", "leftsemi": "left_semi", "leftanti": "left_anti"}
    how = aliases.get(how, how)
    if how not in JOIN_TYPES:
        raise ValueError(f"unsupported join type {how!r}")
    return left.join(right, on, how)


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Join condition equal on every key, NULL matching NULL."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def union_frames(*frames: DataFrame, distinct: bool = False) -> DataFrame:
    """Union by position (``UNION ALL``), or ``UNION`` when ``distinct``."""
    out = reduce(lambda a, b: a.union(b), frames)
    return out.distinct() if distinct else out


def merge_frames(*frames: DataFrame, allow_missing: bool = True) -> DataFrame:
    """Union by column name; columns missing from a frame are NULL when allowed."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=allow_missing), frames)


def add_literal_columns(df: DataFrame, columns: dict) -> DataFrame:
    """Add constant columns (load date, job id, source tag ...) in one projection."""
    return df.withColumns({name: v if isinstance(v, Column) else F.lit(v) for name, v in columns.items()})


def audit_columns(df: DataFrame, source: str, job_id: str) -> DataFrame:
    """Standard audit columns: source tag, job id, load date and load time."""
    return add_literal_columns(df, {
        "source": source, "job_id": job_id, "load_date": F.current_date(), "load_ts": F.current_timestamp(),
    })
