"""Strict date parsing of raw text.

Every parser first checks the exact digit layout with a regex and then uses the
non-throwing ``try_to_date``, so text that is not a real calendar day becomes NULL
instead of failing the job under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _strict(c: Column, shape: str, fmt: str) -> Column:
    return F.when(c.rlike(shape), F.try_to_date(c, fmt))


def parse_dmy_dash(c: Column) -> Column:
    """``dd-MM-yyyy`` text -> date."""
    return _strict(c, r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$", "dd-MM-yyyy")


def parse_mdy_dash(c: Column) -> Column:
    """``MM-dd-yyyy`` text -> date."""
    return _strict(c, r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$", "MM-dd-yyyy")


def parse_dmy_slash(c: Column) -> Column:
    """``dd/MM/yyyy`` text -> date."""
    return _strict(c, r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$", "dd/MM/yyyy")


def parse_short_or_iso(c: Column) -> Column:
    """``yy-MM-dd`` (year 20yy) or ``yyyy-MM-dd`` text -> date."""
    short = F.when(
        c.rlike(r"^[0-9]{2}-[0-9]{2}-[0-9]{2}$"),
        F.try_to_date(F.concat(F.lit("20"), c), "yyyy-MM-dd"),
    )
    return F.coalesce(short, _strict(c, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$", "yyyy-MM-dd"))


def parse_compact_ymd(c: Column) -> Column:
    """``yyyyMMdd`` text -> date."""
    return _strict(c, r"^[0-9]{8}$", "yyyyMMdd")
