"""Python UDFs, for logic that users want to keep as Python functions.

They are vectorised pandas UDFs (Arrow batches, not one Python call per row) and are
NULL-safe.  Where built-in expressions compute the same values, the jobs use those, which
stay inside whole-stage code generation.  Amounts in words have no built-in form, so the
customer statement calls them by name.  ``register`` makes all of them callable from SQL.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql.functions import pandas_udf

from lakemill.functions.text import NUMBER_WORDS


def _upper_dollar_lower(s: pd.Series) -> pd.Series:
    """``UPPER$lower`` of a text, NULL staying NULL: ``Pilot`` -> ``PILOT$pilot``."""
    return s.str.upper() + "$" + s.str.lower()


def _square(x: pd.Series) -> pd.Series:
    """The square of an integer, NULL staying NULL."""
    v = x.astype("Int64")
    return v * v


def _age_group(age: pd.Series) -> pd.Series:
    """minor under 18, midage 18 to 55, senior over 55; NULL age gives NULL."""
    a = age.astype("Float64")
    out = pd.Series(pd.NA, index=age.index, dtype="string")
    out[(a < 18).fillna(False)] = "minor"
    out[((a >= 18) & (a <= 55)).fillna(False)] = "midage"
    out[(a > 55).fillna(False)] = "senior"
    return out


def _upper_or_null(s: pd.Series) -> pd.Series:
    """Upper case text; NULL stays NULL."""
    return s.str.upper()


def _double_age(age: pd.Series) -> pd.Series:
    """Twice the age; NULL stays NULL."""
    return age.astype("Int64") * 2


def number_in_words(n: int) -> str:
    """A whole number from 0 to below 10**12 in lower-case English: 1234 is one thousand two hundred thirty-four."""
    names = {v: w for w, v in NUMBER_WORDS.items()}
    if n == 0:
        return names[0]
    words = []
    for scale in (10**9, 10**6, 10**3, 1):
        hundreds, rest = divmod(n // scale % 1000, 100)
        if hundreds:
            words += [names[hundreds], names[100]]
        if rest > 20 and rest % 10:
            words.append(f"{names[rest - rest % 10]}-{names[rest % 10]}")
        elif rest:
            words.append(names[rest])
        if scale > 1 and (hundreds or rest):
            words.append(names[scale])
    return " ".join(words)


def _amount_in_words(amount: pd.Series) -> pd.Series:
    """Rupees and paise in words; NULL stays NULL, and amounts from 10**12 rupees become NULL."""

    def words(value) -> str | None:
        paise = abs(int(value * 100))
        if paise >= 10**14:
            return None
        return f"{'minus ' if value < 0 else ''}{number_in_words(paise // 100)} rupees and {number_in_words(paise % 100)} paise"

    return amount.map(words, na_action="ignore")


# Name, Python function and Spark return type of each UDF.
_DEFINITIONS = [
    ("upper_dollar_lower", _upper_dollar_lower, "string"),
    ("square", _square, "bigint"),
    ("age_group", _age_group, "string"),
    ("upper_or_null", _upper_or_null, "string"),
    ("double_age", _double_age, "bigint"),
    ("amount_in_words", _amount_in_words, "string"),
]


def udfs() -> dict:
    """The pandas UDFs by name (created on demand, as they need an active session)."""
    return {name: pandas_udf(fn, rtype) for name, fn, rtype in _DEFINITIONS}


def register(spark: SparkSession) -> None:
    """Make every UDF callable from Spark SQL under its name."""
    for name, fn in udfs().items():
        spark.udf.register(name, fn)
