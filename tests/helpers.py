"""Test helpers: the data folders, a local Spark session and the DuckDB comparison.

The folder holding sf0.001, sf0.01 and sf0.1 comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
from pyspark.sql import SparkSession

DATA_ROOT = os.environ["TEST_DATA_DIR"]
SMALL = os.path.join(DATA_ROOT, "sf0.001")
MEDIUM = os.path.join(DATA_ROOT, "sf0.01")

TABLES = [
    "shipments", "staff_feed1", "staff_feed2", "cities", "card_txns", "shoppers", "invoices",
    "landed_lines", "api_payloads", "roster_changes", "drug_reviews", "review_updates",
    "employees", "vehicles",
]


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, str(type(x) is float), x if not isinstance(x, float) else round(x, 6)) for x in row)


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if isinstance(a, (int, float)) and isinstance(b, (int, float)):
            return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
        return False
    return a == b


def duck(data_dir: str, setup=None):
    con = duckdb.connect()
    if setup is not None:
        setup(con)
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


def rows_of(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(df, sql: str, data_dir: str, check_names: bool = True, setup=None, drop=()):
    """The Spark DataFrame and the DuckDB query hold the same multiset of rows.

    ``drop`` names Spark columns with run-time values (load times) left out of the check.
    """
    if drop:
        df = df.drop(*drop)
    con = duck(data_dir, setup)
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    expected = [tuple(_norm(v) for v in r) for r in cur.fetchall()]
    got = rows_of(df)
    if check_names:
        assert [n.lower() for n in df.columns] == [n.lower() for n in names]
    assert len(got) == len(expected), (len(got), len(expected))
    got_s = sorted(got, key=_key)
    exp_s = sorted(expected, key=_key)
    for g, e in zip(got_s, exp_s):
        bad = [(i, a, b) for i, (a, b) in enumerate(zip(g, e)) if not _close(a, b)]
        assert len(g) == len(e) and not bad, (bad, g, e)


def make_session():
    builder = (
        SparkSession.builder.master("local[8]")
        .appName("lakemill-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakemill-test-"))
    return session
