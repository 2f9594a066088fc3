"""Plan checks: jobs stay JVM-side, scans read only the columns they need."""

import re

import pytest

from helpers import SMALL
from lakemill.plans import logistics, transactions


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    plan = _plan(transactions.txn_rank_in_category(spark, SMALL))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for fields in schemas:
        assert {f.split(":")[0] for f in fields.split(",")} <= {"txnid", "amt", "cat"}


def test_filter_reaches_scan(spark):
    plan = _plan(logistics.silver_shipments(spark, SMALL))
    assert "PushedFilters: [IsNotNull(shipment_weight_kg), GreaterThan(shipment_weight_kg,0.0)]" in plan
