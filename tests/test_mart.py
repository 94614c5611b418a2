"""The dashboard's tables against reference SQL, and their references."""

from __future__ import annotations

import pytest

from settlekit.plans import mart
from settlekit.plans.mart_sql import DASHBOARD_MART_TABLES
from tests.support import assert_same_rows, duck


def test_tables_and_references(spark, sf001, scratch):
    for _ in range(2):
        assert_same_rows(mart.dashboard_mart_run(spark, sf001, scratch), duck(sf001), DASHBOARD_MART_TABLES)
    for fact, links in mart.LINKS.items():
        rows = spark.read.parquet(f"{scratch}/{fact}")
        joined = rows
        for dimension, key in links.items():
            joined = joined.join(spark.read.parquet(f"{scratch}/{dimension}").select(key), key)
        assert joined.count() == rows.count()
    assert spark.read.parquet(f"{scratch}/fact_freight").where("seller_key = 'unknown' OR carrier_key = 'unknown'").count() > 0


def test_broken_references_are_an_error(spark):
    fact = spark.createDataFrame([("a",), ("b",)], "k string")
    mart.check_references(fact, fact, "k", "test")
    for members in ([("a",)], [("a",), ("b",), ("b",)]):
        with pytest.raises(mart.BrokenReferenceError, match="'b'"):
            mart.check_references(fact, spark.createDataFrame(members, "k string"), "k", "test")
