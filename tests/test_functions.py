"""Money rounding, percentage text and seeded draws."""

from __future__ import annotations

from decimal import Decimal

import duckdb
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.functions.hashing import draw
from settlekit.functions.money import pct_half_up, percent_text, ratio_half_up
from settlekit.functions.sql_text import draw_sql, ratio_sql


def test_ratios_round_half_up_away_from_zero(spark):
    rows = [(1, 8), (-1, 8), (1, 3), (2, 3), (5, 0), (None, 4), (3, None)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [
        r["r"]
        for r in df.select(ratio_half_up("n", "d", 2, T.DecimalType(9, 2)).alias("r")).collect()
    ]
    assert got == [Decimal("0.13"), Decimal("-0.13"), Decimal("0.33"), Decimal("0.67"), None, None, None]
    pct = df.select(pct_half_up("n", "d", 1, T.DecimalType(9, 1)).alias("p")).collect()
    assert pct[0]["p"] == Decimal("12.5") and pct[1]["p"] == Decimal("-12.5")


def test_sql_ratio_agrees_with_spark(spark):
    rows = [(1, 8), (-1, 8), (1, 3), (2, 3), (5, 0), (7, 9)]
    expected = [
        r["r"]
        for r in spark.createDataFrame(rows, "n long, d long")
        .select(ratio_half_up("n", "d", 2, T.DecimalType(9, 2), scale=100).alias("r"))
        .collect()
    ]
    values = ", ".join(f"({n}, {d})" for n, d in rows)
    sql = f"SELECT {ratio_sql('n', 'd', 2, 'DECIMAL(9,2)', cents=False)} AS r FROM (VALUES {values}) t(n, d)"
    assert [r[0] for r in duckdb.sql(sql).fetchall()] == expected


def test_percent_text(spark):
    df = spark.createDataFrame([(Decimal("0.02"),), (Decimal("0.015"),), (Decimal("0.2"),), (Decimal("0.123456"),)],
                               "t decimal(9,6)")
    assert [r[0] for r in df.select(percent_text("t")).collect()] == ["2%", "1.5%", "20%", "12.3456%"]


def test_draw_matches_sql_and_known_value(spark):
    keys = ["1|2", "abc|def", "0", "phantom"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(draw(42, "cat", F.col("k"))).collect()]
    sql = " UNION ALL ".join(f"SELECT {draw_sql(42, 'cat', repr(k))}" for k in keys)
    assert got == [r[0] for r in duckdb.sql(sql).fetchall()]
    assert got[0] == 225638563


def test_ratios_are_rounded_once(spark):
    from decimal import Decimal

    from pyspark.sql import types as T

    from settlekit.functions.money import pct_half_up

    cases = [("44999.99", "29999999.99", "0.1"), ("45000.00", "30000000.00", "0.2"), ("-45000.00", "30000000.00", "-0.2"), ("1", "0", None)]
    df = spark.createDataFrame([(Decimal(n), Decimal(d)) for n, d, _ in cases], "n decimal(18,2), d decimal(18,2)")
    got = [r[0] for r in df.select(pct_half_up("n", "d", 1, T.DecimalType(5, 1))).collect()]
    assert got == [None if x is None else Decimal(x) for *_, x in cases]
