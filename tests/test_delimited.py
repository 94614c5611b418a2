"""Saving as delimited text and loading back keeps values, types, NULLs and order."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import types as T

from settlekit.schemas import TABLES
from settlekit.sources.delimited import load_delimited, load_table, save_delimited
from settlekit.sources.reports import export_reports
from settlekit.sources.tables import MissingColumnError, conform

# Made-up bill lines for the test; ids and text are chosen to trip naive CSV handling.
ODD_LINES = [
    ("00123", "1e5", "seller ", Decimal("12.30"), "CR01", dt.date(2018, 1, 31), dt.datetime(2018, 2, 1, 4, 5, 6), 'say "hi", then\nleave'),
    ("00124", "", "s2", None, "CR02", None, None, None),
    ("00125", "ORD", "s3", Decimal("-0.01"), "CR03", dt.date(2018, 1, 31), dt.datetime(2018, 2, 1, 0, 0, 0, 120000), "  padded  "),
    ("00125", "ORD", "s3", Decimal("-0.01"), "CR03", dt.date(2018, 1, 31), dt.datetime(2018, 2, 1, 0, 0, 0, 120000), "  padded  "),
    ("00126", None, "s4", Decimal("0.00"), "CR04", dt.date(2018, 1, 31), dt.datetime(2018, 2, 1), ",;\\\"x\""),
]


def test_round_trip_keeps_everything(spark, scratch):
    df = spark.createDataFrame(ODD_LINES, TABLES["carrier_bill"])
    save_delimited(df, f"{scratch}/bill", keep_order=False)
    back = load_table(spark, f"{scratch}/bill", "carrier_bill")
    assert back.schema == TABLES["carrier_bill"]
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)


def test_order_survives_many_files(spark, scratch):
    df = spark.range(500).selectExpr("cast(id as string) as report", "cast(499 - id as bigint) as n_rows")
    ordered = df.repartition(7).orderBy("n_rows")
    save_delimited(ordered, f"{scratch}/ordered")

    schema = T.StructType([T.StructField("report", T.StringType()), T.StructField("n_rows", T.LongType())])
    back = load_delimited(spark, f"{scratch}/ordered", schema)
    assert [r["n_rows"] for r in back.collect()] == list(range(500))


def test_export_with_limit(spark, scratch):
    df = spark.range(50).selectExpr("cast(id as string) as report", "cast(id as bigint) as n_rows").orderBy("n_rows")
    written = export_reports({"a": df, "b": df}, scratch, limit=10)
    assert written == [("a", 10), ("b", 10)]
    export_reports({"a": df}, scratch, limit=5)

    schema = T.StructType([T.StructField("report", T.StringType()), T.StructField("n_rows", T.LongType())])
    assert [r["n_rows"] for r in load_delimited(spark, f"{scratch}/a", schema).collect()] == [0, 1, 2, 3, 4]


def test_binding_by_name_ignores_extra_and_order(spark):
    df = spark.createDataFrame([("x", "0.020000", "r", "extra")], "note string, value string, rule string, more string")
    typed = conform(df, "rate_card")
    assert typed.columns == ["rule", "value", "note"]
    assert typed.first()["value"] == Decimal("0.020000")
    with pytest.raises(MissingColumnError, match="rate_card"):
        conform(df.drop("rule"), "rate_card")


def test_every_file_binds_its_own_header(spark, scratch):
    schema = T.StructType([T.StructField("rule", T.StringType()), T.StructField("note", T.StringType())])
    os.makedirs(f"{scratch}/mixed")
    texts = {"a": "rule,note\nr1,n1\n", "b 100%25": "\nnote,rule\nn2,r2\n", "c": '"rule",note\nr3,n3\n', "empty": ""}
    for name, text in texts.items():
        with open(f"{scratch}/mixed/{name}.csv", "w") as out:
            out.write(text)
    for line_breaks in (True, False):
        rows = load_delimited(spark, f"{scratch}/mixed", schema, line_breaks=line_breaks).collect()
        assert sorted(map(tuple, rows)) == [("r1", "n1"), ("r2", "n2"), ("r3", "n3")]


def test_headers_of_many_files_take_few_jobs(spark, scratch):
    schema = T.StructType([T.StructField("rule", T.StringType()), T.StructField("note", T.StringType())])
    os.makedirs(f"{scratch}/many")
    for n in range(40):
        with open(f"{scratch}/many/{n}.csv", "w") as out:
            out.write(f"rule,note\nr{n},n\n" if n % 2 else f"note,rule\nn,r{n}\n")
    spark.sparkContext.setJobGroup("headers", "reading headers")
    loaded = load_delimited(spark, f"{scratch}/many", schema)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("headers")) < 10
    assert {r.rule for r in loaded.collect()} == {f"r{n}" for n in range(40)}
