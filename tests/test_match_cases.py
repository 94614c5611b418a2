"""Hand-worked reconciliation, review and recall cases on small rows built here.

One seller ``s1``, tolerance 0.02. Each order exercises one rule or one
precedence between rules; expected values are worked out by hand. All ids
and amounts are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from settlekit.operators import controls, recon, review
from settlekit.schemas import TABLES

D = Decimal
TS = dt.datetime(2018, 3, 1, 10, 0, 0)
DELIVERED_AT = dt.datetime(2018, 3, 9, 10, 0, 0)

# (order, item freights, header status or None, delivered timestamp set, bill amounts or None, label)
CASES = [
    ("o01", ["10.00", "5.00"], "delivered", True, ["15.00"], "MATCH"),
    ("o02", ["50.00"], "delivered", True, ["51.00"], "MATCH"),
    ("o03", ["50.00"], "delivered", True, ["51.01"], "AMOUNT_MISMATCH"),
    ("o04", ["50.00"], "delivered", True, ["48.99"], "AMOUNT_MISMATCH"),
    ("o05", ["20.00"], "delivered", True, ["20.00", "20.00"], "DUPLICATE"),
    ("o06", ["20.00"], "shipped", False, ["20.00", "30.00"], "DUPLICATE"),
    ("o07", [], None, False, ["7.00", "7.00"], "MISSING_ORDER"),
    ("o08", ["12.00"], "canceled", False, ["12.00"], "NOT_DELIVERED"),
    ("o09", ["12.00"], "delivered", False, ["18.00"], "AMOUNT_MISMATCH"),
    ("o10", ["9.00"], "delivered", True, None, None),
    ("o11", ["9.00"], "shipped", False, None, None),
    ("o12", ["0.00"], "delivered", True, ["0.01"], "MATCH"),
    ("o13", ["8.00"], None, False, ["8.00"], "NOT_DELIVERED"),
    ("o14", ["8.00"], "delivered", True, [None], "MATCH"),
    ("o15", ["15.00"], "delivered", True, ["15.30"], "AMOUNT_MISMATCH"),
    ("o16", [], "delivered", True, ["4.00"], "MISSING_ORDER"),
]

EXPECTED_STATUS = {
    "o01": ("MATCH", "0.00"),
    "o02": ("MATCH", "1.00"),
    "o03": ("OVERBILLED", "1.01"),
    "o04": ("UNDERBILLED", "-1.01"),
    "o05": ("DUPLICATE", "0.00"),
    "o06": ("DUPLICATE", "10.00"),
    "o07": ("MISSING_ORDER", "7.00"),
    "o08": ("NOT_DELIVERED", "0.00"),
    "o09": ("NOT_DELIVERED", "6.00"),
    "o10": ("NOT_BILLED", "-9.00"),
    "o11": ("NO_ACTIVITY", "-9.00"),
    "o12": ("OVERBILLED", "0.01"),
    "o13": ("NOT_DELIVERED", "0.00"),
    "o14": ("MATCH", "-8.00"),
    "o15": ("MATCH", "0.30"),
    "o16": ("MISSING_ORDER", "4.00"),
}


@pytest.fixture(scope="module")
def frames(spark):
    items, headers, bills = [], [], []
    for order, freights, status, ts, amounts, label in CASES:
        for n, f in enumerate(freights, 1):
            items.append((order, n, "p1", "s1", TS, D("100.00"), D(f)))
        if status is not None:
            headers.append((order, "c1", status, TS, TS, TS, DELIVERED_AT if ts else None, TS))
        for n, a in enumerate(amounts or [], 1):
            bills.append((f"BL-{order}-{n}", order, "s1", None if a is None else D(a), "CR01",
                          dt.date(2018, 3, 31), TS, None, label))
    labelled_schema = StructType(TABLES["carrier_bill"].fields + [StructField("_injected_type", StringType())])
    return {
        "items": spark.createDataFrame(items, TABLES["order_items"]),
        "headers": spark.createDataFrame(headers, TABLES["order_headers"]),
        "bill": spark.createDataFrame(bills, labelled_schema),
        "rate_card": spark.createDataFrame(
            [("freight_tolerance_pct", D("0.02"), "x"), ("commission_rate", D("0.12"), "y")], TABLES["rate_card"]
        ),
    }


def _match(frames, rate_card=None):
    accrual = recon.freight_accrual(frames["items"], frames["headers"])
    rollup = recon.bill_rollup(frames["bill"].drop("_injected_type"))
    return recon.three_way_match(accrual, rollup, rate_card if rate_card is not None else frames["rate_card"])


def test_statuses_and_variance(frames):
    rows = {r["order_id"]: (r["recon_status"], str(r["variance_amount"])) for r in _match(frames).collect()}
    assert rows == EXPECTED_STATUS


def test_exceptions_in_work_order(frames):
    exc = recon.recon_exceptions(_match(frames)).collect()
    assert [r["order_id"] for r in exc] == ["o07", "o16", "o09", "o08", "o13", "o05", "o06", "o03", "o04", "o12", "o10"]
    impacts = {r["order_id"]: str(r["impact_amount"]) for r in exc}
    assert impacts["o07"] == "14.00" and impacts["o05"] == "20.00" and impacts["o06"] == "20.00"
    assert impacts["o10"] == "-9.00" and impacts["o12"] == "0.01" and impacts["o09"] == "18.00"


def test_review_summary_recoverable_and_top(frames):
    exc = recon.exception_rows(_match(frames))
    rv = review.exception_review(exc, frames["items"], frames["headers"], frames["bill"], frames["rate_card"])
    summary = {(r["recommended_action"]): (r["n"], str(r["impact"])) for r in review.review_summary(rv).collect()}
    assert summary == {
        "REJECT_FULL": (5, "56.00"),
        "REJECT_DUPLICATE": (2, "40.00"),
        "RECOVER_DIFFERENCE": (2, "1.02"),
        "MANUAL_REVIEW": (1, "-1.01"),
        "REQUEST_INVOICE": (1, "-9.00"),
    }
    assert str(review.recoverable_amount(rv).first()["recoverable_amount"]) == "97.02"
    assert [r["order_id"] for r in review.top_exceptions(rv, 3).collect()] == ["o05", "o06", "o09"]
    by_order = {r["order_id"]: r for r in rv.collect()}
    assert "2%" in by_order["o03"]["rationale"]
    assert "no order record exists" in by_order["o13"]["rationale"]
    assert by_order["o07"]["sor_freight"] == D("0.00")


def test_memos_and_briefs_never_null(frames):
    exc = recon.exception_rows(_match(frames))
    args = (frames["items"], frames["headers"], frames["bill"], frames["rate_card"])
    rv = review.exception_review(exc, *args)
    memos = review.audit_memos(rv, *args, n=None).collect()
    assert len(memos) == 11 and all(m["memo"] and m["memo"].count("\n") == 4 for m in memos)
    briefs = review.evidence_briefs(rv, *args, n=5).collect()
    assert len(briefs) == 5 and all(b["brief"] for b in briefs)


def test_recall_and_overall(frames):
    bill = frames["bill"]
    accrual = recon.freight_accrual(frames["items"], frames["headers"])
    truth = controls.truth_labels(bill, accrual)
    matched = _match(frames)
    recall = {r["injected"]: (r["hits"], r["n"]) for r in controls.recall_by_type(truth, matched).collect()}
    assert recall == {
        "MATCH": (3, 4),
        "AMOUNT_MISMATCH": (2, 4),
        "DUPLICATE": (2, 2),
        "MISSING_ORDER": (2, 2),
        "NOT_DELIVERED": (2, 2),
        "DROP_NOT_BILLED": (1, 1),
    }
    overall = controls.recall_overall(truth, matched).first()
    assert (overall["n"], overall["caught"], str(overall["recall_pct"])) == (11, 10, "90.9")


def test_recall_of_missing_ids_repeated_keys_and_no_rows(spark):
    # Made up for the test: labels and statuses with missing ids, a key that comes twice and one without a status.
    truth = spark.createDataFrame(
        [(None, "s1", "MISSING_ORDER"), ("o1", None, "NOT_DELIVERED"), ("o2", "s1", "DUPLICATE"), ("o3", "s1", "DUPLICATE"),
         ("o4", "s1", None), ("o5", "s1", "MATCH")],
        "order_id string, seller_id string, injected string",
    )
    matched = spark.createDataFrame(
        [(None, "s1", "MISSING_ORDER"), ("o1", None, "MATCH"), ("o2", "s1", "DUPLICATE"), ("o2", "s1", "OVERBILLED"),
         ("o4", "s1", "MATCH"), ("o5", "s1", "MATCH")],
        "order_id string, seller_id string, recon_status string",
    )
    counts = controls.statuses_by_label(truth, matched)
    for given in ((truth, matched), (counts,)):
        assert [(r["injected"], r["n"], r["hits"], str(r["recall_pct"])) for r in controls.recall_by_type(*given).collect()] == [
            ("DUPLICATE", 3, 1, "33.3"), (None, 1, 0, "0.0"), ("MATCH", 1, 1, "100.0"), ("MISSING_ORDER", 1, 1, "100.0"),
            ("NOT_DELIVERED", 1, 0, "0.0"),
        ]
        assert tuple(controls.recall_overall(*given).first()) == (5, 3, D("60.0"))
    assert controls.recall_by_type(truth.limit(0), matched).isEmpty()
    assert tuple(controls.recall_overall(truth.limit(0), matched).first()) == (0, 0, None)


def test_no_tolerance_row_falls_through_to_match(frames, spark):
    empty = spark.createDataFrame([], TABLES["rate_card"])
    rows = {r["order_id"]: r["recon_status"] for r in _match(frames, empty).collect()}
    assert rows["o03"] == rows["o04"] == rows["o12"] == "MATCH"


def test_match_never_reads_label_column(frames, spark, scratch):
    path = f"{scratch}/labelled_bill"
    frames["bill"].write.parquet(path)
    stored = spark.read.parquet(path)
    accrual = recon.freight_accrual(frames["items"], frames["headers"])
    matched = recon.three_way_match(accrual, recon.bill_rollup(controls.match_input(stored)), frames["rate_card"])
    plan = matched._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert scans and all("_injected_type" not in line for line in scans)


def test_duplicate_lines_keep_one_largest(frames):
    from settlekit.operators import bills

    dup = bills.duplicate_bill_lines(frames["bill"].drop("_injected_type")).collect()
    got = sorted((r["order_id"], str(r["billed_freight"])) for r in dup)
    assert got == [("o05", "20.00"), ("o06", "20.00"), ("o07", "7.00")]


def test_evidence_totals_tie_to_match(frames):
    exc = recon.exception_rows(_match(frames))
    ev = review.evidence_trace(exc, frames["items"], frames["headers"], frames["bill"])
    rows = {r["order_id"]: r for r in ev.collect()}
    assert "o01" not in rows
    assert rows["o05"]["n_bill_lines"] == 2 and rows["o05"]["billed_total"] == D("40.00")
    assert rows["o07"]["order"] is None and rows["o07"]["n_items"] == 0
    assert rows["o13"]["order"] is None and rows["o13"]["items"][0]["freight_value"] == D("8.00")
    assert [b["bill_line_id"] for b in rows["o06"]["bills"]] == ["BL-o06-1", "BL-o06-2"]
