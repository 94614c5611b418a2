"""A key holding a third of all lines: results equal a brute-force count, and aggregation happens map-side.

The orders and bill lines are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from settlekit.operators import bills, recon, review
from settlekit.schemas import TABLES

TS = dt.datetime(2018, 5, 1, 8, 0, 0)


@pytest.fixture(scope="module")
def skewed(spark):
    items, headers, lines = [], [], []
    for o in range(200):
        order = f"o{o:03d}"
        items.append((order, 1, "p", "s1", TS, Decimal("10.00"), Decimal(f"{5 + o % 7}.00")))
        headers.append((order, "c", "delivered", TS, TS, TS, TS, TS))
        lines.append((f"L{o:03d}", order, "s1", Decimal(f"{5 + o % 7}.00"), "CR02", dt.date(2018, 5, 31), TS, None))
    # The hot key: one order billed 150 times (a third of all lines), with a repeated line among them.
    for n in range(150):
        amount = Decimal("7.00") if n % 3 else Decimal("9.50")
        lines.append((f"H{n // 2:03d}", "o000", "s1", amount, "CR01", dt.date(2018, 5, 31), TS, None))
    return (
        spark.createDataFrame(items, TABLES["order_items"]),
        spark.createDataFrame(headers, TABLES["order_headers"]),
        spark.createDataFrame(lines, TABLES["carrier_bill"]),
        spark.createDataFrame([("freight_tolerance_pct", Decimal("0.02"), "n")], TABLES["rate_card"]),
        lines,
    )


def test_hot_key_totals_and_duplicates(skewed):
    items, headers, bill, rate_card, raw = skewed
    matched = recon.three_way_match(recon.freight_accrual(items, headers), recon.bill_rollup(bill), rate_card)
    hot = matched.where("order_id = 'o000'").first()
    expected = [line for line in raw if line[1] == "o000"]
    assert hot["bill_line_count"] == len(expected)
    assert hot["billed_total"] == sum(line[3] for line in expected)
    assert hot["recon_status"] == "DUPLICATE"
    dup = bills.duplicate_bill_lines(bill).where("order_id = 'o000'")
    assert dup.count() == len(expected) - 1
    assert sum(r["billed_freight"] for r in dup.collect()) == hot["billed_total"] - hot["billed_unit"]
    ev = review.evidence_trace(recon.exception_rows(matched), items, headers, bill).where("order_id = 'o000'").first()
    assert ev["n_bill_lines"] == len(expected)


def test_rollup_aggregates_before_the_shuffle(skewed):
    _, _, bill, _, raw = skewed
    rollup = recon.bill_rollup(bill)
    plan = rollup._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "partial_sum" in plan
    counts = defaultdict(int)
    for line in raw:
        counts[(line[1], line[2])] += 1
    assert {(r["order_id"], r["seller_id"]): r["bill_line_count"] for r in rollup.collect()} == counts
