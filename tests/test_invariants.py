"""Laws that tie the reports to each other and to their inputs, on sf0.01 and the odd-rows tables."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from settlekit.operators import bills, recon, review
from settlekit.plans import jobs
from settlekit.sources.tables import tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def _sum(df, col):
    value = df.agg(F.sum(col).alias("s")).first()["s"]
    return value if value is not None else Decimal("0")


def test_summary_ties_to_inputs(spark, folder):
    t = tables(spark, folder)
    matched = jobs.match(t)
    summary = recon.recon_summary(matched)
    assert _sum(summary, "n_records") == matched.count()
    assert _sum(summary, "total_billed") == _sum(t.carrier_bill, "billed_freight")
    assert _sum(summary, "total_sor") == _sum(t.order_items, "freight_value")
    assert _sum(jobs.rollup(t), "bill_line_count") == t.carrier_bill.count()
    exc = recon.exception_rows(matched)
    benign = matched.where(F.col("recon_status").isin("MATCH", "NO_ACTIVITY")).count()
    assert exc.count() == matched.count() - benign


def test_match_is_independent_of_partitioning(spark, folder):
    t = tables(spark, folder)
    a = recon.three_way_match(
        recon.freight_accrual(t.order_items.repartition(5), t.order_headers.repartition(3)),
        recon.bill_rollup(t.carrier_bill.repartition(7)),
        t.rate_card,
    )
    b = jobs.match(t)
    assert sorted(a.collect(), key=str) == sorted(b.collect(), key=str)


def test_receivables_agree_on_open_ar(spark, folder):
    t = tables(spark, folder)
    aging = jobs.aging(t)
    summary = jobs.aging_summary(t)
    kpi = jobs.kpi(t).first()
    by_client = _sum(jobs.receivables.ar_by_client(aging), "open_ar")
    total = _sum(summary, "open_amount")
    assert by_client == total
    assert (kpi["total_open_ar"] or Decimal("0")) == total
    by_state = jobs.receivables.aging_by_state(aging, t.ecl_matrix)
    per_bucket = {r["aging_bucket"]: r["s"] for r in by_state.groupBy("aging_bucket").agg(F.sum("open_amount").alias("s")).collect()}
    assert per_bucket == {r["aging_bucket"]: r["open_amount"] for r in summary.collect()}


def test_evidence_totals_equal_match(spark, folder):
    t = tables(spark, folder)
    exc = jobs.exceptions(t)
    ev = review.evidence_trace(exc, t.order_items, t.order_headers, t.carrier_bill)
    zero = Decimal("0.00")
    matched = {(r["order_id"], r["seller_id"]): r for r in exc.collect() if r["order_id"] and r["seller_id"]}
    for r in ev.collect():
        key = (r["order_id"], r["seller_id"])
        if key in matched:
            m = matched[key]
            assert r["sor_freight"] == (m["sor_freight"] or zero)
            assert r["billed_total"] == (m["billed_total"] or zero)
            assert r["billed_unit"] == (m["billed_unit"] or zero)
            assert r["n_bill_lines"] == (m["bill_line_count"] or 0)


def test_review_from_match_equals_document_trace(spark, folder):
    t = tables(spark, folder)
    from_match = jobs.review_frame(t).select(*review.REVIEW_COLUMNS)
    traced = review.exception_review(jobs.exceptions(t), t.order_items, t.order_headers, t.carrier_bill, t.rate_card)
    assert sorted(from_match.collect(), key=str) == sorted(traced.collect(), key=str)


def test_review_totals(spark, folder):
    t = tables(spark, folder)
    rv = jobs.review_frame(t)
    assert _sum(review.review_summary(rv), "n") == jobs.exceptions(t).count()
    claims = _sum(review.carrier_recovery_claims(rv), "claim_amount")
    assert claims == review.recoverable_amount(rv).first()["recoverable_amount"]


def test_duplicate_and_phantom_laws(spark, folder):
    t = tables(spark, folder)
    dup = bills.duplicate_bill_lines(t.carrier_bill)
    rollup = jobs.rollup(t).where(
        F.col("order_id").isNotNull() & F.col("seller_id").isNotNull() & (F.col("bill_line_count") > 1)
    )
    per_key = dup.groupBy("order_id", "seller_id").agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("billed_freight"), F.lit(0)).alias("amt")
    )
    joined = rollup.join(per_key, ["order_id", "seller_id"], "left").collect()
    for r in joined:
        assert r["n"] == r["bill_line_count"] - 1
        expected = (r["billed_total"] or Decimal("0")) - (r["billed_unit"] or Decimal("0"))
        assert Decimal(r["amt"] or 0) == expected
    phantom = bills.phantom_bill_lines(t.carrier_bill, t.order_items, t.order_headers)
    summary = {r["recon_status"]: r for r in recon.recon_summary(jobs.match(t)).collect()}
    missing = summary.get("MISSING_ORDER")
    assert _sum(phantom, "billed_freight") == (missing["total_billed"] if missing else Decimal("0"))


def test_tolerance_laws(spark, folder):
    t = tables(spark, folder)
    rows = recon.tolerance_sensitivity(jobs.accrual(t), jobs.rollup(t)).collect()
    by_tol = {}
    for r in rows:
        by_tol.setdefault(r["tolerance"], {})[r["recon_status"]] = r["n_records"]
    counts = [sum(v.values()) for v in by_tol.values()]
    assert len(set(counts)) == 1
    flagged = [by_tol[k].get("OVERBILLED", 0) + by_tol[k].get("UNDERBILLED", 0) for k in sorted(by_tol)]
    assert flagged == sorted(flagged, reverse=True)
    fixed = {s for s in by_tol[min(by_tol)]} - {"OVERBILLED", "UNDERBILLED", "MATCH"}
    for s in fixed:
        assert len({by_tol[k].get(s, 0) for k in by_tol}) == 1
