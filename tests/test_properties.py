"""Jobs whose output is approximate, sampled or learned, checked against exact or brute-force answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from settlekit.operators import bills, controls, invoicing, scoring
from settlekit.plans import jobs
from settlekit.sources.tables import tables


def test_approx_keys_within_band(spark, sf001):
    bill = tables(spark, sf001).carrier_bill
    got = {r["carrier_id"]: (r["n_lines"], r["approx_keys"]) for r in bills.approx_keys_per_carrier(bill).collect()}
    exact = {
        r["carrier_id"]: (r["n_lines"], r["keys"])
        for r in bill.groupBy("carrier_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_distinct(F.when(F.col("order_id").isNotNull() & F.col("seller_id").isNotNull(),
                                    F.struct("order_id", "seller_id"))).alias("keys"),
        )
        .collect()
    }
    assert got.keys() == exact.keys()
    for carrier, (n, keys) in exact.items():
        assert got[carrier][0] == n
        if keys < 1000:
            assert got[carrier][1] == keys
        else:
            assert abs(got[carrier][1] - keys) <= 0.05 * keys


def test_approx_percentiles_within_rank_band(spark, sf001):
    bill = tables(spark, sf001).carrier_bill
    got = {r["carrier_id"]: r for r in bills.approx_freight_percentiles(bill).collect()}
    values = {}
    for r in bill.where(F.col("billed_freight").isNotNull()).select("carrier_id", "billed_freight").collect():
        values.setdefault(r["carrier_id"], []).append(r["billed_freight"])
    for carrier, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[carrier]["n_values"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[carrier][col]]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1


def test_audit_sample_band_and_seed(spark, sf001):
    bill = tables(spark, sf001).carrier_bill
    sample = bills.bill_audit_sample(bill, 0.01, seed=7)
    rows = sample.collect()
    assert len({r["bill_line_id"] for r in rows}) == len(rows)
    per_carrier = {r["carrier_id"]: r["n"] for r in bill.dropDuplicates(["bill_line_id"]).groupBy("carrier_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    sampled = {}
    for r in rows:
        sampled[r["carrier_id"]] = sampled.get(r["carrier_id"], 0) + 1
    for carrier, n in per_carrier.items():
        assert abs(sampled.get(carrier, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
    again = {r["bill_line_id"] for r in bills.bill_audit_sample(bill, 0.01, seed=7).collect()}
    other = {r["bill_line_id"] for r in bills.bill_audit_sample(bill, 0.01, seed=8).collect()}
    assert again == {r["bill_line_id"] for r in rows} and other != again


def test_approx_credit_terms_only_differ_between_cuts(spark, sf001):
    t = tables(spark, sf001)
    invoices = jobs.monthly(t)
    exact = {(r["seller_id"], r["seller_state"], r["ym"]): r for r in invoicing.credit_terms(invoices).collect()}
    approx = {(r["seller_id"], r["seller_state"], r["ym"]): r for r in invoicing.approx_credit_terms(invoices).collect()}
    assert exact.keys() == approx.keys()
    totals = sorted(float(r["seller_total"]) for r in
                    invoices.join(invoices.groupBy("seller_id").agg(F.sum("invoice_amount").alias("seller_total")),
                                  "seller_id").collect())
    n = len(totals)
    differing = [k for k in exact if exact[k]["credit_terms_days"] != approx[k]["credit_terms_days"]]
    assert len(differing) <= 0.05 * n + 2


def test_labelled_bill_class_counts(spark, sf001):
    t = tables(spark, sf001)
    facts = jobs.facts(t)
    delivered = facts.where(F.col("order_status") == "delivered").count()
    others = facts.where(~F.coalesce(F.col("order_status") == "delivered", F.lit(False))).count()
    counts = {r["injected"]: r["n_lines"] for r in controls.label_counts(jobs.labelled_bill(t)).collect()}

    def within(observed, p):
        sd = math.sqrt(delivered * p * (1 - p))
        return abs(observed - delivered * p) <= 4 * sd + 1

    assert within(counts["MATCH"], 0.88)
    assert within(counts["AMOUNT_MISMATCH"], 0.06)
    assert within(counts["DUPLICATE"] / 2, 0.03)
    assert counts["NOT_DELIVERED"] == min(400, others)
    assert counts["MISSING_ORDER"] == 1200
    first = jobs.labelled_bill(t).orderBy("bill_line_id").collect()
    second = jobs.labelled_bill(t).repartition(3).orderBy("bill_line_id").collect()
    assert first == second


def test_default_score_quality(spark, sf001):
    t = tables(spark, sf001)
    scores, training = scoring.invoice_default_score(t.ar_invoices, t.sellers, jobs.aging(t), jobs.snapshot(t))
    assert scores.count() == jobs.aging(t).count()
    assert all(0.0 <= r["p_default"] <= 1.0 for r in scores.collect())
    rows = training.collect()
    labels = [r["label"] for r in rows]
    assert abs(sum(r["p_default"] for r in rows) / len(rows) - sum(labels) / len(rows)) <= 0.02
    held = [r for r in rows if r["held_out"]]
    pos = [r["p_default"] for r in held if r["label"] == 1.0]
    neg = [r["p_default"] for r in held if r["label"] == 0.0]
    if len(pos) >= 20 and len(neg) >= 20:
        wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
        assert wins / (len(pos) * len(neg)) >= 0.60


def test_odd_tables_run_every_job(spark):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    for job in (jobs.evidence_trace_job, jobs.audit_memos_job, jobs.data_quality_profile_job,
                jobs.monthly_ar_kpi_series_job, jobs.aging_roll_rates_job, jobs.recall_by_type_job,
                jobs.kpi_scorecard_job, jobs.approx_keys_per_carrier_job):
        job(spark, odd).write.format("noop").mode("overwrite").save()


PLANNED_JOBS = [
    name[: -len("_job")]
    for name in dir(jobs)
    if name.endswith("_job")
    and name not in ("inject_discrepancies_job", "bill_intake_dedup_job", "load_table_job", "raw_table_ingest_job")
]


@pytest.mark.parametrize("name", PLANNED_JOBS)
def test_plans_stay_in_the_jvm(spark, sf0001, name):
    job = getattr(jobs, f"{name}_job")
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan
    assert "CartesianProduct" not in plan
