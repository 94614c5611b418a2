"""Report runs: saved reports equal the jobs, reruns publish whole sets, empty inputs write nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from settlekit.plans import jobs, runs
from settlekit.sources.reports import raw_table_ingest
from settlekit.sources.tables import tables

ORDERED = {"recon_summary", "recon_exceptions", "ar_aging_summary", "bad_debt_candidates", "ar_by_client"}


def test_settlement_run_saves_each_report(spark, sf0001, scratch):
    counts = {r["report"]: r["n_rows"] for r in runs.settlement_report_run(spark, sf0001, scratch).collect()}
    assert set(counts) == set(runs.SETTLEMENT_REPORTS)
    first = runs.latest_run(spark, scratch)
    expected = runs.settlement_reports(spark, sf0001)
    for name, df in expected.items():
        saved = runs.read_report(spark, scratch, name)
        assert saved.count() == counts[name]
        assert saved.columns == df.columns
        if name in ORDERED:
            keys = [c for c in df.columns if c in ("recon_status", "order_id", "seller_id", "aging_bucket", "invoice_id", "client_id")]
            assert [tuple(r[k] for k in keys) for r in saved.collect()] == [tuple(r[k] for k in keys) for r in df.collect()]
        else:
            assert sorted(saved.collect(), key=str) == sorted(df.collect(), key=str)
    again = {r["report"]: r["n_rows"] for r in runs.settlement_report_run(spark, sf0001, scratch).collect()}
    assert again == counts and runs.latest_run(spark, scratch) > first


def test_review_run_matches_review_job(spark, sf0001, scratch):
    runs.settlement_report_run(spark, sf0001, f"{scratch}/reports")
    reviewed = runs.exception_review_run(spark, sf0001, f"{scratch}/review", f"{scratch}/reports")
    job = jobs.exception_review_job(spark, sf0001)
    assert sorted(reviewed.collect(), key=str) == sorted(job.collect(), key=str)
    memos = runs.read_report(spark, f"{scratch}/review", "audit_memos")
    assert memos.count() == min(25, job.count())


def test_review_run_with_no_exceptions_writes_nothing(spark, sf0001, scratch):
    t = tables(spark, sf0001)
    # A bill that agrees with every delivered key: built here from the accrual, so no exception can arise.
    accrual = (
        jobs.accrual(t)
        .where("is_delivered")
        .where(F.col("sor_freight").isNotNull() & F.col("order_id").isNotNull() & F.col("seller_id").isNotNull())
    )
    keys = accrual.select("order_id", "seller_id")
    folder = f"{scratch}/tables"
    for name in ("order_items", "order_headers", "sellers", "ar_invoices", "rate_card", "ecl_matrix"):
        frame = t.get(name)
        if name in ("order_items",):
            frame = frame.join(keys, ["order_id", "seller_id"], "left_semi")
        if name == "order_headers":
            frame = frame.join(keys.select("order_id").distinct(), "order_id", "left_semi")
        frame.write.parquet(f"{folder}/{name}.parquet")
    bill = accrual.select(
        F.concat(F.lit("B"), F.col("order_id"), F.col("seller_id")).alias("bill_line_id"),
        "order_id", "seller_id", F.col("sor_freight").alias("billed_freight"), F.lit("CR01").alias("carrier_id"),
        F.lit("2018-10-31").cast("date").alias("bill_date"), F.lit("2018-11-01 00:00:00").cast("timestamp_ntz").alias("received_at"),
        F.lit(None).cast("string").alias("service_desc"),
    )
    bill.write.parquet(f"{folder}/carrier_bill.parquet")
    runs.settlement_report_run(spark, folder, f"{scratch}/reports")
    assert runs.read_report(spark, f"{scratch}/reports", "recon_exceptions").count() == 0
    reviewed = runs.exception_review_run(spark, folder, f"{scratch}/review", f"{scratch}/reports")
    assert reviewed.count() == 0
    assert not os.path.exists(f"{scratch}/review")


def test_scoring_run_reads_the_tables_for_no_single_report(spark, sf0001, scratch, monkeypatch):
    published, publish = {}, runs.publish
    monkeypatch.setattr(runs, "publish", lambda s, out, reports: published.update(reports) or publish(s, out, reports))
    got = runs.reconciliation_scoring_run(spark, sf0001, scratch)
    assert set(published) == {"recall_by_type", "recall_overall"}
    assert not any(report.inputFiles() for report in published.values())
    assert got.collect() == jobs.recall_by_type_job(spark, sf0001).collect()
    assert runs.read_report(spark, scratch, "recall_overall").collect() == jobs.recall_overall_job(spark, sf0001).collect()


def test_ingest_names_the_table_missing_a_column(spark, sf0001, scratch):
    t = tables(spark, sf0001)
    folder = f"{scratch}/raw"
    for name in ("order_items", "order_headers", "carrier_bill", "ar_invoices", "rate_card", "ecl_matrix"):
        t.get(name).write.parquet(f"{folder}/{name}.parquet")
    t.get("sellers").drop("seller_state").write.parquet(f"{folder}/sellers.parquet")
    with pytest.raises(ValueError, match="sellers"):
        raw_table_ingest(spark, folder, f"{scratch}/landed")


def test_ingest_counts_add_up(spark, sf0001, scratch):
    counts = raw_table_ingest(spark, sf0001, f"{scratch}/landed").collect()
    for r in counts:
        assert r["n_read"] == r["n_valid"] + r["n_quarantined"]
        assert r["n_read"] == tables(spark, sf0001).get(r["table_name"]).count()
    quarantined = spark.read.parquet(f"{scratch}/landed/carrier_bill").where("ingest_status = 'quarantined'")
    assert quarantined.where(F.col("quarantine_reason").isNull()).count() == 0
