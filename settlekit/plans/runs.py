"""Scheduled runs that read the tables, compute a set of reports and publish them.

Publishing is commit-last: a run writes every report into its own folder
``<out>/runs/<run_id>/<report>`` and only then appends one commit record per
report to ``<out>/commits``. Readers resolve the latest committed run, so a
run that fails half way never replaces a complete set of reports, and a
rerun publishes a complete new set in one step.

Inputs shared by several reports (the match, the ledger) are checkpointed
once into the shared checkpoint folder, so every report of a run comes from
one consistent read of the inputs and no report recomputes the match.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators import controls, payments, receivables, recon, review
from settlekit.plans import jobs
from settlekit.session import checkpoint_root, work_dir
from settlekit.sources.delimited import load_table
from settlekit.sources.reports import counts_frame, export_reports
from settlekit.sources.tables import read_if_present, tables

SETTLEMENT_REPORTS = [
    "recon_summary",
    "recon_exceptions",
    "ar_aging_summary",
    "ar_kpi",
    "bad_debt_candidates",
    "ar_by_client",
]


def _run_id() -> str:
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def publish(spark: SparkSession, out: str, reports: Mapping[str, DataFrame], limit: int | None = None) -> DataFrame:
    """Write the reports into a new run folder, then commit it; return ``(report, n_rows)``."""
    run_id = _run_id()
    written = export_reports(reports, f"{out.rstrip('/')}/runs/{run_id}", limit=limit)
    commits = spark.createDataFrame(
        [(run_id, name, n) for name, n in written], "run_id string, report string, n_rows bigint"
    )
    commits.coalesce(1).write.mode("append").parquet(f"{out.rstrip('/')}/commits")
    return counts_frame(spark, written)


def latest_run(spark: SparkSession, out: str) -> str | None:
    """Id of the latest committed run under ``out``, or None."""
    commits = read_if_present(spark, f"{out.rstrip('/')}/commits", "run_id string, report string, n_rows bigint")
    return commits.agg(F.max("run_id").alias("r")).first()["r"] if commits is not None else None


def read_report(spark: SparkSession, out: str, report: str) -> DataFrame:
    """A report of the latest committed run, with its declared types and order."""
    run_id = latest_run(spark, out)
    if run_id is None:
        raise FileNotFoundError(f"no committed run under {out}")
    return load_table(spark, f"{out.rstrip('/')}/runs/{run_id}/{report}", report)


def settlement_reports(spark: SparkSession, source: str) -> dict[str, DataFrame]:
    """The six reports of the reconcile-and-age run, from one checkpointed read."""
    checkpoint_root(spark)
    t = tables(spark, source)
    matched = jobs.match(t).checkpoint(eager=True)
    ledger = t.ar_invoices.checkpoint(eager=True)
    snap = receivables.ar_snapshot_date(ledger)
    aging = receivables.ar_aging(ledger, snap)
    summary = receivables.ar_aging_summary(aging, t.ecl_matrix)
    return {
        "recon_summary": recon.recon_summary(matched),
        "recon_exceptions": recon.recon_exceptions(matched),
        "ar_aging_summary": summary,
        "ar_kpi": receivables.ar_kpi(summary, ledger, snap),
        "bad_debt_candidates": receivables.bad_debt_candidates(aging),
        "ar_by_client": receivables.ar_by_client(aging),
    }


def settlement_report_run(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Reconcile and age: publish the six reports under ``out``; return their row counts."""
    return publish(spark, out, settlement_reports(spark, source))


def exception_review_run(spark: SparkSession, source: str, out: str, reports: str, n_memos: int = 25) -> DataFrame:
    """Review the saved exception list of the latest settlement run under ``reports``.

    Publishes the review, memos for the ``n_memos`` largest, the summary and
    the recoverable amount under ``out`` and returns the review rows. With no
    exceptions it writes nothing and returns no rows.
    """
    t = tables(spark, source)
    saved = read_report(spark, reports, "recon_exceptions")
    if saved.isEmpty():
        return spark.createDataFrame([], schema=_review_schema())
    ev = review.evidence_totals(saved, t.order_items, t.order_headers, t.carrier_bill)
    rows = review.review_rows(ev, t.rate_card).checkpoint(eager=True)
    reviewed = review.by_impact(rows.select(*review.REVIEW_COLUMNS))
    publish(
        spark,
        out,
        {
            "exception_review": reviewed,
            "audit_memos": review.audit_memos(
                reviewed, t.order_items, t.order_headers, t.carrier_bill, t.rate_card, n=n_memos
            ),
            "review_summary": review.review_summary(rows),
            "recoverable_amount": review.recoverable_amount(rows),
        },
    )
    return read_report(spark, out, "exception_review")


def _review_schema():
    from settlekit.schemas import REPORTS

    return REPORTS["exception_review"]


def reconciliation_scoring_run(spark: SparkSession, source: str, out: str, seed: int = 42) -> DataFrame:
    """Score the match against a labelled bill; publish recall per type and overall.

    The labelled bill is written first; the match then reads it back without
    the label column, so the label cannot leak into the statuses. Labels and
    statuses are paired once; both reports come from the counts.
    """
    t = tables(spark, source)
    bill_path = f"{out.rstrip('/')}/labelled_bill"
    jobs.labelled_bill(t, seed).write.mode("overwrite").parquet(bill_path)
    stored = spark.read.parquet(bill_path)
    matched = jobs.match(t, controls.match_input(stored)).checkpoint(eager=True)
    truth = controls.truth_labels(stored, jobs.accrual(t))
    counts = controls.statuses_by_label(truth, matched).checkpoint(eager=True)
    publish(
        spark,
        out,
        {"recall_by_type": controls.recall_by_type(counts), "recall_overall": controls.recall_overall(counts)},
    )
    return read_report(spark, out, "recall_by_type")


def carrier_payment_run(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Write the payment proposal per bill line and its totals per carrier; return the proposal."""
    t = tables(spark, source)
    base = f"{out.rstrip('/')}/{_run_id()}"
    payments.carrier_payment_lines(t.order_items, t.order_headers, t.carrier_bill, t.rate_card).write.parquet(
        f"{base}/payment_lines"
    )
    proposal = spark.read.parquet(f"{base}/payment_lines")
    payments.carrier_payment_totals(proposal).write.parquet(f"{base}/carrier_totals")
    return proposal


# -- jobs of (session, folder) ------------------------------------------------


def settlement_report_run_job(spark: SparkSession, path: str) -> DataFrame:
    return settlement_report_run(spark, path, work_dir(spark, "settlement_reports"))


def exception_review_run_job(spark: SparkSession, path: str) -> DataFrame:
    reports = work_dir(spark, "settlement_reports")
    settlement_report_run(spark, path, reports)
    return exception_review_run(spark, path, work_dir(spark, "exception_review"), reports)


def carrier_payment_run_job(spark: SparkSession, path: str) -> DataFrame:
    return carrier_payment_run(spark, path, work_dir(spark, "carrier_payments"))


def reconciliation_scoring_run_job(spark: SparkSession, path: str) -> DataFrame:
    return reconciliation_scoring_run(spark, path, work_dir(spark, "recall_report"))


def export_reports_job(spark: SparkSession, path: str, limit: int | None = None) -> DataFrame:
    """Write the six settlement reports as delimited text; return rows written per report."""
    written = export_reports(settlement_reports(spark, path), work_dir(spark, "exported"), limit=limit)
    return counts_frame(spark, written)


# -- billing inputs -------------------------------------------------------------


def build_ledger(spark: SparkSession, source: str, settle) -> DataFrame:
    """Invoice the delivered orders, apply credit terms, and number the ledger.

    ``settle`` maps the termed invoices to their settlements
    (``seller_id, invoice_date, paid_date, writeoff_date``).
    """
    from settlekit.operators import invoicing

    termed = jobs.termed_invoices(tables(spark, source)).checkpoint(eager=True)
    return invoicing.invoice_ledger(termed, settle(termed))


def billing_data_build_run(spark: SparkSession, source: str, out: str, settle, seed: int = 42) -> DataFrame:
    """Write the labelled carrier bill, the invoice ledger and the policy tables; return the ledger.

    The labelled bill keeps its label column for scoring; the match reads it
    through :func:`settlekit.operators.controls.match_input`, which drops it.
    """
    from settlekit.operators.policy import policy_tables

    base = out.rstrip("/")
    jobs.labelled_bill(tables(spark, source), seed).write.mode("overwrite").parquet(f"{base}/carrier_bill")
    build_ledger(spark, source, settle).write.mode("overwrite").parquet(f"{base}/ar_invoices")
    rate_card, ecl = policy_tables(spark)
    rate_card.coalesce(1).write.mode("overwrite").parquet(f"{base}/rate_card")
    ecl.coalesce(1).write.mode("overwrite").parquet(f"{base}/ecl_matrix")
    return spark.read.parquet(f"{base}/ar_invoices").orderBy("invoice_date", "invoice_id")


def invoice_to_aging_chain(spark: SparkSession, source: str, out: str, settle) -> DataFrame:
    """Build and write the ledger, then age it with the ECL matrix at its own snapshot."""
    target = f"{out.rstrip('/')}/ar_invoices"
    build_ledger(spark, source, settle).write.mode("overwrite").parquet(target)
    ledger = spark.read.parquet(target)
    snap = receivables.ar_snapshot_date(ledger)
    aging = receivables.ar_aging(ledger, snap)
    return receivables.ar_aging_summary(aging, tables(spark, source).ecl_matrix)
