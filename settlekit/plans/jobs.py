"""Jobs: read the settlement tables of a folder and run one operator chain.

Each function takes a session and the folder holding the Parquet tables
(``order_items``, ``order_headers``, ``sellers``, ``carrier_bill``,
``ar_invoices``, ``rate_card``, ``ecl_matrix``) and returns a lazy DataFrame.
Jobs that must write (labelled bills, landed tables, dedup side outputs)
take an output folder and default to a fresh folder inside the session's
checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators import (
    bills,
    breakdowns,
    cases,
    causes,
    controls,
    forecast,
    invoicing,
    lookalikes,
    losses,
    quality,
    receivables,
    recon,
    review,
    scoring,
    seller_demand,
)
from settlekit.session import work_dir
from settlekit.sources.delimited import load_table as load_delimited_table
from settlekit.sources.delimited import save_delimited
from settlekit.sources.reports import raw_table_ingest
from settlekit.sources.tables import Tables, tables


# -- shared chains -------------------------------------------------------------


def accrual(t: Tables) -> DataFrame:
    return recon.freight_accrual(t.order_items, t.order_headers)


def rollup(t: Tables, bill: DataFrame | None = None) -> DataFrame:
    source = bill if bill is not None else t.carrier_bill
    return recon.bill_rollup(source.select(*recon.KEY, "billed_freight", "carrier_id"))


def match(t: Tables, bill: DataFrame | None = None) -> DataFrame:
    """The match of ``bill`` (the carrier bill by default), pairing before the header join."""
    source = bill if bill is not None else t.carrier_bill
    return recon.reconcile(t.order_items, t.order_headers, source, t.rate_card)


def dated_match(t: Tables) -> DataFrame:
    """The match with ``first_billed``, the earliest bill date of each key's lines."""
    billed = recon.bill_rollup(t.carrier_bill, F.min("bill_date").alias("first_billed"))
    return recon.three_way_match(accrual(t), billed, t.rate_card, bill_keep=["first_billed"])


def exceptions(t: Tables) -> DataFrame:
    return recon.exception_rows(match(t))


def facts(t: Tables) -> DataFrame:
    return invoicing.order_seller_facts(t.order_items, t.order_headers, t.sellers)


def monthly(t: Tables) -> DataFrame:
    return invoicing.monthly_invoices(invoicing.order_facts(t.order_items, t.order_headers), t.rate_card, t.sellers)


def labelled_bill(t: Tables, seed: int = 42) -> DataFrame:
    return controls.inject_discrepancies(facts(t), seed=seed)


def detailed_exceptions(t: Tables) -> DataFrame:
    """Exceptions carrying the item count and header flag the review needs."""
    matched = recon.reconcile(t.order_items, t.order_headers, t.carrier_bill, t.rate_card, keep=review.MATCH_DETAIL)
    return recon.exception_rows(matched, keep=review.MATCH_DETAIL)


def review_frame(t: Tables) -> DataFrame:
    """Review rows with carrier and evidence fields (unordered), in one pass over the match."""
    return review.review_rows(review.evidence_from_match(detailed_exceptions(t)), t.rate_card)


def reviewed(t: Tables) -> DataFrame:
    return review.by_impact(review_frame(t).select(*review.REVIEW_COLUMNS))


def snapshot(t: Tables) -> DataFrame:
    return receivables.ar_snapshot_date(t.ar_invoices)


def aging(t: Tables) -> DataFrame:
    return receivables.ar_aging(t.ar_invoices, snapshot(t))


def aging_summary(t: Tables) -> DataFrame:
    return receivables.ar_aging_summary(aging(t), t.ecl_matrix)


def kpi(t: Tables) -> DataFrame:
    return receivables.ar_kpi(aging_summary(t), t.ar_invoices, snapshot(t))


def termed_invoices(t: Tables) -> DataFrame:
    return invoicing.credit_terms(monthly(t))


# -- reconciliation -----------------------------------------------------------


def freight_accrual_job(spark: SparkSession, path: str) -> DataFrame:
    return accrual(tables(spark, path))


def bill_rollup_job(spark: SparkSession, path: str) -> DataFrame:
    return rollup(tables(spark, path))


def three_way_match_job(spark: SparkSession, path: str) -> DataFrame:
    return match(tables(spark, path))


def recon_as_of_job(spark: SparkSession, path: str, day: dt.date = dt.date(2018, 6, 30)) -> DataFrame:
    t = tables(spark, path)
    return recon.recon_as_of(t.order_items, t.order_headers, t.carrier_bill, t.rate_card, day)


def recon_exceptions_job(spark: SparkSession, path: str) -> DataFrame:
    return recon.recon_exceptions(match(tables(spark, path)))


def recon_summary_job(spark: SparkSession, path: str) -> DataFrame:
    return recon.recon_summary(match(tables(spark, path)))


def duplicate_bill_lines_job(spark: SparkSession, path: str) -> DataFrame:
    return bills.duplicate_bill_lines(tables(spark, path).carrier_bill)


def phantom_bill_lines_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return bills.phantom_bill_lines(t.carrier_bill, t.order_items, t.order_headers)


def near_duplicate_bill_lines_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return lookalikes.near_duplicate_bill_lines(t.carrier_bill, t.order_items, t.rate_card)


def phantom_line_rematch_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return bills.phantom_line_rematch(t.carrier_bill, t.order_items)


def carrier_bill_cycle_times_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return bills.carrier_bill_cycle_times(t.carrier_bill, t.order_headers)


def unbilled_by_seller_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return breakdowns.unbilled_by_seller(match(t), t.order_headers, t.sellers)


def tolerance_sensitivity_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return recon.tolerance_sensitivity(accrual(t), rollup(t))


def exceptions_by_carrier_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    m = match(t)
    return breakdowns.exceptions_by_carrier(recon.exception_rows(m), m)


def exceptions_by_seller_state_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return breakdowns.exceptions_by_seller_state(exceptions(t), t.sellers)


def monthly_freight_variance_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return breakdowns.monthly_freight_variance(match(t), t.order_headers)


def late_lines_by_carrier_job(spark: SparkSession, path: str) -> DataFrame:
    return breakdowns.late_lines_by_carrier(tables(spark, path).carrier_bill)


def unbilled_accrual_aging_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return breakdowns.unbilled_accrual_aging(match(t), t.order_headers, t.carrier_bill)


def carrier_rate_drift_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return breakdowns.carrier_rate_drift(match(t), t.order_headers)


def carrier_rate_changes_job(spark: SparkSession, path: str) -> DataFrame:
    return causes.carrier_rate_changes(dated_match(tables(spark, path)))


def exception_root_causes_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return causes.exception_root_causes(match(t), t.order_headers, t.sellers)


def linked_exception_cases_job(spark: SparkSession, path: str) -> DataFrame:
    return cases.linked_exception_cases(recon.exception_rows(dated_match(tables(spark, path)), keep=["first_billed"]))


def carrier_performance_scorecard_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    rv = review_frame(t)
    return breakdowns.carrier_performance_scorecard(t.carrier_bill, match(t), rv)


# -- exception review ---------------------------------------------------------


def evidence_trace_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return review.evidence_trace(exceptions(t), t.order_items, t.order_headers, t.carrier_bill)


def exception_review_job(spark: SparkSession, path: str) -> DataFrame:
    return reviewed(tables(spark, path))


def top_exceptions_job(spark: SparkSession, path: str) -> DataFrame:
    return review.top_exceptions(reviewed(tables(spark, path)), 25)


def review_summary_job(spark: SparkSession, path: str) -> DataFrame:
    return review.review_summary(review_frame(tables(spark, path)))


def recoverable_amount_job(spark: SparkSession, path: str) -> DataFrame:
    return review.recoverable_amount(review_frame(tables(spark, path)))


def audit_memos_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return review.audit_memos(reviewed(t), t.order_items, t.order_headers, t.carrier_bill, t.rate_card, n=25)


def evidence_briefs_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return review.evidence_briefs(reviewed(t), t.order_items, t.order_headers, t.carrier_bill, t.rate_card, n=25)


def carrier_recovery_claims_job(spark: SparkSession, path: str) -> DataFrame:
    return review.carrier_recovery_claims(review_frame(tables(spark, path)))


def seller_settlement_scorecard_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    rv = review_frame(t)
    return breakdowns.seller_settlement_scorecard(t.sellers, rv, rv, aging(t))


# -- invoicing ----------------------------------------------------------------


def order_seller_facts_job(spark: SparkSession, path: str) -> DataFrame:
    return facts(tables(spark, path))


def monthly_invoices_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return monthly(t)


def credit_terms_job(spark: SparkSession, path: str) -> DataFrame:
    return termed_invoices(tables(spark, path))


def approx_credit_terms_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return invoicing.approx_credit_terms(monthly(t))


def ledger_vs_facts_check_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return invoicing.ledger_vs_facts_check(t.ar_invoices, termed_invoices(t))


# -- receivables --------------------------------------------------------------


def ar_snapshot_date_job(spark: SparkSession, path: str) -> DataFrame:
    return snapshot(tables(spark, path))


def ar_aging_job(spark: SparkSession, path: str) -> DataFrame:
    return aging(tables(spark, path))


def ar_aging_summary_job(spark: SparkSession, path: str) -> DataFrame:
    return aging_summary(tables(spark, path))


def ar_kpi_job(spark: SparkSession, path: str) -> DataFrame:
    return kpi(tables(spark, path))


def bad_debt_candidates_job(spark: SparkSession, path: str) -> DataFrame:
    return receivables.bad_debt_candidates(aging(tables(spark, path)))


def ar_by_client_job(spark: SparkSession, path: str) -> DataFrame:
    return receivables.ar_by_client(aging(tables(spark, path)))


def aging_by_state_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return receivables.aging_by_state(aging(t), t.ecl_matrix)


def client_dso_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return receivables.client_dso(t.ar_invoices, aging(t), snapshot(t))


def collections_worklist_job(spark: SparkSession, path: str) -> DataFrame:
    return receivables.collections_worklist(aging(tables(spark, path)))


def monthly_ar_kpi_series_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return receivables.monthly_ar_kpi_series(t.ar_invoices, t.ecl_matrix)


def ar_rollforward_job(spark: SparkSession, path: str) -> DataFrame:
    return receivables.ar_rollforward(tables(spark, path).ar_invoices)


def seller_order_forecast_job(spark: SparkSession, path: str) -> DataFrame:
    return seller_demand.seller_order_forecast(facts(tables(spark, path)))


def provision_backtest_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return losses.provision_backtest(t.ar_invoices, t.ecl_matrix)


def lifetime_credit_loss_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return losses.lifetime_credit_loss(receivables.aging_roll_rates(t.ar_invoices), aging_summary(t), t.ecl_matrix)


def cash_collection_forecast_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return forecast.cash_collection_forecast(t.ar_invoices, snapshot(t))


def dso_by_state_series_job(spark: SparkSession, path: str) -> DataFrame:
    return receivables.dso_by_state_series(tables(spark, path).ar_invoices)


def seller_credit_limit_review_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return receivables.seller_credit_limit_review(t.ar_invoices, snapshot(t))


def aging_roll_rates_job(spark: SparkSession, path: str) -> DataFrame:
    return receivables.aging_roll_rates(tables(spark, path).ar_invoices)


def invoice_default_score_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    scores, _ = scoring.invoice_default_score(t.ar_invoices, t.sellers, aging(t), snapshot(t))
    return scores


# -- control testing ----------------------------------------------------------


def inject_discrepancies_job(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Build the labelled bill, write it as a table, and return what was written."""
    target = out or work_dir(spark, "labelled_bill")
    labelled_bill(tables(spark, path)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target)


def truth_labels_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return controls.truth_labels(labelled_bill(t), accrual(t))


def _scored_inputs(t: Tables) -> tuple[DataFrame, DataFrame]:
    """Truth labels and the match of the labelled bill; the bill is materialised once for both."""
    lb = labelled_bill(t).checkpoint(eager=True)
    m = match(t, controls.match_input(lb))
    return controls.truth_labels(lb, accrual(t)), m


def recall_by_type_job(spark: SparkSession, path: str) -> DataFrame:
    return controls.recall_by_type(*_scored_inputs(tables(spark, path)))


def recall_overall_job(spark: SparkSession, path: str) -> DataFrame:
    return controls.recall_overall(*_scored_inputs(tables(spark, path)))


def precision_by_status_job(spark: SparkSession, path: str) -> DataFrame:
    return controls.precision_by_status(*_scored_inputs(tables(spark, path)))


def label_counts_job(spark: SparkSession, path: str) -> DataFrame:
    return controls.label_counts(labelled_bill(tables(spark, path)))


def labelled_bill_recon_summary_job(spark: SparkSession, path: str) -> DataFrame:
    """The flagship check: a bill built with known errors against what is owed, by status."""
    t = tables(spark, path)
    return recon.recon_summary(match(t, controls.match_input(labelled_bill(t))))


def control_totals_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return controls.control_totals(facts(t), t.carrier_bill, t.ar_invoices)


def kpi_scorecard_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    truth, labelled_match = _scored_inputs(t)
    rv = review_frame(t)
    return controls.kpi_scorecard(
        controls.control_totals(facts(t), t.carrier_bill, t.ar_invoices),
        rv,
        review.recoverable_amount(rv),
        controls.recall_overall(truth, labelled_match),
        kpi(t),
        aging_summary(t),
    )


def data_quality_profile_job(spark: SparkSession, path: str) -> DataFrame:
    t = tables(spark, path)
    return quality.data_quality_profile(t.order_items, t.order_headers, t.sellers, t.carrier_bill, t.ar_invoices)


# -- bill lines ---------------------------------------------------------------


def approx_keys_per_carrier_job(spark: SparkSession, path: str) -> DataFrame:
    return bills.approx_keys_per_carrier(tables(spark, path).carrier_bill)


def approx_freight_percentiles_job(spark: SparkSession, path: str) -> DataFrame:
    return bills.approx_freight_percentiles(tables(spark, path).carrier_bill)


def bill_audit_sample_job(spark: SparkSession, path: str) -> DataFrame:
    return bills.bill_audit_sample(tables(spark, path).carrier_bill, fraction=0.01, seed=7)


def bill_intake_dedup_job(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write deduplicated lines and conflicting ids to ``out``; return the lines written."""
    target = out or work_dir(spark, "bill_intake")
    lines, conflicts = bills.bill_intake_dedup(tables(spark, path).carrier_bill)
    lines.write.mode("overwrite").parquet(f"{target}/lines")
    conflicts.write.mode("overwrite").parquet(f"{target}/conflicts")
    return spark.read.parquet(f"{target}/lines")


# -- sources ------------------------------------------------------------------


def load_table_job(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Save ``carrier_bill`` as delimited text, then load it back with its declared types."""
    target = out or work_dir(spark, "carrier_bill_text")
    save_delimited(tables(spark, path).carrier_bill, target, keep_order=False)
    return load_delimited_table(spark, target, "carrier_bill")


def raw_table_ingest_job(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    return raw_table_ingest(spark, path, out or work_dir(spark, "landed"))
