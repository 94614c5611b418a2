"""Every job with reference SQL returns the same rows as that SQL on DuckDB."""

from __future__ import annotations

import pytest

from settlekit.operators import (
    causes_sql,
    controls_sql,
    invoicing_sql,
    losses_sql,
    payments_sql,
    quality_sql,
    receivables_sql,
    recon_sql,
    review_sql,
)
from settlekit.plans import jobs, runs
from tests.support import assert_same_rows, duck

CASES = {
    "freight_accrual": (jobs.freight_accrual_job, recon_sql.FREIGHT_ACCRUAL),
    "bill_rollup": (jobs.bill_rollup_job, recon_sql.BILL_ROLLUP),
    "three_way_match": (jobs.three_way_match_job, recon_sql.THREE_WAY_MATCH),
    "recon_as_of": (jobs.recon_as_of_job, recon_sql.RECON_AS_OF),
    "carrier_bill_cycle_times": (jobs.carrier_bill_cycle_times_job, recon_sql.CARRIER_BILL_CYCLE_TIMES),
    "phantom_line_rematch": (jobs.phantom_line_rematch_job, recon_sql.PHANTOM_LINE_REMATCH),
    "carrier_payment_run": (runs.carrier_payment_run_job, payments_sql.CARRIER_PAYMENT_LINES),
    "ar_rollforward": (jobs.ar_rollforward_job, receivables_sql.AR_ROLLFORWARD),
    "exception_root_causes": (jobs.exception_root_causes_job, causes_sql.EXCEPTION_ROOT_CAUSES),
    "lifetime_credit_loss": (jobs.lifetime_credit_loss_job, losses_sql.LIFETIME_CREDIT_LOSS),
    "provision_backtest": (jobs.provision_backtest_job, losses_sql.PROVISION_BACKTEST),
    "recon_exceptions": (jobs.recon_exceptions_job, recon_sql.RECON_EXCEPTIONS),
    "recon_summary": (jobs.recon_summary_job, recon_sql.RECON_SUMMARY),
    "duplicate_bill_lines": (jobs.duplicate_bill_lines_job, recon_sql.DUPLICATE_BILL_LINES),
    "phantom_bill_lines": (jobs.phantom_bill_lines_job, recon_sql.PHANTOM_BILL_LINES),
    "unbilled_by_seller": (jobs.unbilled_by_seller_job, recon_sql.UNBILLED_BY_SELLER),
    "tolerance_sensitivity": (jobs.tolerance_sensitivity_job, recon_sql.TOLERANCE_SENSITIVITY),
    "exceptions_by_carrier": (jobs.exceptions_by_carrier_job, recon_sql.EXCEPTIONS_BY_CARRIER),
    "exceptions_by_seller_state": (jobs.exceptions_by_seller_state_job, recon_sql.EXCEPTIONS_BY_SELLER_STATE),
    "monthly_freight_variance": (jobs.monthly_freight_variance_job, recon_sql.MONTHLY_FREIGHT_VARIANCE),
    "late_lines_by_carrier": (jobs.late_lines_by_carrier_job, recon_sql.LATE_LINES_BY_CARRIER),
    "carrier_rate_drift": (jobs.carrier_rate_drift_job, recon_sql.CARRIER_RATE_DRIFT),
    "unbilled_accrual_aging": (jobs.unbilled_accrual_aging_job, recon_sql.UNBILLED_ACCRUAL_AGING),
    "order_seller_facts": (jobs.order_seller_facts_job, invoicing_sql.ORDER_SELLER_FACTS),
    "monthly_invoices": (jobs.monthly_invoices_job, invoicing_sql.MONTHLY_INVOICES),
    "credit_terms": (jobs.credit_terms_job, invoicing_sql.CREDIT_TERMS),
    "ledger_vs_facts_check": (jobs.ledger_vs_facts_check_job, invoicing_sql.LEDGER_VS_FACTS_CHECK),
    "ar_snapshot_date": (jobs.ar_snapshot_date_job, receivables_sql.AR_SNAPSHOT_DATE),
    "ar_aging": (jobs.ar_aging_job, receivables_sql.AR_AGING),
    "ar_aging_summary": (jobs.ar_aging_summary_job, receivables_sql.AR_AGING_SUMMARY),
    "ar_kpi": (jobs.ar_kpi_job, receivables_sql.AR_KPI),
    "bad_debt_candidates": (jobs.bad_debt_candidates_job, receivables_sql.BAD_DEBT_CANDIDATES),
    "ar_by_client": (jobs.ar_by_client_job, receivables_sql.AR_BY_CLIENT),
    "aging_by_state": (jobs.aging_by_state_job, receivables_sql.AGING_BY_STATE),
    "client_dso": (jobs.client_dso_job, receivables_sql.CLIENT_DSO),
    "collections_worklist": (jobs.collections_worklist_job, receivables_sql.COLLECTIONS_WORKLIST),
    "monthly_ar_kpi_series": (jobs.monthly_ar_kpi_series_job, receivables_sql.MONTHLY_AR_KPI_SERIES),
    "aging_roll_rates": (jobs.aging_roll_rates_job, receivables_sql.AGING_ROLL_RATES),
    "dso_by_state_series": (jobs.dso_by_state_series_job, receivables_sql.DSO_BY_STATE_SERIES),
    "seller_credit_limit_review": (jobs.seller_credit_limit_review_job, receivables_sql.SELLER_CREDIT_LIMIT_REVIEW),
    "exception_review": (jobs.exception_review_job, review_sql.EXCEPTION_REVIEW),
    "review_summary": (jobs.review_summary_job, review_sql.REVIEW_SUMMARY),
    "recoverable_amount": (jobs.recoverable_amount_job, review_sql.RECOVERABLE_AMOUNT),
    "carrier_recovery_claims": (jobs.carrier_recovery_claims_job, review_sql.CARRIER_RECOVERY_CLAIMS),
    "seller_settlement_scorecard": (jobs.seller_settlement_scorecard_job, review_sql.SELLER_SETTLEMENT_SCORECARD),
    "carrier_performance_scorecard": (
        jobs.carrier_performance_scorecard_job,
        review_sql.CARRIER_PERFORMANCE_SCORECARD,
    ),
    "inject_discrepancies": (jobs.inject_discrepancies_job, controls_sql.INJECT_DISCREPANCIES),
    "truth_labels": (jobs.truth_labels_job, controls_sql.TRUTH_LABELS),
    "recall_by_type": (jobs.recall_by_type_job, controls_sql.RECALL_BY_TYPE),
    "recall_overall": (jobs.recall_overall_job, controls_sql.RECALL_OVERALL),
    "precision_by_status": (jobs.precision_by_status_job, controls_sql.PRECISION_BY_STATUS),
    "label_counts": (jobs.label_counts_job, controls_sql.LABEL_COUNTS),
    "labelled_bill_recon_summary": (jobs.labelled_bill_recon_summary_job, controls_sql.LABELLED_BILL_RECON_SUMMARY),
    "control_totals": (jobs.control_totals_job, controls_sql.CONTROL_TOTALS),
    "kpi_scorecard": (jobs.kpi_scorecard_job, controls_sql.KPI_SCORECARD),
    "data_quality_profile": (jobs.data_quality_profile_job, quality_sql.DATA_QUALITY_PROFILE),
    "bill_intake_dedup": (jobs.bill_intake_dedup_job, quality_sql.BILL_INTAKE_DEDUP),
    "load_table": (jobs.load_table_job, quality_sql.LOAD_TABLE),
    "bill_audit_sample": (jobs.bill_audit_sample_job, quality_sql.BILL_AUDIT_SAMPLE),
    "raw_table_ingest": (jobs.raw_table_ingest_job, quality_sql.RAW_TABLE_INGEST),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, sf001), duck(sf001), sql)


@pytest.mark.parametrize(
    "name",
    ["three_way_match", "recon_exceptions", "ar_aging_summary", "exception_review", "credit_terms",
     "duplicate_bill_lines", "late_lines_by_carrier", "unbilled_accrual_aging", "carrier_performance_scorecard",
     "dso_by_state_series", "monthly_ar_kpi_series", "aging_roll_rates", "seller_credit_limit_review",
     "carrier_rate_drift", "recon_as_of", "carrier_bill_cycle_times", "phantom_line_rematch", "carrier_payment_run",
     "ar_rollforward", "exception_root_causes", "lifetime_credit_loss", "provision_backtest"],
)
def test_odd_tables_match_reference_sql(spark, name):
    import os

    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd), duck(odd), sql)
