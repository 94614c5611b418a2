"""Hand-worked aging, KPI and invoicing cases on small rows built here.

Terms are 20 days and the snapshot is 2018-09-01 (the latest invoice date).
Boundary invoices sit at 0, 30, 31, 60, 61, 90 and 91 days past due, and the
trailing year excludes rows exactly 365 days back. The ledger rows are made
up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from settlekit.operators import invoicing, receivables
from settlekit.schemas import TABLES

D = Decimal
d = dt.date

LEDGER = [
    ("i01", "c1", "SP", d(2018, 9, 1), 20, d(2018, 9, 21), D("1000.00"), None, None),
    ("i02", "c1", "SP", d(2018, 8, 12), 20, d(2018, 9, 1), D("200.00"), None, None),
    ("i03", "c1", "SP", d(2018, 7, 13), 20, d(2018, 8, 2), D("100.00"), None, None),
    ("i04", "c1", "SP", d(2018, 7, 12), 20, d(2018, 8, 1), D("100.00"), None, None),
    ("i05", "c2", "sp", d(2018, 6, 13), 20, d(2018, 7, 3), D("100.00"), None, None),
    ("i06", "c2", "sp", d(2018, 6, 12), 20, d(2018, 7, 2), D("100.00"), None, None),
    ("i07", "c2", "sp", d(2018, 5, 14), 20, d(2018, 6, 3), D("100.00"), None, None),
    ("i08", "c2", "sp", d(2018, 5, 13), 20, d(2018, 6, 2), D("50.00"), None, d(2018, 10, 30)),
    ("i09", "c1", "SP", d(2018, 7, 1), 20, d(2018, 7, 21), D("300.00"), d(2018, 9, 1), None),
    ("i10", "c2", "sp", d(2018, 7, 1), 20, d(2018, 7, 21), D("400.00"), d(2018, 9, 2), None),
    ("i11", "c2", "sp", d(2018, 3, 15), 20, d(2018, 4, 4), D("70.00"), None, d(2018, 9, 1)),
    ("i12", "c1", "SP", d(2017, 9, 1), 20, d(2017, 9, 21), D("500.00"), d(2017, 9, 20), None),
    ("i13", "c1", "SP", d(2017, 3, 15), 20, d(2017, 4, 4), D("60.00"), None, d(2017, 9, 1)),
]
ECL = [("Current", D("0.009")), ("1-30", D("0.009")), ("31-60", D("0.156")), ("61-90", D("0.442")), ("90+", D("1.000"))]


@pytest.fixture(scope="module")
def ledger(spark):
    return spark.createDataFrame(LEDGER, TABLES["ar_invoices"])


@pytest.fixture(scope="module")
def ecl(spark):
    return spark.createDataFrame(ECL, TABLES["ecl_matrix"])


def _aging(ledger):
    return receivables.ar_aging(ledger, receivables.ar_snapshot_date(ledger))


def test_buckets_at_boundaries(ledger):
    rows = {r["invoice_id"]: (r["days_past_due"], r["aging_bucket"]) for r in _aging(ledger).collect()}
    assert rows == {
        "i01": (-20, "Current"),
        "i02": (0, "1-30"),
        "i03": (30, "1-30"),
        "i04": (31, "31-60"),
        "i05": (60, "31-60"),
        "i06": (61, "61-90"),
        "i07": (90, "61-90"),
        "i08": (91, "90+"),
        "i10": (42, "31-60"),
    }


def test_summary_and_kpi(ledger, ecl):
    aging = _aging(ledger)
    summary = receivables.ar_aging_summary(aging, ecl).collect()
    assert [r["aging_bucket"] for r in summary] == ["Current", "1-30", "31-60", "61-90", "90+"]
    assert [str(r["open_amount"]) for r in summary] == ["1000.00", "300.00", "600.00", "200.00", "50.00"]
    assert [str(r["ecl_provision"]) for r in summary] == ["9.00", "2.70", "93.60", "88.40", "50.00"]
    kpi = receivables.ar_kpi(receivables.ar_aging_summary(aging, ecl), ledger, receivables.ar_snapshot_date(ledger)).first()
    assert str(kpi["total_open_ar"]) == "2150.00"
    assert str(kpi["total_ecl_provision"]) == "243.70"
    assert str(kpi["weighted_ecl_rate_pct"]) == "11.33"
    assert str(kpi["credit_sales_365d"]) == "2520.00"
    assert str(kpi["dso_days"]) == "311.4"
    assert str(kpi["written_off_365d"]) == "70.00"


def test_bad_debt_and_clients(ledger):
    aging = _aging(ledger)
    assert [r["invoice_id"] for r in receivables.bad_debt_candidates(aging).collect()] == ["i08"]
    clients = {r["client_id"]: r for r in receivables.ar_by_client(aging).collect()}
    assert (str(clients["c1"]["open_ar"]), clients["c1"]["open_invoices"], str(clients["c1"]["pct_90plus"])) == (
        "1400.00", 4, "0.0")
    assert (str(clients["c2"]["open_ar"]), clients["c2"]["open_invoices"], str(clients["c2"]["pct_90plus"])) == (
        "750.00", 5, "6.7")
    work = receivables.collections_worklist(aging).collect()
    assert work[0]["client_id"] == "c2" and work[0]["worst_bucket"] == "90+"


def test_nothing_open(spark, ecl):
    paid_on_snapshot = ("i20", "c1", "SP", d(2018, 7, 1), 20, d(2018, 7, 21), D("300.00"), d(2018, 7, 1), None)
    closed = spark.createDataFrame([paid_on_snapshot], TABLES["ar_invoices"])
    aging = _aging(closed)
    summary = receivables.ar_aging_summary(aging, ecl)
    assert summary.count() == 0
    kpi = receivables.ar_kpi(summary, closed, receivables.ar_snapshot_date(closed)).first()
    assert kpi["total_open_ar"] is None and kpi["dso_days"] is None and kpi["weighted_ecl_rate_pct"] is None


def test_series_last_row_equals_kpi(ledger, ecl):
    series = receivables.monthly_ar_kpi_series(ledger, ecl).collect()
    last = series[-1]
    assert last["as_of_date"] == d(2018, 9, 1)
    assert str(last["total_open_ar"]) == "2150.00" and str(last["dso_days"]) == "311.4"
    assert [r["as_of_date"] for r in series][0] == d(2017, 3, 1)


def test_roll_rates_sum_to_one(ledger):
    rates = receivables.aging_roll_rates(ledger).collect()
    by_bucket = {}
    for r in rates:
        by_bucket[r["from_bucket"]] = by_bucket.get(r["from_bucket"], 0.0) + r["roll_rate"]
    assert all(abs(v - 1.0) < 1e-9 for v in by_bucket.values())


def _facts(spark, rows):
    schema = (
        "order_id string, seller_id string, sor_freight decimal(18,2), gmv decimal(18,2), n_items bigint, "
        "order_status string, order_purchase_timestamp timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, seller_state string"
    )
    return spark.createDataFrame(rows, schema)


def test_monthly_invoice_amount_and_date(spark):
    rate_card = spark.createDataFrame([("commission_rate", D("0.12"), "n")], TABLES["rate_card"])
    facts = _facts(
        spark,
        [
            ("a", "s", D("10.00"), D("100.00"), 1, "delivered", dt.datetime(2018, 1, 1, 0, 0, 0), None, "SP"),
            ("b", "s", D("5.00"), D("50.00"), 1, "delivered", dt.datetime(2018, 1, 31, 23, 59, 59), None, "SP"),
            ("c", "s", D("9.00"), D("9.00"), 1, "shipped", dt.datetime(2018, 1, 5), None, "SP"),
            ("d", "s", D("9.00"), D("9.00"), 1, "delivered", None, None, "SP"),
            ("e", "t", D("9.00"), D("9.00"), 1, "delivered", dt.datetime(2018, 1, 5), None, None),
        ],
    )
    sellers = spark.createDataFrame([("s", "SP"), ("t", None)], "seller_id string, seller_state string")
    rows = invoicing.monthly_invoices(facts.drop("seller_state"), rate_card, sellers).collect()
    assert len(rows) == 1
    assert str(rows[0]["invoice_amount"]) == "33.00" and rows[0]["invoice_date"] == d(2018, 2, 1)


def test_credit_terms_quantiles_over_invoice_rows(spark):
    schema = (
        "seller_id string, seller_state string, ym date, freight decimal(18,2), gmv decimal(18,2), "
        "n_orders bigint, invoice_amount decimal(18,2), invoice_date date"
    )
    rows = [
        ("a", "SP", d(2018, 1, 1), D("1"), D("1"), 1, D("3.00"), d(2018, 2, 1)),
        ("a", "SP", d(2018, 2, 1), D("1"), D("1"), 1, D("3.00"), d(2018, 3, 1)),
        ("a", "SP", d(2018, 3, 1), D("1"), D("1"), 1, D("4.00"), d(2018, 4, 1)),
        ("b", "SP", d(2018, 1, 1), D("1"), D("1"), 1, D("40.00"), d(2018, 2, 1)),
        ("c", "RJ", d(2018, 1, 1), D("1"), D("1"), 1, D("100.00"), d(2018, 2, 1)),
    ]
    invoices = spark.createDataFrame(rows, schema)
    terms = {(r["seller_id"], r["ym"]): r["credit_terms_days"] for r in invoicing.credit_terms(invoices).collect()}
    assert sorted(terms.values()) == [35, 35, 35, 35, 50]
    assert terms[("c", d(2018, 1, 1))] == 50
    approx = {(r["seller_id"], r["ym"]): r["credit_terms_days"] for r in invoicing.approx_credit_terms(invoices).collect()}
    assert approx[("c", d(2018, 1, 1))] == 50
