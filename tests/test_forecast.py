"""The cash forecast against payments that came after the snapshot."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from settlekit.operators import forecast, receivables
from settlekit.plans import jobs
from settlekit.sources.tables import tables


def test_forecast_is_near_later_payments(spark, sf001):
    ledger = tables(spark, sf001).ar_invoices
    as_of = receivables.ar_snapshot_date(ledger).first()["as_of_date"]
    found = sorted(jobs.cash_collection_forecast_job(spark, sf001).collect())
    assert [r["week_start"] for r in found] == [as_of + dt.timedelta(days=1 + 7 * i) for i in range(13)]
    week = F.floor((F.datediff("paid_date", F.lit(as_of)) - 1) / 7).cast("int")
    later = (
        jobs.aging(tables(spark, sf001)).where(F.col("paid_date") > F.lit(as_of)).groupBy(week.alias("week"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("invoice_amount").cast("double").alias("cash")).collect()
    )
    paid = {r["week"]: r["n"] for r in later if r["week"] < 13}
    cash = sum(r["cash"] for r in later if r["week"] < 13)
    total = sum(paid.values())
    assert abs(sum(r["expected_payments"] for r in found) - total) <= 0.15 * total
    assert abs(sum(r["expected_cash"] for r in found) - cash) <= 0.15 * cash
    assert sum(abs(r["expected_payments"] - paid.get(i, 0)) for i, r in enumerate(found)) <= 0.4 * total


def test_later_dates_are_unknown_and_an_unpaid_ledger_gives_zeros(spark, sf0001):
    ledger = tables(spark, sf0001).ar_invoices
    snap = receivables.ar_snapshot_date(ledger)
    as_of = F.lit(snap.first()["as_of_date"])
    blind = ledger.withColumns({c: F.when(F.col(c) <= as_of, F.col(c)) for c in ("paid_date", "writeoff_date")})
    rounded = lambda rows: sorted((r[0], round(r[1], 6), round(r[2], 4)) for r in rows.collect())
    assert rounded(forecast.cash_collection_forecast(ledger, snap)) == rounded(forecast.cash_collection_forecast(blind, snap))
    unpaid = ledger.withColumns({c: F.lit(None).cast("date") for c in ("paid_date", "writeoff_date")})
    rows = forecast.cash_collection_forecast(unpaid, snap).collect()
    assert len(rows) == 13 and all(r["expected_payments"] == 0 for r in rows)
