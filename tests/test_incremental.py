"""Persisted tables: whatever changed since the last merge, the table equals a full recompute."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from settlekit.operators import history, recon
from settlekit.plans import incremental, jobs, runs
from settlekit.schemas import TABLES
from settlekit.sources.tables import tables


def _rows(df):
    return sorted(df.collect(), key=str)


def test_merge_up_to_a_day_and_on(spark, sf0001, scratch):
    t = tables(spark, sf0001)
    for day in ("2017-09-30", "2018-03-15"):
        got = incremental.run_incremental_recon(spark, sf0001, f"{scratch}/table", until=day)
        upto = t.carrier_bill.where(F.to_date("received_at") <= F.lit(day).cast("date"))
        assert _rows(got) == _rows(recon.reconcile(t.order_items, t.order_headers, upto, t.rate_card))
    got = incremental.run_incremental_recon(spark, sf0001, f"{scratch}/table")
    assert _rows(got) == _rows(jobs.three_way_match_job(spark, sf0001))
    done = incremental.Snapshots(spark, f"{scratch}/table").last()
    again = incremental.run_incremental_recon(spark, sf0001, f"{scratch}/table")
    assert incremental.Snapshots(spark, f"{scratch}/table").last() == done and done[0] == 3
    assert _rows(again) == _rows(got)


def test_a_stopped_merge_leaves_no_trace(spark, sf0001, scratch, monkeypatch):
    folder = f"{scratch}/table"
    incremental.run_incremental_recon(spark, sf0001, folder, until="2018-01-31")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(incremental.Snapshots, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            incremental.run_incremental_recon(spark, sf0001, folder, until="2018-02-28")
    assert incremental.Snapshots(spark, folder).last()[0] == 1
    assert _rows(incremental.run_incremental_recon(spark, sf0001, folder)) == _rows(jobs.three_way_match_job(spark, sf0001))


def test_a_replaced_line_of_a_merged_day(spark, sf0001, scratch):
    t = tables(spark, sf0001)
    matched = jobs.three_way_match_job(spark, sf0001).where("recon_status = 'MATCH'").orderBy("order_id", "seller_id")
    one, other = matched.select("order_id", "seller_id").limit(2).collect()
    moved = (F.col("order_id") == one.order_id) & (F.col("seller_id") == one.seller_id)
    swapped = t.carrier_bill.withColumns(
        {k: F.when(moved, F.lit(other[k])).otherwise(F.col(k)) for k in ("order_id", "seller_id")}
    )
    for name in ("order_items", "order_headers", "rate_card"):
        t.get(name).write.parquet(f"{scratch}/after/{name}.parquet")
    swapped.write.parquet(f"{scratch}/after/carrier_bill.parquet")
    incremental.run_incremental_recon(spark, sf0001, f"{scratch}/table")
    got = incremental.run_incremental_recon(spark, f"{scratch}/after", f"{scratch}/table")
    assert _rows(got) == _rows(jobs.three_way_match_job(spark, f"{scratch}/after"))
    status = {(r.order_id, r.seller_id): r.recon_status for r in got.collect()}
    assert status[other.order_id, other.seller_id] == "DUPLICATE" and status[one.order_id, one.seller_id] == "NOT_BILLED"


def test_history_agrees_with_the_match_of_past_days(spark, sf0001, scratch):
    t = tables(spark, sf0001)
    incremental.run_incremental_recon(spark, sf0001, scratch, until="2018-01-31")
    history = incremental.run_recon_history(spark, sf0001, scratch)
    columns = ["order_id", "seller_id", "recon_status"]
    active = lambda matched: _rows(matched.where("recon_status <> 'NO_ACTIVITY'").select(*columns))
    for day in (dt.date(2017, 3, 31), dt.date(2018, 1, 17), dt.date(2018, 7, 1)):
        on_day = history.where((F.col("valid_from") <= day) & (F.coalesce(F.col("valid_to") >= day, F.lit(True))))
        assert _rows(on_day.select(*columns)) == active(
            recon.recon_as_of(t.order_items, t.order_headers, t.carrier_bill, t.rate_card, day)
        )
    assert _rows(history.where("valid_to IS NULL").select(*columns)) == active(jobs.three_way_match_job(spark, sf0001))
    assert history.where("valid_to < valid_from").isEmpty()


def test_history_comes_from_what_the_match_keeps(spark, sf0001, scratch, monkeypatch):
    found, follow = [], history.status_history
    monkeypatch.setattr(history, "status_history", lambda *given: found.append(follow(*given)) or found[-1])
    incremental.run_recon_history(spark, sf0001, scratch)
    files = found[0].inputFiles()
    assert {f.split("/")[-2] for f in files} == {"accrual", "rollups", os.path.basename(sf0001)}
    assert not [f for f in files if "/order_items" in f or "/order_headers" in f]
    assert found[0]._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


def test_history_of_odd_rows(spark, scratch):
    # Orders and bill lines made up for the test: missing ids, no header, a header twice, lines on the same day.
    at = lambda day: dt.datetime(2018, 3, day, 10)
    header = lambda order, status, bought, came: (order, "c1", status, at(bought), None, None, came and at(came), at(28))
    item = lambda order, seller: (order, 1, "p1", seller, at(1), Decimal("9.00"), Decimal("5.00"))
    line = lambda n, order, seller, day: (f"L{n}", order, seller, Decimal("5.00"), "CR01", dt.date(2018, 3, 1), at(day), None)
    rows = {
        "order_headers": [header("o1", "delivered", 1, 5), header("o1", "delivered", 1, 5), header("o2", "delivered", 2, 4)],
        "order_items": [item("o1", "s1"), item("o2", None), item(None, "s1"), item("o3", "s1")],
        "carrier_bill": [
            line(1, "o1", "s1", 3), line(2, "o1", "s1", 9), line(3, "o2", None, 6), line(4, None, "s1", 7), line(5, None, "s1", 7),
            line(6, "o3", "s1", 8),
        ],
        "rate_card": [("freight_tolerance_pct", Decimal("0.02"), "x")],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, TABLES[name]).write.parquet(f"{scratch}/in/{name}.parquet")
    march = lambda day: day and dt.date(2018, 3, day)
    expected = [
        ("o1", "s1", "NOT_DELIVERED", 3, 4), ("o1", "s1", "MATCH", 5, 8), ("o1", "s1", "DUPLICATE", 9, None),
        ("o2", None, "NOT_BILLED", 4, None), ("o2", None, "MISSING_ORDER", 6, None), (None, "s1", "MISSING_ORDER", 7, None),
        ("o3", "s1", "NOT_DELIVERED", 8, None),
    ]
    got = incremental.run_recon_history(spark, f"{scratch}/in", f"{scratch}/table").select(*history.HISTORY_COLUMNS)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((*r[:3], march(r[3]), march(r[4])) for r in expected), key=str)


def _extracts(spark):
    d = dt.date
    schema = (
        "batch_id string, invoice_id string, client_id string, client_state string, invoice_date date, "
        "credit_terms_days int, due_date date, invoice_amount decimal(18,2), paid_date date, writeoff_date date"
    )
    # Made-up ledger events for the test: issued, later paid; issued, later written off; paid before issue.
    rows = [
        ("2018-01-01", "A", "c1", "SP", d(2018, 1, 1), 20, d(2018, 1, 21), Decimal("10.00"), None, None),
        ("2018-01-25", "A", "c1", "SP", d(2018, 1, 1), 20, d(2018, 1, 21), Decimal("10.00"), d(2018, 1, 25), None),
        ("2018-01-01", "B", "c2", None, d(2018, 1, 1), 35, d(2018, 2, 5), Decimal("20.00"), None, None),
        ("2018-07-05", "B", "c2", None, d(2018, 1, 1), 35, d(2018, 2, 5), Decimal("20.00"), None, d(2018, 7, 5)),
        ("2017-12-30", "C", "c1", "SP", d(2018, 1, 1), 20, d(2018, 1, 21), Decimal("5.00"), d(2017, 12, 30), None),
        ("2018-01-01", "C", "c1", "SP", d(2018, 1, 1), 20, d(2018, 1, 21), Decimal("5.00"), None, None),
    ]
    return spark.createDataFrame(rows, schema)


def test_ledger_merge_keeps_dates(spark, scratch):
    extracts = _extracts(spark)
    whole = incremental.merge_ledger_extracts(spark, f"{scratch}/whole", extracts)
    early = incremental.merge_ledger_extracts(spark, f"{scratch}/parts", extracts.where("batch_id < '2018-01-25'"))
    assert early.where("invoice_id = 'A'").first()["paid_date"] is None
    for _ in range(2):
        assert _rows(incremental.merge_ledger_extracts(spark, f"{scratch}/parts", extracts)) == _rows(whole)
    final = {r["invoice_id"]: r for r in whole.collect()}
    assert final["A"]["paid_date"] is not None and final["B"]["writeoff_date"] is not None
    assert final["C"]["paid_date"] is not None
    assert incremental.merge_ledger_extracts(spark, f"{scratch}/none", extracts.limit(0)).isEmpty()


def test_later_lines_orders_and_deliveries_are_taken_in(spark, sf0001, scratch):
    t = tables(spark, sf0001)
    early = F.crc32(F.coalesce("bill_line_id", F.lit(""))) % 3 != 0
    orders = t.order_headers.where(F.crc32("order_id") % 10 != 0)
    undelivered = F.when(F.crc32("order_id") % 10 == 1, None).otherwise(F.col("order_delivered_customer_date"))
    before = {
        "carrier_bill": t.carrier_bill.where(early & (F.col("received_at") < "2018-06-01")),
        "order_headers": orders.withColumn("order_delivered_customer_date", undelivered),
        "order_items": t.order_items,
        "rate_card": t.rate_card,
    }
    for name, df in before.items():
        df.write.parquet(f"{scratch}/before/{name}.parquet")
    for source in (f"{scratch}/before", sf0001, sf0001):
        got = incremental.run_incremental_recon(spark, source, f"{scratch}/table")
        assert _rows(got) == _rows(jobs.three_way_match_job(spark, source))


def test_damaged_commit_log_is_an_error(spark, scratch):
    assert incremental.Snapshots(spark, f"{scratch}/none").last() == (0, "") and runs.latest_run(spark, f"{scratch}/none") is None
    os.makedirs(f"{scratch}/damaged/commits")
    # A file damaged on purpose for the test.
    with open(f"{scratch}/damaged/commits/part-0.parquet", "wb") as out:
        out.write(b"not a table")
    for read in (lambda *a: incremental.Snapshots(*a).last(), runs.latest_run):
        with pytest.raises(Exception, match="(?i)parquet|footer|read"):
            read(spark, f"{scratch}/damaged")
