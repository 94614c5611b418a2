"""Order forecasts on months held out, against repeating each seller's last month."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from settlekit.operators.seller_demand import seller_order_forecast
from settlekit.plans import jobs
from settlekit.sources.tables import tables


def test_better_than_repeating_the_last_month(spark, sf001):
    facts = jobs.facts(tables(spark, sf001)).select("seller_id", "seller_state", "order_purchase_timestamp").cache()
    month = F.trunc("order_purchase_timestamp", "month")
    last = facts.agg(F.max(month)).first()[0]
    cut = F.add_months(F.lit(last), -2)
    past = facts.where(month < cut)
    counts = facts.where("seller_id IS NOT NULL").groupBy("seller_id").agg(
        F.count_if(month >= cut).alias("made"), F.count_if(month == F.add_months(cut, -1)).alias("repeated")
    )
    forecast = seller_order_forecast(past).groupBy("seller_id").agg(F.sum("expected_orders").alias("expected"))
    errors = forecast.join(counts, "seller_id").agg(
        F.sum(F.abs(F.col("expected") - F.col("made"))).alias("own"),
        F.sum(F.abs(F.col("repeated") * 3 - F.col("made"))).alias("naive"),
    ).first()
    assert errors.own <= 0.75 * errors.naive, errors


def test_every_seller_and_month(spark):
    # Made-up orders: a steady seller, a new one, one without a state, and rows that don't count.
    days = [("a", "SP", dt.datetime(2018, m, 5)) for m in range(1, 7) for _ in range(4)]
    days += [("new", "SP", dt.datetime(2018, 6, 1)), ("b", None, dt.datetime(2017, 1, 1)), (None, "SP", dt.datetime(2018, 6, 1)), ("c", "SP", None)]
    schema = "seller_id string, seller_state string, order_purchase_timestamp timestamp_ntz"
    found = {(r.seller_id, r.month): r.expected_orders for r in seller_order_forecast(spark.createDataFrame(days, schema)).collect()}
    assert found.keys() == {(s, dt.date(2018, m, 1)) for s in ("a", "new", "b") for m in (7, 8, 9)}
    assert 3.5 < found["a", dt.date(2018, 7, 1)] <= 4 and 1 < found["new", dt.date(2018, 7, 1)] < 4
    assert found["b", dt.date(2018, 9, 1)] == 0
    assert seller_order_forecast(spark.createDataFrame([], schema)).isEmpty()
