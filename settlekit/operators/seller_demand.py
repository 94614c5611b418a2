"""Orders expected per seller in the months to come."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTHS_AHEAD = 3
MONTHS_BACK = 6
STATE_MONTHS = 0.5


def seller_order_forecast(facts: DataFrame) -> DataFrame:
    """Expected orders of each seller in each of the ``MONTHS_AHEAD`` months after the latest with an order.

    A seller's monthly rate comes from its last ``MONTHS_BACK`` months, or those
    since its first order. It is drawn towards the average seller of its state
    as if ``STATE_MONTHS`` more months had been seen at that rate, which matters
    for sellers with little history. Rows without a seller or purchase time
    don't count. ``facts`` has one row per order and seller.
    """
    month = F.trunc("order_purchase_timestamp", "month").alias("month")
    orders = (
        facts.where(F.col("seller_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull())
        .groupBy("seller_id", "seller_state", month)
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )
    last = F.broadcast(orders.agg(F.max("month").alias("last")))
    recent = F.col("month") > F.add_months("last", -MONTHS_BACK)
    age = F.months_between("last", F.min("month")) + 1
    sellers = (
        orders.crossJoin(last)
        .groupBy("seller_id", "seller_state", "last")
        .agg(
            F.sum(F.when(recent, F.col("n_orders")).otherwise(0)).alias("n_orders"),
            F.least(age, F.lit(float(MONTHS_BACK))).alias("n_months"),
        )
    )
    states = sellers.groupBy("seller_state").agg((F.sum("n_orders") / F.sum("n_months")).alias("state_rate"))
    rate = (F.col("n_orders") + F.col("state_rate") * STATE_MONTHS) / (F.col("n_months") + STATE_MONTHS)
    ahead = F.explode(F.transform(F.sequence(F.lit(1), F.lit(MONTHS_AHEAD)), lambda n: F.add_months("last", n)))
    same_state = sellers["seller_state"].eqNullSafe(states["seller_state"])
    return sellers.join(states, same_state).select("seller_id", ahead.alias("month"), rate.alias("expected_orders"))
