"""Since when each key has had its reconciliation status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit.operators import recon
from settlekit.schemas import MONEY

HISTORY_COLUMNS = ["order_id", "seller_id", "recon_status", "valid_from", "valid_to"]


def dated_accrual(order_items: DataFrame, order_headers: DataFrame) -> DataFrame:
    """The freight accrual with the days on which each order was ``purchased`` and ``delivered``."""
    dated = order_headers.withColumns(
        {
            "purchased": F.to_date("order_purchase_timestamp"),
            "delivered": F.to_date("order_delivered_customer_date"),
        }
    )
    return recon.freight_accrual(order_items, dated, keep=["purchased", "delivered"])


def status_history(accrual: DataFrame, rollups: DataFrame, rate_card: DataFrame) -> DataFrame:
    """One row per key and unbroken run of days with one status, from ``valid_from`` to ``valid_to``.

    ``accrual`` comes from :func:`dated_accrual`; ``rollups`` has the bill rollup of each key and day of receipt (``_day``).
    A key's status can only change on the day its order is purchased or
    delivered, or a bill line comes in; the status at the end of each such day
    is worked out as :func:`settlekit.operators.recon.recon_as_of` does, and
    equal neighbours are merged. ``valid_to`` is NULL while the status holds.
    Days without activity have no row but end a run. Keys with a NULL id never
    pair, so their accrual and their bill are followed apart. A key has as many
    rows in its window as days with news.
    """
    # Items without an order header count from the start of time.
    owed = accrual.select(
        "order_id",
        "seller_id",
        F.struct(
            "sor_freight",
            "is_delivered",
            F.coalesce("purchased", F.to_date(F.lit("0001-01-01"))).alias("purchased"),
            "delivered",
        ).alias("owed"),
    )
    side = lambda name: F.when(F.col("order_id").isNull() | F.col("seller_id").isNull(), name)
    start, delivery = F.col("owed.purchased"), F.greatest("owed.purchased", "owed.delivered")
    order_days = owed.select(
        "order_id",
        "seller_id",
        side("accrual").alias("side"),
        F.explode(F.array_distinct(F.array(start, F.when(F.col("owed.is_delivered"), delivery).otherwise(start)))).alias("day"),
        "owed",
    )
    bill_days = rollups.select(
        "order_id", "seller_id", side("bill").alias("side"), F.coalesce("_day", F.to_date(F.lit("0001-01-01"))).alias("day"),
        "bill_line_count", "billed_unit",
    )
    # Hardly any days coincide, so grouping them before the shuffle saves nothing; the windows below use the same one.
    days = order_days.unionByName(bill_days, allowMissingColumns=True).repartition("order_id", "seller_id", "side")
    events = days.groupBy("order_id", "seller_id", "side", "day").agg(
        F.max("owed").alias("owed"), F.sum("bill_line_count").alias("lines"), F.max("billed_unit").alias("unit")
    )
    key = Window.partitionBy("order_id", "seller_id", "side")
    so_far = key.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = events.select(
        "order_id",
        "seller_id",
        "side",
        "day",
        F.max("owed").over(so_far).alias("owed"),
        F.sum("lines").over(so_far).alias("lines"),
        F.max("unit").over(so_far).cast(MONEY).alias("unit"),
    ).crossJoin(F.broadcast(recon.tolerance(rate_card)))
    status = recon.status_expr(
        F.col("owed").isNotNull(),
        F.col("lines").isNotNull(),
        F.coalesce(F.col("owed.is_delivered") & (F.col("owed.delivered") <= F.col("day")), F.lit(False)),
        F.col("lines"),
        F.col("unit"),
        F.col("owed.sor_freight"),
        F.col("tol"),
    )
    in_order = key.orderBy("day")
    changes = (
        states.withColumn("recon_status", status)
        .withColumn("before", F.lag("recon_status").over(in_order))
        .where(~F.col("recon_status").eqNullSafe(F.col("before")))
        .withColumn("valid_to", F.date_sub(F.lead("day").over(in_order), 1))
    )
    return changes.where(F.col("recon_status") != recon.NO_ACTIVITY).select(
        "order_id", "seller_id", "recon_status", F.col("day").alias("valid_from"), "valid_to"
    )
