"""Cash expected from open receivables, learned from how invoices were paid before.

Payment behaviour is a table of daily rates: of the invoices with given credit
terms still open some number of days after (or before) their due date, the
share paid and the share written off on that day. Invoices still open count
as long as they were watched, so young invoices don't bias the rates.

Both the rates and the open invoices are grouped by credit terms and days from
the due date. Those tables grow with the calendar, not with the ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEKS = 13


def _known_ledger(ar_invoices: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Issued invoices as known at the snapshot, in days from the due date.

    ``issued``, ``left`` (paid, written off or last seen open) and the flags
    ``paid``, ``lost`` and ``open``. Later payments and write-offs are unknown.
    """
    as_of = F.col("as_of_date")
    known = lambda c: F.when(F.col(c) <= as_of, F.col(c))
    due = F.coalesce("due_date", F.expr("date_add(invoice_date, credit_terms_days)"), "invoice_date")
    closed = F.least(known("paid_date"), known("writeoff_date"))
    paid = F.coalesce(known("paid_date") == closed, F.lit(False))
    return (
        ar_invoices.crossJoin(F.broadcast(snapshot.select("as_of_date")))
        .where(F.col("invoice_date") <= as_of)
        .select(
            F.coalesce("credit_terms_days", F.lit(0)).alias("terms"),
            F.datediff("invoice_date", due).alias("issued"),
            F.datediff(F.greatest("invoice_date", F.coalesce(closed, as_of)), due).alias("left"),
            paid.alias("paid"),
            (closed.isNotNull() & ~paid).alias("lost"),
            closed.isNull().alias("open"),
            F.coalesce(F.col("invoice_amount").cast("double"), F.lit(0.0)).alias("amount"),
        )
    )


def _payment_rates(ledger: DataFrame) -> DataFrame:
    """Per terms and day: share paid that day and log share of invoices still open after it."""
    one = lambda flag: F.col(flag).cast("bigint")
    moves = ledger.select(
        "terms",
        F.explode(
            F.array(
                F.struct(F.col("issued").alias("day"), F.lit(1).alias("entered"), *(F.lit(0).cast("bigint").alias(c) for c in ("n_paid", "n_lost", "n_left"))),
                F.struct(F.col("left").alias("day"), F.lit(0).alias("entered"), one("paid").alias("n_paid"), one("lost").alias("n_lost"), F.lit(1).cast("bigint").alias("n_left")),
            )
        ).alias("move"),
    ).select("terms", "move.*")
    daily = moves.groupBy("terms", "day").agg(*(F.sum(c).alias(c) for c in ("entered", "n_paid", "n_lost", "n_left")))
    # One row per day of one payment term: the windows run over the calendar, never over invoices.
    so_far = Window.partitionBy("terms").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    at_risk = F.sum("entered").over(so_far) - F.sum("n_left").over(so_far) + F.col("n_left")
    rated = daily.withColumn("at_risk", at_risk).where("n_paid + n_lost > 0")
    stay = F.greatest(1 - (F.col("n_paid") + F.col("n_lost")) / F.col("at_risk"), F.lit(1e-12))
    return rated.select(
        "terms", "day", (F.col("n_paid") / F.col("at_risk")).alias("rate"), F.log(stay).alias("log_stay")
    )


def cash_collection_forecast(ar_invoices: DataFrame, snapshot: DataFrame, weeks: int = WEEKS) -> DataFrame:
    """Expected number and amount of payments in each of the next ``weeks`` weeks after the snapshot.

    All weeks appear, with 0 where nothing is expected. An invoice's chances
    over all weeks never add up to more than 1.
    """
    ledger = _known_ledger(ar_invoices, snapshot)
    waiting = (
        ledger.where("open")
        .groupBy("terms", F.col("left").alias("age"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(7 * weeks))))
        .withColumn("day", F.col("age") + F.col("ahead"))
    )
    until = Window.partitionBy("terms", "age").orderBy("ahead").rowsBetween(Window.unboundedPreceding, -1)
    still_open = F.exp(F.coalesce(F.sum("log_stay").over(until), F.lit(0.0)))
    chances = waiting.join(_payment_rates(ledger), ["terms", "day"]).withColumn("chance", still_open * F.col("rate"))
    expected = chances.groupBy(F.floor((F.col("ahead") - 1) / 7).cast("int").alias("week")).agg(
        F.sum(F.col("chance") * F.col("n")).alias("payments"), F.sum(F.col("chance") * F.col("amount")).alias("cash")
    )
    calendar = snapshot.select("as_of_date", F.explode(F.sequence(F.lit(0), F.lit(weeks - 1))).alias("week"))
    return calendar.join(expected, "week", "left").select(
        F.expr("date_add(as_of_date, 1 + 7 * week)").alias("week_start"),
        F.coalesce("payments", F.lit(0.0)).alias("expected_payments"),
        F.coalesce("cash", F.lit(0.0)).alias("expected_cash"),
    )
