"""Receivables aging, expected credit loss and days sales outstanding.

An invoice is open at a snapshot date when it was issued on or before that
date and was neither paid nor written off by then; settling on the snapshot
date itself closes it. Open invoices fall into five buckets by days past due,
and each bucket carries an expected credit loss rate from the ECL matrix.

The snapshot travels as a one-row frame attached with a broadcast cross join,
never as a value collected to the driver. Views over many snapshot dates
expand each invoice only over the month starts it is actually open (or in a
trailing window), so their size follows the ledger, not ledger x calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.functions.money import money, money_sum, money_sum0, pct_half_up, ratio_half_up
from settlekit.functions.ranking import exact_quantiles
from settlekit.schemas import MONEY, RATE

BUCKETS = ["Current", "1-30", "31-60", "61-90", "90+"]
BUCKET_ORDER = {b: i for i, b in enumerate(BUCKETS)}
OVER_90 = "90+"
LOOKBACK_DAYS = 365

AGING_COLUMNS = [
    "invoice_id",
    "client_id",
    "client_state",
    "invoice_date",
    "due_date",
    "credit_terms_days",
    "invoice_amount",
    "paid_date",
    "as_of_date",
    "days_past_due",
    "aging_bucket",
]

KPI_COLUMNS = [
    "total_open_ar",
    "total_ecl_provision",
    "weighted_ecl_rate_pct",
    "credit_sales_365d",
    "dso_days",
    "written_off_365d",
]


def bucket_expr(due_date: Column, as_of: Column) -> Column:
    """Aging bucket at ``as_of``; due on the date is ``1-30``, a NULL due date is ``90+``."""
    dpd = F.datediff(as_of, due_date)
    return (
        F.when(due_date > as_of, F.lit("Current"))
        .when(dpd <= 30, F.lit("1-30"))
        .when(dpd <= 60, F.lit("31-60"))
        .when(dpd <= 90, F.lit("61-90"))
        .otherwise(F.lit(OVER_90))
    )


def bucket_rank(bucket: Column) -> Column:
    expr = None
    for name, rank in BUCKET_ORDER.items():
        expr = F.when(bucket == name, F.lit(rank)) if expr is None else expr.when(bucket == name, F.lit(rank))
    return expr.otherwise(F.lit(len(BUCKETS)))


def open_at(as_of: Column) -> Column:
    """Issued by ``as_of`` and neither paid nor written off by then."""
    return (
        (F.col("invoice_date") <= as_of)
        & (F.col("paid_date").isNull() | (F.col("paid_date") > as_of))
        & (F.col("writeoff_date").isNull() | (F.col("writeoff_date") > as_of))
    )


def ar_snapshot_date(ar_invoices: DataFrame) -> DataFrame:
    """One row: ``as_of_date``, the latest invoice date (NULL for an empty ledger)."""
    return ar_invoices.agg(F.max("invoice_date").alias("as_of_date"))


def ar_aging(ar_invoices: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Open invoices at the snapshot with days past due and bucket."""
    joined = ar_invoices.crossJoin(F.broadcast(snapshot.select("as_of_date")))
    as_of = F.col("as_of_date")
    return joined.where(open_at(as_of)).select(
        "invoice_id",
        "client_id",
        "client_state",
        "invoice_date",
        "due_date",
        "credit_terms_days",
        "invoice_amount",
        "paid_date",
        "as_of_date",
        F.datediff(as_of, F.col("due_date")).cast("int").alias("days_past_due"),
        bucket_expr(F.col("due_date"), as_of).alias("aging_bucket"),
    )


def ecl_rates(ecl_matrix: DataFrame) -> DataFrame:
    """The matrix rows of the five known buckets (at most five rows, safe to broadcast)."""
    return ecl_matrix.where(F.col("aging_bucket").isin(*BUCKETS)).select(
        "aging_bucket", F.col("ecl_rate").cast(RATE)
    )


def ar_aging_summary(aging: DataFrame, ecl_matrix: DataFrame) -> DataFrame:
    """Per bucket, in bucket order: count, open amount, share, ECL rate and provision."""
    per_bucket = aging.groupBy("aging_bucket").agg(
        F.count(F.lit(1)).alias("n_invoices"),
        money_sum("invoice_amount").alias("open_amount"),
    )
    rated = per_bucket.join(F.broadcast(ecl_rates(ecl_matrix)), "aging_bucket", "left")
    total = F.sum("open_amount").over(Window.partitionBy(F.lit(1)))
    return rated.select(
        "aging_bucket",
        "n_invoices",
        "open_amount",
        pct_half_up(F.col("open_amount"), total, 2, T.DecimalType(5, 2)).alias("pct_of_ar"),
        "ecl_rate",
        money(F.col("open_amount") * F.col("ecl_rate")).alias("ecl_provision"),
    ).orderBy(bucket_rank(F.col("aging_bucket")))


def _in_lookback(c: Column, as_of: Column) -> Column:
    return (c > F.date_sub(as_of, LOOKBACK_DAYS)) & (c <= as_of)


def ar_kpi(summary: DataFrame, ar_invoices: DataFrame, snapshot: DataFrame) -> DataFrame:
    """One row: open AR, provision, weighted ECL rate, trailing sales, DSO and write-offs.

    Trailing sales and write-offs come from one conditional pass over the ledger.
    """
    ar = summary.agg(
        money_sum("open_amount").alias("total_open_ar"),
        money_sum("ecl_provision").alias("total_ecl_provision"),
    )
    as_of = F.col("as_of_date")
    flows = (
        ar_invoices.crossJoin(F.broadcast(snapshot.select("as_of_date")))
        .agg(
            money_sum(F.when(_in_lookback(F.col("invoice_date"), as_of), F.col("invoice_amount"))).alias(
                "credit_sales_365d"
            ),
            money_sum0(F.when(_in_lookback(F.col("writeoff_date"), as_of), F.col("invoice_amount"))).alias(
                "written_off_365d"
            ),
        )
    )
    return kpi_columns(ar.crossJoin(flows))


def kpi_columns(df: DataFrame) -> DataFrame:
    """Derive the rate and DSO from open AR, provision and sales columns."""
    return df.select(
        "total_open_ar",
        "total_ecl_provision",
        pct_half_up(F.col("total_ecl_provision"), F.col("total_open_ar"), 2, T.DecimalType(9, 2)).alias(
            "weighted_ecl_rate_pct"
        ),
        "credit_sales_365d",
        ratio_half_up(
            F.col("total_open_ar"), F.col("credit_sales_365d"), 1, T.DecimalType(9, 1), scale=LOOKBACK_DAYS
        ).alias("dso_days"),
        "written_off_365d",
    )


def bad_debt_candidates(aging: DataFrame) -> DataFrame:
    """Open invoices in ``90+`` (including unknown due dates), largest first."""
    return (
        aging.where(F.col("aging_bucket") == F.lit(OVER_90))
        .select(
            "invoice_id",
            "client_id",
            "client_state",
            "invoice_date",
            "due_date",
            "invoice_amount",
            "days_past_due",
        )
        .orderBy(F.col("invoice_amount").desc(), F.col("invoice_id"))
    )


def _amount_90(bucket: str = OVER_90) -> Column:
    return F.when(F.col("aging_bucket") == F.lit(bucket), F.col("invoice_amount")).otherwise(F.lit(0))


def ar_by_client(aging: DataFrame) -> DataFrame:
    """Open exposure per client and state with the ``90+`` amount and share; largest first."""
    grouped = aging.groupBy("client_id", "client_state").agg(
        money_sum("invoice_amount").alias("open_ar"),
        F.count(F.lit(1)).alias("open_invoices"),
        money_sum0(_amount_90()).alias("ar_90plus"),
    )
    return grouped.select(
        "client_id",
        "client_state",
        "open_ar",
        "open_invoices",
        "ar_90plus",
        pct_half_up(F.col("ar_90plus"), F.col("open_ar"), 1, T.DecimalType(5, 1)).alias("pct_90plus"),
    ).orderBy(F.col("open_ar").desc(), F.col("client_id"), F.col("client_state").asc_nulls_last())


def aging_by_state(aging: DataFrame, ecl_matrix: DataFrame) -> DataFrame:
    """Open receivables and provision per client state and bucket."""
    grouped = aging.groupBy("client_state", "aging_bucket").agg(
        F.count(F.lit(1)).alias("n_invoices"),
        money_sum("invoice_amount").alias("open_amount"),
    )
    rated = grouped.join(F.broadcast(ecl_rates(ecl_matrix)), "aging_bucket", "left")
    return rated.select(
        "client_state",
        "aging_bucket",
        "n_invoices",
        "open_amount",
        money(F.col("open_amount") * F.col("ecl_rate")).alias("ecl_provision"),
    )


def client_dso(ar_invoices: DataFrame, aging: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Open AR, trailing-year sales and DSO per client.

    Open amounts and sales are stacked into one narrow frame and aggregated in
    a single shuffle by client.
    """
    as_of = F.col("as_of_date")
    zero = F.lit(0).cast(MONEY)
    open_part = aging.select("client_id", F.col("invoice_amount").alias("open_ar"), zero.alias("sales"))
    sales_part = (
        ar_invoices.crossJoin(F.broadcast(snapshot.select("as_of_date")))
        .where(_in_lookback(F.col("invoice_date"), as_of))
        .select("client_id", zero.alias("open_ar"), F.col("invoice_amount").alias("sales"))
    )
    grouped = open_part.unionByName(sales_part).groupBy("client_id").agg(
        money_sum0("open_ar").alias("open_ar"),
        money_sum0("sales").alias("credit_sales_365d"),
    )
    return grouped.select(
        "client_id",
        "open_ar",
        "credit_sales_365d",
        ratio_half_up(
            F.col("open_ar"), F.col("credit_sales_365d"), 1, T.DecimalType(9, 1), scale=LOOKBACK_DAYS
        ).alias("dso_days"),
    )


def collections_worklist(aging: DataFrame) -> DataFrame:
    """Per client with overdue invoices: amount, count, oldest due date, worst bucket."""
    overdue = aging.where(F.col("aging_bucket") != F.lit("Current"))
    grouped = overdue.groupBy("client_id").agg(
        money_sum("invoice_amount").alias("overdue_amount"),
        F.count(F.lit(1)).alias("overdue_invoices"),
        F.min("due_date").alias("oldest_due_date"),
        F.max("days_past_due").cast("int").alias("max_days_past_due"),
        F.max(bucket_rank(F.col("aging_bucket"))).alias("_worst"),
        money_sum0(_amount_90()).alias("ar_90plus"),
    )
    worst = F.element_at(F.array(*[F.lit(b) for b in BUCKETS]), F.col("_worst") + 1)
    return grouped.select(
        "client_id",
        "overdue_amount",
        "overdue_invoices",
        "oldest_due_date",
        "max_days_past_due",
        worst.alias("worst_bucket"),
        "ar_90plus",
    ).orderBy(F.col("ar_90plus").desc(), F.col("overdue_amount").desc(), F.col("client_id"))


def month_starts(ar_invoices: DataFrame) -> DataFrame:
    """Every first of a month from the smallest to the largest invoice month.

    The result has one row per month of ledger history, so it is small and
    bounded by the calendar, not by the data volume.
    """
    bounds = ar_invoices.agg(
        F.trunc(F.min("invoice_date"), "month").alias("_lo"),
        F.trunc(F.max("invoice_date"), "month").alias("_hi"),
    )
    return bounds.where(F.col("_lo").isNotNull()).select(
        F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("as_of_date")
    )


def _first_month_start_on_or_after(c: Column) -> Column:
    m = F.trunc(c, "month")
    return F.when(m == c, m).otherwise(F.add_months(m, 1))


def _month_starts_between(lo: Column, hi: Column) -> Column:
    """Array of month starts d with lo <= d <= hi (empty when none)."""
    first = _first_month_start_on_or_after(lo)
    last = F.trunc(hi, "month")
    return F.when(
        first <= last, F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))


def open_snapshots(ar_invoices: DataFrame, hi: Column) -> DataFrame:
    """Each invoice paired with the month starts (up to ``hi``) at which it is open."""
    close = F.least(
        F.coalesce(F.col("paid_date"), F.lit("9999-12-31").cast("date")),
        F.coalesce(F.col("writeoff_date"), F.lit("9999-12-31").cast("date")),
    )
    # Open at d when invoice_date <= d < close.
    last_open = F.least(F.date_sub(close, 1), hi)
    return ar_invoices.withColumn(
        "as_of_date", F.explode(_month_starts_between(F.col("invoice_date"), last_open))
    )


def ar_rollforward(ar_invoices: DataFrame) -> DataFrame:
    """Opening balance, invoices, collections, write-offs and closing balance per client and month start.

    A period ends on a month start and holds the days since the one before. An
    invoice closes when it is paid or written off, whichever is first (written
    off if both), but never before its own date. Invoices with the same client
    and periods are summed before they are spread over the periods between.
    """
    settled = F.least("paid_date", "writeoff_date")
    closed = F.when(settled.isNotNull(), F.greatest("invoice_date", settled))
    lost = F.coalesce(F.col("writeoff_date") == settled, F.lit(False))
    summed = (
        ar_invoices.where(F.col("invoice_date").isNotNull())
        .groupBy(
            "client_id",
            _first_month_start_on_or_after(F.col("invoice_date")).alias("_issued"),
            _first_month_start_on_or_after(closed).alias("_closed"),
            lost.alias("_lost"),
        )
        .agg(money_sum0("invoice_amount").alias("_amount"))
    )
    last = F.broadcast(month_starts(ar_invoices).agg(F.max("as_of_date").alias("_last")))
    periods = _month_starts_between(F.col("_issued"), F.least("_closed", "_last"))
    rows = summed.crossJoin(last).withColumn("period_end", F.explode(periods))
    end = F.col("period_end")
    part = lambda condition: money_sum0(F.when(condition, F.col("_amount")))
    totals = rows.groupBy("period_end", "client_id").agg(
        part(end > F.col("_issued")).alias("opening_ar"),
        part(end == F.col("_issued")).alias("invoiced"),
        part((end == F.col("_closed")) & ~F.col("_lost")).alias("collected"),
        part((end == F.col("_closed")) & F.col("_lost")).alias("written_off"),
    )
    closing = F.col("opening_ar") + F.col("invoiced") - F.col("collected") - F.col("written_off")
    return totals.withColumn("closing_ar", closing.cast(MONEY))


def monthly_ar_kpi_series(ar_invoices: DataFrame, ecl_matrix: DataFrame) -> DataFrame:
    """The receivables headline at every month start of the ledger's history.

    Each invoice is expanded only over the month starts at which it is open,
    and over the month starts whose trailing year contains its invoice or
    write-off date (at most 13 each), then aggregated per date.
    """
    dates = month_starts(ar_invoices)
    bounds = F.broadcast(dates.agg(F.min("as_of_date").alias("_d0"), F.max("as_of_date").alias("_d1")))
    inv = ar_invoices.crossJoin(bounds)
    as_of = F.col("as_of_date")

    open_rows = open_snapshots(inv, F.col("_d1")).withColumn("aging_bucket", bucket_expr(F.col("due_date"), as_of))
    per_bucket = open_rows.groupBy("as_of_date", "aging_bucket").agg(
        money_sum("invoice_amount").alias("open_amount")
    )
    rated = per_bucket.join(F.broadcast(ecl_rates(ecl_matrix)), "aging_bucket", "left").withColumn(
        "ecl_provision", money(F.col("open_amount") * F.col("ecl_rate"))
    )
    open_by_date = rated.groupBy("as_of_date").agg(
        money_sum("open_amount").alias("total_open_ar"),
        money_sum("ecl_provision").alias("total_ecl_provision"),
    )

    def trailing(col: str, name: str) -> DataFrame:
        return _trailing_months(inv, col).groupBy("as_of_date").agg(money_sum("invoice_amount").alias(name))

    sales = trailing("invoice_date", "credit_sales_365d")
    written = trailing("writeoff_date", "written_off_365d")
    zero = F.lit(0).cast(MONEY)
    joined = (
        F.broadcast(dates)
        .join(open_by_date, "as_of_date", "left")
        .join(sales, "as_of_date", "left")
        .join(written, "as_of_date", "left")
        .select(
            "as_of_date",
            F.coalesce("total_open_ar", zero).alias("total_open_ar"),
            F.coalesce("total_ecl_provision", zero).alias("total_ecl_provision"),
            "credit_sales_365d",
            F.coalesce("written_off_365d", zero).alias("written_off_365d"),
        )
    )
    return _series_columns(joined)


def _series_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "as_of_date",
        "total_open_ar",
        "total_ecl_provision",
        pct_half_up(F.col("total_ecl_provision"), F.col("total_open_ar"), 2, T.DecimalType(9, 2)).alias(
            "weighted_ecl_rate_pct"
        ),
        "credit_sales_365d",
        ratio_half_up(
            F.col("total_open_ar"), F.col("credit_sales_365d"), 1, T.DecimalType(9, 1), scale=LOOKBACK_DAYS
        ).alias("dso_days"),
        "written_off_365d",
    ).orderBy("as_of_date")


def aging_roll_rates(ar_invoices: DataFrame) -> DataFrame:
    """Month-to-month migration of open invoices between buckets, paid and written off.

    For each month start d (but the last) and the next one e, every invoice
    open at d moves from its bucket at d to ``Written off``, ``Paid`` or its
    bucket at e. ``roll_rate`` is the moved amount over all amounts leaving
    that bucket, across all pairs of dates.
    """
    dates = month_starts(ar_invoices)
    bounds = F.broadcast(dates.agg(F.max("as_of_date").alias("_d1")))
    inv = ar_invoices.crossJoin(bounds)
    # Only dates with a successor inside the history start a move.
    moves = open_snapshots(inv, F.add_months(F.col("_d1"), -1))
    d = F.col("as_of_date")
    e = F.add_months(d, 1)
    to_state = (
        F.when(F.col("writeoff_date") <= e, F.lit("Written off"))
        .when(F.col("paid_date") <= e, F.lit("Paid"))
        .otherwise(bucket_expr(F.col("due_date"), e))
    )
    grouped = moves.select(
        bucket_expr(F.col("due_date"), d).alias("from_bucket"),
        to_state.alias("to_state"),
        "invoice_amount",
    ).groupBy("from_bucket", "to_state").agg(
        F.count(F.lit(1)).alias("n_moves"),
        money_sum("invoice_amount").alias("amount"),
    )
    leaving = F.sum("amount").over(Window.partitionBy("from_bucket"))
    return grouped.select(
        "from_bucket",
        "to_state",
        "n_moves",
        "amount",
        (F.col("amount").cast("double") / F.nullif(leaving.cast("double"), F.lit(0.0))).alias("roll_rate"),
    )


def _trailing_months(inv: DataFrame, col: str) -> DataFrame:
    """Each row paired with the month starts (up to ``_d1``) whose trailing year contains ``col``."""
    window_dates = _month_starts_between(
        F.col(col), F.least(F.date_add(F.col(col), LOOKBACK_DAYS - 1), F.col("_d1"))
    )
    return inv.where(F.col(col).isNotNull()).withColumn("as_of_date", F.explode(window_dates))


def dso_by_state_series(ar_invoices: DataFrame) -> DataFrame:
    """Open AR, trailing-year sales and DSO per client state at every month start.

    Each invoice is expanded over the month starts it is open and those whose
    trailing year holds its invoice date; both are stacked and aggregated in
    one shuffle by date and state. States are kept as stored; NULL is its own.
    """
    dates = month_starts(ar_invoices)
    bounds = F.broadcast(dates.agg(F.max("as_of_date").alias("_d1")))
    inv = ar_invoices.crossJoin(bounds)
    zero = F.lit(0).cast(MONEY)
    open_part = open_snapshots(inv, F.col("_d1")).select(
        "as_of_date", "client_state", F.col("invoice_amount").alias("open_ar"), zero.alias("sales")
    )
    sales_part = _trailing_months(inv, "invoice_date").select(
        "as_of_date", "client_state", zero.alias("open_ar"), F.col("invoice_amount").alias("sales")
    )
    grouped = open_part.unionByName(sales_part).groupBy("as_of_date", "client_state").agg(
        money_sum0("open_ar").alias("open_ar"),
        money_sum0("sales").alias("credit_sales_365d"),
    )
    return grouped.select(
        "as_of_date",
        "client_state",
        "open_ar",
        "credit_sales_365d",
        ratio_half_up(
            F.col("open_ar"), F.col("credit_sales_365d"), 1, T.DecimalType(9, 1), scale=LOOKBACK_DAYS
        ).alias("dso_days"),
    ).orderBy("as_of_date", F.col("client_state").asc_nulls_last())


def seller_credit_limit_review(
    ar_invoices: DataFrame,
    snapshot: DataFrame,
    cuts: tuple[float, float] = (0.5, 0.9),
    days: tuple[int, int, int] = (20, 35, 50),
) -> DataFrame:
    """Each client's current credit terms against the tier its trailing year would give.

    Over invoices dated in the trailing year, a client's total is ranked
    against exact quantiles of those totals taken over invoice rows (as
    credit terms are set); 50 days at or above the upper cut, 35 at or above
    the lower, else 20, and 20 for any client with a write-off in that year.
    Current terms are those of the client's latest invoice. ``change`` says
    whether to extend, reduce or keep.
    """
    as_of = F.col("as_of_date")
    recent = ar_invoices.crossJoin(F.broadcast(snapshot.select("as_of_date")))
    per_client = recent.groupBy("client_id").agg(
        money_sum0(F.when(_in_lookback(F.col("invoice_date"), as_of), F.col("invoice_amount"))).alias(
            "trailing_invoiced"
        ),
        F.count_if(_in_lookback(F.col("invoice_date"), as_of)).alias("_n_recent"),
        money_sum0(F.when(_in_lookback(F.col("writeoff_date"), as_of), F.col("invoice_amount"))).alias(
            "written_off_365d"
        ),
        F.max_by(F.col("credit_terms_days"), F.struct("invoice_date", "invoice_id")).alias("current_terms"),
    ).where(F.col("_n_recent") > 0)
    q = exact_quantiles(per_client, "trailing_invoiced", list(cuts), weight="_n_recent")
    short, middle, long = days
    total = F.col("trailing_invoiced").cast("double")
    proposed = (
        F.when(F.col("written_off_365d") > 0, F.lit(short))
        .when(total >= F.col("q1"), F.lit(long))
        .when(total >= F.col("q0"), F.lit(middle))
        .otherwise(F.lit(short))
        .cast("int")
    )
    rated = per_client.crossJoin(F.broadcast(q)).withColumn("proposed_terms", proposed)
    change = (
        F.when(F.col("current_terms").isNull(), F.lit("SET"))
        .when(F.col("proposed_terms") > F.col("current_terms"), F.lit("EXTEND"))
        .when(F.col("proposed_terms") < F.col("current_terms"), F.lit("REDUCE"))
        .otherwise(F.lit("KEEP"))
    )
    return rated.select(
        "client_id",
        F.col("current_terms").cast("int").alias("current_terms"),
        "trailing_invoiced",
        "written_off_365d",
        "proposed_terms",
        change.alias("change"),
    ).orderBy(F.col("trailing_invoiced").desc(), F.col("client_id"))
