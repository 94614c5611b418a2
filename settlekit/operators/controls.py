"""Control testing of the match rules against bills with known errors.

:func:`inject_discrepancies` turns the accrued freight of real orders into a
carrier bill whose every line carries the error it was built with. The match
never reads that label; truth labels, recall and precision compare the
match's statuses with it afterwards.

Every random choice is a seeded hash of the row's own key (see
:mod:`settlekit.functions.hashing`), so the bill is the same for any
partitioning and the job needs no driver-side random stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.functions.hashing import draw, pair_key
from settlekit.functions.money import money, money_sum0, pct_half_up
from settlekit.operators.recon import (
    BENIGN,
    DUPLICATE,
    MATCH,
    MISSING_ORDER,
    NOT_BILLED,
    NOT_DELIVERED,
    OVERBILLED,
    UNDERBILLED,
)
from settlekit.schemas import MONEY
from settlekit.session import checkpoint_root

KEY = ["order_id", "seller_id"]
AMOUNT_MISMATCH = "AMOUNT_MISMATCH"
DROP_NOT_BILLED = "DROP_NOT_BILLED"
LABEL = "_injected_type"

# Statuses of the match that count as catching each injected label.
ACCEPTED = {
    MATCH: [MATCH],
    AMOUNT_MISMATCH: [OVERBILLED, UNDERBILLED],
    DUPLICATE: [DUPLICATE],
    MISSING_ORDER: [MISSING_ORDER],
    NOT_DELIVERED: [NOT_DELIVERED],
    DROP_NOT_BILLED: [NOT_BILLED],
}

BILL_COLUMNS = ["bill_line_id", "order_id", "seller_id", "billed_freight", "carrier_id", "bill_date", LABEL]


def _accepted_map() -> Column:
    pairs = []
    for label, statuses in ACCEPTED.items():
        pairs += [F.lit(label), F.array(*[F.lit(s) for s in statuses])]
    return F.create_map(*pairs)


def is_accepted(label: Column, status: Column) -> Column:
    """True when ``status`` is one the ``label`` accepts; false for an unknown label or NULL status."""
    return F.coalesce(F.array_contains(F.element_at(_accepted_map(), label), status), F.lit(False))


def inject_discrepancies(
    facts: DataFrame,
    seed: int = 42,
    rates: tuple[float, float, float] = (0.88, 0.06, 0.03),
    n_undelivered: int = 400,
    n_phantom: int = 1200,
    pool_size: int = 1200,
    bill_date: str = "2018-10-31",
    n_carriers: int = 8,
) -> DataFrame:
    """A labelled carrier bill built from ``order_seller_facts``.

    Keys with status exactly ``delivered`` get, with the shares in ``rates``
    (88%, 6%, 3% by default, the rest no line): one line at the accrual (80%
    exact, 10% a cent over, 10% a cent under), one line 10-45% over or 10-45%
    under (60/40), or two lines at the accrual. Up to
    ``n_undelivered`` keys of any other or no status, chosen by hash order:
    one line at the accrual. ``n_phantom`` lines for new order ids with
    sellers drawn from a pool of at most ``pool_size`` sellers, 5.00 to 59.99.
    The last two are top-k selections by hash and stay bounded in memory.
    The facts feed three branches with different columns, so they are
    checkpointed once (one row per key) instead of being recomputed from the
    item lines for each branch.
    """
    spark: SparkSession = facts.sparkSession
    k = pair_key("order_id", "seller_id")
    checkpoint_root(spark)
    base = facts.select("order_id", "seller_id", "sor_freight", "order_status").checkpoint(eager=True)

    delivered = base.where(F.col("order_status") == F.lit("delivered"))
    cat = draw(seed, "cat", k) % 10000
    match_cut = round(rates[0] * 10000)
    mismatch_cut = match_cut + round(rates[1] * 10000)
    duplicate_cut = mismatch_cut + round(rates[2] * 10000)
    label = (
        F.when(cat < match_cut, F.lit(MATCH))
        .when(cat < mismatch_cut, F.lit(AMOUNT_MISMATCH))
        .when(cat < duplicate_cut, F.lit(DUPLICATE))
    )
    noise = draw(seed, "noise", k) % 10
    cents = F.when(noise == 8, F.lit(0.01)).when(noise == 9, F.lit(-0.01)).otherwise(F.lit(0.0))
    u = draw(seed, "factor", k) % 3500
    factor = (
        F.when(draw(seed, "dir", k) % 10 < 6, F.lit(11000) + u).otherwise(F.lit(5500) + u)
    ).cast(T.DecimalType(10, 0)) * F.lit(0.0001).cast(T.DecimalType(5, 4))
    amount = (
        F.when(F.col(LABEL) == MATCH, F.col("sor_freight") + cents.cast(T.DecimalType(3, 2)))
        .when(F.col(LABEL) == AMOUNT_MISMATCH, F.col("sor_freight") * factor)
        .otherwise(F.col("sor_freight"))
    )
    delivered_lines = (
        delivered.withColumn(LABEL, label)
        .where(F.col(LABEL).isNotNull())
        .withColumn("billed_freight", money(amount))
        .withColumn(
            "copy", F.explode(F.when(F.col(LABEL) == DUPLICATE, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1))))
        )
    )

    others = base.where(~F.coalesce(F.col("order_status") == F.lit("delivered"), F.lit(False)))
    undelivered_lines = (
        others.withColumn("_h", draw(seed, "nd", k))
        .orderBy("_h", "order_id", "seller_id")
        .limit(n_undelivered)
        .select(
            "order_id",
            "seller_id",
            money("sor_freight").alias("billed_freight"),
            F.lit(NOT_DELIVERED).alias(LABEL),
            F.lit(1).alias("copy"),
        )
    )

    pool = (
        base.select("seller_id")
        .distinct()
        .withColumn("_h", draw(seed, "pool", F.col("seller_id")))
        .orderBy("_h", "seller_id")
        .limit(pool_size)
    )
    # At most pool_size rows: numbering them in one window is bounded.
    indexed_pool = pool.withColumn("_slot", F.row_number().over(Window.orderBy("_h", "seller_id")) - 1)
    n_pool = indexed_pool.agg(F.count(F.lit(1)).alias("_n_pool"))
    i = F.col("id").cast("string")
    phantom = (
        spark.range(n_phantom)
        .crossJoin(F.broadcast(n_pool))
        .where(F.col("_n_pool") > 0)
        .select(
            F.md5(F.concat(F.lit(f"phantom{seed}-"), i)).alias("order_id"),
            (draw(seed, "pick", F.col("id")) % F.col("_n_pool")).alias("_slot"),
            money(
                (F.lit(500) + draw(seed, "amt", F.col("id")) % 5500).cast(T.DecimalType(10, 0))
                * F.lit(0.01).cast(T.DecimalType(3, 2))
            ).alias("billed_freight"),
        )
    )
    phantom_lines = phantom.join(F.broadcast(indexed_pool.select("_slot", "seller_id")), "_slot").select(
        "order_id",
        "seller_id",
        "billed_freight",
        F.lit(MISSING_ORDER).alias(LABEL),
        F.lit(1).alias("copy"),
    )

    lines = delivered_lines.select("order_id", "seller_id", "billed_freight", LABEL, "copy").unionByName(
        undelivered_lines
    ).unionByName(phantom_lines)
    line_id = F.concat(F.lit("BL-"), F.col("order_id"), F.lit("-"), F.col("seller_id"), F.lit("-"), F.col("copy"))
    return lines.select(
        line_id.alias("bill_line_id"),
        "order_id",
        "seller_id",
        F.col("billed_freight").cast(MONEY),
        F.format_string("CR%02d", F.lit(1) + draw(seed, "carrier", line_id) % n_carriers).alias("carrier_id"),
        F.lit(bill_date).cast("date").alias("bill_date"),
        LABEL,
    )


def match_input(labelled_bill: DataFrame) -> DataFrame:
    """The columns the match may read from a labelled bill: never the label."""
    return labelled_bill.select("bill_line_id", *KEY, "billed_freight", "carrier_id", "bill_date")


def truth_labels(labelled_bill: DataFrame, accrual: DataFrame) -> DataFrame:
    """One label per billed key, plus ``DROP_NOT_BILLED`` for delivered keys with no line."""
    billed = labelled_bill.groupBy(*KEY).agg(F.min(LABEL).alias("injected"))
    dropped = (
        accrual.where(F.col("is_delivered"))
        .select(*KEY)
        .join(labelled_bill.select(*KEY), KEY, "left_anti")
        .withColumn("injected", F.lit(DROP_NOT_BILLED))
    )
    return billed.unionByName(dropped)


def _join_by_key(left: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """``left`` with ``column`` of the ``right`` row of its key; a NULL id is a value like any other."""
    other = right.select(F.col("order_id").alias("_order"), F.col("seller_id").alias("_seller"), column)
    same = left["order_id"].eqNullSafe(other["_order"]) & left["seller_id"].eqNullSafe(other["_seller"])
    return left.join(other, same, "left").drop("_order", "_seller")


def statuses_by_label(truth: DataFrame, recon: DataFrame) -> DataFrame:
    """Number of keys (``n_keys``) per label and status that the match gave them, NULL if none.

    A few rows, whatever the size of the bill; every recall figure follows from them.
    """
    scored = _join_by_key(truth, recon, "recon_status")
    return scored.groupBy("injected", "recon_status").agg(F.count(F.lit(1)).alias("n_keys"))


def recall_by_type(truth: DataFrame, recon: DataFrame | None = None) -> DataFrame:
    """Per label with rows: keys, keys given an accepted status, recall in percent.

    To pair labels and statuses once for several figures, pass the rows of
    :func:`statuses_by_label` alone.
    """
    counts = truth if recon is None else statuses_by_label(truth, recon)
    accepted = is_accepted(F.col("injected"), F.col("recon_status"))
    grouped = counts.groupBy("injected").agg(
        F.sum("n_keys").alias("n"), F.sum(F.when(accepted, F.col("n_keys")).otherwise(0)).alias("hits")
    )
    return grouped.select(
        "injected", "n", "hits", pct_half_up(F.col("hits"), F.col("n"), 1, T.DecimalType(4, 1)).alias("recall_pct")
    ).orderBy(F.col("n").desc(), "injected")


def recall_overall(truth: DataFrame, recon: DataFrame | None = None) -> DataFrame:
    """One row: share of non-MATCH labels flagged as any exception (wrong class included).

    Takes the rows of :func:`statuses_by_label` as :func:`recall_by_type` does.
    """
    counts = truth if recon is None else statuses_by_label(truth, recon)
    caught = F.col("recon_status").isNotNull() & ~F.col("recon_status").isin(*BENIGN)
    grouped = counts.where(F.col("injected") != F.lit(MATCH)).agg(
        F.coalesce(F.sum("n_keys"), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.when(caught, F.col("n_keys"))), F.lit(0)).alias("caught"),
    )
    return grouped.select(
        "n", "caught", pct_half_up(F.col("caught"), F.col("n"), 1, T.DecimalType(4, 1)).alias("recall_pct")
    )


def precision_by_status(truth: DataFrame, recon: DataFrame) -> DataFrame:
    """Per flagged status: keys, keys whose label accepts it, precision in percent."""
    flagged = recon.where(F.col("recon_status") != F.lit("NO_ACTIVITY")).select(*KEY, "recon_status")
    scored = _join_by_key(flagged, truth, "injected")
    grouped = scored.groupBy("recon_status").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("injected").isNotNull() & is_accepted(F.col("injected"), F.col("recon_status"))).alias(
            "correct"
        ),
    )
    return grouped.select(
        "recon_status",
        "n",
        "correct",
        pct_half_up(F.col("correct"), F.col("n"), 1, T.DecimalType(4, 1)).alias("precision_pct"),
    ).orderBy(F.col("n").desc(), "recon_status")


def label_counts(labelled_bill: DataFrame) -> DataFrame:
    """Bill lines per injected label, largest first."""
    return (
        labelled_bill.groupBy(F.col(LABEL).alias("injected"))
        .agg(F.count(F.lit(1)).alias("n_lines"))
        .orderBy(F.col("n_lines").desc(), "injected")
    )


def control_totals(facts: DataFrame, carrier_bill: DataFrame, ar_invoices: DataFrame) -> DataFrame:
    """One row of control totals over facts, bill and ledger (three one-row aggregates)."""
    f = facts.agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.count_if(F.col("order_status") == F.lit("delivered")).alias("n_delivered_keys"),
    )
    b = carrier_bill.agg(F.count(F.lit(1)).alias("n_bill_lines"))
    a = ar_invoices.agg(
        F.count(F.lit(1)).alias("n_invoices"),
        F.count_if(F.col("paid_date").isNull()).alias("n_unpaid"),
        money_sum0("invoice_amount").alias("total_invoiced"),
    )
    return f.crossJoin(b).crossJoin(a)


def kpi_scorecard(
    totals: DataFrame,
    exceptions: DataFrame,
    recoverable: DataFrame,
    recall: DataFrame,
    kpi: DataFrame,
    summary: DataFrame,
) -> DataFrame:
    """One row of headline figures joined from one-row aggregates."""
    exc = exceptions.agg(F.count(F.lit(1)).alias("n_exceptions"))
    over90 = summary.agg(
        money_sum0(F.when(F.col("aging_bucket") == "90+", F.col("open_amount"))).alias("ar_90plus"),
        F.coalesce(F.sum(F.when(F.col("aging_bucket") == "90+", F.col("n_invoices"))), F.lit(0))
        .cast("bigint")
        .alias("n_90plus"),
    )
    joined = (
        totals.select("n_bill_lines")
        .crossJoin(exc)
        .crossJoin(recoverable.select("recoverable_amount"))
        .crossJoin(recall.select("recall_pct"))
        .crossJoin(kpi.select("total_open_ar", "dso_days", "weighted_ecl_rate_pct"))
        .crossJoin(over90)
    )
    return joined.select(
        "n_bill_lines",
        "n_exceptions",
        "recoverable_amount",
        "recall_pct",
        "dso_days",
        "weighted_ecl_rate_pct",
        "ar_90plus",
        "n_90plus",
        pct_half_up(F.col("ar_90plus"), F.col("total_open_ar"), 2, T.DecimalType(5, 2)).alias("pct_90plus"),
    )
