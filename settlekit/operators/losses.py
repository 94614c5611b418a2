"""Expected credit losses checked against the ledger's own history."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.money import money, money_sum, money_sum0
from settlekit.operators.receivables import bucket_expr, ecl_rates, month_starts, open_snapshots
from settlekit.schemas import MONEY

ENDS = ["Paid", "Written off"]


def provision_backtest(ar_invoices: DataFrame, ecl_matrix: DataFrame) -> DataFrame:
    """Per month start and bucket: the provision, and what became of the same invoices by the last month start.

    An invoice counts as written off if it was by then, else as paid if it was,
    else as still open. The provision is NULL for a bucket without a loss rate.
    """
    last = F.broadcast(month_starts(ar_invoices).agg(F.max("as_of_date").alias("last")))
    rows = open_snapshots(ar_invoices.crossJoin(last), F.col("last"))
    lost = F.coalesce(F.col("writeoff_date") <= F.col("last"), F.lit(False))
    paid = ~lost & F.coalesce(F.col("paid_date") <= F.col("last"), F.lit(False))
    part = lambda condition: money_sum0(F.when(condition, F.col("invoice_amount")))
    totals = rows.groupBy("as_of_date", bucket_expr(F.col("due_date"), F.col("as_of_date")).alias("aging_bucket")).agg(
        money_sum("invoice_amount").alias("open_amount"),
        part(lost).alias("written_off_later"),
        part(paid).alias("paid_later"),
        part(~lost & ~paid).alias("still_open"),
    )
    return totals.join(F.broadcast(ecl_rates(ecl_matrix)), "aging_bucket", "left").select(
        "as_of_date", "aging_bucket", "open_amount",
        money(F.col("open_amount") * F.col("ecl_rate")).alias("ecl_provision"),
        "written_off_later", "paid_later", "still_open",
    )


def _chances(moves: pd.DataFrame) -> pd.DataFrame:
    """Chance of each end per bucket, from the monthly moves of an absorbing Markov chain."""
    rates = moves.pivot(index="from_bucket", columns="to_state", values="roll_rate").fillna(0.0)
    stay = rates.reindex(columns=rates.index, fill_value=0.0).to_numpy()
    end = rates.reindex(columns=ENDS, fill_value=0.0).to_numpy()
    # Money that can't reach an end stays for ever; the equations have one solution for the other buckets.
    ending = (end != 0).any(axis=1)
    for _ in rates.index:
        ending |= (stay[:, ending] != 0).any(axis=1)
    chances = np.zeros(end.shape)
    left = np.eye(ending.sum()) - stay[np.ix_(ending, ending)]
    chances[ending] = np.linalg.lstsq(left, end[ending], rcond=None)[0]
    return pd.DataFrame({"aging_bucket": rates.index, "p_paid": chances[:, 0], "p_written_off": chances[:, 1]})


def lifetime_credit_loss(roll_rates: DataFrame, summary: DataFrame, ecl_matrix: DataFrame) -> DataFrame:
    """Share of each bucket's money that ends as paid and as written off, next to the given loss rate.

    ``roll_rates`` are taken as the chances of every month to come. Money in a
    bucket without moves stays there and counts as neither. All inputs have a
    few rows per bucket at any size of the ledger.
    """
    moves = roll_rates.select("from_bucket", "to_state", "roll_rate")
    chances = moves.groupBy().applyInPandas(_chances, "aging_bucket string, p_paid double, p_written_off double")
    known = chances.join(summary.select("aging_bucket", "open_amount"), "aging_bucket", "full")
    open_amount = F.coalesce("open_amount", F.lit(0).cast(MONEY))
    lost = F.coalesce("p_written_off", F.lit(0.0))
    return known.join(F.broadcast(ecl_rates(ecl_matrix)), "aging_bucket", "left").select(
        "aging_bucket",
        F.coalesce("p_paid", F.lit(0.0)).alias("p_paid"),
        lost.alias("p_written_off"),
        "ecl_rate",
        open_amount.alias("open_amount"),
        (open_amount.cast("double") * lost).alias("expected_loss"),
    )
