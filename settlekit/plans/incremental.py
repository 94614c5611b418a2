"""Persisted tables kept current by merging what is new, restartable after a stop.

A table is a series of snapshots. Each merge reads the last committed one,
joins it with its new rows, writes a whole new snapshot under the next number,
and commits that number last. A merge that was stopped leaves an uncommitted
folder, which the next attempt overwrites; readers never see it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators import history, recon
from settlekit.schemas import MONEY
from settlekit.session import work_dir
from settlekit.sources.tables import read_if_present, tables

KEY = ["order_id", "seller_id"]
ROLLUP = ["bill_line_count", "billed_total", "billed_unit", "carrier_id"]


@dataclass(frozen=True)
class Snapshots:
    """The committed snapshots of a table in ``folder``; each may consist of several named parts."""

    spark: SparkSession
    folder: str

    def last(self) -> tuple[int, str]:
        """Number and state of the last committed snapshot; 0 and an empty state if there is none."""
        commits = read_if_present(self.spark, f"{self.folder}/commits", "number bigint, state string")
        row = commits.agg(F.max(F.struct("number", "state")).alias("last")).first() if commits is not None else None
        return tuple(row["last"]) if row and row["last"] else (0, "")

    def read(self, part: str, number: int) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/snapshots/{number}/{part}")

    def write(self, df: DataFrame, part: str, number: int) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{self.folder}/snapshots/{number}/{part}")
        return self.read(part, number)

    def commit(self, number: int, state: str) -> None:
        row = self.spark.createDataFrame([(number, state)], "number bigint, state string")
        row.coalesce(1).write.mode("append").parquet(f"{self.folder}/commits")


def _digest(df: DataFrame) -> F.Column:
    """Aggregate that tells two sets of rows apart, whatever their order."""
    total = F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))
    return F.concat_ws(":", F.count(F.lit(1)).cast("string"), total.cast("string"))


# -- reconciliation table -------------------------------------------------------


def merge_rollups(rollups: DataFrame) -> DataFrame:
    """One rollup per key from several, which may cover different lines of it (NULL ids group together)."""
    return rollups.groupBy(*KEY).agg(
        F.sum("bill_line_count").cast("bigint").alias("bill_line_count"),
        F.sum("billed_total").cast(MONEY).alias("billed_total"),
        F.max("billed_unit").cast(MONEY).alias("billed_unit"),
        F.min("carrier_id").alias("carrier_id"),
    )


def _daily_rollups(lines: DataFrame) -> DataFrame:
    """The rollup of each key and day of receipt (``_day``)."""
    return lines.groupBy(*KEY, "_day").agg(
        F.count(F.lit(1)).alias("bill_line_count"),
        F.sum("billed_freight").cast(MONEY).alias("billed_total"),
        F.max("billed_freight").cast(MONEY).alias("billed_unit"),
        F.min("carrier_id").alias("carrier_id"),
    )


def _merge_bill(spark: SparkSession, source: str, folder: str, until: str | None) -> tuple[Snapshots, int]:
    """Bring the match in ``folder`` up to date; return its snapshots and the number of the current one."""
    t = tables(spark, source)
    kept = Snapshots(spark, folder.rstrip("/"))
    number, state = kept.last()
    bill = t.carrier_bill.withColumn("_day", F.to_date("received_at"))
    if until is not None:
        bill = bill.where(F.coalesce(F.col("_day") <= F.lit(until).cast("date"), F.lit(True)))
    accrual = kept.write(history.dated_accrual(t.order_items, t.order_headers), "accrual", number + 1)
    days = kept.write(bill.groupBy("_day").agg(_digest(bill).alias("digest")), "days", number + 1)
    now = "/".join(df.agg(_digest(df)).first()[0] for df in (accrual, days, t.rate_card))
    if now == state:
        return kept, number
    fresh = days
    if number:
        known = kept.read("days", number).select(F.col("_day").alias("day"), F.col("digest").alias("known"))
        same = days.join(known, days["_day"].eqNullSafe(known["day"]) & (F.col("digest") == F.col("known")), "left_semi")
        fresh = days.join(same.select(F.col("_day").alias("day")), F.col("_day").eqNullSafe(F.col("day")), "left_anti")
    of_day = lambda rows, wanted: rows.join(
        F.broadcast(wanted.select(F.col("_day").alias("day"))), F.col("_day").eqNullSafe(F.col("day")), "left_semi"
    )
    rollups = _daily_rollups(of_day(bill, fresh))
    if number:
        rollups = of_day(kept.read("rollups", number), same).select(*KEY, "_day", *ROLLUP).unionByName(rollups)
    rollups = kept.write(rollups, "rollups", number + 1)
    kept.write(recon.three_way_match(accrual, merge_rollups(rollups), t.rate_card), "match", number + 1)
    kept.commit(number + 1, now)
    return kept, number + 1


def run_incremental_recon(spark: SparkSession, source: str, folder: str, until: str | None = None) -> DataFrame:
    """Merge the bill lines of ``source`` into the reconciliation table in ``folder``, day of receipt by day.

    The table keeps each key's rollup per day, so a merge reads the lines of
    those days alone whose lines differ from what was merged: new days, days
    with late lines, and days with replaced or withdrawn lines, which count as
    never received. It also takes in changed orders, items and policy. With
    ``until`` (a date such as ``2018-06-30``) later lines wait. Without any
    change nothing is committed. Returns the match of all lines so far.
    """
    kept, number = _merge_bill(spark, source, folder, until)
    return kept.read("match", number).select(*recon.MATCH_COLUMNS)


def run_recon_history(spark: SparkSession, source: str, folder: str) -> DataFrame:
    """Bring the match in ``folder`` and each key's status history up to date; return the history.

    The history comes from the dated accrual and the daily rollups that the
    match keeps; see :func:`settlekit.operators.history.status_history`.
    """
    kept, number = _merge_bill(spark, source, folder, None)
    accrual, rollups = kept.read("accrual", number), kept.read("rollups", number)
    rows = history.status_history(accrual, rollups, tables(spark, source).rate_card)
    return kept.write(rows, "history", number)


def recon_incremental_merge_job(spark: SparkSession, path: str) -> DataFrame:
    """The match of the whole bill, merged into a new table."""
    return run_incremental_recon(spark, path, work_dir(spark, "recon_table"))


def recon_history_run_job(spark: SparkSession, path: str) -> DataFrame:
    """Since when each key has had its status, from a new reconciliation table."""
    return run_recon_history(spark, path, work_dir(spark, "recon_table"))


# -- receivables ledger ---------------------------------------------------------

LEDGER_COLUMNS = [
    "invoice_id",
    "client_id",
    "client_state",
    "invoice_date",
    "credit_terms_days",
    "due_date",
    "invoice_amount",
    "paid_date",
    "writeoff_date",
]


def merge_ledger_extracts(spark: SparkSession, folder: str, extracts: DataFrame) -> DataFrame:
    """Upsert ``extracts`` (ledger rows with a ``batch_id``) by invoice; return the ledger.

    Only batches after the last merged one are read, all in one pass. The
    latest batch's values win, and a NULL never clears a known date.
    """
    kept = Snapshots(spark, folder.rstrip("/"))
    number, merged = kept.last()
    rows = extracts.where(F.col("batch_id") > merged).select("batch_id", *LEDGER_COLUMNS)
    latest = rows.agg(F.max("batch_id")).first()[0]
    if latest is None:
        return kept.read("ledger", number) if number else rows.select(*LEDGER_COLUMNS)
    if number:
        rows = rows.unionByName(kept.read("ledger", number).withColumn("batch_id", F.lit("")))
    known = lambda date: F.max_by(date, F.when(F.col(date).isNotNull(), F.col("batch_id")))
    newest = rows.groupBy("invoice_id").agg(
        F.max_by(F.struct(*LEDGER_COLUMNS), "batch_id").alias("row"),
        known("paid_date").alias("paid_date"),
        known("writeoff_date").alias("writeoff_date"),
    )
    dates = ("paid_date", "writeoff_date")
    ledger = kept.write(newest.select(*(F.col(c if c in dates else f"row.{c}") for c in LEDGER_COLUMNS)), "ledger", number + 1)
    kept.commit(number + 1, latest)
    return ledger
