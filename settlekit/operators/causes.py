"""Where exceptions pile up, and since when carriers bill at another rate."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from settlekit.operators.recon import MATCH, NO_ACTIVITY, OVERBILLED, PRIORITY_RANK, UNDERBILLED

ATTRIBUTES = ["carrier_id", "seller_state", "purchase_month"]
LEAST_ROWS = 10
ROWS_PER_PATTERN_ROW = 1000
LEVEL_MONTHS = 6
LEVEL_ROWS = 50
LEVEL_STEP = 1.05


def exception_root_causes(recon: DataFrame, order_headers: DataFrame, sellers: DataFrame) -> DataFrame:
    """How often each exception status comes with a carrier, seller state, purchase month or several of them.

    NULL means that the pattern leaves the attribute open; a key without an
    attribute is in no pattern that sets it. ``lift`` compares the pattern's
    exception rate with the rate of all keys. Patterns stay if they have the
    status ``LEAST_ROWS`` times and on one of ``ROWS_PER_PATTERN_ROW`` keys. Keys
    are counted once per full combination; patterns are summed from those counts.
    """
    statuses = list(PRIORITY_RANK)
    months = order_headers.select("order_id", F.trunc("order_purchase_timestamp", "month").alias("purchase_month"))
    counts = (
        recon.where(F.col("recon_status") != NO_ACTIVITY)
        .select("order_id", "seller_id", "carrier_id", "recon_status")
        .join(months, "order_id", "left")
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .groupBy(*ATTRIBUTES)
        .agg(F.count(F.lit(1)).alias("n_keys"), *(F.count_if(F.col("recon_status") == s).alias(s) for s in statuses))
    )
    sums = [F.sum(c).alias(c) for c in ("n_keys", *statuses)]
    is_open = {c: F.grouping(c).alias(f"{c}_open") for c in ATTRIBUTES}
    patterns = counts.cube(*ATTRIBUTES).agg(*sums, *is_open.values())
    for c in ATTRIBUTES:
        patterns = patterns.where((F.col(f"{c}_open") == 1) | F.col(c).isNotNull())
    some_set = sum(F.col(f"{c}_open") for c in ATTRIBUTES) < len(ATTRIBUTES)

    def by_status(df: DataFrame, n: str) -> DataFrame:
        pairs = F.array(*(F.struct(F.lit(s).alias("recon_status"), F.col(s).alias(n)) for s in statuses))
        return df.select(*(c for c in df.columns if c not in statuses), F.inline(pairs))

    overall = by_status(counts.agg(*sums).withColumnRenamed("n_keys", "all_keys"), "all_exceptions")
    n, rate = F.col("n_exceptions"), F.col("n_exceptions") / F.col("n_keys")
    return (
        by_status(patterns.where(some_set), "n_exceptions")
        .join(F.broadcast(overall), "recon_status")
        .where((n >= LEAST_ROWS) & (n * ROWS_PER_PATTERN_ROW >= F.col("all_keys")))
        .select(
            *ATTRIBUTES, "recon_status", "n_keys", "n_exceptions",
            rate.alias("exception_rate"),
            (rate / (F.col("all_exceptions") / F.col("all_keys"))).alias("lift"),
        )
    )


def carrier_rate_changes(recon: DataFrame) -> DataFrame:
    """Months from which a carrier's billed freight stays at another share of the accrued freight.

    In a month of change, the ratios of that and the next months all lie
    ``LEVEL_STEP`` times above (or below) those of the months before,
    ``LEVEL_MONTHS`` on each side. Only months with ``LEVEL_ROWS`` keys are
    compared; the ratios before and after cover all months between changes.
    ``recon`` carries ``first_billed``, the bill date of a key's only line.
    """
    comparable = recon.where(
        F.col("recon_status").isin(MATCH, OVERBILLED, UNDERBILLED)
        & F.col("billed_unit").isNotNull() & F.col("sor_freight").isNotNull()
    )
    months = comparable.groupBy("carrier_id", F.trunc("first_billed", "month").alias("change_month")).agg(
        F.sum("billed_unit").alias("billed"), F.sum("sor_freight").alias("accrued"), F.count(F.lit(1)).alias("n_keys")
    )
    # A carrier has one row per month here, so these windows are short.
    ratio = F.when(F.col("accrued") > 0, F.col("billed").cast("double") / F.col("accrued").cast("double"))
    compared = months.withColumn("ratio", F.when(F.col("n_keys") >= LEVEL_ROWS, ratio))
    by_month = Window.partitionBy("carrier_id", F.col("ratio").isNull()).orderBy("change_month")
    before, after = by_month.rowsBetween(-LEVEL_MONTHS, -1), by_month.rowsBetween(0, LEVEL_MONTHS - 1)
    full = (F.count("ratio").over(before) == LEVEL_MONTHS) & (F.count("ratio").over(after) == LEVEL_MONTHS)
    above = F.min("ratio").over(after) >= F.max("ratio").over(before) * LEVEL_STEP
    below = F.max("ratio").over(after) * LEVEL_STEP <= F.min("ratio").over(before)
    marked = compared.withColumn("changes", F.coalesce(full & (above | below), F.lit(False)))
    so_far = Window.partitionBy("carrier_id").orderBy("change_month")
    levels = (
        marked.withColumn("level", F.count_if("changes").over(so_far))
        .groupBy("carrier_id", "level")
        .agg(F.min("change_month").alias("change_month"), F.sum("billed").alias("billed"), F.sum("accrued").alias("accrued"))
        .withColumn("ratio_after", ratio)
        .withColumn("ratio_before", F.lag("ratio_after").over(so_far))
    )
    return levels.where("level > 0").select("carrier_id", "change_month", "ratio_before", "ratio_after")
