"""Settlement policy as data: the rate card and the expected credit loss matrix."""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from settlekit.schemas import TABLES

# Default expected credit loss rate per aging bucket.
DEFAULT_ECL_RATES = {
    "Current": "0.009",
    "1-30": "0.009",
    "31-60": "0.156",
    "61-90": "0.442",
    "90+": "1.000",
}
DEFAULT_TOLERANCE = "0.02"
DEFAULT_COMMISSION = "0.12"


def policy_tables(
    spark: SparkSession,
    tolerance: str | Decimal = DEFAULT_TOLERANCE,
    commission: str | Decimal = DEFAULT_COMMISSION,
    ecl_rates: Mapping[str, str | Decimal] = DEFAULT_ECL_RATES,
) -> tuple[DataFrame, DataFrame]:
    """``(rate_card, ecl_matrix)`` as small local frames with the declared types."""
    rate_card = spark.createDataFrame(
        [
            ("freight_tolerance_pct", Decimal(str(tolerance)), "Accepted gap between carrier bill and accrued freight"),
            ("commission_rate", Decimal(str(commission)), "Platform commission on the goods value"),
        ],
        TABLES["rate_card"],
    )
    ecl = spark.createDataFrame(
        [(bucket, Decimal(str(rate))) for bucket, rate in ecl_rates.items()], TABLES["ecl_matrix"]
    )
    return rate_card, ecl
