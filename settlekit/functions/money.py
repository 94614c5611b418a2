"""Exact decimal money and ratio helpers.

Money is ``decimal(18,2)`` throughout. Sums are cast back to that type, and
every ratio is computed in decimals and rounded half-up (away from zero), so a
2% tolerance or a percentage never depends on binary floating point.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.schemas import MONEY, RATE


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """Cast to ``decimal(18,2)``, rounding half-up when the input has more places."""
    return F.round(col_(c), 2).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Sum of money, NULL when every value is NULL."""
    return F.sum(col_(c)).cast(MONEY)


def money_sum0(c: Column | str) -> Column:
    """Sum of money with NULLs skipped, 0 when nothing is left."""
    return F.coalesce(F.sum(col_(c)), F.lit(0)).cast(MONEY)


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(col_(c), F.lit(Decimal("0.00")).cast(MONEY))


def rate_lit(value: float | str | Decimal) -> Column:
    """A policy rate literal as ``decimal(9,6)``."""
    return F.lit(Decimal(str(value))).cast(RATE)


def ratio_half_up(
    num: Column | str,
    den: Column | str,
    places: int,
    out: T.DecimalType,
    scale: int = 1,
) -> Column:
    """``scale * num / den`` rounded half-up to ``places``; NULL when ``den`` is 0 or NULL.

    The only rounding step is exact: with u = 10^places, the result is the whole
    part of (2 * scale * u * num + den) / (2 * den), in units of 1/u, and the
    remainder is taken off before dividing.
    """
    n = col_(num).cast(T.DecimalType(24, 2))
    d = F.nullif(col_(den).cast(T.DecimalType(24, 2)), F.lit(0))
    twice = F.abs(d) * F.lit(Decimal(2))
    raised = F.abs(n) * F.lit(Decimal(2 * scale * 10**places)) + F.abs(d)
    whole = F.round((raised - raised % twice) / twice).cast(T.DecimalType(20, 0))
    sign = F.when((n < 0) == (d < 0), F.lit(Decimal(1))).otherwise(F.lit(Decimal(-1)))
    return (sign * whole * F.lit(Decimal(1).scaleb(-places))).cast(out)


def pct_half_up(num: Column | str, den: Column | str, places: int, out: T.DecimalType) -> Column:
    """Percentage ``100 * num / den`` rounded half-up; NULL when ``den`` is 0 or NULL."""
    return ratio_half_up(num, den, places, out, scale=100)


def plain_text(c: Column | str) -> Column:
    """A decimal as plain text with its own places, e.g. ``12.30`` or ``-0.01``."""
    return col_(c).cast(T.StringType())


def percent_text(rate: Column | str) -> Column:
    """A rate such as 0.020000 as a short percentage text such as ``2%``."""
    raw = (col_(rate) * F.lit(100)).cast(T.DecimalType(12, 4)).cast(T.StringType())
    trimmed = F.regexp_replace(raw, r"(\.\d*?[1-9])0+$|\.0+$", "$1")
    return F.concat(trimmed, F.lit("%"))
