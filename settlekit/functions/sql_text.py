"""Small builders for reference SQL text (DuckDB dialect).

The reference queries state what each job returns in plain SQL, so tests can
compare the Spark plans against an independent engine. DuckDB divides
decimals in floating point, so ratios there are computed on exact integers:
for ``n >= 0`` and ``d > 0``, ``round(s * n / d, p)`` half-up is
``(2 * s * 10^p * n + d) // (2 * d)`` in units of ``10^-p``.
"""

from __future__ import annotations


def as_int(expr: str, cents: bool) -> str:
    """An exact integer from a count (``cents=False``) or a 2-place decimal (``cents=True``)."""
    return f"CAST(({expr}) * 100 AS HUGEINT)" if cents else f"CAST(({expr}) AS HUGEINT)"


def ratio_sql(num: str, den: str, places: int, out: str, scale: int = 100, cents: bool = True) -> str:
    """SQL for ``scale * num / den`` rounded half-up (away from zero); NULL if den is 0 or NULL."""
    n, d = as_int(num, cents), as_int(den, cents)
    unit = "0." + "0" * (places - 1) + "1" if places > 0 else "1"
    factor = 2 * scale * 10**places
    return (
        f"(CASE WHEN ({d}) IS NULL OR ({d}) = 0 OR ({n}) IS NULL THEN NULL ELSE "
        f"CAST(SIGN({n}) * SIGN({d}) * ((({factor}) * ABS({n}) + ABS({d})) // (2 * ABS({d}))) * {unit} AS {out}) END)"
    )


def draw_sql(seed: int, salt: str, key: str) -> str:
    """The seeded draw of :func:`settlekit.functions.hashing.draw` in SQL."""
    return f"CAST(('0x' || substr(md5('{seed}|{salt}|' || CAST(({key}) AS VARCHAR)), 1, 8)) AS BIGINT)"
