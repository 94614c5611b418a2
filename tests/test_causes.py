"""Carriers' rate changes: planted steps are found in their month, flat series have none."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from settlekit.operators.causes import LEVEL_ROWS, carrier_rate_changes

COLUMNS = "carrier_id string, recon_status string, billed_unit decimal(18,2), sor_freight decimal(18,2), first_billed date"


def months(carrier: str, ratios: list[float], rows: int = LEVEL_ROWS) -> list[tuple]:
    """Made-up keys of one carrier: ``rows`` a month, billed at the month's ratio."""
    return [
        (carrier, "OVERBILLED", Decimal(f"{ratio * 100:.2f}"), Decimal(100), dt.date(2016 + n // 12, n % 12 + 1, 28))
        for n, ratio in enumerate(ratios)
        for _ in range(rows)
    ]


def test_changes_are_found_in_their_month(spark):
    wobble = [0.98, 1.02] * 4
    rows = (
        months("flat", wobble * 3)
        + months("rise", wobble + [1.1 * w for w in wobble])
        + months("fall and rise", wobble + [0.9 * w for w in wobble] + wobble)
        + months("few rows", [1.0] * 6 + [1.5] * 6, rows=LEVEL_ROWS - 1)
        + months("one month", [1.0] * 8 + [1.5] + [1.0] * 8)
        + [("rise", "OVERBILLED", None, Decimal(100), dt.date(2016, 1, 1)), ("rise", "DUPLICATE", Decimal(900), Decimal(1), dt.date(2016, 1, 1))]
    )
    found = {
        (r.carrier_id, r.change_month): (round(r.ratio_before, 3), round(r.ratio_after, 3))
        for r in carrier_rate_changes(spark.createDataFrame(rows, COLUMNS)).collect()
    }
    assert found == {
        ("rise", dt.date(2016, 9, 1)): (1.0, 1.1),
        ("fall and rise", dt.date(2016, 9, 1)): (1.0, 0.9),
        ("fall and rise", dt.date(2017, 5, 1)): (0.9, 1.0),
    }
    assert carrier_rate_changes(spark.createDataFrame([], COLUMNS)).isEmpty()
