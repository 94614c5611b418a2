"""Lifetime credit losses against hand-worked chances."""

from __future__ import annotations

from decimal import Decimal

import pytest

from settlekit.operators.losses import lifetime_credit_loss

RATES = "from_bucket string, to_state string, roll_rate double"
SUMMARY = "aging_bucket string, open_amount decimal(18,2)"


def test_hand_worked_chances(spark):
    moves = [
        ("Current", "Current", 0.5), ("Current", "Paid", 0.3), ("Current", "1-30", 0.2),
        ("1-30", "Paid", 0.25), ("1-30", "Written off", 0.5), ("1-30", "61-90", 0.25),
        ("31-60", "31-60", 1.0),
        ("61-90", "61-90", None),
    ]
    summary = [("Current", Decimal(1000)), ("90+", Decimal(10))]
    ecl = spark.createDataFrame([("Current", Decimal("0.009"))], "aging_bucket string, ecl_rate decimal(9,6)")
    found = {
        r.aging_bucket: r
        for r in lifetime_credit_loss(spark.createDataFrame(moves, RATES), spark.createDataFrame(summary, SUMMARY), ecl).collect()
    }
    # Half of what leaves Current each month is 0.6 Paid and 0.4 in 1-30; a quarter of 1-30 gets stuck.
    chances = {"Current": (0.7, 0.2), "1-30": (0.25, 0.5), "31-60": (0, 0), "61-90": (0, 0), "90+": (0, 0)}
    assert found.keys() == chances.keys()
    for bucket, (paid, lost) in chances.items():
        assert (found[bucket].p_paid, found[bucket].p_written_off) == pytest.approx((paid, lost))
    assert found["Current"].expected_loss == pytest.approx(200)
    assert found["1-30"].ecl_rate is None and found["1-30"].open_amount == 0


def test_without_invoices(spark):
    none = lifetime_credit_loss(
        spark.createDataFrame([], RATES), spark.createDataFrame([], SUMMARY),
        spark.createDataFrame([], "aging_bucket string, ecl_rate decimal(9,6)"),
    )
    assert none.isEmpty()
