"""Global positions and exact quantiles equal a brute-force answer, whatever the partitioning."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from settlekit.functions.ranking import exact_quantiles, with_position


def _interpolated(values: list[float], q: float) -> float:
    ordered = sorted(values)
    pos = q * (len(ordered) - 1)
    lo, hi = int(pos // 1), -int(-pos // 1)
    return ordered[lo] + (ordered[hi] - ordered[lo]) * (pos - lo)


def test_positions_are_dense_and_ordered(spark):
    rng = random.Random(5)
    rows = [(f"s{rng.randrange(40):02d}", rng.randrange(3), i) for i in range(700)]
    df = spark.createDataFrame(rows, "seller string, state int, n int").repartition(9)
    placed = with_position(df, [F.col("seller"), F.col("state"), F.col("n")], out="pos").collect()
    expected = {r: i + 1 for i, r in enumerate(sorted(rows))}
    assert {(r["seller"], r["state"], r["n"]): r["pos"] for r in placed} == expected


@pytest.mark.parametrize("partitions", [1, 7])
def test_weighted_quantiles_equal_expanded_rows(spark, partitions):
    rng = random.Random(11)
    # Made-up totals with ties, a NULL and weights up to 4 rows each.
    rows = [(float(rng.choice([10, 10, 40, 100, 3.5, 72.25])), rng.randrange(1, 5)) for _ in range(300)]
    rows.append((None, 3))
    df = spark.createDataFrame(rows, "total double, w long").repartition(partitions)
    got = exact_quantiles(df, "total", [0.5, 0.9, 0.25], weight="w").first()
    expanded = [v for v, w in rows if v is not None for _ in range(w)]
    for i, q in enumerate([0.5, 0.9, 0.25]):
        assert got[f"q{i}"] == pytest.approx(_interpolated(expanded, q), abs=1e-9)


def test_quantiles_of_the_worked_example(spark):
    df = spark.createDataFrame([(10.0, 3), (40.0, 1), (100.0, 1)], "total double, w long")
    got = exact_quantiles(df, "total", [0.5, 0.9], weight="w").first()
    assert (got["q0"], got["q1"]) == (10.0, pytest.approx(76.0))
