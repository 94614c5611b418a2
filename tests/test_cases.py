"""Linked exception cases against a plain union-find."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from decimal import Decimal

import pytest

from settlekit.operators import recon
from settlekit.operators.cases import linked_exception_cases
from settlekit.plans import jobs
from settlekit.sources.tables import tables


def plain_cases(rows) -> dict:
    """The set of exceptions per exception, by joining whatever shares a link one after the other."""
    parent = list(range(len(rows)))

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    links = defaultdict(list)
    for n, r in enumerate(rows):
        if r.order_id is not None:
            links["order", r.order_id.strip(" ").lower()].append(n)
        if None not in (r.carrier_id, r.seller_id, r.first_billed):
            month = (r.first_billed.year, r.first_billed.month)
            links[r.recon_status, r.carrier_id, r.seller_id.strip(" ").lower(), month].append(n)
    for members in links.values():
        for n in members[1:]:
            parent[root(n)] = root(members[0])
    members = defaultdict(set)
    for n, r in enumerate(rows):
        members[root(n)].add((r.order_id, r.seller_id))
    return {(r.order_id, r.seller_id): members[root(n)] for n, r in enumerate(rows)}


def assert_plain(exceptions) -> dict:
    rows = exceptions.collect()
    wanted = plain_cases(rows)
    found = linked_exception_cases(exceptions).collect()
    assert len(found) == len(rows)
    cases = defaultdict(list)
    for r in found:
        cases[r.case_id].append(r)
    for members in cases.values():
        keys = {(r.order_id, r.seller_id) for r in members}
        assert all(wanted[key] == keys for key in keys)
        assert {r.n_exceptions for r in members} == {len(members)}
        assert {r.case_impact for r in members} == {sum((r.impact_amount or Decimal(0) for r in members), Decimal(0))}
    return cases


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cases_of_the_tables(spark, folder):
    matched = jobs.dated_match(tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder)))
    assert_plain(recon.exception_rows(matched, keep=["first_billed"]))


def test_chains_and_missing_values(spark):
    day, later = dt.date(2018, 1, 31), dt.date(2018, 2, 28)
    # Made-up exceptions: o1-o2-o3 form a chain through sellers a and b; the others lack a link each.
    rows = [
        ("o1", "a", "DUPLICATE", Decimal(1), "C1", day),
        (" O2", "A ", "DUPLICATE", Decimal(2), "C1", day),
        ("o2", "b", "OVERBILLED", None, "C1", later),
        ("o3", "b", "OVERBILLED", Decimal(4), "C1", later),
        ("o3", "c", "NOT_BILLED", Decimal(-5), None, None),
        ("o4", "a", "DUPLICATE", Decimal(6), "C1", later),
        ("o5", "d", "NOT_BILLED", Decimal(7), None, None),
        ("O5", "e", "NOT_BILLED", Decimal(7), None, None),
        (None, "f", "MISSING_ORDER", Decimal(8), None, day),
        (None, None, "MISSING_ORDER", Decimal(8), "C1", day),
    ]
    columns = "order_id string, seller_id string, recon_status string, impact_amount decimal(18,2), carrier_id string, first_billed date"
    exceptions = spark.createDataFrame(rows, columns)
    assert sorted(map(len, assert_plain(exceptions).values())) == [1, 1, 1, 2, 5]
    assert linked_exception_cases(exceptions.limit(0)).isEmpty()
