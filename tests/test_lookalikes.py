"""Look-alike bill lines against a comparison of every line with every other, with planted copies."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from settlekit.operators.lookalikes import near_duplicate_bill_lines
from settlekit.operators.lookalikes_sql import NEAR_DUPLICATE_BILL_LINES
from settlekit.sources.tables import tables
from tests.support import assert_same_rows


def test_planted_copies_are_found(spark, sf0001, scratch):
    t = tables(spark, sf0001)
    kind, order = F.crc32("bill_line_id") % 40, F.col("order_id")
    at = (F.crc32("order_id") % 32).cast("int")
    # Made-up copies under new line ids: a letter replaced, dropped or added, another case, another seller, short ids.
    changed = (
        F.when(kind == 0, F.concat(F.substring(order, F.lit(1), at), F.lit("x"), F.substring(order, at + 2, F.lit(40))))
        .when(kind == 1, F.concat(F.substring(order, F.lit(1), at), F.substring(order, at + 2, F.lit(40))))
        .when(kind == 2, F.concat(F.substring(order, F.lit(1), at), F.lit("x"), F.substring(order, at + 1, F.lit(40))))
        .when(kind == 3, F.concat(F.lit(" "), F.upper(order)))
        .when(kind == 4, F.substring(order, 1, 7))
        .otherwise(order)
    )
    copies = t.carrier_bill.where(kind < 7).withColumns(
        {
            "bill_line_id": F.concat(F.lit("COPY"), "bill_line_id"),
            "order_id": changed,
            "seller_id": F.when(kind == 5, F.lit("another")).otherwise(F.col("seller_id")),
            "billed_freight": (F.col("billed_freight") * F.when(kind == 6, 1.5).otherwise(1.01)).cast("decimal(18,2)"),
            "bill_date": F.date_add("bill_date", (F.crc32("order_id") % 40).cast("int")),
        }
    )
    t.carrier_bill.unionByName(copies).write.parquet(f"{scratch}/bill")
    found = near_duplicate_bill_lines(spark.read.parquet(f"{scratch}/bill"), t.order_items, t.rate_card)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW carrier_bill AS SELECT * FROM read_parquet('{scratch}/bill/*.parquet')")
    for name in ("order_items", "rate_card"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf0001}/{name}.parquet')")
    assert_same_rows(found, con, NEAR_DUPLICATE_BILL_LINES)
    assert found.where("bill_line_id LIKE 'COPY%'").count() > 30


def _nodes(plan):
    """The nodes of a plan that has run, with those of its stages."""
    yield plan
    if plan.nodeName() == "AdaptiveSparkPlan":
        yield from _nodes(plan.executedPlan())
    elif plan.nodeName().endswith("QueryStage"):
        yield from _nodes(plan.plan())
    for k in range(plan.children().size()):
        yield from _nodes(plan.children().apply(k))


def test_a_line_lies_in_few_blocks(spark, sf001):
    t = tables(spark, sf001)
    found = near_duplicate_bill_lines(t.carrier_bill, t.order_items, t.rate_card)
    found.collect()
    made = [n.metrics().apply("numOutputRows").value() for n in _nodes(found._jdf.queryExecution().executedPlan()) if n.nodeName() == "Generate"]
    assert made and sum(made) < 3 * t.carrier_bill.count()
