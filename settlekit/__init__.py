"""Freight settlement and receivables analytics on Spark.

The package matches carrier freight bills against accrued freight and proof of
delivery, reviews the exceptions, invoices sellers monthly, ages the
receivables ledger with expected credit loss, and scores the match rules
against bills built with known errors.

Every operator is a function from DataFrames to a DataFrame, built from
Spark's own expressions with exact decimal money, so Catalyst plans the whole
chain and the same code runs on a laptop or a cluster.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
