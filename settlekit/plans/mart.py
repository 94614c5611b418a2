"""The linked fact and dimension tables that a dashboard on freight settlement and receivables reads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.operators import recon
from settlekit.schemas import MONEY
from settlekit.session import work_dir
from settlekit.sources.tables import tables

UNKNOWN = "unknown"
#: Each fact's columns that refer to a dimension of the same key column.
LINKS = {
    "fact_freight": {"dim_seller": "seller_key", "dim_carrier": "carrier_key", "dim_month": "month_key"},
    "fact_invoices": {"dim_seller": "seller_key", "dim_month": "month_key"},
}
AMOUNTS = {"fact_freight": "billed_total", "fact_invoices": "invoice_amount"}


class BrokenReferenceError(ValueError):
    """A fact row does not find exactly one row in a dimension."""


def id_key(column: str) -> Column:
    """A dimension key that no id can share with the unknown member."""
    return F.coalesce(F.concat(F.lit("id:"), F.col(column)), F.lit(UNKNOWN))


def month_key(column: str) -> Column:
    return F.coalesce(F.date_format(column, "yyyy-MM"), F.lit(UNKNOWN))


def fact_freight(matched: DataFrame, order_headers: DataFrame) -> DataFrame:
    """The rows of the match with keys for seller, carrier and month of purchase."""
    purchases = order_headers.select("order_id", "order_purchase_timestamp")
    return matched.join(purchases, "order_id", "left").select(
        id_key("seller_id").alias("seller_key"),
        id_key("carrier_id").alias("carrier_key"),
        month_key("order_purchase_timestamp").alias("month_key"),
        *recon.MATCH_COLUMNS,
    )


def fact_invoices(ar_invoices: DataFrame) -> DataFrame:
    """The invoices with keys for the invoiced seller and the month of the invoice."""
    return ar_invoices.select(id_key("client_id").alias("seller_key"), month_key("invoice_date").alias("month_key"), "*")


def _with_unknown(members: DataFrame, key: str) -> DataFrame:
    """The distinct members of a dimension and the one that stands for a missing value."""
    unknown = members.sparkSession.createDataFrame([(UNKNOWN,)], f"{key} string")
    return members.where(F.col(key) != UNKNOWN).distinct().unionByName(unknown, allowMissingColumns=True)


def dim_seller(sellers: DataFrame, freight: DataFrame, invoices: DataFrame) -> DataFrame:
    """Every seller that any table names, with city and state where they are known."""
    named = sellers.select("seller_id").union(freight.select("seller_id")).union(invoices.select("client_id")).distinct()
    known = named.join(sellers.select("seller_id", "seller_city", "seller_state"), "seller_id", "left")
    return _with_unknown(known.select(id_key("seller_id").alias("seller_key"), "seller_id", "seller_city", "seller_state"), "seller_key")


def check_references(fact: DataFrame, dimension: DataFrame, key: str, names: str) -> None:
    """Raise an error unless every row of ``fact`` finds exactly one row of ``dimension`` by ``key``."""
    members = dimension.groupBy(key).agg(F.count(F.lit(1)).alias("members"))
    wrong = fact.groupBy(key).agg(F.count(F.lit(1)).alias("rows")).join(members, key, "left").where(
        F.coalesce("members", F.lit(0)) != 1
    )
    example = wrong.first()
    if example is not None:
        raise BrokenReferenceError(f"{names}: {example['rows']} rows with {key} {example[key]!r} find {example['members'] or 0} rows")


def dashboard_mart_run(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Write two fact and three dimension tables under ``out``, replacing them; return rows and amount of each.

    A missing seller, carrier or month refers to the dimension's unknown member,
    so joining a fact to all its dimensions keeps its row count. That is checked
    on the written tables; a broken reference fails the run.
    """
    t, base = tables(spark, source), out.rstrip("/")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{base}/{name}")
        return spark.read.parquet(f"{base}/{name}")

    matched = recon.reconcile(t.order_items, t.order_headers, t.carrier_bill, t.rate_card)
    mart = {
        "fact_freight": written(fact_freight(matched, t.order_headers), "fact_freight"),
        "fact_invoices": written(fact_invoices(t.ar_invoices), "fact_invoices"),
    }
    freight, invoices = mart["fact_freight"], mart["fact_invoices"]
    months = freight.select("month_key").union(invoices.select("month_key"))
    carriers = freight.select("carrier_key", "carrier_id")
    mart["dim_seller"] = written(dim_seller(t.sellers, freight, invoices), "dim_seller")
    mart["dim_carrier"] = written(_with_unknown(carriers, "carrier_key"), "dim_carrier")
    mart["dim_month"] = written(_with_unknown(months, "month_key"), "dim_month")
    for fact, links in LINKS.items():
        for dimension, key in links.items():
            check_references(mart[fact], mart[dimension], key, f"{fact} to {dimension}")
    totals = None
    for name, df in mart.items():
        amount = F.sum(AMOUNTS[name]) if name in AMOUNTS else F.lit(None)
        row = df.agg(F.count(F.lit(1)).alias("n_rows"), amount.cast(MONEY).alias("total_amount"))
        row = row.select(F.lit(name).alias("table_name"), "n_rows", "total_amount")
        totals = row if totals is None else totals.unionByName(row)
    return totals


def dashboard_mart_run_job(spark: SparkSession, path: str) -> DataFrame:
    """The mart's tables in a new folder: rows and amount of each."""
    return dashboard_mart_run(spark, path, work_dir(spark, "dashboard_mart"))
