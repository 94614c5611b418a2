"""Writing named reports, and landing raw tables with declared types.

Every report goes to its own folder, replacing what was there. Runs that
must never expose half a report publish through :mod:`settlekit.plans.runs`,
which writes each run into its own folder and commits it last.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from settlekit.schemas import IDENTIFYING_COLUMNS, TABLES
from settlekit.sources.delimited import save_delimited
from settlekit.sources.tables import conform


def export_reports(
    reports: Mapping[str, DataFrame], path: str, limit: int | None = None, fmt: str = "csv"
) -> list[tuple[str, int]]:
    """Write each report to ``<path>/<name>``, overwriting; return ``(name, rows written)``.

    With ``limit`` only the first N rows in each report's own order are
    written. Row counts are read back from the written datasets.
    """
    spark = next(iter(reports.values())).sparkSession if reports else None
    written = []
    for name, df in reports.items():
        out = df.limit(limit) if limit is not None else df
        target = f"{path.rstrip('/')}/{name}"
        if fmt == "csv":
            save_delimited(out, target)
            n = spark.read.options(header="true", multiLine="true", quote='"', escape='"').csv(target).count()
        else:
            out.write.mode("overwrite").format(fmt).save(target)
            n = spark.read.format(fmt).load(target).count()
        written.append((name, n))
    return written


def counts_frame(spark: SparkSession, rows: list[tuple[str, int]], name: str = "report") -> DataFrame:
    """A small frame of ``(name, n_rows)`` pairs (one row per report written)."""
    return spark.createDataFrame(rows, f"{name} string, n_rows bigint")


def raw_table_ingest(spark: SparkSession, source: str, target: str, fmt: str = "parquet") -> DataFrame:
    """Land each input table with declared types; set aside rows missing identifying values.

    Each table is read once, typed by name (a missing or uncastable column
    fails the run naming the table), tagged valid or quarantined with a
    reason, and written in one pass partitioned by that tag. Counts come back
    from the written data.
    """
    counts = []
    for name, ids in IDENTIFYING_COLUMNS.items():
        raw = spark.read.format(fmt).load(f"{source.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{source}/{name}")
        typed = conform(raw, name, TABLES[name])
        reason = None
        for c in ids:
            cond = F.col(c).isNull()
            reason = F.when(cond, F.lit(f"null {c}")) if reason is None else reason.when(cond, F.lit(f"null {c}"))
        tagged = typed.withColumn("quarantine_reason", reason).withColumn(
            "ingest_status", F.when(F.col("quarantine_reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantined"))
        ).withColumn("table_name", F.lit(name))
        out = f"{target.rstrip('/')}/{name}"
        try:
            tagged.write.mode("overwrite").partitionBy("ingest_status").parquet(out)
        except Exception as exc:
            raise ValueError(f"table {name}: a column does not cast to its declared type: {exc}") from exc
        landed = spark.read.parquet(out)
        agg = landed.agg(
            F.count(F.lit(1)).alias("n_read"),
            F.count_if(F.col("ingest_status") == "valid").alias("n_valid"),
            F.count_if(F.col("ingest_status") == "quarantined").alias("n_quarantined"),
        ).first()
        counts.append((name, agg["n_read"], agg["n_valid"], agg["n_quarantined"]))
    return spark.createDataFrame(
        counts, "table_name string, n_read bigint, n_valid bigint, n_quarantined bigint"
    )


__all__ = ["export_reports", "counts_frame", "raw_table_ingest"]
