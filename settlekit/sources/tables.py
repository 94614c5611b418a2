"""Typed reads of the settlement tables.

A table is read from ``<folder>/<name>.parquet`` (or any format Spark reads),
its columns are picked by name and cast to the declared types of
:mod:`settlekit.schemas`. Only the declared columns are selected, so Catalyst
prunes the rest at the scan, and a missing column fails with the table's name.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from settlekit.schemas import schema_for


class MissingColumnError(ValueError):
    """A table lacks a declared column."""


def conform(df: DataFrame, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Bind ``df``'s columns by name to the declared schema of ``name``; extra columns drop."""
    schema = schema or schema_for(name)
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in schema.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"table {name}: missing column(s) {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        source = df[present[field.name.lower()]]
        cols.append(source if df.schema[present[field.name.lower()]].dataType == field.dataType
                    else source.cast(field.dataType))
        cols[-1] = cols[-1].alias(field.name)
    return df.select(*cols)


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{folder.rstrip('/')}/{name}"


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table with its declared column types."""
    df = spark.read.format(fmt).load(table_path(folder, name, fmt))
    return conform(df, name)


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is no such folder; any other trouble is an error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


@dataclass(frozen=True)
class Tables:
    """Lazy handles on the settlement tables of one folder."""

    spark: SparkSession
    folder: str
    fmt: str = "parquet"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name, self.fmt)

    def get(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name, self.fmt)


def tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> Tables:
    """Handles on the tables in ``folder``; each attribute access reads one table."""
    return Tables(spark, folder, fmt)
