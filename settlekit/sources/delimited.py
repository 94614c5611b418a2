"""Delimited text with a header: typed loads and order-keeping saves.

Loading reads every field as text and binds columns by header name before
casting to the declared types, so ids keep leading zeros and forms like
``1e5``, an empty field is NULL, and a wider or reordered file still loads.
Saving writes text that loads back to the same values: blanks are kept,
quotes are doubled, and a hidden row-order column lets a sorted report load
back in its own order without funnelling the write through one task.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from settlekit.schemas import schema_for

ROW_ORDER = "_row_order"
# Read-side stand-in for a quoted empty field, so that it stays an empty string
# while an unquoted empty field reads as NULL.
EMPTY_MARK = "\u0000empty\u0000"

_COMMON = {"header": "true", "quote": '"', "escape": '"', "sep": ","}
_WRITE = dict(
    _COMMON,
    ignoreLeadingWhiteSpace="false",
    ignoreTrailingWhiteSpace="false",
    nullValue="",
    emptyValue='""',
    quoteAll="false",
)
_READ = dict(_COMMON, mode="FAILFAST", nullValue="", emptyValue=EMPTY_MARK)


def _as_text(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(c).alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def save_delimited(df: DataFrame, path: str, keep_order: bool = True) -> None:
    """Write ``df`` as headed delimited text at ``path``, replacing what was there.

    With ``keep_order`` a ``_row_order`` column records each row's place in
    the frame's order (increasing, not dense), computed in the same stage as
    the sort, so every partition writes its own file in parallel.
    """
    out = df.withColumn(ROW_ORDER, F.monotonically_increasing_id()) if keep_order else df
    _as_text(out).write.mode("overwrite").options(**_WRITE).csv(path)


def _parse(raw: F.Column, dtype: T.DataType) -> F.Column:
    c = F.when(raw == F.lit(EMPTY_MARK), F.lit("")).otherwise(raw)
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, T.DateType):
        return F.to_date(c, "yyyy-MM-dd")
    if isinstance(dtype, T.TimestampNTZType):
        return F.to_timestamp_ntz(c)
    if isinstance(dtype, T.BooleanType):
        return F.lower(c).cast("boolean")
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.from_json(c, dtype)
    return c.cast(dtype)


def _files_by_header(spark: SparkSession, path: str) -> DataFrame:
    """The files of each first line that isn't blank, found in one job.

    The start of a file is read by one task, so the first line that the task
    meets is the file's own.
    """
    lines = spark.read.text(path).select("value", "_metadata.file_path", "_metadata.file_block_start")
    starts = lines.where((F.col("file_block_start") == 0) & (F.trim("value") != ""))
    headers = starts.groupBy("file_path").agg(F.first("value").alias("header"))
    return headers.groupBy("header").agg(F.sort_array(F.collect_list("file_path")).alias("files"))


def load_delimited(
    spark: SparkSession, path: str, schema: T.StructType, name: str = "table", line_breaks: bool = True
) -> DataFrame:
    """Read headed delimited text at ``path`` into ``schema``, columns bound by name in every file.

    Fields may hold line breaks unless ``line_breaks`` is off, which lets Spark
    split large files; column names never do. Saved reports share one header; of
    other folders every file's own header is read, and files with equal headers
    are read together.
    """

    def read(files: str | list[str]) -> DataFrame:
        return spark.read.options(**_READ, multiLine=str(line_breaks).lower()).csv(files)

    whole = read(path)
    groups = {tuple(whole.columns): [path]}
    if ROW_ORDER not in whole.columns and len(whole.inputFiles()) > 1:
        by_name = {}
        for row in _files_by_header(spark, path).collect():
            members = [unquote(file) for file in row.files]
            by_name.setdefault(tuple(read(members[0]).columns), []).extend(members)
        groups = by_name or groups
    parts = []
    for header, members in groups.items():
        missing = [f.name for f in schema.fields if f.name not in header]
        if missing:
            raise ValueError(f"{name}: missing column(s) {', '.join(missing)} in {members[0]}")
        parts.append(
            read(members).select(
                *[_parse(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields],
                *([F.col(ROW_ORDER).cast("bigint").alias(ROW_ORDER)] if ROW_ORDER in whole.columns else []),
            )
        )
    typed = reduce(DataFrame.unionByName, parts)
    if ROW_ORDER in whole.columns:
        return typed.orderBy(ROW_ORDER).drop(ROW_ORDER)
    return typed


def load_table(spark: SparkSession, path: str, table: str, fmt: str = "csv", line_breaks: bool = True) -> DataFrame:
    """Read an input table or saved report with its declared types.

    ``fmt="csv"`` reads headed delimited text; any other format is read by
    Spark and bound by name the same way. Switch ``line_breaks`` off for text
    without line breaks inside fields, so that many tasks share a large file.
    """
    schema = schema_for(table)
    if fmt == "csv":
        return load_delimited(spark, path, schema, table, line_breaks)
    from settlekit.sources.tables import conform

    return conform(spark.read.format(fmt).load(path), table, schema)
