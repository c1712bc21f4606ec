"""Readers and writers for the raw inputs, staged tables and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_json(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """JSON lines (the codec, e.g. bzip2, follows the file extension)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Comma-separated files with a header, by path or glob.

    Columns are bound by header name, never by position: the file is read as
    strings and the declared columns are then picked by name and cast. Values
    are not trimmed and may hold line breaks and doubled quotes, so each file
    is read by one task: store a large table in many files.
    """
    df = (spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
          .option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false")
          .csv(path))
    if schema is None:
        return df
    return df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Parquet, optionally with a declared schema (columns bound by name)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None,
               fmt: str | None = None) -> DataFrame:
    """Read by format, taken from the extension when not given."""
    fmt = fmt or _format_of(path)
    if fmt == "json":
        return read_json(spark, path, schema)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    return read_parquet(spark, path, schema)


def _format_of(path: str) -> str:
    p = path.lower()
    for ext in (".bz2", ".gz", ".zst", ".snappy"):
        if p.endswith(ext):
            p = p[: -len(ext)]
    if p.endswith(".json") or p.endswith(".jsonl"):
        return "json"
    if p.endswith(".csv"):
        return "csv"
    return "parquet"


def write_parquet(df: DataFrame, path: str) -> None:
    """Write a table; fails if the path already exists (nothing is overwritten)."""
    df.write.mode("errorifexists").parquet(path)


def write_report(df: DataFrame, path: str, order_by: list[str] | None = None) -> None:
    """Write a report as a folder holding one CSV part with a header.

    Reports are aggregates, so one partition is enough; rows are sorted for a
    stable file. Text is written untrimmed so it reads back unchanged.
    """
    out = df.repartition(1)
    if order_by:
        out = out.sortWithinPartitions(*order_by)
    (out.write.mode("errorifexists")
        .option("header", "true").option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path))


def read_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Re-read a stored report with its declared types (dates as yyyy-MM-dd).

    Values may hold line breaks, so a file is read whole; a report is one file.
    """
    df = (spark.read.option("header", "true").option("multiLine", "true").option("escape", '"')
          .option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false")
          .csv(path))
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if f.dataType.typeName() == "date":
            cols.append(F.to_date(c, "yyyy-MM-dd").alias(f.name))
        else:
            cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(cols)


def literal_table(spark: SparkSession, rows: list, schema: StructType | str) -> DataFrame:
    """A small table of constants."""
    return spark.createDataFrame(rows, schema)
