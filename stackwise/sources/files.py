"""File sinks and sources: frame tables as Parquet or CSV, metric reports as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# CSV options that make a write/read round trip lossless: infinities and NaN
# spelled out, no whitespace trimming, NULL written as \N (the usual bulk-load
# marker) so that it stays apart from the empty string.
CSV_OPTIONS = {
    "header": "true",
    "nullValue": "\\N",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
    "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
}


def write_frames(df: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists", partition_by: list[str] | None = None) -> None:
    """Write a frame table as Parquet or as CSV with a header line."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def read_frames_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_frames_csv(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """Read a CSV frame table with a header against a declared schema (no inference)."""
    reader = spark.read.schema(schema).options(**CSV_OPTIONS).option("mode", "FAILFAST")
    if multiline:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)


def write_report(df: DataFrame, path: str, mode: str = "errorifexists", grows: bool = False) -> None:
    """Save a metric table as JSON lines: one small file, or as many as there are tasks for a report that ``grows`` with the data."""
    (df if grows else df.coalesce(1)).write.mode(mode).json(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
