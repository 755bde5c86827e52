"""Readers for the input tables, always with an explicit schema.

Parquet is the default. CSV input is read with RFC 4180 quoting so that
quoted commas, doubled quotes, line breaks and emoji survive intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from zonal.sources.schemas import TABLES
from zonal.sources.writers import CSV_TEXT


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return f"{folder.rstrip('/')}/{name}.{fmt}"


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read one input table ``<folder>/<name>.<fmt>`` with its declared schema."""
    schema = schema or TABLES[name]
    path = table_path(folder, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt == "csv":
        return read_csv(spark, path, schema)
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    raise ValueError(f"unsupported format {fmt!r}")


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with a header, quoted fields spanning lines and doubled quotes; null is written as \\N."""
    return spark.read.schema(schema).options(header=True, multiLine=True, encoding="UTF-8", **CSV_TEXT).csv(path)


def read_tables(spark: SparkSession, folder: str, names: list[str] | None = None) -> dict[str, DataFrame]:
    """All (or the named) input tables of a folder."""
    return {n: read_table(spark, folder, n) for n in (names or list(TABLES))}
