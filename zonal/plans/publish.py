"""Writing analysis outputs and reading them back from their committed version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from zonal.session import scratch_folder
from zonal.sources.writers import read_committed, write_committed


def output_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs, under the shared checkpoint root."""
    return scratch_folder(spark, name)


def publish(df: DataFrame, folder: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Commit ``df`` to ``folder`` and return the committed Parquet rows.

    Reading the written table back cuts the lineage: later steps start from
    stored rows instead of recomputing the plan that produced them.
    """
    write_committed(df, folder, fmt, partition_by=partition_by)
    out = read_committed(df.sparkSession, folder, "parquet", schema=df.schema)
    return out.select(*df.columns)
