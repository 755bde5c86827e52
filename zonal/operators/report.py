"""Report, map and chart tables: quantile classes, histograms, rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def quantile_class(df: DataFrame, value: str, out: str, classes: int = 5) -> DataFrame:
    """Add ``out = ceil(classes * c / n)`` computed in integer arithmetic.

    ``n`` counts rows with a value and ``c`` those whose value is at most
    this one, so ties share a class and classes never fall as the value
    rises; a null value gets a null class. Meant for zone-level tables,
    whose size is fixed by the zone layer: ``c`` comes from counts per
    distinct value and one ordered running sum over those distinct values.
    """
    v = F.col(value)
    per_value = df.filter(v.isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("__k"))
    running = Window.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = per_value.agg(F.sum("__k")).scalar()
    classed = per_value.select(
        value,
        F.floor((F.lit(classes) * F.sum("__k").over(running) + n - 1) / n).cast("int").alias(out),
    )
    return df.join(classed, df[value].eqNullSafe(classed[value]), "left").select(
        df["*"], classed[out]
    )


def histogram(
    df: DataFrame, value: str, lo: float, hi: float, bins: int, by: list[str] | None = None
) -> DataFrame:
    """Counts per equal-width bin; bin 0 is below ``lo``, ``bins + 1`` at or above ``hi``."""
    by = by or []
    v = F.col(value).cast("double")
    width = (hi - lo) / bins
    b = (
        F.when(v < lo, F.lit(0))
        .when(v >= hi, F.lit(bins + 1))
        .otherwise(F.lit(1) + F.floor(F.lit(float(bins)) * (v - F.lit(float(lo))) / F.lit(float(hi - lo))))
        .cast("int")
    )
    counted = df.filter(v.isNotNull() & ~F.isnan(v)).groupBy(*by, b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    bin_lo = F.when((F.col("bin") >= 1) & (F.col("bin") <= bins), F.lit(float(lo)) + (F.col("bin") - 1) * width).when(
        F.col("bin") == bins + 1, F.lit(float(hi))
    )
    bin_hi = F.when((F.col("bin") >= 1) & (F.col("bin") <= bins), F.lit(float(lo)) + F.col("bin") * width).when(
        F.col("bin") == 0, F.lit(float(lo))
    )
    return counted.select(*by, "bin", bin_lo.alias("bin_lo"), bin_hi.alias("bin_hi"), "n")


def rank_within(
    df: DataFrame, partition: str, value: str, tie: str, out: str = "price_rank"
) -> DataFrame:
    """Number rows from 1 within ``partition`` by ``value`` descending, nulls last."""
    w = Window.partitionBy(partition).orderBy(F.col(value).desc_nulls_last(), F.col(tie).asc())
    return df.withColumn(out, F.row_number().over(w).cast("int"))
