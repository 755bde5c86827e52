"""Aggregate expressions shared by the analyses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"


def exact_median(c: Column | str) -> Column:
    """Exact median; the mean of the two middle values for an even count.

    Spark's ``percentile`` keeps one count per distinct value of the group
    and merges those maps across partitions, so memory follows the number
    of distinct values in a group, not its rows.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.percentile(c.cast("double"), 0.5)


def sorted_median(values: str) -> Column:
    """Median of a sorted array; the mean of the two middle values for an even count, null if empty."""
    n = F.size(values)
    return (F.get(values, F.floor((n - 1) / 2).cast("int")) + F.get(values, F.floor(n / 2).cast("int"))) / 2


def money_mean(c: Column | str) -> Column:
    """Mean of a money column: exact decimal sum, cast to double, over the count.

    Decimal addition is associative, so the result does not depend on row
    order or partitioning. Null when the group has no value.
    """
    c = F.col(c) if isinstance(c, str) else c
    v = c.cast(MONEY)
    return F.sum(v).cast("double") / F.count(v)


def share(part: Column, whole: Column) -> Column:
    """``part / whole`` as double; null when ``whole`` is 0 or null."""
    return F.try_divide(part.cast("double"), whole.cast("double"))


def average_ranks(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add the 1-based rank of ``value`` with ties given their mean rank.

    Meant for zone-level tables, whose size is fixed by the zone layer: the
    ranking window orders the whole table in one partition.
    """
    w = Window.orderBy(value)
    tie = Window.partitionBy(value)
    return df.withColumn(
        out,
        F.rank().over(w).cast("double") + (F.count(F.lit(1)).over(tie).cast("double") - 1.0) / 2.0,
    )


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation (Spark's streaming co-moments); null for n < 2 or zero variance."""
    n = F.count(F.lit(1))
    return F.when(
        (n >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0), F.corr(x, y)
    )
