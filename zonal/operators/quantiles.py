"""Exact quantiles per group, whatever the number of distinct values.

Spark's exact percentile holds one entry for each distinct value of a group in
memory, which fails for values that hardly repeat. Here the wanted ranks are
looked for by narrowing value ranges: the range is cut into buckets, their rows
are counted, and the bucket that holds the rank is the next range. Once a range
holds few rows they are sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonal.operators.joins import small
from zonal.session import checkpoint_root

BUCKETS = 1000
FEW_ROWS = 10_000


def exact_quantiles(rows: DataFrame, by: list[str], value: Column, probabilities: dict[str, float]) -> DataFrame:
    """One row per group: its keys, ``n`` and a column for each named probability.

    Quantiles interpolate linearly between order statistics at p*(n-1). Null
    values are left out, and groups without any other have no row. Null keys
    form their own group. Values must be finite.
    """
    checkpoint_root(rows.sparkSession)
    keys = [f"key{i}" for i in range(len(by))]
    values = rows.select(*[F.col(c).alias(k) for c, k in zip(by, keys)], value.cast("double").alias("v")).where("v is not null").checkpoint()
    groups = values.groupBy(*keys).agg(F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")).checkpoint()
    at = {name: F.lit(float(p)) * (F.col("n") - 1) for name, p in probabilities.items()}
    ranks = F.array_distinct(F.array(*[f(p).cast("long") for p in at.values() for f in (F.floor, F.ceil)]))
    # ``within`` is the rank inside the range from low to high, which holds n rows.
    ranges = groups.select(*keys, F.explode(ranks).alias("rank"), "n", "low", "high").withColumn("within", F.col("rank"))

    def inside(wanted: DataFrame) -> DataFrame:
        found = small(wanted.select(*[F.col(k).alias(f"of_{k}") for k in keys], "rank", "within", "low", "high"))
        same = [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys]
        return values.join(found, [*same, F.col("v").between(F.col("low"), F.col("high"))])

    wide = (F.col("n") > FEW_ROWS) & (F.col("low") < F.col("high"))
    done = ranges.where(~wide).checkpoint()
    ranges = ranges.where(wide).checkpoint()
    while not ranges.isEmpty():
        place = F.floor((F.col("v") - F.col("low")) / (F.col("high") - F.col("low")) * BUCKETS)
        counts = inside(ranges).groupBy(*keys, "rank", "within", F.least(place, F.lit(BUCKETS - 1)).alias("bucket")).agg(
            F.count("*").alias("n"), F.min("v").alias("low"), F.max("v").alias("high")
        )
        earlier = F.sum("n").over(Window.partitionBy(*keys, "rank").orderBy("bucket")) - F.col("n")
        found = counts.withColumn("earlier", earlier).where("within >= earlier and within < earlier + n")
        narrowed = found.select(*keys, "rank", "n", "low", "high", (F.col("within") - F.col("earlier")).alias("within")).checkpoint()
        done, ranges = done.unionByName(narrowed.where(~wide)), narrowed.where(wide).checkpoint()
    done = done.checkpoint()
    single = done.where("low = high").select(*keys, "rank", F.col("low").alias("v"))
    few = inside(done.where("low < high")).groupBy(*keys, "rank", "within").agg(F.sort_array(F.collect_list("v")).alias("sorted"))
    ranked = single.union(few.select(*keys, "rank", F.get("sorted", F.col("within").cast("int"))))
    ranked = ranked.groupBy(*[F.col(k).alias(f"of_{k}") for k in keys]).agg(F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("ranked"))

    def quantile(position: Column) -> Column:
        below, above = (F.element_at("ranked", f(position).cast("long")) for f in (F.floor, F.ceil))
        between = (F.ceil(position) - position) * below + (position - F.floor(position)) * above
        return F.when(below == above, below).otherwise(between)

    joined = groups.join(small(ranked.checkpoint()), [F.col(k).eqNullSafe(F.col(f"of_{k}")) for k in keys])
    return joined.select(*[F.col(k).alias(c) for c, k in zip(by, keys)], "n", *[quantile(p).alias(name) for name, p in at.items()])
