"""Zone-name reconciliation: matching keys and exact-then-fuzzy resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.functions.text import digits_of, name_key


def normalize_zone_names(*columns: DataFrame) -> DataFrame:
    """Distinct raw spellings (first column of each input) with their ``name_key``."""
    raws = None
    for df in columns:
        one = df.select(F.col(df.columns[0]).alias("raw")).filter(F.col("raw").isNotNull())
        raws = one if raws is None else raws.unionByName(one)
    return raws.distinct().select("raw", name_key("raw").alias("name_key"))


def resolve_names(
    queries: DataFrame,
    dictionary: DataFrame,
    parent: str,
    raw: str,
    dict_id: str,
    dict_name: str,
    dict_parent: str | None = None,
    max_distance: int = 2,
) -> DataFrame:
    """Match free-text names to a dictionary of zones within the same parent.

    ``queries`` supplies ``(parent, raw)``; ``dictionary`` supplies
    ``(dict_parent, dict_id, dict_name)``. Per distinct ``(parent, raw)``:

    * ``exact`` - one zone of the parent has the same key (two or more give
      ``ambiguous`` at distance 0);
    * ``fuzzy`` - otherwise, a single nearest zone within ``max_distance``
      edits that has the same digit sequence;
    * ``ambiguous`` - a tie at the nearest distance;
    * ``unmatched`` - none, or a null parent or empty key.

    Only distinct names are compared, and only against zones of the same
    parent, the same digits and a key length within ``max_distance``; the
    length band is an equi-join key, so no pair outside it is formed.
    """
    dict_parent = dict_parent or parent
    q = (
        queries.select(F.col(parent).cast("long").alias("p"), F.col(raw).alias("raw"))
        .filter(F.col("raw").isNotNull())
        .distinct()
        .withColumn("key", name_key("raw"))
    )
    d = dictionary.select(
        F.col(dict_parent).cast("long").alias("p"),
        F.col(dict_id).cast("long").alias("zid"),
        name_key(dict_name).alias("key"),
    ).filter(F.col("p").isNotNull() & (F.col("key") != ""))

    exact_counts = d.groupBy("p", "key").agg(
        F.count(F.lit(1)).alias("n_exact"), F.min("zid").alias("exact_zid")
    )
    usable = F.col("p").isNotNull() & (F.col("key") != "")
    q1 = q.join(exact_counts, ["p", "key"], "left").withColumn("usable", usable)

    pending = q1.filter(F.col("usable") & F.col("n_exact").isNull()).select(
        "p", "raw", "key", digits_of("key").alias("digits"), F.length("key").alias("qlen")
    )
    band = d.select(
        "p",
        "zid",
        F.col("key").alias("dkey"),
        digits_of("key").alias("digits"),
        F.explode(
            F.sequence(
                F.greatest(F.length("key") - max_distance, F.lit(0)),
                F.length("key") + max_distance,
            )
        ).alias("qlen"),
    )
    cands = (
        pending.join(band, ["p", "digits", "qlen"])
        .withColumn("dist", F.levenshtein("key", "dkey", max_distance))
        .filter((F.col("dist") >= 0) & (F.col("dist") <= max_distance))
    )
    per_dist = cands.groupBy("p", "raw", "dist").agg(
        F.count(F.lit(1)).alias("n"), F.min("zid").alias("zid")
    )
    best = per_dist.groupBy("p", "raw").agg(
        F.min_by(F.struct("n", "zid", "dist"), F.col("dist")).alias("b")
    )
    out = q1.join(best, ["p", "raw"], "left")
    status = (
        F.when(~F.col("usable"), "unmatched")
        .when(F.col("n_exact") == 1, "exact")
        .when(F.col("n_exact") >= 2, "ambiguous")
        .when(F.col("b").isNull(), "unmatched")
        .when(F.col("b.n") == 1, "fuzzy")
        .otherwise("ambiguous")
    )
    return out.select(
        F.col("p").alias(parent),
        F.col("raw").alias(raw),
        status.alias("match_status"),
        F.when(F.col("usable") & (F.col("n_exact") == 1), F.col("exact_zid"))
        .when(F.col("usable") & F.col("n_exact").isNull() & (F.col("b.n") == 1), F.col("b.zid"))
        .alias(dict_id),
        F.when(F.col("usable") & F.col("n_exact").isNotNull(), F.lit(0))
        .when(F.col("usable") & F.col("b").isNotNull(), F.col("b.dist"))
        .cast("int")
        .alias("distance"),
    )
