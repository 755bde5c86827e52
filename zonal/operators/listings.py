"""Listing operators: cleaning, latest scrape, merge, outliers and ingest checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonal.functions.geo import valid_point
from zonal.functions.text import parse_price
from zonal.operators.joins import small
from zonal.operators.quantiles import exact_quantiles
from zonal.session import checkpoint_root

REASONS = ("bad_price", "bad_location", "bad_rooms")


def _reasons(*pairs: tuple[str, Column]) -> Column:
    """Array of the reason names whose condition holds, in the given order."""
    return F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in pairs])
    )


def clean_listings(df: DataFrame, price_raw: str = "price_raw") -> DataFrame:
    """Add a decimal ``price`` and the ordered ``reject_reasons`` of each row.

    Keeps every row. Reasons: ``bad_price`` (unreadable or zero price),
    ``bad_location`` (missing, NaN or out-of-range point) and ``bad_rooms``
    (negative rooms; null rooms are fine). An empty list means clean.
    """
    price = parse_price(F.col(price_raw))
    out = df.withColumn("price", price)
    reasons = _reasons(
        ("bad_price", F.col("price").isNull() | (F.col("price") == 0)),
        ("bad_location", ~valid_point(F.col("lon"), F.col("lat"))),
        ("bad_rooms", F.col("rooms") < 0),
    )
    return out.withColumn("reject_reasons", reasons)


def only_clean(df: DataFrame) -> DataFrame:
    return df.filter(F.size("reject_reasons") == 0)


def latest_per_key(
    df: DataFrame,
    key: str | list[str],
    order: list[Column],
    count_distinct: dict[str, str],
) -> DataFrame:
    """One row per ``key``: the row ranked first by ``order``, plus counts.

    ``order`` holds ascending sort keys (negate or flag columns to sort the
    other way); the row with the smallest key wins. ``count_distinct`` maps an
    output name to a column whose distinct values per key it counts. Repeated
    rows change nothing.

    Rows are combined before one shuffle by ``key``, and the result keeps that
    partitioning. Every column of ``df`` is carried, so select the needed ones
    first. Per key only its distinct counted values are held, never its rows.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    aggs = [F.min_by(F.struct(*others), F.struct(*order)).alias("__row")]
    for name, col in count_distinct.items():
        aggs.append(F.size(F.collect_set(col)).cast("long").alias(name))
    picked = df.groupBy(*keys).agg(*aggs)
    return picked.select(*[c if c in keys else F.col(f"__row.{c}").alias(c) for c in df.columns], *count_distinct.keys())


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def scrape_order(scraped: DataFrame) -> list[Column]:
    """Ascending sort keys that put the most recent version of a scrape row first.

    Greatest ``scraped_at`` wins, then greatest ``ingested_at``; remaining
    ties go to the lowest ``price_raw`` then ``room_type`` (nulls last), and
    then to the rest of the row, so the choice is deterministic.
    """
    return [
        F.col("scraped_at").isNull(),
        -F.unix_micros("scraped_at"),
        F.col("ingested_at").isNull(),
        -F.unix_micros("ingested_at"),
        *_nulls_last("price_raw"),
        *_nulls_last("room_type"),
        *[F.col(c) for c in scraped.columns if c not in ("scraped_at", "ingested_at", "price_raw", "room_type")],
    ]


SCRAPE_ORDER = ("scraped_at", "ingested_at", "price_raw", "room_type")


def latest_scrape(scraped: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Most recent scrape row of every listing, with row and scrape counts.

    The row is chosen by ``scrape_order``; ``columns`` names those to return
    besides ``listing_id`` (all by default), and no others are read. Rows that
    share a listing and a scrape are copies, so ``n_rows``, the listing's
    distinct rows, equals ``n_scrapes``, its distinct ``scrape_id`` values.
    """
    columns = [c for c in scraped.columns if c != "listing_id"] if columns is None else list(columns)
    rows = scraped.select(*dict.fromkeys(["listing_id", "scrape_id", *SCRAPE_ORDER, *columns]))
    latest = latest_per_key(rows, "listing_id", scrape_order(rows), {"n_scrapes": "scrape_id"})
    return latest.select("listing_id", *columns, F.col("n_scrapes").alias("n_rows"), "n_scrapes")


def scrape_snapshots(scraped: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (listing_id, scrape_id), with the named columns of the version ``scrape_order`` puts first."""
    keys = ["listing_id", "scrape_id"]
    rows = scraped.select(*dict.fromkeys([*keys, *SCRAPE_ORDER, *columns]))
    return latest_per_key(rows, keys, scrape_order(rows), {}).select(*keys, *columns)


def fail_on_duplicate_key(df: DataFrame, key: str, what: str) -> DataFrame:
    """Make any action on the result fail if ``key`` repeats.

    The check is a window count partitioned by ``key``; a join or aggregation
    on the same key that follows reuses that partitioning.
    """
    n = F.count(F.lit(1)).over(Window.partitionBy(key))
    repeated = F.raise_error(F.concat(F.lit(f"{what}: repeated {key} "), F.col(key).cast("string"))).cast("boolean")
    return df.withColumn("__n", n).filter(F.when(F.col(key).isNotNull() & (F.col("__n") > 1), repeated).otherwise(True)).drop("__n")


def merge_listings(base: DataFrame, latest: DataFrame) -> DataFrame:
    """One current row per listing from the base table and its latest scrape.

    ``price_raw``, ``room_type`` and ``rooms`` come from the scrape where it
    has a value; ``lon``/``lat`` are taken as a pair, from the scrape only
    when both are present there. ``origin`` is base, scraped or both. Fails
    when the base table repeats a listing_id.
    """
    b = fail_on_duplicate_key(
        base.select("listing_id", "price_raw", "room_type", "rooms", "lon", "lat"),
        "listing_id",
        "listings",
    ).withColumn("__b", F.lit(True))
    s = latest.select(
        "listing_id",
        *[F.col(c).alias(f"s_{c}") for c in ("price_raw", "room_type", "rooms", "lon", "lat")],
    ).withColumn("__s", F.lit(True))
    j = b.join(s, "listing_id", "full")
    scraped_point = F.col("s_lon").isNotNull() & F.col("s_lat").isNotNull()
    return j.select(
        "listing_id",
        F.coalesce("s_price_raw", "price_raw").alias("price_raw"),
        F.coalesce("s_room_type", "room_type").alias("room_type"),
        F.coalesce("s_rooms", "rooms").alias("rooms"),
        F.when(scraped_point, F.col("s_lon")).otherwise(F.col("lon")).alias("lon"),
        F.when(scraped_point, F.col("s_lat")).otherwise(F.col("lat")).alias("lat"),
        F.when(F.col("__b") & F.col("__s"), "both")
        .when(F.col("__b"), "base")
        .otherwise("scraped")
        .alias("origin"),
    )


def iqr_fences(
    df: DataFrame, value: str, by: list[str], k: float = 1.5, many_values: bool = False
) -> DataFrame:
    """Add ``q1``, ``q3`` and ``is_outlier`` against the group's IQR fences.

    Quantiles interpolate linearly between order statistics at p*(n-1)
    (Spark's exact ``percentile``). The per-group quantiles are stored,
    measured and, being few, broadcast, so no row is shuffled to a handful of
    group keys (null keys form their own group). Set ``many_values`` where
    values hardly repeat, so that no group's values are held in memory.
    """
    v = F.col(value).cast("double")
    checkpoint_root(df.sparkSession)
    groups = [F.col(c).alias(f"__{c}") for c in by]
    if many_values:
        quantiles = exact_quantiles(df, by, v, {"q1": 0.25, "q3": 0.75}).select(*groups, "q1", "q3")
    else:
        quantiles = df.groupBy(*groups).agg(F.percentile(v, 0.25).alias("q1"), F.percentile(v, 0.75).alias("q3"))
    same = [F.col(c).eqNullSafe(F.col(f"__{c}")) for c in by]
    joined = df.join(small(quantiles.checkpoint()), same, "left").drop(*[f"__{c}" for c in by])
    iqr = F.col("q3") - F.col("q1")
    out = F.when(v.isNull(), F.lit(None).cast("boolean")).otherwise(
        (v < F.col("q1") - k * iqr) | (v > F.col("q3") + k * iqr)
    )
    return joined.withColumn("is_outlier", out)


def listing_ingest(listings: DataFrame) -> DataFrame:
    """Validate each listing row and route it to ``clean`` or ``quarantine``.

    Reasons, in order: ``null_id``, ``duplicate_id`` (every row of a repeated
    non-null listing_id) and the cleaning reasons. Every input column passes
    through unchanged.
    """
    cleaned = clean_listings(listings)
    # Rows without an id skip the duplicate count, so they never pile up in
    # the one partition a null key would hash to.
    keyed = cleaned.filter(F.col("listing_id").isNotNull()).withColumn(
        "__n", F.count(F.lit(1)).over(Window.partitionBy("listing_id"))
    )
    unkeyed = cleaned.filter(F.col("listing_id").isNull()).withColumn("__n", F.lit(0).cast("long"))
    with_n = keyed.unionByName(unkeyed)
    reasons = F.concat(
        _reasons(
            ("null_id", F.col("listing_id").isNull()),
            ("duplicate_id", F.col("listing_id").isNotNull() & (F.col("__n") > 1)),
        ),
        F.col("reject_reasons"),
    )
    return (
        with_n.withColumn("reject_reasons", reasons)
        .withColumn(
            "destination",
            F.when(F.size("reject_reasons") == 0, "clean").otherwise("quarantine"),
        )
        .drop("__n")
    )


def price_changes(snapshots: DataFrame) -> DataFrame:
    """Price change events between consecutive kept scrapes of each listing.

    ``snapshots`` has one row per (listing_id, scrape_id) with a decimal
    ``price``; rows with a null or zero price are left out first. The window
    per listing holds at most one row per scrape.
    """
    kept = snapshots.filter(F.col("price").isNotNull() & (F.col("price") != 0)).select(
        "listing_id", "scrape_id", "price"
    )
    w = Window.partitionBy("listing_id").orderBy("scrape_id")
    prev = kept.select(
        "listing_id", "scrape_id", "price",
        F.lag("scrape_id").over(w).alias("prev_scrape_id"),
        F.lag("price").over(w).alias("prev_price"),
    )
    pct = F.lit(100.0) * (F.col("price") - F.col("prev_price")).cast("double") / F.col("prev_price").cast("double")
    return prev.filter(F.col("prev_price").isNotNull() & (F.col("price") != F.col("prev_price"))).select(
        "listing_id", "scrape_id", "prev_scrape_id", "prev_price", "price", pct.alias("pct_change")
    )
