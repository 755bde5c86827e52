"""Listing analyses: each takes ``(spark, folder)`` and returns a DataFrame.

``folder`` holds the input tables as ``<name>.parquet``. The functions build
plans only; the caller decides when to run them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.operators.listings import (
    clean_listings as clean_listing_rows,
    iqr_fences,
    latest_scrape as latest_scrape_rows,
    listing_ingest as listing_ingest_rows,
    only_clean,
    scrape_snapshots,
)
from zonal.operators.spatial import zone_area_km2, zone_shapes
from zonal.operators.stats import exact_median, money_mean, share
from zonal.functions.text import name_key_sql, parse_price, parse_price_sql
from zonal.plans.shared_sql import (
    COLONIA_SEGMENTS_CTE,
    LATEST_SCRAPE_ROW_CTE,
    MERGED_CTE,
    NEIGHBOURHOOD_SEGMENTS_CTE,
    PLACED_CURRENT_CTE,
    PLACED_POINTS_CTE,
)
from zonal.plans.crime_queries import COLONIA_SAFETY_SQL
from zonal.plans.housing_queries import COLONIA_SALE_PRICES_SQL, VALIDATED_OFFERS_SQL
from zonal.plans.study import Study

ENTIRE = "Entire home/apt"


def clean_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed nightly price and reject reasons of every base listing row."""
    return clean_listing_rows(Study(spark, folder).listings).select(
        "listing_id", "price", "reject_reasons"
    )


def flag_price_outliers(spark: SparkSession, folder: str, k: float = 1.5) -> DataFrame:
    """Clean base listings flagged against the IQR fences of their lodging type."""
    rows = only_clean(clean_listing_rows(Study(spark, folder).listings)).select(
        "listing_id", "room_type", F.col("price").cast("double").alias("price")
    )
    return iqr_fences(rows, "price", ["room_type"], k).select(
        "listing_id", "room_type", "price", "q1", "q3", "is_outlier"
    )


def latest_scrape(spark: SparkSession, folder: str) -> DataFrame:
    """Most recent scrape row of every listing in the scrape history."""
    columns = ["scrape_id", "scraped_at", "price_raw", "room_type", "rooms", "lon", "lat"]
    return latest_scrape_rows(Study(spark, folder).scraped, columns)


def merge_listings(spark: SparkSession, folder: str) -> DataFrame:
    """One current row per listing: base table merged with its latest scrape."""
    return Study(spark, folder).merged


def assign_colonias(spark: SparkSession, folder: str) -> DataFrame:
    """Colonia (and its alcaldia) covering each base listing point."""
    s = Study(spark, folder)
    return s.place_colonia(s.listings.select("listing_id", "lon", "lat")).select(
        "listing_id", "colonia_id", "alcaldia_id"
    )


def assign_alcaldias(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbourhood (alcaldia) polygon covering each base listing point."""
    s = Study(spark, folder)
    return s.place_alcaldia(s.listings.select("listing_id", "lon", "lat")).select(
        "listing_id", "zone_id"
    )


def enrich_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Current clean listings with zones, housing cost and insecurity: the model's table."""
    return Study(spark, folder).enriched


def summarize_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Listing count and price statistics by alcaldia and lodging type, with subtotals.

    ``level`` is Spark's grouping id: 0 for (alcaldia, type), 1 for the
    alcaldia subtotal, 3 for the grand total.
    """
    rows = Study(spark, folder).placed_listings.filter(F.col("colonia_id").isNotNull())
    return rows.rollup("alcaldia_id", "room_type").agg(
        F.grouping_id().cast("int").alias("level"),
        F.count(F.lit(1)).alias("n_listings"),
        money_mean("price").alias("mean_price"),
        exact_median("price").alias("median_price"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("rooms").alias("mean_rooms"),
    ).select(
        "alcaldia_id", "room_type", "level", "n_listings", "mean_price", "median_price",
        "min_price", "max_price", "mean_rooms",
    )


def price_histogram(
    spark: SparkSession, folder: str, lo: float = 0.0, hi: float = 10000.0, bins: int = 20
) -> DataFrame:
    """Counts of enriched listing prices per equal-width bin and lodging type."""
    from zonal.operators.report import histogram

    rows = Study(spark, folder).placed_listings
    return histogram(rows, "price", lo, hi, bins, ["room_type"]).select(
        "room_type", "bin", "bin_lo", "bin_hi", "n"
    )


def approx_price_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th price percentiles per colonia.

    ``percentile_approx`` keeps a fixed-size sketch per group and merges
    sketches across partitions; with ``accuracy`` 10000 the rank error is at
    most 1/10000 of the group size, and every result is an actual price.
    """
    rows = Study(spark, folder).placed_listings.filter(F.col("colonia_id").isNotNull())
    q = F.percentile_approx("price", [0.1, 0.5, 0.9], accuracy)
    return rows.groupBy("colonia_id").agg(
        F.count(F.lit(1)).alias("n_listings"), q.alias("q")
    ).select(
        "colonia_id", "n_listings",
        F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"),
    )


def approx_distinct_hosts(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct hosts and listings per alcaldia over the scrape history.

    HyperLogLog++ sketches per group merge map-side, so even the dominant
    host's rows never meet in one place.
    """
    s = Study(spark, folder)
    placed = s.place_alcaldia(s.scraped.select("listing_id", "host_id", "lon", "lat"))
    return placed.filter(F.col("zone_id").isNotNull()).groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("host_id", rsd).alias("hosts"),
        F.approx_count_distinct("listing_id", rsd).alias("listings"),
    )


def host_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    """Size, spread and lodging mix of each host's listing portfolio.

    Everything is aggregated per (host, value) before the per-host step, so a
    host holding a large share of all listings is reduced map-side.
    """
    s = Study(spark, folder)
    rows = s.place_colonia(
        s.listings.filter(F.col("host_id").isNotNull()).select(
            "host_id", "host_name", "listing_id", "room_type", "lon", "lat"
        )
    )
    per_listing = rows.groupBy("host_id", "listing_id").agg(
        F.max(F.coalesce(F.col("room_type") == ENTIRE, F.lit(False)).cast("int")).alias("entire")
    )
    counts = per_listing.groupBy("host_id").agg(
        F.count(F.lit(1)).alias("n_listings"), F.sum("entire").cast("long").alias("n_entire")
    )
    colonias = (
        rows.filter(F.col("colonia_id").isNotNull())
        .select("host_id", "colonia_id").distinct()
        .groupBy("host_id").agg(F.count(F.lit(1)).alias("n_colonias"))
    )
    names = (
        rows.filter(F.col("host_name").isNotNull())
        .groupBy("host_id", "host_name").agg(F.count(F.lit(1)).alias("k"))
        .groupBy("host_id").agg(F.min_by("host_name", F.struct(-F.col("k"), F.col("host_name"))).alias("host_name"))
    )
    return (
        counts.join(colonias, "host_id", "left").join(names, "host_id", "left")
        .select(
            "host_id", "host_name", "n_listings",
            F.coalesce("n_colonias", F.lit(0)).cast("long").alias("n_colonias"),
            "n_entire",
            share(F.col("n_entire"), F.col("n_listings")).alias("entire_share"),
            (F.col("n_listings") >= 2).alias("multi"),
        )
    )


def listing_hosts(s: Study) -> DataFrame:
    """Current clean listings with their zones and host: the base table's, else the latest scrape's."""
    base_host = s.listings.select("listing_id", F.col("host_id").alias("b_host"))
    scrape_host = s.latest("host_id").select("listing_id", F.col("host_id").alias("s_host"))
    return (
        s.placed_listings.select("listing_id", "colonia_id", "alcaldia_id")
        .join(base_host, "listing_id", "left").join(scrape_host, "listing_id", "left")
        .select("listing_id", "colonia_id", "alcaldia_id", F.coalesce("b_host", "s_host").alias("host_id"))
    )


def host_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Largest host's share and the Herfindahl index of listing shares per alcaldia."""
    rows = listing_hosts(Study(spark, folder)).filter(
        F.col("alcaldia_id").isNotNull() & F.col("host_id").isNotNull()
    )
    per_host = rows.groupBy("alcaldia_id", "host_id").agg(F.count(F.lit(1)).alias("k"))
    per_zone = per_host.groupBy("alcaldia_id").agg(
        F.sum("k").alias("n_listings"),
        F.count(F.lit(1)).alias("n_hosts"),
        F.min_by(F.struct("host_id", "k"), F.struct(-F.col("k"), F.col("host_id"))).alias("top"),
        F.sum(F.col("k").cast("double") * F.col("k")).alias("ss"),
    )
    n = F.col("n_listings").cast("double")
    return per_zone.select(
        "alcaldia_id",
        F.col("n_listings").cast("long").alias("n_listings"),
        "n_hosts",
        F.col("top.host_id").alias("top_host_id"),
        (F.col("top.k") / n).alias("top_share"),
        (F.col("ss") / (n * n)).alias("hhi"),
    )


def priced_snapshots(s: Study) -> DataFrame:
    """One chosen row per (listing, scrape) with its parsed price."""
    return scrape_snapshots(s.scraped, ["price_raw", "lon", "lat"]).withColumn("price", parse_price("price_raw"))


def price_trend_by_scrape(spark: SparkSession, folder: str) -> DataFrame:
    """Median nightly price and listing count per scrape and alcaldia."""
    s = Study(spark, folder)
    scraped_on = s.scraped.groupBy("scrape_id").agg(F.to_date(F.min("scraped_at")).alias("scraped_on"))
    rows = priced_snapshots(s).filter(F.col("price") > 0).select("scrape_id", "listing_id", "price", "lon", "lat")
    placed = s.place_alcaldia(rows).filter(F.col("zone_id").isNotNull())
    per = placed.groupBy("scrape_id", "zone_id").agg(
        F.count(F.lit(1)).alias("n_listings"), exact_median("price").alias("median_price")
    )
    return per.join(F.broadcast(scraped_on), "scrape_id").select(
        "scrape_id", "zone_id", "scraped_on", "n_listings", "median_price"
    )


def listing_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Active, new, returning and vanished listings for every scrape in order.

    Each (listing, scrape) pair looks at the listing's previous and next
    scrape (a window per listing, bounded by the number of scrapes) and at
    the scrape order (one row per scrape), so no listing set is compared
    with another.
    """
    from pyspark.sql import Window

    s = Study(spark, folder)
    pairs = s.scraped.select("listing_id", "scrape_id").distinct()
    scrapes = pairs.select("scrape_id").distinct()
    order = Window.orderBy("scrape_id")
    seq = scrapes.select(
        "scrape_id",
        F.lag("scrape_id").over(order).alias("g_prev"),
        F.lead("scrape_id").over(order).alias("g_next"),
    )
    per = Window.partitionBy("listing_id").orderBy("scrape_id")
    marked = pairs.select(
        "listing_id", "scrape_id",
        F.lag("scrape_id").over(per).alias("l_prev"),
        F.lead("scrape_id").over(per).alias("l_next"),
    ).join(F.broadcast(seq), "scrape_id")
    present = marked.groupBy("scrape_id").agg(
        F.count(F.lit(1)).alias("n_active"),
        F.count(F.when(F.col("l_prev").isNull(), 1)).alias("n_new"),
        F.count(F.when(F.col("l_prev").isNotNull() & ~F.col("l_prev").eqNullSafe(F.col("g_prev")), 1)).alias("n_returning"),
    )
    gone = (
        marked.filter(F.col("g_next").isNotNull() & ~F.col("l_next").eqNullSafe(F.col("g_next")))
        .groupBy(F.col("g_next").alias("scrape_id")).agg(F.count(F.lit(1)).alias("n_gone"))
    )
    return present.join(gone, "scrape_id", "left").select(
        "scrape_id", "n_active", "n_new", "n_returning",
        F.coalesce("n_gone", F.lit(0)).cast("long").alias("n_gone"),
    )


def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every change of a listing's parsed price between consecutive kept scrapes."""
    from zonal.operators.listings import price_changes

    s = Study(spark, folder)
    return price_changes(priced_snapshots(s))


def _amenity_sets(df: DataFrame) -> DataFrame:
    """Trimmed, non-empty, distinct amenities of each row's list (null list stays null)."""
    trimmed = F.transform("amenities", lambda a: F.trim(a))
    return df.withColumn(
        "amenity_set",
        F.array_distinct(F.filter(trimmed, lambda a: a.isNotNull() & (a != ""))),
    )


def amenity_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Share of placed current listings of each alcaldia that offer each amenity."""
    s = Study(spark, folder)
    placed = s.place_alcaldia(
        _amenity_sets(s.latest("amenities", "lon", "lat").drop("n_rows", "n_scrapes"))
    ).filter(F.col("zone_id").isNotNull())
    totals = placed.groupBy("zone_id").agg(F.count(F.lit(1)).alias("n_zone"))
    per = placed.select("zone_id", F.explode("amenity_set").alias("amenity")).groupBy(
        "zone_id", "amenity"
    ).agg(F.count(F.lit(1)).alias("n_listings"))
    return per.join(totals, "zone_id").select(
        "zone_id", "amenity", "n_listings", share(F.col("n_listings"), F.col("n_zone")).alias("share")
    )


def amenity_price_premium(spark: SparkSession, folder: str) -> DataFrame:
    """Mean price of current listings with and without each amenity.

    The "without" side is the total minus the "with" side, so no listing is
    paired with amenities it lacks.
    """
    s = Study(spark, folder)
    rows = _amenity_sets(
        s.latest("amenities", "price_raw").select("listing_id", "amenities", parse_price("price_raw").alias("price"))
    ).filter((F.col("price") > 0) & F.col("amenities").isNotNull())
    n_all = rows.agg(F.count(F.lit(1))).scalar()
    sum_all = rows.agg(F.sum("price")).scalar()
    per = rows.select(F.explode("amenity_set").alias("amenity"), "price").groupBy("amenity").agg(
        F.count(F.lit(1)).alias("n_with"), F.sum("price").alias("sum_with")
    )
    n_without = n_all - F.col("n_with")
    mean_with = F.col("sum_with").cast("double") / F.col("n_with")
    mean_without = F.when(n_without > 0, (sum_all - F.col("sum_with")).cast("double") / n_without)
    return per.select(
        "amenity", "n_with", mean_with.alias("mean_with"),
        n_without.cast("long").alias("n_without"), mean_without.alias("mean_without"),
    ).withColumn("premium", F.col("mean_with") / F.col("mean_without") - 1.0)


def price_per_room_by_colonia(spark: SparkSession, folder: str) -> DataFrame:
    """Median nightly price per room by colonia and lodging type."""
    rows = Study(spark, folder).placed_listings.filter(F.col("colonia_id").isNotNull() & (F.col("rooms") >= 1))
    return rows.groupBy("colonia_id", "room_type").agg(
        F.count(F.lit(1)).alias("n_listings"),
        exact_median(F.col("price") / F.col("rooms")).alias("median_per_room"),
    )


def room_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each lodging type among current listings per colonia."""
    rows = Study(spark, folder).placed_listings.filter(F.col("colonia_id").isNotNull())
    t = F.lower(F.trim("room_type"))
    kinds = {
        "entire_share": "entire home/apt",
        "private_share": "private room",
        "shared_share": "shared room",
        "hotel_share": "hotel room",
    }
    aggs = [F.count(F.when(t == v, 1)).alias(k) for k, v in kinds.items()]
    per = rows.groupBy("colonia_id").agg(F.count(F.lit(1)).alias("n_listings"), *aggs)
    n = F.col("n_listings")
    known = sum((F.col(k) for k in kinds), F.lit(0))
    return per.select(
        "colonia_id", "n_listings",
        *[share(F.col(k), n).alias(k) for k in kinds],
        share(n - known, n).alias("other_share"),
    )


def availability_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Mean 30-day availability, instant-bookable share and ratings per colonia."""
    s = Study(spark, folder)
    placed = s.place_colonia(
        s.latest("availability_30", "instant_bookable", "review_scores_rating", "lon", "lat")
    ).filter(F.col("colonia_id").isNotNull())
    return placed.groupBy("colonia_id").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.avg("availability_30").alias("mean_availability_30"),
        F.avg(F.col("instant_bookable").cast("double")).alias("instant_share"),
        F.avg("review_scores_rating").alias("mean_rating"),
        F.count("review_scores_rating").alias("n_rated"),
    )


def listing_density(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings per square kilometre of each colonia."""
    s = Study(spark, folder)
    counts = s.placed_listings.filter(F.col("colonia_id").isNotNull()).groupBy("colonia_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    area = zone_area_km2(zone_shapes(s.colonias, "colonia_id")).withColumnRenamed("zone_id", "colonia_id")
    return area.join(counts, "colonia_id", "left").select(
        "colonia_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_listings"),
        "area_km2",
    ).withColumn("density", F.try_divide(F.col("n_listings").cast("double"), F.col("area_km2")))


def colonia_listing_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Active listings per colonia in the first and the last scrape."""
    s = Study(spark, folder)
    bounds = s.scraped.agg(F.min("scrape_id").alias("first"), F.max("scrape_id").alias("last"))
    active = (
        s.scraped.select("listing_id", "scrape_id")
        .join(F.broadcast(bounds), (F.col("scrape_id") == F.col("first")) | (F.col("scrape_id") == F.col("last")))
        .groupBy("listing_id").agg(
            F.max((F.col("scrape_id") == F.col("first")).cast("int")).alias("in_first"),
            F.max((F.col("scrape_id") == F.col("last")).cast("int")).alias("in_last"),
        )
    )
    placed = s.place_colonia(s.latest("lon", "lat").select("listing_id", "lon", "lat")).filter(
        F.col("colonia_id").isNotNull()
    )
    per = active.join(placed, "listing_id").groupBy("colonia_id").agg(
        F.sum("in_first").cast("long").alias("n_first"), F.sum("in_last").cast("long").alias("n_last")
    )
    return per.select(
        "colonia_id", "n_first", "n_last",
        F.when(F.col("n_first") > 0, (F.col("n_last") - F.col("n_first")) / F.col("n_first")).alias("growth"),
    )


def scrape_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, exact repeats, late arrivals and delay per scrape."""
    s = Study(spark, folder)
    delay_h = (F.unix_micros("ingested_at") - F.unix_micros("scraped_at")) / F.lit(3.6e9)
    distinct = s.scraped.groupBy(*s.scraped.columns).agg(F.count(F.lit(1)).alias("copies"))
    return distinct.groupBy("scrape_id").agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.count(F.when(delay_h > 24, 1)).alias("n_late"),
        F.max(delay_h).alias("max_delay_hours"),
        F.min("scraped_at").alias("first_scraped_at"),
        F.max("scraped_at").alias("last_scraped_at"),
    ).select(
        "scrape_id", "n_rows", "n_distinct", (F.col("n_rows") - F.col("n_distinct")).alias("n_duplicate"),
        "n_late", "max_delay_hours", "first_scraped_at", "last_scraped_at",
    )


def nearest_colonia(spark: SparkSession, folder: str, max_deg: float = 0.01) -> DataFrame:
    """Nearest colonia boundary within ``max_deg`` for current listings outside every colonia."""
    from zonal.operators.spatial import nearest_zone

    s = Study(spark, folder)
    points = s.current_placed.filter(F.col("colonia_id").isNull()).select("listing_id", "lon", "lat")
    return nearest_zone(points, s.colonias, "colonia_id", max_deg, zone_col="colonia_id").select(
        "listing_id", "colonia_id", "distance_deg"
    )


def listing_ingest(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Validate every base listing row and route it to a clean table or a quarantine.

    The listing file is read with its declared schema. Clean rows go to
    ``<out>/clean`` and rejected rows, with their reasons, to
    ``<out>/quarantine``; both keep every input column. The result reads the
    two committed tables back as ``listing_id, price, reject_reasons,
    destination``.
    """
    from zonal.session import scratch_folder
    from zonal.sources.writers import read_committed, write_committed

    out = (out or scratch_folder(spark, "listing_ingest")).rstrip("/")
    rows = listing_ingest_rows(Study(spark, folder).listings)
    # One validation pass feeds both sinks; the written tables cut the lineage.
    routed = rows.persist()
    try:
        write_committed(routed.filter(F.col("destination") == "clean"), f"{out}/clean")
        write_committed(routed.filter(F.col("destination") == "quarantine"), f"{out}/quarantine")
    finally:
        routed.unpersist()
    cols = ["listing_id", "price", "reject_reasons", "destination"]
    return read_committed(spark, f"{out}/clean").select(*cols).unionByName(
        read_committed(spark, f"{out}/quarantine").select(*cols)
    )


def neighbourhood_label_check(spark: SparkSession, folder: str) -> DataFrame:
    """Stated neighbourhood text against the alcaldia the listing point falls in."""
    from zonal.plans.crime_queries import alcaldia_key_lookup
    from zonal.functions.text import name_key

    s = Study(spark, folder)
    lookup = alcaldia_key_lookup(s)
    rows = s.place_alcaldia(s.listings.select("listing_id", "neighbourhood", "lon", "lat")).withColumnRenamed(
        "zone_id", "spatial_zone_id"
    ).withColumn("name_key", name_key("neighbourhood"))
    joined = rows.join(F.broadcast(lookup.withColumnRenamed("zone_id", "stated_zone_id")), "name_key", "left")
    st, sp = F.col("stated_zone_id"), F.col("spatial_zone_id")
    status = (
        F.when(st.isNotNull() & sp.isNotNull() & (st == sp), "agree")
        .when(st.isNotNull() & sp.isNotNull(), "disagree")
        .when(sp.isNotNull(), "no_label")
        .when(st.isNotNull(), "no_point")
        .otherwise("neither")
    )
    return joined.select("listing_id", "stated_zone_id", "spatial_zone_id", status.alias("status"))


LISTING_REASONS = ["null_id", "duplicate_id", "bad_price", "bad_location", "bad_rooms"]
OFFER_REASONS = ["bad_price", "foreign_currency", "no_alcaldia", "bad_operation"]


def _reason_counts(rows: DataFrame, source: str, reasons: list[str]) -> DataFrame:
    """``source, reason, n`` for every listed reason (0 when absent), plus total and clean."""
    spark = rows.sparkSession
    per = rows.select(F.explode("reject_reasons").alias("reason")).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n")
    )
    summary = rows.agg(
        F.count(F.lit(1)).alias("total"), F.count(F.when(F.size("reject_reasons") == 0, 1)).alias("clean")
    ).select(F.explode(F.array(
        F.struct(F.lit("total").alias("reason"), F.col("total").alias("n")),
        F.struct(F.lit("clean").alias("reason"), F.col("clean").alias("n")),
    )).alias("r")).select("r.reason", "r.n")
    names = spark.createDataFrame([(r,) for r in reasons], "reason string")
    listed = names.join(per, "reason", "left").select("reason", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    return listed.unionByName(summary).select(F.lit(source).alias("source"), "reason", "n")


def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Reject counts by reason for the listing and housing offer feeds."""
    s = Study(spark, folder)
    listings = listing_ingest_rows(s.listings).select("reject_reasons")
    offers = s.offers_ingested.select("reject_reasons")
    return _reason_counts(listings, "listings", LISTING_REASONS).unionByName(
        _reason_counts(offers, "housing_offers", OFFER_REASONS)
    )


# Reference SQL (DuckDB, input tables as views) restating some analyses above
# independently of the Spark code; tests compare the two.

CLEANED_LISTINGS_SQL = f"""WITH p AS (SELECT listing_id, lon, lat, rooms, {parse_price_sql('price_raw')} AS price
           FROM listings)
SELECT listing_id, price,
  list_filter([CASE WHEN price IS NULL OR price = 0 THEN 'bad_price' END,
               CASE WHEN lon IS NULL OR lat IS NULL OR isnan(lon) OR isnan(lat) OR lon < -180 OR lon > 180
                         OR lat < -90 OR lat > 90 THEN 'bad_location' END,
               CASE WHEN rooms < 0 THEN 'bad_rooms' END], lambda x: x IS NOT NULL) AS reject_reasons
FROM p"""

LATEST_SCRAPE_SQL = """WITH d AS (SELECT DISTINCT * FROM listings_scraped),
n AS (SELECT listing_id, count(*) AS n_rows, count(DISTINCT scrape_id) AS n_scrapes FROM d GROUP BY 1),
r AS (SELECT *, row_number() OVER (PARTITION BY listing_id
        ORDER BY scraped_at DESC, ingested_at DESC, price_raw ASC NULLS LAST, room_type ASC NULLS LAST) AS rn
      FROM d)
SELECT r.listing_id, r.scrape_id, r.scraped_at, r.price_raw, r.room_type, r.rooms, r.lon, r.lat,
       n.n_rows, n.n_scrapes
FROM r JOIN n USING (listing_id) WHERE r.rn = 1"""

SCRAPE_CHURN_SQL = """WITH s AS (SELECT DISTINCT scrape_id, listing_id FROM listings_scraped),
o AS (SELECT scrape_id, row_number() OVER (ORDER BY scrape_id) AS ord FROM (SELECT DISTINCT scrape_id FROM s)),
so AS (SELECT s.listing_id, o.ord FROM s JOIN o USING (scrape_id)),
f AS (SELECT listing_id, min(ord) AS first_ord FROM so GROUP BY 1),
x AS (SELECT a.ord, f.first_ord, p.listing_id IS NOT NULL AS in_prev
      FROM so a JOIN f USING (listing_id) LEFT JOIN so p ON p.listing_id = a.listing_id AND p.ord = a.ord - 1),
per AS (SELECT ord, count(*) AS n_active, count(*) FILTER (WHERE first_ord = ord) AS n_new,
               count(*) FILTER (WHERE first_ord < ord AND NOT in_prev) AS n_returning FROM x GROUP BY 1),
gone AS (SELECT p.ord + 1 AS ord, count(*) AS n_gone FROM so p
         LEFT JOIN so a ON a.listing_id = p.listing_id AND a.ord = p.ord + 1
         WHERE a.listing_id IS NULL GROUP BY 1)
SELECT o.scrape_id, CAST(coalesce(n_active, 0) AS BIGINT) AS n_active, CAST(coalesce(n_new, 0) AS BIGINT) AS n_new,
       CAST(coalesce(n_returning, 0) AS BIGINT) AS n_returning, CAST(coalesce(n_gone, 0) AS BIGINT) AS n_gone
FROM o LEFT JOIN per USING (ord) LEFT JOIN gone USING (ord)"""

SCRAPE_ARRIVALS_SQL = """WITH a AS (
  SELECT scrape_id, count(*) AS n_rows, min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at,
         max(epoch_us(ingested_at) - epoch_us(scraped_at)) / 3600000000.0 AS max_delay_hours
  FROM listings_scraped GROUP BY 1),
d AS (SELECT scrape_id, count(*) AS n_distinct,
             count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(scraped_at) > 86400000000) AS n_late
      FROM (SELECT DISTINCT * FROM listings_scraped) GROUP BY 1)
SELECT a.scrape_id, a.n_rows, d.n_distinct, a.n_rows - d.n_distinct AS n_duplicate, d.n_late,
       a.max_delay_hours, a.first_scraped_at, a.last_scraped_at
FROM a JOIN d USING (scrape_id)"""


LISTING_COLONIAS_SQL = f"""WITH {COLONIA_SEGMENTS_CTE},
pts AS (SELECT listing_id AS k, lon AS px, lat AS py FROM listings), {PLACED_POINTS_CTE}
SELECT l.listing_id, p.zid AS colonia_id, p.zparent AS alcaldia_id
FROM listings l LEFT JOIN placed p ON p.k = l.listing_id"""

LISTING_ALCALDIAS_SQL = f"""WITH {NEIGHBOURHOOD_SEGMENTS_CTE},
pts AS (SELECT listing_id AS k, lon AS px, lat AS py FROM listings), {PLACED_POINTS_CTE}
SELECT l.listing_id, p.zid AS zone_id FROM listings l LEFT JOIN placed p ON p.k = l.listing_id"""

MERGED_LISTINGS_SQL = f"WITH {MERGED_CTE} SELECT * FROM merged"

LISTING_SUMMARY_SQL = f"""WITH {PLACED_CURRENT_CTE}
SELECT alcaldia_id, room_type, CAST(grouping(alcaldia_id, room_type) AS INTEGER) AS level,
       count(*) AS n_listings, avg(price) AS mean_price, quantile_cont(price, 0.5) AS median_price,
       min(price) AS min_price, max(price) AS max_price, avg(rooms) AS mean_rooms
FROM enr WHERE colonia_id IS NOT NULL GROUP BY ROLLUP (alcaldia_id, room_type)"""

ROOM_TYPE_SHARES_SQL = f"""WITH {PLACED_CURRENT_CTE},
t AS (SELECT colonia_id, coalesce(lower(trim(room_type)), 'unknown') AS rt FROM enr WHERE colonia_id IS NOT NULL)
SELECT colonia_id, count(*) AS n_listings,
  avg(CASE WHEN rt = 'entire home/apt' THEN 1.0 ELSE 0.0 END) AS entire_share,
  avg(CASE WHEN rt = 'private room' THEN 1.0 ELSE 0.0 END) AS private_share,
  avg(CASE WHEN rt = 'shared room' THEN 1.0 ELSE 0.0 END) AS shared_share,
  avg(CASE WHEN rt = 'hotel room' THEN 1.0 ELSE 0.0 END) AS hotel_share,
  avg(CASE WHEN rt NOT IN ('entire home/apt', 'private room', 'shared room', 'hotel room')
      THEN 1.0 ELSE 0.0 END) AS other_share
FROM t GROUP BY 1"""

PRICE_PER_ROOM_SQL = f"""WITH {PLACED_CURRENT_CTE}
SELECT colonia_id, room_type, count(*) AS n_listings, quantile_cont(price / rooms, 0.5) AS median_per_room
FROM enr WHERE colonia_id IS NOT NULL AND rooms >= 1 GROUP BY 1, 2"""

HOST_CONCENTRATION_SQL = f"""WITH {PLACED_CURRENT_CTE},
h AS (SELECT e.alcaldia_id, coalesce(b.host_id, s.host_id) AS host_id
      FROM enr e LEFT JOIN listings b ON b.listing_id = e.listing_id
      LEFT JOIN full_latest s ON s.listing_id = e.listing_id
      WHERE e.alcaldia_id IS NOT NULL),
hc AS (SELECT alcaldia_id, host_id, count(*) AS n FROM h WHERE host_id IS NOT NULL GROUP BY 1, 2),
tot AS (SELECT alcaldia_id, sum(n) AS n_listings, count(*) AS n_hosts, sum(n * n) AS sq,
               arg_min(host_id, (-n, host_id)) AS top_host_id, max(n) AS top_n FROM hc GROUP BY 1)
SELECT alcaldia_id, CAST(n_listings AS BIGINT) AS n_listings, n_hosts, top_host_id,
       top_n / n_listings AS top_share, sq / (n_listings * n_listings) AS hhi FROM tot"""

AVAILABILITY_SQL = f"""WITH {COLONIA_SEGMENTS_CTE}, {LATEST_SCRAPE_ROW_CTE},
pts AS (SELECT listing_id AS k, lon AS px, lat AS py FROM full_latest), {PLACED_POINTS_CTE}
SELECT p.zid AS colonia_id, count(*) AS n_listings, avg(availability_30) AS mean_availability_30,
       avg(CASE WHEN instant_bookable THEN 1.0 WHEN NOT instant_bookable THEN 0.0 END) AS instant_share,
       avg(review_scores_rating) AS mean_rating, count(review_scores_rating) AS n_rated
FROM full_latest f JOIN placed p ON p.k = f.listing_id GROUP BY 1"""

LISTING_GROWTH_SQL = f"""WITH {COLONIA_SEGMENTS_CTE}, {LATEST_SCRAPE_ROW_CTE},
pts AS (SELECT listing_id AS k, lon AS px, lat AS py FROM full_latest), {PLACED_POINTS_CTE},
fl AS (SELECT min(scrape_id) AS f, max(scrape_id) AS l FROM listings_scraped),
act AS (SELECT DISTINCT s.listing_id, s.scrape_id = fl.f AS in_first, s.scrape_id = fl.l AS in_last
        FROM listings_scraped s, fl WHERE s.scrape_id IN (fl.f, fl.l)),
per AS (SELECT p.zid AS colonia_id, count(DISTINCT CASE WHEN in_first THEN a.listing_id END) AS n_first,
               count(DISTINCT CASE WHEN in_last THEN a.listing_id END) AS n_last
        FROM act a JOIN placed p ON p.k = a.listing_id GROUP BY 1)
SELECT colonia_id, n_first, n_last, CASE WHEN n_first > 0 THEN (n_last - n_first) / n_first END AS growth
FROM per"""

AMENITY_FREQUENCY_SQL = f"""WITH {NEIGHBOURHOOD_SEGMENTS_CTE}, {LATEST_SCRAPE_ROW_CTE},
pts AS (SELECT listing_id AS k, lon AS px, lat AS py FROM full_latest), {PLACED_POINTS_CTE},
pl AS (SELECT f.listing_id, p.zid AS zone_id, f.amenities FROM full_latest f JOIN placed p ON p.k = f.listing_id),
den AS (SELECT zone_id, count(*) AS n FROM pl GROUP BY 1),
am AS (SELECT DISTINCT listing_id, zone_id, trim(a) AS amenity
       FROM (SELECT listing_id, zone_id, unnest(amenities) AS a FROM pl)
       WHERE a IS NOT NULL AND trim(a) <> '')
SELECT am.zone_id, am.amenity, count(*) AS n_listings, count(*) / any_value(den.n) AS share
FROM am JOIN den USING (zone_id) GROUP BY 1, 2"""

AMENITY_PREMIUM_SQL = f"""WITH {LATEST_SCRAPE_ROW_CTE},
r AS (SELECT listing_id, CAST({parse_price_sql('price_raw')} AS DOUBLE) AS price, amenities FROM full_latest),
ok AS (SELECT * FROM r WHERE price > 0 AND amenities IS NOT NULL),
am AS (SELECT DISTINCT listing_id, trim(a) AS amenity FROM (SELECT listing_id, unnest(amenities) AS a FROM ok)
       WHERE a IS NOT NULL AND trim(a) <> ''),
tot AS (SELECT count(*) AS n, sum(price) AS s FROM ok),
w AS (SELECT am.amenity, count(*) AS n_with, sum(ok.price) AS s_with FROM am JOIN ok USING (listing_id) GROUP BY 1)
SELECT w.amenity, w.n_with, w.s_with / w.n_with AS mean_with, tot.n - w.n_with AS n_without,
       CASE WHEN tot.n - w.n_with > 0 THEN (tot.s - w.s_with) / (tot.n - w.n_with) END AS mean_without,
       (w.s_with / w.n_with) / CASE WHEN tot.n - w.n_with > 0 THEN (tot.s - w.s_with) / (tot.n - w.n_with) END - 1
         AS premium
FROM w, tot"""

ENRICHED_LISTINGS_SQL = f"""WITH {PLACED_CURRENT_CTE},
hc AS ({COLONIA_SALE_PRICES_SQL}),
si AS ({COLONIA_SAFETY_SQL})
SELECT e.listing_id, e.colonia_id, e.alcaldia_id, e.price, e.rooms, e.room_type, hc.avg_cost, si.insecurity
FROM enr e LEFT JOIN hc ON hc.colonia_id = e.colonia_id LEFT JOIN si ON si.colonia_id = e.colonia_id"""


LISTING_MAP_SQL = f"""WITH {PLACED_CURRENT_CTE},
per AS (SELECT colonia_id, count(*) AS n, quantile_cont(price, 0.5) AS med FROM enr
        WHERE colonia_id IS NOT NULL GROUP BY 1),
cls AS (SELECT colonia_id,
               count(*) OVER (ORDER BY med RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
               count(*) OVER () AS n_all
        FROM per WHERE med IS NOT NULL)
SELECT z.colonia_id, z.name, z.alcaldia_id, CAST(coalesce(per.n, 0) AS BIGINT) AS n_listings, per.med AS median_price,
       CAST((5 * cls.c + cls.n_all - 1) // cls.n_all AS INTEGER) AS price_class, z.geometry
FROM colonias z LEFT JOIN per USING (colonia_id) LEFT JOIN cls USING (colonia_id)"""

PRICE_HISTOGRAM_SQL = f"""WITH {PLACED_CURRENT_CTE},
b AS (SELECT room_type, CASE WHEN price < 0 THEN 0 WHEN price >= 10000 THEN 21
                             ELSE 1 + CAST(floor(20 * (price - 0) / (10000 - 0)) AS INTEGER) END AS bin
      FROM enr)
SELECT room_type, CAST(bin AS INTEGER) AS bin,
       CASE WHEN bin >= 1 THEN 0 + (bin - 1) * 500.0 END AS bin_lo,
       CASE WHEN bin <= 20 THEN 0 + bin * 500.0 END AS bin_hi, count(*) AS n
FROM b GROUP BY room_type, bin"""

FLAGGED_PRICES_SQL = f"""WITH p AS (SELECT listing_id, room_type, lon, lat, rooms,
                  CAST({parse_price_sql('price_raw')} AS DOUBLE) AS price FROM listings),
ok AS (SELECT * FROM p WHERE price IS NOT NULL AND price <> 0 AND lon IS NOT NULL AND lat IS NOT NULL
         AND NOT isnan(lon) AND NOT isnan(lat) AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
         AND (rooms IS NULL OR rooms >= 0)),
q AS (SELECT room_type, quantile_cont(price, 0.25) AS q1, quantile_cont(price, 0.75) AS q3 FROM ok GROUP BY 1)
SELECT ok.listing_id, ok.room_type, ok.price, q.q1, q.q3,
       ok.price < q.q1 - 1.5 * (q.q3 - q.q1) OR ok.price > q.q3 + 1.5 * (q.q3 - q.q1) AS is_outlier
FROM ok JOIN q ON q.room_type IS NOT DISTINCT FROM ok.room_type"""

_SCRAPE_ROWS_SQL = """
per_scrape AS (SELECT d.* FROM (SELECT *, row_number() OVER (PARTITION BY listing_id, scrape_id
        ORDER BY scraped_at DESC, ingested_at DESC, price_raw ASC NULLS LAST, room_type ASC NULLS LAST) AS rn
        FROM (SELECT DISTINCT * FROM listings_scraped)) d WHERE rn = 1)"""

PRICE_CHANGES_SQL = f"""WITH {_SCRAPE_ROWS_SQL},
kept AS (SELECT listing_id, scrape_id, {parse_price_sql('price_raw')} AS price FROM per_scrape),
seq AS (SELECT listing_id, scrape_id, price,
               lag(scrape_id) OVER (PARTITION BY listing_id ORDER BY scrape_id) AS prev_scrape_id,
               lag(price) OVER (PARTITION BY listing_id ORDER BY scrape_id) AS prev_price
        FROM kept WHERE price IS NOT NULL AND price <> 0)
SELECT listing_id, scrape_id, prev_scrape_id, prev_price, price,
       100.0 * CAST(price - prev_price AS DOUBLE) / CAST(prev_price AS DOUBLE) AS pct_change
FROM seq WHERE prev_price IS NOT NULL AND price <> prev_price"""

PRICE_TREND_SQL = f"""WITH {NEIGHBOURHOOD_SEGMENTS_CTE}, {_SCRAPE_ROWS_SQL},
rows_ AS (SELECT listing_id, scrape_id, lon, lat, CAST({parse_price_sql('price_raw')} AS DOUBLE) AS price
          FROM per_scrape),
ok AS (SELECT row_number() OVER () AS k, * FROM rows_ WHERE price > 0),
pts AS (SELECT k, lon AS px, lat AS py FROM ok), {PLACED_POINTS_CTE},
days AS (SELECT scrape_id, CAST(min(scraped_at) AS DATE) AS scraped_on FROM listings_scraped GROUP BY 1)
SELECT ok.scrape_id, p.zid AS zone_id, any_value(days.scraped_on) AS scraped_on, count(*) AS n_listings,
       quantile_cont(ok.price, 0.5) AS median_price
FROM ok JOIN placed p ON p.k = ok.k JOIN days USING (scrape_id) GROUP BY 1, 2"""

LABEL_CHECK_SQL = f"""WITH {NEIGHBOURHOOD_SEGMENTS_CTE},
nb AS (SELECT {name_key_sql('name')} AS k, CASE WHEN count(*) = 1 THEN min(zone_id) END AS zone_id
       FROM neighbourhoods GROUP BY 1),
pts AS (SELECT listing_id AS k, lon AS px, lat AS py FROM listings), {PLACED_POINTS_CTE},
r AS (SELECT l.listing_id, nb.zone_id AS st, p.zid AS sp FROM listings l
      LEFT JOIN nb ON nb.k = {name_key_sql('l.neighbourhood')} LEFT JOIN placed p ON p.k = l.listing_id)
SELECT listing_id, st AS stated_zone_id, sp AS spatial_zone_id,
       CASE WHEN st IS NOT NULL AND sp IS NOT NULL AND st = sp THEN 'agree'
            WHEN st IS NOT NULL AND sp IS NOT NULL THEN 'disagree'
            WHEN sp IS NOT NULL THEN 'no_label' WHEN st IS NOT NULL THEN 'no_point' ELSE 'neither' END AS status
FROM r"""

HOST_PORTFOLIO_SQL = f"""WITH {COLONIA_SEGMENTS_CTE},
pts AS (SELECT listing_id AS k, lon AS px, lat AS py FROM listings), {PLACED_POINTS_CTE},
h AS (SELECT l.host_id, l.listing_id, l.host_name, l.room_type, p.zid AS colonia_id
      FROM listings l LEFT JOIN placed p ON p.k = l.listing_id WHERE l.host_id IS NOT NULL),
names AS (SELECT host_id, arg_min(host_name, (-n, host_name)) AS host_name
          FROM (SELECT host_id, host_name, count(*) AS n FROM h WHERE host_name IS NOT NULL GROUP BY 1, 2)
          GROUP BY 1),
agg AS (SELECT host_id, count(DISTINCT listing_id) AS n_listings, count(DISTINCT colonia_id) AS n_colonias,
               count(DISTINCT CASE WHEN room_type = 'Entire home/apt' THEN listing_id END) AS n_entire
        FROM h GROUP BY 1)
SELECT a.host_id, n.host_name, a.n_listings, a.n_colonias, a.n_entire, a.n_entire / a.n_listings AS entire_share,
       a.n_listings >= 2 AS multi
FROM agg a LEFT JOIN names n USING (host_id)"""

INGEST_ROUTING_SQL = f"""WITH c AS ({CLEANED_LISTINGS_SQL}),
d AS (SELECT listing_id, count(*) AS n FROM listings WHERE listing_id IS NOT NULL GROUP BY 1),
r AS (SELECT c.listing_id, c.price,
             list_concat(list_filter([CASE WHEN c.listing_id IS NULL THEN 'null_id' END,
                                      CASE WHEN d.n > 1 THEN 'duplicate_id' END], lambda x: x IS NOT NULL),
                         c.reject_reasons) AS reject_reasons
      FROM c LEFT JOIN d ON d.listing_id = c.listing_id)
SELECT listing_id, price, reject_reasons,
       CASE WHEN len(reject_reasons) = 0 THEN 'clean' ELSE 'quarantine' END AS destination
FROM r"""

FEED_REJECTS_SQL = f"""WITH l AS ({INGEST_ROUTING_SQL}), o AS ({VALIDATED_OFFERS_SQL}),
lr AS (SELECT unnest(['null_id', 'duplicate_id', 'bad_price', 'bad_location', 'bad_rooms']) AS reason),
orr AS (SELECT unnest(['bad_price', 'foreign_currency', 'no_alcaldia', 'bad_operation']) AS reason)
SELECT 'listings' AS source, reason, (SELECT count(*) FROM l WHERE list_contains(l.reject_reasons, lr.reason)) AS n
FROM lr
UNION ALL SELECT 'listings', 'total', (SELECT count(*) FROM l)
UNION ALL SELECT 'listings', 'clean', (SELECT count(*) FROM l WHERE len(reject_reasons) = 0)
UNION ALL SELECT 'housing_offers', reason, (SELECT count(*) FROM o WHERE list_contains(o.reject_reasons, orr.reason))
FROM orr
UNION ALL SELECT 'housing_offers', 'total', (SELECT count(*) FROM o)
UNION ALL SELECT 'housing_offers', 'clean', (SELECT count(*) FROM o WHERE len(reject_reasons) = 0)"""
