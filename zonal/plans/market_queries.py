"""Market analyses that compare listings over time, hosts and places.

Each takes ``(spark, folder)``, with the input tables in ``folder``, and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonal.functions.text import parse_price
from zonal.operators.joins import small
from zonal.operators.listings import scrape_snapshots
from zonal.operators.nearest import nearest_of_kind
from zonal.operators.spatial import zone_adjacency
from zonal.operators.stats import sorted_median
from zonal.plans.listing_queries import listing_hosts, priced_snapshots
from zonal.plans.model_queries import residual_by_colonia
from zonal.plans.publish import output_root, publish
from zonal.plans.study import Study
from zonal.plans.zone_queries import zone_report_table

REPORT_VALUES = ("n_listings", "mean_price", "avg_cost", "insecurity", "price_rank")


def listing_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly price index per alcaldia, chained over successive scrapes.

    Only listings priced in both of two successive scrapes move the index, by
    the geometric mean of their price ratios, so listings that enter or leave
    do not. It is 100 at the first scrape and stays where none match.
    """
    s = Study(spark, folder)
    scrapes = s.scraped.select("scrape_id").distinct().select(
        "scrape_id", F.lag("scrape_id").over(Window.orderBy("scrape_id")).alias("scrape_before")
    )
    scrapes = small(s.stored(scrapes))
    own = Window.partitionBy("listing_id").orderBy("scrape_id")
    ratios = (
        priced_snapshots(s)
        .filter(F.col("price") != 0)
        .select(
            "listing_id",
            "scrape_id",
            F.lag("scrape_id").over(own).alias("seen_before"),
            F.log(F.col("price").cast("double") / F.lag("price").over(own).cast("double")).alias("log_ratio"),
        )
        .join(scrapes, "scrape_id")
        .filter(F.col("seen_before") == F.col("scrape_before"))
    )
    places = s.place_alcaldia(s.merged.select("listing_id", "lon", "lat")).select("listing_id", "zone_id")
    matched = (
        ratios.join(places.filter(F.col("zone_id").isNotNull()), "listing_id")
        .groupBy("zone_id", "scrape_id")
        .agg(F.count(F.lit(1)).alias("n_matched"), F.avg("log_ratio").alias("log_relative"))
    )
    zones = s.neighbourhoods.select("zone_id")
    so_far = F.sum(F.coalesce("log_relative", F.lit(0.0))).over(Window.partitionBy("zone_id").orderBy("scrape_id"))
    # One row per alcaldia and scrape: both tables stay small however many listings there are.
    return zones.crossJoin(scrapes.select("scrape_id")).join(matched, ["zone_id", "scrape_id"], "left").select(
        "zone_id",
        "scrape_id",
        F.coalesce("n_matched", F.lit(0)).alias("n_matched"),
        F.exp("log_relative").alias("relative"),
        (100 * F.exp(so_far)).alias("price_index"),
    )


def host_colonia_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Where hosts with several listings have them, with their share of each colonia.

    Hosts are ranked by size through the number of hosts of each size, so they
    are never sorted in one place.
    """
    s = Study(spark, folder)
    rows = listing_hosts(s).filter(F.col("colonia_id").isNotNull())
    counts = s.stored(rows.groupBy("host_id", "colonia_id").agg(F.count(F.lit(1)).alias("n_listings")))
    colonias = small(s.stored(counts.groupBy("colonia_id").agg(F.sum("n_listings").alias("in_colonia"))))
    hosts = (
        counts.filter(F.col("host_id").isNotNull())
        .groupBy("host_id")
        .agg(F.sum("n_listings").alias("host_listings"))
        .filter(F.col("host_listings") >= 2)
    )
    sizes = hosts.groupBy("host_listings").agg(F.count(F.lit(1)).alias("k"))
    larger = Window.orderBy(F.desc("host_listings")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = sizes.select("host_listings", (1 + F.coalesce(F.sum("k").over(larger), F.lit(0))).alias("host_rank"))
    return counts.join(hosts.join(small(s.stored(ranks)), "host_listings"), "host_id").join(colonias, "colonia_id").select(
        "host_id",
        "colonia_id",
        "n_listings",
        (F.col("n_listings") / F.col("in_colonia")).alias("colonia_share"),
        "host_listings",
        (F.col("n_listings") / F.col("host_listings")).alias("host_share"),
        "host_rank",
    )


def spatial_clusters(values: DataFrame, neighbours: DataFrame) -> DataFrame:
    """Moran's I of a zone value, its z-score under normality, and each zone's kind of cluster.

    ``values`` has colonia_id and x; ``neighbours`` has each pair (a, b) once.
    Zones without value or neighbour are left out. Both tables are zone-level.
    """
    known = values.filter(F.col("x").isNotNull())
    both = neighbours.select("a", "b").union(neighbours.select("b", "a"))
    around = (
        both.join(known.select(F.col("colonia_id").alias("b"), F.col("x").alias("near")), "b")
        .groupBy(F.col("a").alias("colonia_id"))
        .agg(F.avg("near").alias("neighbour_mean"), F.sum("near").alias("near_sum"), F.count(F.lit(1)).alias("k"))
    )
    zones = known.join(around, "colonia_id")
    mean = zones.agg(F.avg("x")).scalar()
    d = F.col("x") - F.col("m")
    totals = zones.withColumn("m", mean).agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("k").cast("double").alias("w"),
        F.sum(F.col("k").cast("double") * F.col("k")).alias("q"),
        F.sum(d * (F.col("near_sum") - F.col("k") * F.col("m"))).alias("cross"),
        F.sum(d * d).alias("square"),
        F.first("m").alias("m"),
    )
    n, w, q = F.col("n"), F.col("w"), F.col("q")
    moran = F.try_divide(n * F.col("cross"), w * F.col("square"))
    spread = F.try_divide(n * n * 2 * w - 4 * n * q + 3 * w * w, (n * n - 1) * w * w) - F.try_divide(F.lit(1.0), (n - 1) * (n - 1))
    z = F.when(spread > 0, F.try_divide(moran + F.try_divide(F.lit(1.0), n - 1), F.sqrt(spread)))
    level = lambda c: F.when(F.col(c) > F.col("m"), "high").otherwise("low")
    return zones.crossJoin(F.broadcast(totals.select("m", moran.alias("moran_i"), z.alias("z_score")))).select(
        "colonia_id",
        F.col("x").alias("mean_residual"),
        "neighbour_mean",
        F.concat_ws("-", level("x"), level("neighbour_mean")).alias("cluster"),
        "moran_i",
        "z_score",
    )


def residual_spatial_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the price model's errors cluster on the map, and where."""
    s = Study(spark, folder)
    values = s.stored(residual_by_colonia(spark, folder).select("colonia_id", F.col("mean_residual").alias("x")))
    pairs = zone_adjacency(s.colonias, "colonia_id").select(F.col("zone_a").alias("a"), F.col("zone_b").alias("b"))
    return spatial_clusters(values, s.stored(pairs))


class EarlierStudy(Study):
    """A study of only what was known before a point in time (UTC)."""

    KNOWN_AT = {
        "listings": "last_scraped",
        "listings_scraped": "ingested_at",
        "crime_reports": "updated_at",
        "housing_offers": "published_at",
    }

    def __init__(self, spark: SparkSession, folder: str, before: str):
        super().__init__(spark, folder)
        self.before = before

    def table(self, name: str) -> DataFrame:
        rows = super().table(name)
        known_at = self.KNOWN_AT.get(name)
        return rows.filter(F.col(known_at) < F.to_timestamp(F.lit(self.before))) if known_at else rows


def zone_report_refresh(spark: SparkSession, folder: str, since: str = "2024-12-01 00:00:00") -> DataFrame:
    """The colonia report of today beside the edition from before ``since``.

    The earlier edition uses only rows known then, so late scrapes and revised
    reports show as changes. Both editions are written; the new one is
    committed after the last, which stays readable.
    """
    root = output_root(spark, "zone_report")
    last = publish(zone_report_table(EarlierStudy(spark, folder, since)), f"{root}/last")
    new = publish(zone_report_table(Study(spark, folder)), f"{root}/new")
    before = last.select("colonia_id", *[F.col(c).alias(f"{c}_before") for c in REPORT_VALUES])
    columns = [name for c in REPORT_VALUES for name in (c, f"{c}_before")]
    return new.select("colonia_id", *REPORT_VALUES).join(before, "colonia_id", "left").select("colonia_id", *columns)


def comparable_price(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each current listing's nightly price against the median of its ``k`` nearest comparable ones.

    Comparable listings have the same lodging type and number of rooms.
    ``radius_m`` tells how far the comparison had to reach.
    """
    s = Study(spark, folder)
    rows = s.current.select(
        F.col("listing_id").alias("id"),
        F.struct("room_type", "rooms").alias("kind"),
        "lon",
        "lat",
        F.col("price").cast("double").alias("value"),
    )
    found = nearest_of_kind(rows, k)
    return found.withColumn("prices", F.sort_array(F.transform("nearest", lambda o: o["value"]))).select(
        F.col("id").alias("listing_id"),
        F.col("value").alias("price"),
        F.size("prices").alias("n_comparable"),
        sorted_median("prices").alias("median_price"),
        (F.col("value") / sorted_median("prices")).alias("price_ratio"),
        F.try_element_at("nearest", F.lit(-1))["distance"].alias("radius_m"),
    )


def offer_nightly_level(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly price level that was known in its alcaldia when each housing offer was published.

    Only the latest scrape known then counts, with the rows that had arrived.
    Rows and offers meet in order of time within one minute of one scrape and
    alcaldia; sums of whole minutes do the rest, so no pairs are formed.
    """
    s = Study(spark, folder)
    snapshots = scrape_snapshots(s.scraped, ["price_raw", "lon", "lat", "ingested_at"]).withColumn("price", parse_price("price_raw"))
    placed = s.place_alcaldia(snapshots.filter(F.col("price") > 0)).filter(F.col("zone_id").isNotNull())
    nightly = s.stored(placed.select("zone_id", "scrape_id", F.col("ingested_at").alias("at"), F.log(F.col("price").cast("double")).alias("log_price")))
    arrivals = nightly.groupBy("zone_id", "scrape_id").agg(F.min("at").alias("first")).groupBy("zone_id").agg(
        F.collect_list(F.struct("scrape_id", "first")).alias("arrivals")
    )
    known = F.filter("arrivals", lambda a: a["first"] <= F.col("published_at"))
    offers = s.stored(
        s.offers_clean.select("offer_id", "alcaldia_id", "operation", "published_at")
        .join(small(s.stored(arrivals)), F.col("alcaldia_id") == F.col("zone_id"), "left")
        .withColumn("scrape_id", F.array_max(F.transform(known, lambda a: a["scrape_id"])))
        .drop("zone_id", "arrivals")
    )
    events = nightly.select("zone_id", "scrape_id", "at", F.lit(1).alias("n"), "log_price", F.lit(None).cast("long").alias("offer_id")).union(
        offers.filter("scrape_id is not null").select("alcaldia_id", "scrape_id", "published_at", F.lit(0), F.lit(0.0), "offer_id")
    ).withColumn("minute", F.date_trunc("minute", "at"))
    keys = ["zone_id", "scrape_id", "minute"]
    minutes = events.groupBy(*keys).agg(F.sum("n").alias("in_minute"), F.sum("log_price").alias("log_in_minute"))
    earlier = Window.partitionBy("zone_id", "scrape_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    before = minutes.select(
        *keys,
        F.coalesce(F.sum("in_minute").over(earlier), F.lit(0)).alias("n_before"),
        F.coalesce(F.sum("log_in_minute").over(earlier), F.lit(0.0)).alias("log_before"),
    )
    by_then = Window.partitionBy(*keys).orderBy("at")  # rows that arrive at the very time count
    found = (
        events.select(*keys, "offer_id", F.sum("n").over(by_then).alias("n"), F.sum("log_price").over(by_then).alias("log"))
        .filter("offer_id is not null")
        .join(before, keys)
        .select("offer_id", (F.col("n") + F.col("n_before")).alias("n"), (F.col("log") + F.col("log_before")).alias("log"))
    )
    return offers.join(found, "offer_id", "left").select(
        "offer_id",
        "alcaldia_id",
        "operation",
        "published_at",
        "scrape_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_known"),
        F.exp(F.col("log") / F.col("n")).alias("price_level"),
    )


def listing_time_on_market(spark: SparkSession, folder: str) -> DataFrame:
    """How long each listing was offered without a gap, and the crimes in its colonia meanwhile.

    A spell is a run of successive scrapes that all hold the listing; it ends
    when the next scrape misses it. Spells start and end at scrapes, so crimes
    are counted once per colonia between scrapes and then added up.
    """
    s = Study(spark, folder)
    in_order = Window.orderBy("scrape_id")  # one row for each scrape
    scrapes = s.stored(
        s.scraped.groupBy("scrape_id")
        .agg(F.min("scraped_at").alias("time"))
        .select("scrape_id", "time", F.row_number().over(in_order).alias("number"), F.lead("time").over(in_order).alias("next_time"))
    )
    times = F.broadcast(scrapes.agg(F.collect_list("time").alias("times")))
    passed = lambda at: F.size(F.filter("times", lambda t: t <= at))
    seen = s.scraped.select("listing_id", "scrape_id").distinct().join(small(scrapes), "scrape_id")
    run = F.col("number") - F.row_number().over(Window.partitionBy("listing_id").orderBy("number"))
    spells = seen.withColumn("run", run).groupBy("listing_id", "run").agg(
        F.min("scrape_id").alias("first_scrape_id"),
        F.max("scrape_id").alias("last_scrape_id"),
        F.count(F.lit(1)).cast("int").alias("n_scrapes"),
        F.min_by("time", "number").alias("started_at"),
        F.max_by("next_time", "number").alias("ended_at"),
    )
    crimes = (
        s.reports_in()
        .filter(F.col("colonia_id").isNotNull())
        .select("colonia_id", "occurred_at")
        .join(times)
        .groupBy("colonia_id", passed(F.col("occurred_at")).alias("after"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("colonia_id")
        .agg(F.collect_list(F.struct("after", "n")).alias("crimes"))
    )
    places = s.place_colonia(s.merged).select("listing_id", "colonia_id")
    meanwhile = F.filter(
        "crimes",
        lambda c: (c["after"] >= passed(F.col("started_at"))) & (F.col("ended_at").isNull() | (c["after"] < passed(F.col("ended_at")))),
    )
    total = F.aggregate(F.coalesce(meanwhile, F.array()), F.lit(0).cast("long"), lambda n, c: n + c["n"])
    return spells.join(places, "listing_id", "left").join(small(s.stored(crimes)), "colonia_id", "left").join(times).select(
        "listing_id",
        "first_scrape_id",
        "last_scrape_id",
        "n_scrapes",
        "started_at",
        "ended_at",
        ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 86_400_000_000).alias("days"),
        "colonia_id",
        F.when(F.col("colonia_id").isNotNull(), total).alias("n_crimes"),
    )
