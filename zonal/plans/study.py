"""A market study over one folder of input tables.

``Study`` reads the eight input tables with their schemas and builds the
shared derived tables lazily, once per study: the latest scrape, the merged
current listings, their zones, housing costs, the safety index and the
enriched listing table the models read. Each property is a DataFrame plan;
nothing runs until an action, and every analysis composes these plans so the
optimizer sees the whole query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.text import name_key
from zonal.operators.crime import (
    DEFAULT_END,
    DEFAULT_START,
    blend_index,
    bulletin_latest,
    incidence,
    latest_report_versions,
    severity_weight,
    unique_key_lookup,
)
from zonal.operators.housing import housing_offer_ingest
from zonal.operators.listings import (
    clean_listings,
    fail_on_duplicate_key,
    iqr_fences,
    latest_scrape,
    merge_listings,
    only_clean,
)
from zonal.operators.joins import small
from zonal.operators.names import resolve_names
from zonal.operators.report import quantile_class
from zonal.operators.spatial import DEFAULT_CELL_DEG, ZoneIndex, assign_zones
from zonal.session import checkpoint_root, use_utc
from zonal.sources.readers import read_table

PLACED = ("exact", "fuzzy")


class Study:
    """Input tables of one folder and the derived tables built from them."""

    def __init__(self, spark: SparkSession, folder: str, cell_deg: float = DEFAULT_CELL_DEG):
        use_utc(spark)
        self.spark = spark
        self.folder = folder
        self.cell_deg = cell_deg

    # -- inputs --------------------------------------------------------------

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def listings(self) -> DataFrame:
        return self.table("listings")

    @cached_property
    def scraped(self) -> DataFrame:
        return self.table("listings_scraped")

    @cached_property
    def colonias(self) -> DataFrame:
        return self.table("colonias")

    @cached_property
    def neighbourhoods(self) -> DataFrame:
        return self.table("neighbourhoods")

    @cached_property
    def population(self) -> DataFrame:
        return self.table("colonia_population")

    @cached_property
    def bulletins(self) -> DataFrame:
        return self.table("crime_bulletins")

    @cached_property
    def reports(self) -> DataFrame:
        return self.table("crime_reports")

    @cached_property
    def offers(self) -> DataFrame:
        return self.table("housing_offers")

    # -- zone indexes ----------------------------------------------------------

    @cached_property
    def colonia_index(self) -> ZoneIndex:
        return ZoneIndex.build(
            self.colonias, "colonia_id", "alcaldia_id", cell_deg=self.cell_deg
        ).materialized()

    @cached_property
    def alcaldia_index(self) -> ZoneIndex:
        return ZoneIndex.build(
            self.neighbourhoods, "zone_id", None, cell_deg=self.cell_deg
        ).materialized()

    def place_colonia(self, points: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
        return assign_zones(points, self.colonia_index, lon, lat, "colonia_id", "alcaldia_id")

    def place_alcaldia(self, points: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
        return assign_zones(points, self.alcaldia_index, lon, lat, "zone_id", None)

    # -- listings ----------------------------------------------------------------

    def latest(self, *columns: str) -> DataFrame:
        """The named columns of each listing's most recent scrape row."""
        return latest_scrape(self.scraped, columns)

    @cached_property
    def merged(self) -> DataFrame:
        return merge_listings(self.listings, self.latest("price_raw", "room_type", "rooms", "lon", "lat"))

    @cached_property
    def current(self) -> DataFrame:
        """Merged listings that cleaning leaves without a reason, with price."""
        return only_clean(clean_listings(self.merged))

    @cached_property
    def current_placed(self) -> DataFrame:
        """Current listings with colonia_id and alcaldia_id (null if unplaced)."""
        return self.place_colonia(self.current)

    # -- housing -------------------------------------------------------------------

    @cached_property
    def offers_ingested(self) -> DataFrame:
        return housing_offer_ingest(self.offers)

    @cached_property
    def offers_clean(self) -> DataFrame:
        return self.offers_ingested.filter(F.size("reject_reasons") == 0)

    def resolve(self, names: DataFrame, parent: str, raw: str) -> DataFrame:
        return resolve_names(names, self.colonias, parent, raw, "colonia_id", "name", "alcaldia_id")

    @cached_property
    def offer_names(self) -> DataFrame:
        return self.resolve(self.offers.select("alcaldia_id", "colonia_raw"), "alcaldia_id", "colonia_raw")

    @cached_property
    def offer_places(self) -> DataFrame:
        """The colonia of every spelling in offers that matches one; broadcast unless there are very many."""
        names = self.offer_names.filter(F.col("match_status").isin(*PLACED))
        return small(self.stored(names.select("alcaldia_id", "colonia_raw", "colonia_id")))

    def offers_resolved(self, operation: str) -> DataFrame:
        """Clean offers of one operation placed in a colonia by exact or fuzzy name."""
        offers = self.offers_clean.filter(F.col("operation") == operation)
        return offers.join(self.offer_places, ["alcaldia_id", "colonia_raw"])

    def average_cost_by(self, *period: Column) -> DataFrame:
        """``n_homes, avg_cost`` of homes for sale per colonia, and per period if given.

        Offers are added up per spelling first, so a common spelling is one row in the join.
        """
        keys = [c.alias(f"period{i}") for i, c in enumerate(period)]
        names = self.offers_clean.filter(F.col("operation") == "venta").groupBy("alcaldia_id", "colonia_raw", *keys).agg(
            F.sum("price").alias("total"), F.count(F.lit(1)).alias("n")
        )
        placed = names.join(self.offer_places, ["alcaldia_id", "colonia_raw"])
        return placed.groupBy("colonia_id", *[f"period{i}" for i in range(len(period))]).agg(
            F.sum("n").alias("n_homes"), (F.sum("total").cast("double") / F.sum("n")).alias("avg_cost")
        )

    @cached_property
    def housing_cost(self) -> DataFrame:
        """``colonia_id, n_homes, avg_cost`` for every colonia (checkpointed zone table)."""
        avg = self.average_cost_by()
        table = (
            self.colonias.select("colonia_id")
            .join(avg, "colonia_id", "left")
            .select(
                "colonia_id",
                F.coalesce("n_homes", F.lit(0)).cast("long").alias("n_homes"),
                "avg_cost",
            )
        )
        return self.stored(table)

    def stored(self, df: DataFrame) -> DataFrame:
        """``df`` checkpointed to the shared checkpoint folder.

        Used for zone-level tables (one row per zone) that several later
        steps read: they are computed once, and the lineage is cut there.
        """
        checkpoint_root(self.spark)
        return df.checkpoint(eager=True)

    # -- crime ---------------------------------------------------------------------

    def reports_latest(self, *columns: str) -> DataFrame:
        """The named columns of each report's latest version (all by default)."""
        return latest_report_versions(self.reports, columns or None)

    @cached_property
    def alcaldia_of_colonia_names(self) -> DataFrame:
        """Report alcaldia key -> alcaldia_id through colonias.alcaldia_name."""
        return unique_key_lookup(self.colonias, name_key("alcaldia_name"), "alcaldia_id", "alcaldia_key")

    @cached_property
    def report_colonias(self) -> DataFrame:
        """Latest report versions with ``point_colonia``, ``name_colonia`` and ``colonia_id``.

        The point decides first; a report without a covering colonia falls
        back to its colonia text, resolved within the alcaldia its alcaldia
        text names.
        """
        placed = self.place_colonia(self.reports_latest()).withColumnRenamed(
            "colonia_id", "point_colonia"
        ).withColumnRenamed("alcaldia_id", "point_alcaldia")
        keyed = placed.withColumn("alcaldia_key", name_key("alcaldia")).join(
            F.broadcast(self.alcaldia_of_colonia_names), "alcaldia_key", "left"
        ).withColumnRenamed("alcaldia_id", "text_alcaldia")
        # Names are resolved from the distinct texts of the raw table, not from the placed reports.
        texts = self.reports.select("alcaldia", "colonia").distinct().withColumn("alcaldia_key", name_key("alcaldia"))
        names = self.resolve(
            texts.join(F.broadcast(self.alcaldia_of_colonia_names), "alcaldia_key").select(
                "alcaldia_id", F.col("colonia").alias("colonia_raw")
            ),
            "alcaldia_id",
            "colonia_raw",
        ).filter(F.col("match_status").isin(*PLACED)).select(
            F.col("alcaldia_id").alias("text_alcaldia"),
            F.col("colonia_raw").alias("colonia"),
            F.col("colonia_id").alias("name_colonia"),
        )
        # Reports crowd in a few colonias or name none, so they are not shuffled by name.
        out = keyed.join(small(self.stored(names)), ["text_alcaldia", "colonia"], "left")
        return out.withColumn("colonia_id", F.coalesce("point_colonia", "name_colonia"))

    def reports_in(self, start: str = DEFAULT_START, end: str = DEFAULT_END) -> DataFrame:
        ts = F.col("occurred_at")
        return self.report_colonias.filter(
            ts.isNotNull() & (ts >= F.to_timestamp(F.lit(start))) & (ts < F.to_timestamp(F.lit(end)))
        )

    @cached_property
    def colonia_population(self) -> DataFrame:
        return self.population.select("colonia_id", "population")

    def colonia_incidence(
        self,
        start: str = DEFAULT_START,
        end: str = DEFAULT_END,
        severity: dict[str, float] | None = None,
    ) -> DataFrame:
        cases = self.reports_in(start, end).filter(F.col("colonia_id").isNotNull()).select(
            "colonia_id", severity_weight(name_key("offence"), severity).alias("weight")
        )
        return incidence(cases, self.colonias, self.colonia_population, "colonia_id")

    def colonia_safety(
        self,
        start: str = DEFAULT_START,
        end: str = DEFAULT_END,
        severity: dict[str, float] | None = None,
        weights: dict[str, float] | None = None,
    ) -> DataFrame:
        """``colonia_id, cases, weighted, rate, insecurity, safety`` per colonia."""
        inc = self.stored(self.colonia_incidence(start, end, severity))
        out = blend_index(inc, weights or {"weighted": 1.0, "rate": 1.0})
        return self.stored(out.select("colonia_id", "cases", "weighted", "rate", "insecurity", "safety"))

    @cached_property
    def safety(self) -> DataFrame:
        return self.colonia_safety()

    @cached_property
    def safety_classes(self) -> DataFrame:
        """Insecurity per colonia with its quintile class."""
        return quantile_class(self.safety.select("colonia_id", "insecurity"), "insecurity", "insecurity_class")

    @cached_property
    def bulletin_figures(self) -> DataFrame:
        return bulletin_latest(self.bulletins, self.neighbourhoods)

    def alcaldia_incidence(
        self,
        start: str = DEFAULT_START,
        end: str = DEFAULT_END,
        severity: dict[str, float] | None = None,
    ) -> DataFrame:
        figures = self.bulletin_figures.filter(
            F.col("alcaldia_id").isNotNull()
            & F.col("cases").isNotNull()
            & (F.col("period") >= F.to_date(F.lit(start)))
            & (F.col("period") < F.to_date(F.lit(end)))
        ).select("alcaldia_id", "cases", severity_weight(F.col("offence_key"), severity).alias("weight"))
        pop = (
            self.colonias.select("colonia_id", "alcaldia_id")
            .join(self.colonia_population, "colonia_id")
            .groupBy("alcaldia_id")
            .agg(F.sum("population").alias("population"))
        )
        zones = self.neighbourhoods.select(F.col("zone_id").alias("alcaldia_id"))
        out = incidence(
            figures.withColumnRenamed("cases", "n"), zones, pop, "alcaldia_id", cases_col="n"
        )
        return out.select("alcaldia_id", "cases", "weighted", "population", "rate")

    # -- enriched listings ----------------------------------------------------------

    @cached_property
    def placed_listings(self) -> DataFrame:
        """Every current clean listing with its colonia and alcaldia (null if unplaced).

        The enriched table without the zone indicators: analyses that need
        only placement read this, so they never build the housing-cost and
        safety tables.
        """
        return self.current_placed.select(
            "listing_id",
            "colonia_id",
            "alcaldia_id",
            F.col("price").cast("double").alias("price"),
            "rooms",
            "room_type",
        )

    @cached_property
    def enriched(self) -> DataFrame:
        """Every current clean listing with its zones, housing cost and insecurity."""
        cost = fail_on_duplicate_key(
            self.housing_cost.select("colonia_id", "avg_cost"), "colonia_id", "housing cost"
        )
        safe = fail_on_duplicate_key(
            self.safety.select("colonia_id", "insecurity"), "colonia_id", "safety index"
        )
        # Zone tables are broadcast: listings crowd in a few colonias, and unplaced ones share the null key.
        return (
            self.placed_listings.join(small(cost), "colonia_id", "left")
            .join(small(safe), "colonia_id", "left")
            .select(
                "listing_id", "colonia_id", "alcaldia_id", "price", "rooms", "room_type",
                "avg_cost", "insecurity",
            )
        )

    @cached_property
    def model_rows(self) -> DataFrame:
        """Rows of the price model: placed current listings, outliers by alcaldia removed."""
        placed = self.enriched.filter(F.col("colonia_id").isNotNull())
        flagged = iqr_fences(placed, "price", ["alcaldia_id"], 1.5)
        return flagged.filter(~F.coalesce(F.col("is_outlier"), F.lit(False))).drop("q1", "q3", "is_outlier")
