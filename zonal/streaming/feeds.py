"""Streaming feeds: report versions, weekly counts, listing upserts and price alerts.

Each feed reads its input table as a file stream, keeps keyed tables up to
date batch by batch (``StreamState``), and can stop and resume at any point:
Spark's checkpoint records which input files are done, and the state records
the last batch that it holds. A batch rewrites only the buckets of its keys.

Arrival order does not matter: every state table keeps, per key, the row a
fixed ordering puts first, so a late or repeated row changes the state
exactly as it would have in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonal.functions.text import name_key, name_key_sql, parse_price
from zonal.operators.crime import report_order, unique_key_lookup
from zonal.operators.listings import SCRAPE_ORDER, merge_listings, price_changes, scrape_order
from zonal.plans.listing_queries import PRICE_CHANGES_SQL
from zonal.plans.shared_sql import LATEST_REPORTS_CTE, MERGED_CTE, NEIGHBOURHOOD_KEYS_CTE
from zonal.session import scratch_folder, use_utc
from zonal.sources.readers import read_table
from zonal.sources.schemas import CRIME_REPORTS, LISTINGS_SCRAPED
from zonal.streaming.upsert import KeyedTable, StreamState, read_stream, run_stream

WEEK_ORIGIN = "2023-01-02 00:00:00"
WEEK_MICROS = 7 * 24 * 3600 * 1_000_000


def _with(schema: T.StructType, *fields: T.StructField) -> T.StructType:
    return T.StructType(list(schema.fields) + list(fields))


REPORT_STATE = _with(CRIME_REPORTS, T.StructField("versions", T.ArrayType(T.TimestampType())))
# Scrapes are kept without their long texts.
SNAPSHOTS = T.StructType([f for f in LISTINGS_SCRAPED if f.name in ("listing_id", "scrape_id", *SCRAPE_ORDER)])
SCRAPES = T.StructType([f for f in LISTINGS_SCRAPED if f in SNAPSHOTS.fields or f.name in ("rooms", "lon", "lat")])
SCRAPE_STATE = _with(SCRAPES, T.StructField("scrape_ids", T.ArrayType(T.LongType())))
WINDOWS = T.StructType([
    T.StructField("alcaldia_id", T.LongType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("n_reports", T.LongType()),
])
EVENTS = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("scrape_id", T.LongType()),
    T.StructField("prev_scrape_id", T.LongType()),
    T.StructField("prev_price", T.DecimalType(18, 2)),
    T.StructField("price", T.DecimalType(18, 2)),
    T.StructField("pct_change", T.DoubleType()),
    T.StructField("alert", T.BooleanType()),
])


def first_rows(dealt: DataFrame, keys: list[str], order, union: str | None = None) -> DataFrame:
    """Per key, the row ``order`` puts first, with the array column ``union`` united over the key's rows.

    ``dealt`` comes from ``StreamState.deal``. Its buckets hold whole keys, so
    one sort inside each partition is enough, and the result is in the order
    in which buckets are written.
    """
    ranked = Window.partitionBy("bucket", *keys).orderBy(*order)
    rows = dealt.withColumn("__rank", F.row_number().over(ranked))
    if union:
        whole = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        rows = rows.withColumn("__all", F.collect_list(union).over(whole))
    first = rows.where("__rank = 1").drop("__rank")
    if union:
        first = first.withColumn(union, F.array_sort(F.array_distinct(F.flatten("__all")))).drop("__all")
    return first


# ---------------------------------------------------------------------------
# Crime reports
# ---------------------------------------------------------------------------


def merge_reports(state: StreamState, old: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold a batch of report rows into the latest versions ``old``."""
    rows = state.deal("reports", old.unionByName(batch.withColumn("versions", F.array("updated_at"))))
    return first_rows(rows, ["report_id"], report_order(CRIME_REPORTS.names), "versions")


def week_start(ts) -> F.Column:
    """Start of the 7-day window holding ``ts``; windows are aligned to Monday 2023-01-02 UTC."""
    origin = F.unix_micros(F.to_timestamp(F.lit(WEEK_ORIGIN)))
    k = F.floor((F.unix_micros(ts) - origin) / F.lit(WEEK_MICROS))
    return F.timestamp_micros(origin + k * F.lit(WEEK_MICROS))


def window_changes(old: DataFrame, new: DataFrame, lookup: DataFrame) -> DataFrame:
    """Reports by ``alcaldia_id, window_start`` in ``new``, less those in ``old``.

    Both hold the same whole buckets, so reports that stay the same cancel
    out. Names are looked up once for each spelling and window.
    """
    signed = [
        rows.where("occurred_at IS NOT NULL").select(
            "alcaldia", week_start(F.col("occurred_at")).alias("window_start"), F.lit(n).cast("long").alias("n_reports")
        )
        for rows, n in ((old, -1), (new, 1))
    ]
    spelled = signed[0].unionByName(signed[1]).groupBy("alcaldia", "window_start").agg(
        F.sum("n_reports").alias("n_reports")
    )
    named = spelled.withColumn("name_key", name_key("alcaldia")).join(F.broadcast(lookup), "name_key", "left")
    return named.select("alcaldia_id", "window_start", "n_reports")


def count_windows(counts: DataFrame) -> DataFrame:
    """Add up (alcaldia_id, window_start, n_reports); windows without reports have no row."""
    total = counts.groupBy("alcaldia_id", "window_start").agg(F.sum("n_reports").alias("n_reports"))
    return total.where("n_reports <> 0").select(
        "alcaldia_id", "window_start",
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(WEEK_MICROS)).alias("window_end"),
        "n_reports",
    )


class ReportFeed:
    """Latest version of every report, and optionally weekly counts per alcaldia.

    There is one count for each alcaldia and week, so the counts are one bucket.
    """

    def __init__(self, spark: SparkSession, folder: str, out: str, windows: bool = False):
        use_utc(spark)
        self.spark, self.folder, self.out, self.windows = spark, folder, out.rstrip("/"), windows
        tables = {"reports": KeyedTable(REPORT_STATE, ("report_id",))}
        if windows:
            tables["windows"] = KeyedTable(WINDOWS, ("alcaldia_id", "window_start"), buckets=1)
            hoods = read_table(spark, folder, "neighbourhoods")
            self.lookup = unique_key_lookup(hoods, name_key("name"), "zone_id", "name_key").withColumnRenamed(
                "zone_id", "alcaldia_id"
            )
        self.state = StreamState(spark, f"{self.out}/state", tables)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.state.last_batch() >= batch_id:
            return
        touched = self.state.buckets_of("reports", batch)
        old = self.state.read("reports", touched)
        reports = self.state.rewrite("reports", merge_reports(self.state, old, batch), touched)
        rewrites = [reports]
        if self.windows:
            # A report leaves the window of its earlier version and enters that of its latest.
            moved = window_changes(old, self.state.written(reports), self.lookup)
            counts = self.state.read("windows").drop("window_end").unionByName(moved)
            rewrites.append(self.state.rewrite("windows", count_windows(counts), self.state.all_buckets("windows")))
        self.state.commit(batch_id, rewrites)

    def run(self, files_per_batch: int | None = None) -> None:
        source = read_stream(self.spark, self.folder, "crime_reports", CRIME_REPORTS, files_per_batch)
        run_stream(self.spark, source, f"{self.out}/_checkpoint", self.handle)

    def latest(self) -> DataFrame:
        state = self.state.read("reports")
        return state.select(*CRIME_REPORTS.names, F.size("versions").cast("long").alias("n_versions"))


def crime_report_stream(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream crime reports and keep the latest version of each (resumable with the same ``out``)."""
    feed = ReportFeed(spark, folder, out or scratch_folder(spark, "report_stream"))
    feed.run()
    return feed.latest()


def crime_weekly_windows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream crime reports into weekly counts per alcaldia, revisions replacing earlier versions."""
    feed = ReportFeed(spark, folder, out or scratch_folder(spark, "weekly_windows"), windows=True)
    feed.run()
    return feed.state.read("windows")


# ---------------------------------------------------------------------------
# Listing scrapes
# ---------------------------------------------------------------------------


def merge_scrapes(state: StreamState, old: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold a batch of scrape rows into the latest scrapes ``old``."""
    new = batch.select(*SCRAPES.names, F.array("scrape_id").alias("scrape_ids"))
    rows = state.deal("latest_scrape", old.unionByName(new))
    return first_rows(rows, ["listing_id"], scrape_order(new.drop("scrape_ids")), "scrape_ids")


class ScrapeFeed:
    """Current-listing table kept up to date from the scrape stream.

    The first batch enters every listing of the base table; later ones read
    the base values of the buckets that they touch again.
    """

    def __init__(self, spark: SparkSession, folder: str, out: str):
        use_utc(spark)
        self.spark, self.folder, self.out = spark, folder, out.rstrip("/")
        self.base = read_table(spark, folder, "listings")
        current = self.current_rows(self.base, spark.createDataFrame([], SCRAPE_STATE)).schema
        self.state = StreamState(spark, f"{self.out}/state", {
            "latest_scrape": KeyedTable(SCRAPE_STATE, ("listing_id",)),
            "current": KeyedTable(current, ("listing_id",)),
        })

    def current_rows(self, base: DataFrame, latest: DataFrame) -> DataFrame:
        merged = merge_listings(base, latest)
        extra = latest.select(
            "listing_id", F.size("scrape_ids").cast("long").alias("n"), F.col("scraped_at").alias("last_seen")
        )
        return merged.join(extra, "listing_id", "left").select(
            *merged.columns, F.coalesce("n", F.lit(0)).cast("long").alias("n_scrapes"), "last_seen"
        )

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        last = self.state.last_batch()
        if last >= batch_id:
            return
        touched = self.state.buckets_of("latest_scrape", batch)
        old = self.state.read("latest_scrape", touched)
        latest = self.state.rewrite("latest_scrape", merge_scrapes(self.state, old, batch), touched)
        base = self.base
        if last < 0:
            touched = self.state.all_buckets("current")
        else:
            base = base.where(self.state.bucket("current").isin(touched))
        current = self.state.rewrite("current", self.current_rows(base, self.state.written(latest)), touched)
        self.state.commit(batch_id, [latest, current])

    def run(self, files_per_batch: int | None = None) -> None:
        source = read_stream(self.spark, self.folder, "listings_scraped", LISTINGS_SCRAPED, files_per_batch)
        run_stream(self.spark, source, f"{self.out}/_checkpoint", self.handle)

    def result(self) -> DataFrame:
        if self.state.last_batch() < 0:
            return self.current_rows(self.base, self.state.read("latest_scrape"))
        return self.state.read("current")


def scrape_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Upsert streamed scrape snapshots into the current-listing table (resumable with ``out``)."""
    feed = ScrapeFeed(spark, folder, out or scratch_folder(spark, "scrape_upsert"))
    feed.run()
    return feed.result()


def merge_snapshots(state: StreamState, old: DataFrame, batch: DataFrame) -> DataFrame:
    """Fold a batch of scrape rows into the snapshots ``old``, one for each listing and scrape."""
    new = batch.select(*SNAPSHOTS.names)
    return first_rows(state.deal("snapshots", old.unionByName(new)), ["listing_id", "scrape_id"], scrape_order(new))


class PriceAlertFeed:
    """Price change events, recomputed from the snapshot history of the buckets that a batch touches."""

    def __init__(self, spark: SparkSession, folder: str, out: str, threshold_pct: float = 20.0):
        use_utc(spark)
        self.spark, self.folder, self.out = spark, folder, out.rstrip("/")
        self.threshold = threshold_pct
        self.state = StreamState(spark, f"{self.out}/state", {
            "snapshots": KeyedTable(SNAPSHOTS, ("listing_id",)),
            "events": KeyedTable(EVENTS, ("listing_id",)),
        })

    def events_of(self, snapshots: DataFrame) -> DataFrame:
        priced = snapshots.withColumn("price", parse_price("price_raw"))
        return price_changes(priced).withColumn("alert", F.abs("pct_change") >= self.threshold)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.state.last_batch() >= batch_id:
            return
        touched = self.state.buckets_of("snapshots", batch)
        old = self.state.read("snapshots", touched)
        snapshots = self.state.rewrite("snapshots", merge_snapshots(self.state, old, batch), touched)
        events = self.state.rewrite("events", self.events_of(self.state.written(snapshots)), touched)
        self.state.commit(batch_id, [snapshots, events])

    def run(self, files_per_batch: int | None = None) -> None:
        source = read_stream(self.spark, self.folder, "listings_scraped", LISTINGS_SCRAPED, files_per_batch)
        run_stream(self.spark, source, f"{self.out}/_checkpoint", self.handle)


def scrape_price_alerts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream scrape rows into price change events with an alert flag (resumable with ``out``)."""
    feed = PriceAlertFeed(spark, folder, out or scratch_folder(spark, "price_alerts"))
    feed.run()
    return feed.state.read("events")


# Reference SQL (DuckDB, input tables as views) for the final state of each
# feed after the whole table has streamed in; tests compare the two.

CURRENT_LISTINGS_SQL = f"""WITH {MERGED_CTE},
seen AS (SELECT listing_id, count(DISTINCT scrape_id) AS n FROM listings_scraped GROUP BY 1)
SELECT m.*, coalesce(seen.n, 0) AS n_scrapes, f.scraped_at AS last_seen
FROM merged m LEFT JOIN seen USING (listing_id) LEFT JOIN full_latest f USING (listing_id)"""

PRICE_ALERTS_SQL = f"""SELECT *, abs(pct_change) >= 20 AS alert FROM ({PRICE_CHANGES_SQL})"""

WEEKLY_REPORTS_SQL = f"""WITH {LATEST_REPORTS_CTE}, {NEIGHBOURHOOD_KEYS_CTE},
w AS (SELECT nb.zone_id AS alcaldia_id,
             CAST(floor(date_diff('microsecond', TIMESTAMP '2023-01-02', l.occurred_at) / 604800000000.0)
                  AS BIGINT) AS wk
      FROM latest l LEFT JOIN nb ON nb.k = {name_key_sql('l.alcaldia')} WHERE l.occurred_at IS NOT NULL)
SELECT alcaldia_id, TIMESTAMP '2023-01-02' + to_days(CAST(7 * wk AS INTEGER)) AS window_start,
       TIMESTAMP '2023-01-02' + to_days(CAST(7 * wk + 7 AS INTEGER)) AS window_end, count(*) AS n_reports
FROM w GROUP BY alcaldia_id, wk"""
