"""Crime analyses over reports and bulletins: ``(spark, folder) -> DataFrame``.

Report-level work starts from the latest version of every report (the batch
equivalent of the report stream), so a revised report counts once, in its
latest state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonal.functions.geo import haversine_m
from zonal.functions.text import name_key, name_key_sql
from zonal.operators.bayes import is_finite
from zonal.operators.crime import blend_index, unique_key_lookup
from zonal.operators.quantiles import exact_quantiles
from zonal.operators.report import quantile_class
from zonal.operators.stats import share
from zonal.plans.publish import output_root, publish
from zonal.plans.shared_sql import (
    COLONIA_SEGMENTS_CTE,
    LATEST_REPORTS_CTE,
    NEIGHBOURHOOD_KEYS_CTE,
    PLACED_CURRENT_CTE,
    PLACED_POINTS_CTE,
    RESOLVED_NAMES_CTE,
)
from zonal.plans.study import Study

EQUAL = {"weighted": 1.0, "rate": 1.0}


def alcaldia_key_lookup(s: Study) -> DataFrame:
    """``name_key -> zone_id`` of the single neighbourhood with that key (null if several)."""
    return unique_key_lookup(s.neighbourhoods, name_key("name"), "zone_id", "name_key")


def _with_alcaldia(s: Study, reports: DataFrame) -> DataFrame:
    """Add ``alcaldia_id`` resolved from the report's alcaldia text."""
    lookup = alcaldia_key_lookup(s).withColumnRenamed("zone_id", "alcaldia_id")
    return reports.withColumn("name_key", name_key("alcaldia")).join(
        F.broadcast(lookup), "name_key", "left"
    ).drop("name_key")


def _category(c: str = "category") -> Column:
    return F.upper(F.trim(F.col(c)))


def alcaldia_name_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Every alcaldia spelling in listings, reports and bulletins, with its zone."""
    s = Study(spark, folder)
    raws = (
        s.listings.select(F.col("neighbourhood").alias("raw"))
        .unionByName(s.reports.select(F.col("alcaldia").alias("raw")))
        .unionByName(s.bulletins.select(F.col("alcaldia").alias("raw")))
        .filter(F.col("raw").isNotNull())
        .groupBy("raw").agg(F.count(F.lit(1)).alias("n_rows"))
        .withColumn("name_key", name_key("raw"))
    )
    return raws.join(F.broadcast(alcaldia_key_lookup(s)), "name_key", "left").select(
        "raw", "name_key", "zone_id", "n_rows"
    )


def bulletin_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Latest published bulletin figure per alcaldia, month and offence key.

    The result is committed as a Parquet table partitioned by period and
    read back from there.
    """
    s = Study(spark, folder)
    return publish(s.bulletin_figures, output_root(spark, "bulletins"), partition_by=["period"])


def crime_incidence(
    spark: SparkSession, folder: str, start: str = "2023-01-01", end: str = "2025-01-01",
    severity: dict[str, float] | None = None,
) -> DataFrame:
    """Cases, weighted cases and rate per 100,000 per alcaldia from bulletin figures."""
    return Study(spark, folder).alcaldia_incidence(start, end, severity)


def safety_index(
    spark: SparkSession, folder: str, weights: dict[str, float] | None = None
) -> DataFrame:
    """Insecurity and safety scores (0 to 100) per alcaldia from bulletin incidence."""
    inc = Study(spark, folder).alcaldia_incidence()
    return blend_index(inc, weights or EQUAL).select("alcaldia_id", "insecurity", "safety")


def colonia_safety_index(spark: SparkSession, folder: str) -> DataFrame:
    """Hybrid insecurity and safety per colonia from deduplicated reports (committed table)."""
    s = Study(spark, folder)
    return publish(s.safety, output_root(spark, "colonia_safety"))


def safety_weight_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Colonia insecurity and rank as the volume/rate blend weight moves from 0 to 1.

    Each component is scaled once; the five blends are then a per-row
    expansion of the zone table, not five separate computations.
    """
    s = Study(spark, folder)
    inc = s.stored(s.colonia_incidence())
    ok = is_finite(F.col("weighted")) & is_finite(F.col("rate"))
    scaled = inc.filter(ok)
    z = {}
    for c in ("weighted", "rate"):
        lo = scaled.agg(F.min(c)).scalar()
        hi = scaled.agg(F.max(c)).scalar()
        z[c] = F.when(hi > lo, (F.col(c) - lo) / (hi - lo)).otherwise(F.lit(0.0))
    ws = F.array(*[F.lit(w) for w in (0.0, 0.25, 0.5, 0.75, 1.0)])
    rows = scaled.select("colonia_id", z["weighted"].alias("zw"), z["rate"].alias("zr")).select(
        "colonia_id", "zw", "zr", F.explode(ws).alias("w")
    )
    ins = F.least(F.greatest(F.lit(100.0) * (F.col("w") * F.col("zw") + (1 - F.col("w")) * F.col("zr")), F.lit(0.0)), F.lit(100.0))
    scored = rows.select("w", "colonia_id", ins.alias("insecurity"))
    ranked = scored.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("w").orderBy(F.col("insecurity").desc(), "colonia_id")).cast("int"),
    )
    mid = ranked.filter(F.col("w") == 0.5).select("colonia_id", F.col("rank").alias("rank_mid"))
    return ranked.join(mid, "colonia_id").select(
        "w", "colonia_id", "insecurity", "rank", (F.col("rank") - F.col("rank_mid")).cast("int").alias("rank_shift")
    )


def smoothed_insecurity(
    spark: SparkSession, folder: str, tol: float = 1e-9, max_iter: int = 200
) -> DataFrame:
    """Insecurity smoothed over adjacent colonias to the fixed point of s = x/2 + mean(s_nb)/2.

    Jacobi iteration on the zone graph: each step is one join of the current
    scores with the neighbour pairs and one aggregation; the state is
    checkpointed every step so the plan never grows.
    """
    from zonal.operators.spatial import zone_adjacency
    from zonal.session import checkpoint_root

    s = Study(spark, folder)
    checkpoint_root(spark)
    x = s.safety.select("colonia_id", F.col("insecurity").alias("x"))
    known = x.filter(F.col("x").isNotNull())
    adj = zone_adjacency(s.colonias, "colonia_id")
    both = adj.select(F.col("zone_a").alias("i"), F.col("zone_b").alias("j")).unionByName(
        adj.select(F.col("zone_b").alias("i"), F.col("zone_a").alias("j"))
    )
    edges = (
        both.join(known.select(F.col("colonia_id").alias("i")), "i")
        .join(known.select(F.col("colonia_id").alias("j")), "j")
        .select("i", "j")
    ).checkpoint(eager=True)
    degree = edges.groupBy("i").agg(F.count(F.lit(1)).alias("n_neighbours"))
    state = known.select(F.col("colonia_id").alias("i"), "x", F.col("x").alias("s")).join(
        degree, "i", "left"
    ).checkpoint(eager=True)
    for _ in range(max_iter):
        nb = edges.join(state.select(F.col("i").alias("j"), F.col("s").alias("sj")), "j").groupBy("i").agg(
            F.avg("sj").alias("m")
        )
        nxt = state.join(nb, "i", "left").select(
            "i", "x", "n_neighbours",
            F.when(F.col("n_neighbours") > 0, 0.5 * F.col("x") + 0.5 * F.col("m")).otherwise(F.col("x")).alias("s"),
            F.abs(F.when(F.col("n_neighbours") > 0, 0.5 * F.col("x") + 0.5 * F.col("m")).otherwise(F.col("x")) - F.col("s")).alias("d"),
        ).checkpoint(eager=True)
        change = nxt.agg(F.max("d")).first()[0]
        state = nxt.drop("d")
        if change is None or change < tol:
            break
    else:  # the change halves each step, so this means broken input
        raise RuntimeError(f"insecurity did not settle within {max_iter} steps")
    return x.join(state.select(F.col("i").alias("colonia_id"), F.col("s").alias("smoothed"), "n_neighbours"), "colonia_id", "left").select(
        "colonia_id", F.col("x").alias("insecurity"), "smoothed",
        F.coalesce("n_neighbours", F.lit(0)).cast("long").alias("n_neighbours"),
    )


def _dated_reports(s: Study) -> DataFrame:
    return s.reports_latest().filter(F.col("occurred_at").isNotNull())


def crime_monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly deduplicated reports per alcaldia and offence category."""
    s = Study(spark, folder)
    rows = _with_alcaldia(s, _dated_reports(s))
    return rows.groupBy(
        "alcaldia_id", _category().alias("category"),
        F.to_date(F.date_trunc("month", "occurred_at")).alias("month"),
    ).agg(F.count(F.lit(1)).alias("n_reports"))


def crime_hour_weekday(spark: SparkSession, folder: str) -> DataFrame:
    """Reports by weekday (1 = Monday) and hour of occurrence per category."""
    s = Study(spark, folder)
    weekday = ((F.dayofweek("occurred_at") + 5) % 7 + 1).cast("int")
    return _dated_reports(s).groupBy(
        _category().alias("category"), weekday.alias("weekday"), F.hour("occurred_at").cast("int").alias("hour")
    ).agg(F.count(F.lit(1)).alias("n_reports"))


def reporting_lag_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrence-to-report delay per offence: median, 90th percentile, late and negative shares."""
    s = Study(spark, folder)
    lag = (F.unix_micros("reported_at") - F.unix_micros("occurred_at")) / F.lit(3.6e9)
    known = F.col("occurred_at").isNotNull() & F.col("reported_at").isNotNull()
    rows = s.reports_latest("offence", "occurred_at", "reported_at").filter(known).select(
        name_key("offence").alias("offence_key"), lag.alias("lag")
    )
    rows = s.stored(rows)
    n = F.count(F.lit(1))
    shares = rows.groupBy(F.col("offence_key").alias("key")).agg(
        share(F.count(F.when(F.col("lag") > 720, 1)), n).alias("late_share"),
        share(F.count(F.when(F.col("lag") < 0, 1)), n).alias("negative_share"),
    )
    lags = exact_quantiles(rows, ["offence_key"], F.col("lag"), {"median_lag_hours": 0.5, "p90_lag_hours": 0.9})
    return lags.join(shares, F.col("offence_key").eqNullSafe(F.col("key"))).select(
        "offence_key", F.col("n").alias("n_reports"), "median_lag_hours", "p90_lag_hours", "late_share", "negative_share"
    )


def bulletin_report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly bulletin totals against counts of individual reports per alcaldia."""
    s = Study(spark, folder)
    bulletin = s.bulletin_figures.filter(F.col("alcaldia_id").isNotNull()).groupBy(
        "alcaldia_id", F.col("period").alias("month")
    ).agg(F.sum("cases").alias("bulletin_cases"))
    reports = _with_alcaldia(s, _dated_reports(s)).filter(F.col("alcaldia_id").isNotNull()).groupBy(
        "alcaldia_id", F.to_date(F.date_trunc("month", "occurred_at")).alias("month")
    ).agg(F.count(F.lit(1)).alias("report_count"))
    out = bulletin.join(reports, ["alcaldia_id", "month"], "full")
    return out.select(
        "alcaldia_id", "month", F.col("bulletin_cases").cast("long").alias("bulletin_cases"), "report_count",
        (F.col("report_count") - F.col("bulletin_cases")).cast("long").alias("diff"),
    )


def crime_hotspot_cells(spark: SparkSession, folder: str, cell: float = 0.01, k: int = 20) -> DataFrame:
    """The ``k`` grid cells with the most reports (a top-k report).

    Counts are reduced per cell first; the top ``k`` is taken per partition
    and merged, so no partition ever holds more than ``k`` candidate cells.
    """
    s = Study(spark, folder)
    rows = s.reports_latest("lon", "lat", "category").filter(is_finite(F.col("lon")) & is_finite(F.col("lat")))
    per = rows.groupBy(
        F.floor(F.col("lon") / cell).cast("long").alias("cell_x"),
        F.floor(F.col("lat") / cell).cast("long").alias("cell_y"),
    ).agg(F.count(F.lit(1)).alias("n_reports"))
    top = per.orderBy(F.col("n_reports").desc(), "cell_x", "cell_y").limit(k)
    w = Window.orderBy(F.col("n_reports").desc(), "cell_x", "cell_y")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "cell_x", "cell_y", "n_reports")


def crimes_near_listings(
    spark: SparkSession, folder: str, radius_m: float = 500.0,
    start: str = "2024-01-01", end: str = "2025-01-01", cell_deg: float = 0.005,
) -> DataFrame:
    """Reports within ``radius_m`` metres (haversine) of every current clean listing.

    Reports are first reduced to one weighted row per distinct location and
    grid cell. Each listing lists the cells its search circle can reach
    (the span widens with latitude), joins their report locations by cell
    key and keeps those within the radius. Only report locations inside the
    listing's reach are compared, and the cell size changes speed only.
    """
    s = Study(spark, folder)
    ts = F.col("occurred_at")
    reports = s.reports_latest("lon", "lat", "occurred_at").filter(
        is_finite(F.col("lon")) & is_finite(F.col("lat")) & ts.isNotNull()
        & (ts >= F.to_timestamp(F.lit(start))) & (ts < F.to_timestamp(F.lit(end)))
    )
    spots = reports.groupBy(F.col("lon").alias("rlon"), F.col("lat").alias("rlat")).agg(
        F.count(F.lit(1)).alias("k")
    ).select(
        "rlon", "rlat", "k",
        F.floor(F.col("rlon") / cell_deg).cast("long").alias("cx"),
        F.floor(F.col("rlat") / cell_deg).cast("long").alias("cy"),
    )
    listings = s.current.select("listing_id", "lon", "lat")
    # Degrees of latitude and longitude spanned by the radius, with margin.
    dlat = radius_m / 111_000.0 * 1.01
    dlon = F.least(F.lit(dlat) / F.greatest(F.cos(F.radians(F.col("lat"))), F.lit(1e-6)), F.lit(180.0))
    reach = listings.select(
        "listing_id", "lon", "lat",
        F.explode(F.sequence(F.floor((F.col("lon") - dlon) / cell_deg).cast("long"),
                             F.floor((F.col("lon") + dlon) / cell_deg).cast("long"))).alias("cx"),
    ).select(
        "listing_id", "lon", "lat", "cx",
        F.explode(F.sequence(F.floor((F.col("lat") - dlat) / cell_deg).cast("long"),
                             F.floor((F.col("lat") + dlat) / cell_deg).cast("long"))).alias("cy"),
    )
    near = reach.join(spots, ["cx", "cy"]).filter(
        haversine_m(F.col("lon"), F.col("lat"), F.col("rlon"), F.col("rlat")) <= radius_m
    ).groupBy("listing_id").agg(F.sum("k").alias("n"))
    return listings.select("listing_id").join(near, "listing_id", "left").select(
        "listing_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_within")
    )


def offence_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical offences with category, report count, spellings and bulletin cases."""
    s = Study(spark, folder)
    reports = s.reports_latest("offence", "category").select("offence", name_key("offence").alias("offence_key"), _category().alias("category"))
    per_report = reports.groupBy("offence_key").agg(F.count(F.lit(1)).alias("n_reports"))
    cat = (
        reports.filter(F.col("category").isNotNull()).groupBy("offence_key", "category")
        .agg(F.count(F.lit(1)).alias("k"))
        .groupBy("offence_key").agg(F.min_by("category", F.struct(-F.col("k"), F.col("category"))).alias("category"))
    )
    spellings = (
        s.reports.select("offence", name_key("offence").alias("offence_key"))
        .unionByName(s.bulletins.select("offence", name_key("offence").alias("offence_key")))
        .filter(F.col("offence").isNotNull()).distinct()
        .groupBy("offence_key").agg(F.count(F.lit(1)).alias("n_spellings"))
    )
    bulletin = s.bulletin_figures.groupBy("offence_key").agg(F.sum("cases").cast("long").alias("bulletin_cases"))
    keys = per_report.select("offence_key").unionByName(bulletin.select("offence_key")).distinct()
    return (
        keys.join(cat, "offence_key", "left").join(per_report, "offence_key", "left")
        .join(spellings, "offence_key", "left").join(bulletin, "offence_key", "left")
        .select(
            "offence_key", "category",
            F.coalesce("n_reports", F.lit(0)).cast("long").alias("n_reports"),
            F.coalesce("n_spellings", F.lit(0)).cast("long").alias("n_spellings"),
            "bulletin_cases",
        )
    )


def crime_revision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Reports with two or more versions: first and last version and whether the offence changed."""
    s = Study(spark, folder)
    rows = s.reports.dropDuplicates()

    def version(first: bool) -> Column:
        ts = F.unix_micros("updated_at")
        return F.min_by(
            F.struct("updated_at", "offence"),
            F.struct(F.col("updated_at").isNull(), ts if first else -ts,
                     F.col("offence").isNull(), F.col("offence"),
                     F.col("category").isNull(), F.col("category")),
        )

    per = rows.groupBy("report_id").agg(
        F.count_distinct("updated_at").alias("n_versions"),
        version(True).alias("f"), version(False).alias("l"),
    ).filter(F.col("n_versions") >= 2)
    return per.select(
        "report_id", "n_versions",
        F.col("f.updated_at").alias("first_updated_at"), F.col("l.updated_at").alias("last_updated_at"),
        F.col("f.offence").alias("first_offence"), F.col("l.offence").alias("last_offence"),
        (~name_key(F.col("f.offence")).eqNullSafe(name_key(F.col("l.offence")))).alias("offence_changed"),
    )


def crime_point_name_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How often a report's point and its colonia name give the same colonia, per alcaldia."""
    s = Study(spark, folder)
    r = s.report_colonias
    pc, nc = F.col("point_colonia"), F.col("name_colonia")
    return r.groupBy(F.col("point_alcaldia").alias("alcaldia_id")).agg(
        F.count(F.lit(1)).alias("n_reports"),
        F.count(F.when(pc.isNotNull() & nc.isNotNull(), 1)).alias("n_both"),
        F.count(F.when(pc.isNotNull() & nc.isNotNull() & (pc == nc), 1)).alias("n_agree"),
        F.count(F.when(pc.isNull() & nc.isNotNull(), 1)).alias("n_name_only"),
        F.count(F.when(pc.isNotNull() & nc.isNull(), 1)).alias("n_point_only"),
    )


def colonia_monthly_crime(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly cases, weighted cases and rate per 100,000 per colonia."""
    s = Study(spark, folder)
    rows = s.reports_in().filter(F.col("colonia_id").isNotNull())
    per = rows.groupBy("colonia_id", F.to_date(F.date_trunc("month", "occurred_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("cases")
    )
    out = per.join(s.colonia_population, "colonia_id", "left")
    return out.select(
        "colonia_id", "month", "cases", F.col("cases").cast("double").alias("weighted"),
        F.when(F.col("population") > 0, F.lit(100000.0) * F.col("cases") / F.col("population")).alias("rate"),
    )


def reference_hybrid_index(
    spark: SparkSession, folder: str, start: str = "2023-01-01", end: str = "2025-01-01", classes: int = 5
) -> DataFrame:
    """The bulletin-based hybrid security index per alcaldia, with its rank and class.

    Built from the published bulletin figures alone: total cases in
    ``[start, end)`` and the rate per 100,000 residents, each min-max scaled
    over the alcaldias and blended with equal weights into ``insecurity``;
    ``safety`` is its complement. ``safety_rank`` orders alcaldias from the
    safest, and ``safety_class`` groups them into quantile classes.
    """
    s = Study(spark, folder)
    inc = s.alcaldia_incidence(start, end)
    scored = blend_index(inc.withColumn("volume", F.col("cases").cast("double")), {"volume": 1.0, "rate": 1.0})
    names = s.neighbourhoods.select(F.col("zone_id").alias("alcaldia_id"), F.trim("name").alias("name"))
    ranked = scored.join(names, "alcaldia_id", "left").withColumn(
        "safety_rank",
        F.when(F.col("safety").isNotNull(), F.row_number().over(
            Window.orderBy(F.col("safety").desc_nulls_last(), "alcaldia_id"))).cast("int"),
    )
    return quantile_class(ranked, "safety", "safety_class", classes).select(
        "alcaldia_id", "name", "cases", "population", "rate", "insecurity", "safety", "safety_rank", "safety_class"
    )


# Reference SQL (DuckDB, input tables as views) restating some analyses above
# independently of the Spark code; tests compare the two.

LATEST_REPORT_VERSIONS_SQL = f"WITH {LATEST_REPORTS_CTE} SELECT * FROM latest"

HOTSPOT_CELLS_SQL = f"""WITH {LATEST_REPORTS_CTE},
cells AS (SELECT CAST(floor(lon / 0.01) AS BIGINT) AS cell_x, CAST(floor(lat / 0.01) AS BIGINT) AS cell_y,
                 count(*) AS n_reports
          FROM latest WHERE isfinite(lon) AND isfinite(lat) GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY n_reports DESC, cell_x, cell_y) AS INTEGER) AS rank,
       cell_x, cell_y, n_reports
FROM cells QUALIFY rank <= 20"""

MONTHLY_REPORTS_SQL = f"""WITH {LATEST_REPORTS_CTE}, {NEIGHBOURHOOD_KEYS_CTE}
SELECT nb.zone_id AS alcaldia_id, upper(trim(l.category)) AS category,
       CAST(date_trunc('month', l.occurred_at) AS DATE) AS month, count(*) AS n_reports
FROM latest l LEFT JOIN nb ON {name_key_sql('l.alcaldia')} = nb.k
WHERE l.occurred_at IS NOT NULL GROUP BY 1, 2, 3"""

HOUR_WEEKDAY_SQL = f"""WITH {LATEST_REPORTS_CTE}
SELECT upper(trim(category)) AS category, CAST(isodow(occurred_at) AS INTEGER) AS weekday,
       CAST(hour(occurred_at) AS INTEGER) AS hour, count(*) AS n_reports
FROM latest WHERE occurred_at IS NOT NULL GROUP BY 1, 2, 3"""

REPORTING_LAG_SQL = f"""WITH {LATEST_REPORTS_CTE},
lags AS (SELECT {name_key_sql('offence')} AS offence_key,
                (epoch_us(reported_at) - epoch_us(occurred_at)) / 3600000000.0 AS lag_hours
         FROM latest WHERE occurred_at IS NOT NULL AND reported_at IS NOT NULL)
SELECT offence_key, count(*) AS n_reports,
       quantile_cont(lag_hours, 0.5) AS median_lag_hours, quantile_cont(lag_hours, 0.9) AS p90_lag_hours,
       avg(CASE WHEN lag_hours > 720 THEN 1.0 ELSE 0.0 END) AS late_share,
       avg(CASE WHEN lag_hours < 0 THEN 1.0 ELSE 0.0 END) AS negative_share
FROM lags GROUP BY 1"""

REVISED_REPORTS_SQL = f"""WITH d AS (SELECT DISTINCT * FROM crime_reports),
ranked AS (SELECT *,
    row_number() OVER (PARTITION BY report_id
                       ORDER BY updated_at ASC, offence ASC NULLS LAST, category ASC NULLS LAST) AS fr,
    row_number() OVER (PARTITION BY report_id
                       ORDER BY updated_at DESC, offence ASC NULLS LAST, category ASC NULLS LAST) AS lr
  FROM d),
v AS (SELECT report_id, count(DISTINCT updated_at) AS n_versions FROM d GROUP BY 1
      HAVING count(DISTINCT updated_at) >= 2)
SELECT v.report_id, v.n_versions, f.updated_at AS first_updated_at, l.updated_at AS last_updated_at,
       f.offence AS first_offence, l.offence AS last_offence,
       {name_key_sql('f.offence')} <> {name_key_sql('l.offence')} AS offence_changed
FROM v JOIN ranked f ON f.report_id = v.report_id AND f.fr = 1
       JOIN ranked l ON l.report_id = v.report_id AND l.lr = 1"""

_LATEST_BULLETINS_SQL = f"""{NEIGHBOURHOOD_KEYS_CTE},
r AS (SELECT {name_key_sql('alcaldia')} AS alcaldia_key, period, {name_key_sql('offence')} AS offence_key,
             cases, revision, published_at,
             row_number() OVER (PARTITION BY {name_key_sql('alcaldia')}, period, {name_key_sql('offence')}
                                ORDER BY revision DESC, published_at DESC, cases DESC NULLS LAST) AS rn
      FROM (SELECT DISTINCT * FROM crime_bulletins))
SELECT r.alcaldia_key, nb.zone_id AS alcaldia_id, r.period, r.offence_key, r.cases, r.revision, r.published_at
FROM r LEFT JOIN nb ON nb.k = r.alcaldia_key WHERE r.rn = 1"""

LATEST_BULLETINS_SQL = f"WITH {_LATEST_BULLETINS_SQL}"

ALCALDIA_SPELLINGS_SQL = f"""WITH {NEIGHBOURHOOD_KEYS_CTE},
u AS (SELECT neighbourhood AS raw FROM listings UNION ALL SELECT alcaldia FROM crime_reports
      UNION ALL SELECT alcaldia FROM crime_bulletins)
SELECT u.raw, {name_key_sql('u.raw')} AS name_key, nb.zone_id, count(*) AS n_rows
FROM u LEFT JOIN nb ON nb.k = {name_key_sql('u.raw')} WHERE u.raw IS NOT NULL GROUP BY 1, 2, 3"""

ALCALDIA_INCIDENCE_SQL = f"""WITH b AS (WITH {_LATEST_BULLETINS_SQL}),
pop AS (SELECT c.alcaldia_id, sum(p.population) AS population FROM colonia_population p
        JOIN colonias c USING (colonia_id) GROUP BY 1),
f AS (SELECT alcaldia_id, sum(cases) AS cases, CAST(sum(cases) AS DOUBLE) AS weighted FROM b
      WHERE alcaldia_id IS NOT NULL AND cases IS NOT NULL
        AND period >= DATE '2023-01-01' AND period < DATE '2025-01-01' GROUP BY 1)
SELECT n.zone_id AS alcaldia_id, CAST(f.cases AS BIGINT) AS cases, f.weighted,
       CAST(pop.population AS BIGINT) AS population,
       CASE WHEN pop.population > 0 AND f.cases IS NOT NULL THEN 100000.0 * f.cases / pop.population END AS rate
FROM neighbourhoods n LEFT JOIN f ON f.alcaldia_id = n.zone_id LEFT JOIN pop ON pop.alcaldia_id = n.zone_id"""

ALCALDIA_SAFETY_SQL = f"""WITH i AS ({ALCALDIA_INCIDENCE_SQL}),
ok AS (SELECT * FROM i WHERE weighted IS NOT NULL AND rate IS NOT NULL),
m AS (SELECT min(weighted) AS wmin, max(weighted) AS wmax, min(rate) AS rmin, max(rate) AS rmax FROM ok),
z AS (SELECT ok.alcaldia_id,
        CASE WHEN m.wmax = m.wmin THEN 0 ELSE (weighted - m.wmin) / (m.wmax - m.wmin) END AS zw,
        CASE WHEN m.rmax = m.rmin THEN 0 ELSE (rate - m.rmin) / (m.rmax - m.rmin) END AS zr FROM ok, m)
SELECT i.alcaldia_id, 100 * (z.zw + z.zr) / 2 AS insecurity, 100 - 100 * (z.zw + z.zr) / 2 AS safety
FROM i LEFT JOIN z USING (alcaldia_id)"""

COLONIA_SAFETY_SQL = f"""WITH {COLONIA_SEGMENTS_CTE}, {LATEST_REPORTS_CTE},
rep AS (SELECT * FROM latest WHERE occurred_at >= TIMESTAMP '2023-01-01' AND occurred_at < TIMESTAMP '2025-01-01'),
pts AS (SELECT report_id AS k, lon AS px, lat AS py FROM rep), {PLACED_POINTS_CTE},
ak AS (SELECT {name_key_sql('alcaldia_name')} AS k,
              CASE WHEN count(DISTINCT alcaldia_id) = 1 THEN min(alcaldia_id) END AS aid
       FROM colonias GROUP BY 1),
rep2 AS (SELECT r.report_id, pl.zid AS point_colonia, ak.aid AS text_alcaldia, r.colonia
         FROM rep r LEFT JOIN placed pl ON pl.k = r.report_id LEFT JOIN ak ON ak.k = {name_key_sql('r.alcaldia')}),
names_in AS (SELECT text_alcaldia AS p, colonia AS raw FROM rep2), {RESOLVED_NAMES_CTE},
own AS (SELECT coalesce(r.point_colonia,
                        CASE WHEN x.match_status IN ('exact', 'fuzzy') THEN x.colonia_id END) AS colonia_id
        FROM rep2 r LEFT JOIN resolved x ON x.p = r.text_alcaldia AND x.raw = r.colonia),
inc AS (SELECT c.colonia_id, cnt.cases, CAST(cnt.cases AS DOUBLE) AS weighted,
               CASE WHEN p.population > 0 THEN 100000.0 * cnt.cases / p.population END AS rate
        FROM colonias c
        LEFT JOIN (SELECT colonia_id, count(*) AS cases FROM own WHERE colonia_id IS NOT NULL GROUP BY 1) cnt
          USING (colonia_id)
        LEFT JOIN colonia_population p USING (colonia_id)),
ok AS (SELECT * FROM inc WHERE weighted IS NOT NULL AND rate IS NOT NULL),
mm AS (SELECT min(weighted) AS wmin, max(weighted) AS wmax, min(rate) AS rmin, max(rate) AS rmax FROM ok),
z AS (SELECT ok.colonia_id,
        CASE WHEN mm.wmax = mm.wmin THEN 0 ELSE (weighted - mm.wmin) / (mm.wmax - mm.wmin) END AS zw,
        CASE WHEN mm.rmax = mm.rmin THEN 0 ELSE (rate - mm.rmin) / (mm.rmax - mm.rmin) END AS zr FROM ok, mm)
SELECT inc.colonia_id, inc.cases, inc.weighted, inc.rate, 100 * (z.zw + z.zr) / 2 AS insecurity,
       100 - 100 * (z.zw + z.zr) / 2 AS safety
FROM inc LEFT JOIN z USING (colonia_id)"""

# Latest report versions with ``point_colonia`` (and its alcaldia) from the
# point and ``name_colonia`` from the colonia text: ``rc``.
REPORT_COLONIAS_CTE = f"""{COLONIA_SEGMENTS_CTE}, {LATEST_REPORTS_CTE},
pts AS (SELECT report_id AS k, lon AS px, lat AS py FROM latest), {PLACED_POINTS_CTE},
ak AS (SELECT {name_key_sql('alcaldia_name')} AS k,
              CASE WHEN count(DISTINCT alcaldia_id) = 1 THEN min(alcaldia_id) END AS aid
       FROM colonias GROUP BY 1),
rep2 AS (SELECT r.report_id, r.occurred_at, r.offence, pl.zid AS point_colonia, pl.zparent AS point_alcaldia,
                ak.aid AS text_alcaldia, r.colonia
         FROM latest r LEFT JOIN placed pl ON pl.k = r.report_id
         LEFT JOIN ak ON ak.k = {name_key_sql('r.alcaldia')}),
names_in AS (SELECT text_alcaldia AS p, colonia AS raw FROM rep2), {RESOLVED_NAMES_CTE},
rc AS (SELECT r.*, CASE WHEN x.match_status IN ('exact', 'fuzzy') THEN x.colonia_id END AS name_colonia
       FROM rep2 r LEFT JOIN resolved x ON x.p = r.text_alcaldia AND x.raw = r.colonia)"""

POINT_NAME_AGREEMENT_SQL = f"""WITH {REPORT_COLONIAS_CTE}
SELECT point_alcaldia AS alcaldia_id, count(*) AS n_reports,
       count(*) FILTER (WHERE point_colonia IS NOT NULL AND name_colonia IS NOT NULL) AS n_both,
       count(*) FILTER (WHERE point_colonia = name_colonia) AS n_agree,
       count(*) FILTER (WHERE point_colonia IS NULL AND name_colonia IS NOT NULL) AS n_name_only,
       count(*) FILTER (WHERE point_colonia IS NOT NULL AND name_colonia IS NULL) AS n_point_only
FROM rc GROUP BY 1"""

COLONIA_MONTHLY_SQL = f"""WITH {REPORT_COLONIAS_CTE},
m AS (SELECT coalesce(point_colonia, name_colonia) AS colonia_id,
             CAST(date_trunc('month', occurred_at) AS DATE) AS month
      FROM rc WHERE occurred_at >= TIMESTAMP '2023-01-01' AND occurred_at < TIMESTAMP '2025-01-01'),
c AS (SELECT colonia_id, month, count(*) AS cases FROM m WHERE colonia_id IS NOT NULL GROUP BY 1, 2)
SELECT c.colonia_id, c.month, c.cases, CAST(c.cases AS DOUBLE) AS weighted,
       CASE WHEN p.population > 0 THEN 100000.0 * c.cases / p.population END AS rate
FROM c LEFT JOIN colonia_population p USING (colonia_id)"""

OFFENCE_CATALOG_SQL = f"""WITH {LATEST_REPORTS_CTE},
r AS (SELECT offence, {name_key_sql('offence')} AS k, upper(trim(category)) AS cat FROM latest),
b AS (WITH {_LATEST_BULLETINS_SQL}),
per AS (SELECT k, count(*) AS n FROM r GROUP BY 1),
cats AS (SELECT k, arg_min(cat, (-n, cat)) AS category
         FROM (SELECT k, cat, count(*) AS n FROM r WHERE cat IS NOT NULL GROUP BY 1, 2) GROUP BY 1),
sp AS (SELECT k, count(*) AS n FROM (SELECT offence, k FROM r UNION
                                     SELECT offence, {name_key_sql('offence')} FROM crime_bulletins)
       WHERE offence IS NOT NULL GROUP BY 1),
bc AS (SELECT offence_key AS k, sum(cases) AS cases FROM b GROUP BY 1),
keys AS (SELECT k FROM per UNION SELECT k FROM bc)
SELECT keys.k AS offence_key, cats.category, coalesce(per.n, 0) AS n_reports, coalesce(sp.n, 0) AS n_spellings,
       CAST(bc.cases AS BIGINT) AS bulletin_cases
FROM keys LEFT JOIN cats USING (k) LEFT JOIN per USING (k) LEFT JOIN sp USING (k) LEFT JOIN bc USING (k)"""

BULLETIN_REPORT_GAPS_SQL = f"""WITH b AS (WITH {_LATEST_BULLETINS_SQL}),
bs AS (SELECT alcaldia_id, period AS month, sum(cases) AS bulletin_cases FROM b
       WHERE alcaldia_id IS NOT NULL GROUP BY 1, 2),
rs AS (SELECT alcaldia_id, month, sum(n_reports) AS report_count FROM ({MONTHLY_REPORTS_SQL})
       WHERE alcaldia_id IS NOT NULL GROUP BY 1, 2)
SELECT coalesce(bs.alcaldia_id, rs.alcaldia_id) AS alcaldia_id, coalesce(bs.month, rs.month) AS month,
       CAST(bs.bulletin_cases AS BIGINT) AS bulletin_cases, CAST(rs.report_count AS BIGINT) AS report_count,
       CAST(rs.report_count - bs.bulletin_cases AS BIGINT) AS diff
FROM bs FULL JOIN rs ON rs.alcaldia_id = bs.alcaldia_id AND rs.month = bs.month"""

REPORTS_NEAR_LISTINGS_SQL = f"""WITH {PLACED_CURRENT_CTE}, {LATEST_REPORTS_CTE},
rp AS (SELECT lon AS rlon, lat AS rlat FROM latest
       WHERE isfinite(lon) AND isfinite(lat) AND occurred_at >= TIMESTAMP '2024-01-01'
         AND occurred_at < TIMESTAMP '2025-01-01'),
pairs AS (SELECT c.listing_id, c.lon, c.lat, rp.rlon, rp.rlat FROM cur c JOIN rp
          ON rp.rlat BETWEEN c.lat - 0.01 AND c.lat + 0.01 AND rp.rlon BETWEEN c.lon - 0.02 AND c.lon + 0.02),
d AS (SELECT listing_id,
             2 * 6371.0088 * 1000.0 * asin(sqrt(least(greatest(
               pow(sin((radians(rlat) - radians(lat)) / 2), 2)
               + cos(radians(lat)) * cos(radians(rlat)) * pow(sin((radians(rlon) - radians(lon)) / 2), 2),
               0.0), 1.0))) AS m
      FROM pairs)
SELECT c.listing_id, count(d.m) FILTER (WHERE d.m <= 500) AS n_within
FROM cur c LEFT JOIN d USING (listing_id) GROUP BY 1"""
