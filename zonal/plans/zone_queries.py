"""Zone tables, map layers and report tables: ``(spark, folder) -> DataFrame``.

Zone-level outputs have one row per colonia, so their size is fixed by the
zone layer however many listings or reports feed them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonal.functions.geo import geometry_parts
from zonal.operators.borders import simplified_borders
from zonal.operators.report import quantile_class, rank_within
from zonal.operators.spatial import ZoneIndex, covering_zone_ids, shape_summary, zone_adjacency, zone_shapes
from zonal.operators.stats import average_ranks, exact_median, money_mean, pearson, share
from zonal.plans.publish import output_root, publish
from zonal.plans.crime_queries import COLONIA_SAFETY_SQL, REPORT_COLONIAS_CTE
from zonal.plans.housing_queries import COLONIA_SALE_PRICES_SQL, VALIDATED_OFFERS_SQL
from zonal.plans.shared_sql import (
    COLONIA_SEGMENTS_CTE,
    NEIGHBOURHOOD_SEGMENTS_CTE,
    PLACED_CURRENT_CTE,
    RESOLVED_NAMES_CTE,
)
from zonal.operators.joins import small
from zonal.plans.study import PLACED, Study
from zonal.sources.writers import write_committed


def listing_map_table(s: Study) -> DataFrame:
    """Per colonia: listing count, median price and its quintile class, with geometry."""
    placed = s.current_placed.filter(F.col("colonia_id").isNotNull())
    per = placed.groupBy("colonia_id").agg(
        F.count(F.lit(1)).alias("n"), exact_median("price").alias("median_price")
    )
    rows = s.colonias.select("colonia_id", "name", "alcaldia_id", "geometry").join(per, "colonia_id", "left")
    classed = quantile_class(rows, "median_price", "price_class", 5)
    return classed.select(
        "colonia_id", "name", "alcaldia_id",
        F.coalesce("n", F.lit(0)).cast("long").alias("n_listings"),
        "median_price", "price_class", "geometry",
    )


def zone_report_table(s: Study) -> DataFrame:
    """Per colonia: listings, mean price, housing cost, safety and price rank in its alcaldia."""
    placed = s.current_placed.filter(F.col("colonia_id").isNotNull())
    per = placed.groupBy("colonia_id").agg(
        F.count(F.lit(1)).alias("n"), money_mean("price").alias("mean_price")
    )
    rows = (
        s.colonias.select("colonia_id", "alcaldia_id", "name")
        .join(per, "colonia_id", "left")
        .join(s.housing_cost, "colonia_id", "left")
        .join(s.safety.select("colonia_id", "insecurity", "safety"), "colonia_id", "left")
        .select(
            "colonia_id", "alcaldia_id", "name",
            F.coalesce("n", F.lit(0)).cast("long").alias("n_listings"),
            "mean_price", "n_homes", "avg_cost", "insecurity", "safety",
        )
    )
    return rank_within(rows, "alcaldia_id", "mean_price", "colonia_id", "price_rank")


def listing_map_job(spark: SparkSession, folder: str) -> DataFrame:
    """Colonia map layer of listing counts and median price, written as GeoJSON and Parquet."""
    s = Study(spark, folder)
    root = output_root(spark, "listing_map")
    table = publish(listing_map_table(s), f"{root}/table")
    write_committed(table, f"{root}/layer", "geojson")
    return table


def zone_report_job(spark: SparkSession, folder: str) -> DataFrame:
    """Executive report table per colonia, written as Parquet and as CSV with a header."""
    s = Study(spark, folder)
    root = output_root(spark, "zone_report")
    table = publish(zone_report_table(s), f"{root}/parquet")
    write_committed(table, f"{root}/csv", "csv")
    return table


def zone_report_top(spark: SparkSession, folder: str, top_k: int = 3) -> DataFrame:
    """The ``top_k`` most expensive colonias of each alcaldia by mean nightly price."""
    report = zone_report_table(Study(spark, folder))
    return report.filter((F.col("price_rank") <= top_k) & F.col("mean_price").isNotNull())


def safety_layer_table(s: Study, classes: int = 5) -> DataFrame:
    rows = s.colonias.select("colonia_id", "geometry").join(
        s.safety.select("colonia_id", "insecurity"), "colonia_id", "left"
    )
    return quantile_class(rows, "insecurity", "insecurity_class", classes).select(
        "colonia_id", "insecurity", "insecurity_class", "geometry"
    )


def safety_map_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Every colonia with its insecurity score and quintile class, written as GeoJSON lines."""
    s = Study(spark, folder)
    root = output_root(spark, "safety_map")
    table = publish(safety_layer_table(s), f"{root}/table")
    write_committed(table, f"{root}/layer", "geojson")
    return table


def metrics_layer_table(s: Study) -> DataFrame:
    lm = listing_map_table(s).select("colonia_id", "alcaldia_id", "geometry", "n_listings", "median_price", "price_class")
    cost = quantile_class(s.housing_cost.select("colonia_id", "avg_cost"), "avg_cost", "cost_class", 5)
    safe = safety_layer_table(s).select("colonia_id", "insecurity", "insecurity_class")
    return lm.join(cost, "colonia_id", "left").join(safe, "colonia_id", "left").select(
        "colonia_id", "alcaldia_id", "geometry", "n_listings", "median_price", "price_class",
        "avg_cost", "cost_class", "insecurity", "insecurity_class",
    )


def colonia_metrics_layer(spark: SparkSession, folder: str) -> DataFrame:
    """One map-ready row per colonia with every metric and class, written as GeoJSON lines."""
    s = Study(spark, folder)
    root = output_root(spark, "metrics_layer")
    table = publish(metrics_layer_table(s), f"{root}/table")
    write_committed(table, f"{root}/layer", "geojson")
    return table


def trimmed(name: str) -> Column:
    """Text without outer white space of any kind."""
    return F.regexp_replace(name, r"(?U)^\s+|\s+$", "")


def zone_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validated zone table of both layers with boxes and shape counts (committed Parquet).

    Fails when a zone id repeats within a layer.
    """
    s = Study(spark, folder)
    col = shape_summary(zone_shapes(s.colonias, "colonia_id", "alcaldia_id")).join(
        s.colonias.select(F.col("colonia_id").alias("zone_id"), trimmed("name").alias("name")), "zone_id"
    ).withColumn("layer", F.lit("colonia"))
    nb = shape_summary(zone_shapes(s.neighbourhoods, "zone_id")).join(
        s.neighbourhoods.select("zone_id", trimmed("name").alias("name")), "zone_id"
    ).withColumn("layer", F.lit("neighbourhood"))
    rows = col.unionByName(nb)
    n = F.count(F.lit(1)).over(Window.partitionBy("layer", "zone_id"))
    checked = rows.withColumn(
        "zone_id",
        F.when(
            F.col("zone_id").isNotNull() & (n > 1),
            F.raise_error(F.concat(F.lit("zone table: repeated zone_id "), F.col("zone_id").cast("string"))),
        ).otherwise(F.col("zone_id")).cast("long"),
    )
    out = checked.select(
        "layer", "zone_id", "name", "parent_id", "valid",
        *[F.col(c).cast("int").alias(c) for c in ("n_parts", "n_holes", "n_positions")],
        "xmin", "ymin", "xmax", "ymax",
    )
    return publish(out, output_root(spark, "zones"))


def colonia_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of colonias sharing at least one boundary segment."""
    adj = zone_adjacency(Study(spark, folder).colonias, "colonia_id")
    return adj.select(F.col("zone_a").alias("colonia_a"), F.col("zone_b").alias("colonia_b"), "n_shared_edges")


def simplified_colonia_layer(spark: SparkSession, folder: str, tolerance: float = 0.001) -> DataFrame:
    """Colonia borders with fewer positions, equal between neighbours, written as GeoJSON lines."""
    root = output_root(spark, "simplified_colonias")
    layer = simplified_borders(Study(spark, folder).colonias, "colonia_id", tolerance)
    table = publish(layer.withColumnRenamed("zone_id", "colonia_id"), f"{root}/table")
    shape = F.concat(F.lit('{"type":"MultiPolygon","coordinates":'), F.to_json("geometry"), F.lit("}"))
    write_committed(table.withColumn("geometry", shape), f"{root}/layer", "geojson")
    return table


def colonia_parent_check(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each colonia's vertices covered by the neighbourhood of its alcaldia."""
    s = Study(spark, folder)
    positions = s.colonias.select(
        "colonia_id", "alcaldia_id", F.explode(F.flatten(F.flatten(geometry_parts("geometry")))).alias("q")
    ).select("colonia_id", "alcaldia_id", F.col("q")[0].alias("lon"), F.col("q")[1].alias("lat")).distinct()
    covered = covering_zone_ids(positions, s.alcaldia_index, out_col="ids")
    per = covered.groupBy("colonia_id").agg(
        F.count(F.lit(1)).alias("n_positions"),
        F.count(F.when(F.array_contains("ids", F.col("alcaldia_id")), 1)).alias("n_inside"),
    )
    return s.colonias.select("colonia_id", "alcaldia_id").join(per, "colonia_id", "left").select(
        "colonia_id", "alcaldia_id",
        F.coalesce("n_positions", F.lit(0)).cast("long").alias("n_positions"),
        F.coalesce("n_inside", F.lit(0)).cast("long").alias("n_inside"),
        share(F.col("n_inside"), F.col("n_positions")).alias("share_inside"),
        F.coalesce((F.col("n_positions") > 0) & (F.col("n_inside") == F.col("n_positions")), F.lit(False)).alias("consistent"),
    )


def listings_by_safety_class(spark: SparkSession, folder: str) -> DataFrame:
    """Current listings and their prices by the insecurity class of their colonia."""
    s = Study(spark, folder)
    classes = safety_layer_table(s).select("colonia_id", "insecurity_class")
    rows = s.enriched.join(F.broadcast(classes), "colonia_id", "left")
    total = s.enriched.agg(F.count(F.lit(1))).scalar()
    return rows.groupBy("insecurity_class").agg(
        F.count(F.lit(1)).alias("n_listings"),
        money_mean("price").alias("mean_price"),
        exact_median("price").alias("median_price"),
    ).select(
        "insecurity_class", "n_listings", share(F.col("n_listings"), total).alias("share"),
        "mean_price", "median_price",
    )


def zone_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson and Spearman correlations across colonias of price, housing cost and insecurity."""
    s = Study(spark, folder)
    report = s.stored(zone_report_table(s).select("colonia_id", "mean_price", "avg_cost", "insecurity"))
    pairs = {
        "price_cost": ("mean_price", "avg_cost"),
        "price_insecurity": ("mean_price", "insecurity"),
        "cost_insecurity": ("avg_cost", "insecurity"),
    }
    out = None
    for name, (a, b) in pairs.items():
        both = report.filter(F.col(a).isNotNull() & F.col(b).isNotNull()).select("colonia_id", a, b)
        ranked = average_ranks(average_ranks(both, a, "ra"), b, "rb")
        one = ranked.agg(
            F.count(F.lit(1)).alias("n"),
            pearson(F.col(a), F.col(b)).alias("r"),
            pearson(F.col("ra"), F.col("rb")).alias("rho"),
        ).select(F.lit(name).alias("pair"), "n", "r", "rho")
        out = one if out is None else out.unionByName(one)
    return out


def join_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without a colonia and colonias without rows, for listings, offers and reports."""
    s = Study(spark, folder)
    homes = s.offers_clean.filter(F.col("operation") == "venta").join(
        s.offer_names.select("alcaldia_id", "colonia_raw", "match_status", "colonia_id"),
        ["alcaldia_id", "colonia_raw"],
        "left",
    )
    sources = {
        "listings": s.placed_listings.select("colonia_id"),
        "housing_offers": homes.select(F.when(F.col("match_status").isin(*PLACED), F.col("colonia_id")).alias("colonia_id")),
        "crime_reports": s.reports_in().select("colonia_id"),
    }
    zones = small(s.colonias.select("colonia_id").distinct())
    out = None
    for name, rows in sources.items():
        counts = rows.groupBy("colonia_id").agg(F.count(F.lit(1)).alias("k"))
        known = counts.join(zones.withColumn("is_zone", F.lit(True)), "colonia_id", "left")
        part = known.agg(
            F.coalesce(F.sum(F.when(F.col("colonia_id").isNull(), F.col("k"))), F.lit(0)).alias("rows_without_zone"),
            (F.lit(zones.count()) - F.count("is_zone")).alias("zones_without_rows"),
        ).unpivot([], ["rows_without_zone", "zones_without_rows"], "kind", "n").select(F.lit(name).alias("source"), "kind", "n")
        out = part if out is None else out.unionByName(part)
    return out


# Reference SQL (DuckDB, input tables as views) restating some analyses above
# independently of the Spark code; tests compare the two.

ZONE_REPORT_SQL = f"""WITH {PLACED_CURRENT_CTE},
lp AS (SELECT colonia_id, count(*) AS n, CAST(sum(dprice) AS DOUBLE) / count(*) AS mean_price FROM enr
       WHERE colonia_id IS NOT NULL GROUP BY 1),
hc AS ({COLONIA_SALE_PRICES_SQL}),
si AS ({COLONIA_SAFETY_SQL})
SELECT z.colonia_id, z.alcaldia_id, z.name, CAST(coalesce(lp.n, 0) AS BIGINT) AS n_listings, lp.mean_price,
       hc.n_homes, hc.avg_cost, si.insecurity, si.safety,
       CAST(row_number() OVER (PARTITION BY z.alcaldia_id ORDER BY lp.mean_price DESC NULLS LAST, z.colonia_id)
            AS INTEGER) AS price_rank
FROM colonias z LEFT JOIN lp USING (colonia_id) LEFT JOIN hc USING (colonia_id) LEFT JOIN si USING (colonia_id)"""

TOP_PRICED_COLONIAS_SQL = f"""SELECT * FROM ({ZONE_REPORT_SQL}) WHERE price_rank <= 3 AND mean_price IS NOT NULL"""

_SAFETY_CLASSES_CTE = f"""
si AS ({COLONIA_SAFETY_SQL}),
cls AS (SELECT colonia_id,
               count(*) OVER (ORDER BY insecurity RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c,
               count(*) OVER () AS n_all
        FROM si WHERE insecurity IS NOT NULL),
classes AS (SELECT si.colonia_id, si.insecurity,
                   CAST((5 * cls.c + cls.n_all - 1) // cls.n_all AS INTEGER) AS insecurity_class
            FROM si LEFT JOIN cls USING (colonia_id))"""

SAFETY_LAYER_SQL = f"""WITH {_SAFETY_CLASSES_CTE}
SELECT z.colonia_id, c.insecurity, c.insecurity_class, z.geometry
FROM colonias z LEFT JOIN classes c USING (colonia_id)"""

LISTINGS_BY_SAFETY_CLASS_SQL = f"""WITH {PLACED_CURRENT_CTE}, {_SAFETY_CLASSES_CTE},
r AS (SELECT c.insecurity_class, e.price, e.dprice FROM enr e LEFT JOIN classes c ON c.colonia_id = e.colonia_id)
SELECT insecurity_class, count(*) AS n_listings, count(*) / any_value(t.n) AS share,
       CAST(sum(dprice) AS DOUBLE) / count(*) AS mean_price, quantile_cont(price, 0.5) AS median_price
FROM r, (SELECT count(*) AS n FROM enr) t GROUP BY 1"""

CORRELATIONS_SQL = f"""WITH rep AS ({ZONE_REPORT_SQL}),
pairs AS (SELECT 'price_cost' AS pair, mean_price AS a, avg_cost AS b FROM rep
          UNION ALL SELECT 'price_insecurity', mean_price, insecurity FROM rep
          UNION ALL SELECT 'cost_insecurity', avg_cost, insecurity FROM rep),
both_ AS (SELECT * FROM pairs WHERE a IS NOT NULL AND b IS NOT NULL),
ranked AS (SELECT pair, a, b,
  rank() OVER (PARTITION BY pair ORDER BY a) + (count(*) OVER (PARTITION BY pair, a) - 1) / 2.0 AS ra,
  rank() OVER (PARTITION BY pair ORDER BY b) + (count(*) OVER (PARTITION BY pair, b) - 1) / 2.0 AS rb
  FROM both_)
SELECT pair, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_pop(a) > 0 AND var_pop(b) > 0 THEN corr(a, b) END AS r,
       CASE WHEN count(*) >= 2 AND var_pop(ra) > 0 AND var_pop(rb) > 0 THEN corr(ra, rb) END AS rho
FROM ranked GROUP BY 1"""

COVERAGE_SQL = f"""WITH
lst AS (WITH {PLACED_CURRENT_CTE} SELECT colonia_id FROM enr),
off AS (WITH names_in AS (SELECT alcaldia_id AS p, colonia_raw AS raw FROM housing_offers),
             {RESOLVED_NAMES_CTE}, v AS ({VALIDATED_OFFERS_SQL})
        SELECT CASE WHEN r2.match_status IN ('exact', 'fuzzy') THEN r2.colonia_id END AS colonia_id
        FROM v LEFT JOIN resolved r2 ON r2.p = v.alcaldia_id AND r2.raw = v.colonia_raw
        WHERE len(v.reject_reasons) = 0 AND v.operation = 'venta'),
rep AS (WITH {REPORT_COLONIAS_CTE}
        SELECT coalesce(point_colonia, name_colonia) AS colonia_id FROM rc
        WHERE occurred_at >= TIMESTAMP '2023-01-01' AND occurred_at < TIMESTAMP '2025-01-01'),
src AS (SELECT 'listings' AS source, colonia_id FROM lst UNION ALL SELECT 'housing_offers', colonia_id FROM off
        UNION ALL SELECT 'crime_reports', colonia_id FROM rep),
names AS (SELECT * FROM (VALUES ('listings'), ('housing_offers'), ('crime_reports')) t(source))
SELECT n.source, 'rows_without_zone' AS kind,
       (SELECT count(*) FROM src WHERE src.source = n.source AND src.colonia_id IS NULL) AS n FROM names n
UNION ALL
SELECT n.source, 'zones_without_rows',
       (SELECT count(*) FROM colonias c WHERE NOT EXISTS
          (SELECT 1 FROM src WHERE src.source = n.source AND src.colonia_id = c.colonia_id)) FROM names n"""

ADJACENT_COLONIAS_SQL = f"""WITH {COLONIA_SEGMENTS_CTE},
e AS (SELECT DISTINCT zid,
             CASE WHEN (x1, y1) < (x2, y2) THEN x1 ELSE x2 END AS ax, CASE WHEN (x1, y1) < (x2, y2) THEN y1 ELSE y2 END AS ay,
             CASE WHEN (x1, y1) < (x2, y2) THEN x2 ELSE x1 END AS bx, CASE WHEN (x1, y1) < (x2, y2) THEN y2 ELSE y1 END AS by_
      FROM zone_segs WHERE NOT (x1 = x2 AND y1 = y2))
SELECT a.zid AS colonia_a, b.zid AS colonia_b, count(*) AS n_shared_edges
FROM e a JOIN e b ON a.ax = b.ax AND a.ay = b.ay AND a.bx = b.bx AND a.by_ = b.by_ AND a.zid < b.zid
GROUP BY 1, 2"""

# Each colonia's distinct positions tested against the neighbourhood it names as parent.
PARENT_CHECK_SQL = f"""WITH {NEIGHBOURHOOD_SEGMENTS_CTE},
cg AS (
  SELECT colonia_id, alcaldia_id, [CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][])] AS parts
  FROM colonias WHERE json_extract_string(geometry, '$.type') = 'Polygon'
  UNION ALL
  SELECT colonia_id, alcaldia_id, CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][])
  FROM colonias WHERE json_extract_string(geometry, '$.type') = 'MultiPolygon'),
cpos AS (SELECT DISTINCT colonia_id, alcaldia_id, pos[1] AS px, pos[2] AS py
         FROM (SELECT colonia_id, alcaldia_id, unnest(flatten(flatten(parts))) AS pos FROM cg)),
tests AS (
  SELECT c.colonia_id, c.px, c.py, s.pn,
    bool_or((s.x2 - s.x1) * (c.py - s.y1) = (s.y2 - s.y1) * (c.px - s.x1)
            AND c.px BETWEEN least(s.x1, s.x2) AND greatest(s.x1, s.x2)
            AND c.py BETWEEN least(s.y1, s.y2) AND greatest(s.y1, s.y2)) AS on_edge,
    sum(CASE WHEN (s.y1 > c.py) <> (s.y2 > c.py)
              AND c.px < s.x1 + (s.x2 - s.x1) * (c.py - s.y1) / (s.y2 - s.y1) THEN 1 ELSE 0 END) AS crossings
  FROM cpos c JOIN zone_segs s ON s.zid = c.alcaldia_id GROUP BY 1, 2, 3, 4),
inside AS (SELECT DISTINCT colonia_id, px, py FROM tests WHERE on_edge OR crossings % 2 = 1),
agg AS (SELECT c.colonia_id, any_value(c.alcaldia_id) AS alcaldia_id, count(*) AS n_positions,
               count(i.colonia_id) AS n_inside
        FROM cpos c LEFT JOIN inside i ON i.colonia_id = c.colonia_id AND i.px = c.px AND i.py = c.py
        GROUP BY 1)
SELECT z.colonia_id, z.alcaldia_id, coalesce(a.n_positions, 0) AS n_positions, coalesce(a.n_inside, 0) AS n_inside,
       a.n_inside / a.n_positions AS share_inside, coalesce(a.n_inside = a.n_positions, false) AS consistent
FROM colonias z LEFT JOIN agg a USING (colonia_id)"""
