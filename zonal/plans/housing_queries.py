"""Housing-offer analyses and zone-name reconciliation: ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.operators.housing import housing_repost_groups as repost_groups
from zonal.operators.listings import iqr_fences
from zonal.operators.quantiles import exact_quantiles
from zonal.operators.names import normalize_zone_names as distinct_name_keys
from zonal.functions.text import name_key_sql
from zonal.operators.stats import exact_median, money_mean
from zonal.plans.publish import output_root, publish
from zonal.plans.shared_sql import PLACED_CURRENT_CTE, RESOLVED_NAMES_CTE
from zonal.plans.study import Study


def normalize_zone_names(spark: SparkSession, folder: str) -> DataFrame:
    """Matching key of every distinct raw colonia spelling in colonias, offers and reports."""
    s = Study(spark, folder)
    return distinct_name_keys(
        s.colonias.select("name"), s.offers.select("colonia_raw"), s.reports.select("colonia")
    )


def resolve_colonia_names(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text colonia names of housing offers matched to colonias within their alcaldia."""
    return Study(spark, folder).offer_names.select(
        "alcaldia_id", "colonia_raw", "match_status", "colonia_id", "distance"
    )


def housing_offer_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated, repost-free offers with normalised fields and reject reasons.

    Clean offers and quarantined ones (with their reasons) are committed to
    two tables; the returned rows are both, read back.
    """
    s = Study(spark, folder)
    cols = ["offer_id", "alcaldia_id", "colonia_raw", "operation", "price", "currency", "reject_reasons"]
    rows = s.offers_ingested.select(*cols)
    root = output_root(spark, "housing_offers")
    clean = publish(rows.filter(F.size("reject_reasons") == 0), f"{root}/clean")
    quarantine = publish(rows.filter(F.size("reject_reasons") > 0), f"{root}/quarantine")
    return clean.unionByName(quarantine)


def housing_repost_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of offers that are one property posted more than once."""
    return repost_groups(Study(spark, folder).offers)


def alcaldia_housing_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Average price per alcaldia and operation from clean offers, without name resolution."""
    rows = Study(spark, folder).offers_clean
    has_name = F.col("colonia_raw").isNotNull() & (F.trim("colonia_raw") != "")
    return rows.groupBy("alcaldia_id", "operation").agg(
        F.count(F.lit(1)).alias("n_offers"),
        money_mean("price").alias("avg_price"),
        F.count(F.when(has_name, 1)).alias("n_with_colonia"),
    )


def housing_price_outliers(spark: SparkSession, folder: str, k: float = 1.5) -> DataFrame:
    """Sale offers whose price per square metre is outside their alcaldia's IQR fences."""
    rows = Study(spark, folder).offers_clean.filter(
        (F.col("operation") == "venta") & (F.col("surface_m2") > 0)
    ).select("offer_id", "alcaldia_id", (F.col("price").cast("double") / F.col("surface_m2")).alias("value"))
    return iqr_fences(rows, "value", ["alcaldia_id"], k, many_values=True).select(
        "offer_id", "alcaldia_id", "value", "q1", "q3", "is_outlier"
    )


def colonia_housing_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Average sale price per colonia from name-resolved offers (committed table)."""
    return publish(Study(spark, folder).housing_cost, output_root(spark, "housing_cost"))


def housing_cost_per_m2(spark: SparkSession, folder: str) -> DataFrame:
    """Median sale price per square metre per colonia from resolved offers."""
    rows = Study(spark, folder).offers_resolved("venta").filter(F.col("surface_m2") > 0)
    per_m2 = F.col("price").cast("double") / F.col("surface_m2")
    return exact_quantiles(rows, ["colonia_id"], per_m2, {"median_per_m2": 0.5}).withColumnRenamed("n", "n_offers")


def rent_vs_nightly(spark: SparkSession, folder: str) -> DataFrame:
    """Median monthly rent against thirty nights of entire-home short-term rental per colonia."""
    s = Study(spark, folder)
    rent = s.offers_resolved("renta").groupBy("colonia_id").agg(
        F.count(F.lit(1)).alias("n_rent"), exact_median("price").alias("median_rent")
    )
    nightly = s.placed_listings.filter(
        (F.col("room_type") == "Entire home/apt") & F.col("colonia_id").isNotNull()
    ).groupBy("colonia_id").agg(
        F.count(F.lit(1)).alias("n_nightly"), exact_median("price").alias("median_nightly")
    )
    out = rent.join(nightly, "colonia_id", "full")
    return out.select(
        "colonia_id",
        F.coalesce("n_rent", F.lit(0)).cast("long").alias("n_rent"), "median_rent",
        F.coalesce("n_nightly", F.lit(0)).cast("long").alias("n_nightly"), "median_nightly",
        (F.lit(30.0) * F.col("median_nightly") / F.col("median_rent")).alias("ratio"),
    )


# Reference SQL (DuckDB, input tables as views) restating some analyses above
# independently of the Spark code; tests compare the two.

NAME_KEYS_SQL = f"""SELECT raw, {name_key_sql('raw')} AS name_key FROM (
  SELECT name AS raw FROM colonias UNION SELECT colonia_raw FROM housing_offers
  UNION SELECT colonia FROM crime_reports)
WHERE raw IS NOT NULL"""

_OFFER_GROUP = "alcaldia_id, colonia_raw, operation, price, currency, surface_m2, bedrooms, lon, lat"

_RANKED_OFFERS_SQL = f"""
ranked AS (SELECT *,
    row_number() OVER (PARTITION BY {_OFFER_GROUP} ORDER BY published_at, offer_id) AS rn,
    count(*) OVER (PARTITION BY {_OFFER_GROUP}) AS n_offers,
    count(DISTINCT portal) OVER (PARTITION BY {_OFFER_GROUP}) AS n_portals,
    min(published_at) OVER (PARTITION BY {_OFFER_GROUP}) AS first_published,
    max(published_at) OVER (PARTITION BY {_OFFER_GROUP}) AS last_published
  FROM (SELECT DISTINCT * FROM housing_offers))"""

VALIDATED_OFFERS_SQL = f"""WITH {_RANKED_OFFERS_SQL},
kept AS (SELECT offer_id, alcaldia_id, colonia_raw, lower(trim(operation)) AS operation, price,
                upper(trim(currency)) AS currency FROM ranked WHERE rn = 1)
SELECT *, list_filter([CASE WHEN price IS NULL OR price <= 0 THEN 'bad_price' END,
                       CASE WHEN currency <> 'MXN' THEN 'foreign_currency' END,
                       CASE WHEN alcaldia_id IS NULL THEN 'no_alcaldia' END,
                       CASE WHEN operation NOT IN ('venta', 'renta') THEN 'bad_operation' END],
                      lambda x: x IS NOT NULL) AS reject_reasons
FROM kept"""

REPOST_GROUPS_SQL = f"""WITH {_RANKED_OFFERS_SQL}
SELECT offer_id AS kept_offer_id, n_offers, n_portals, first_published, last_published
FROM ranked WHERE rn = 1 AND n_offers >= 2"""

ALCALDIA_OFFER_PRICES_SQL = f"""WITH v AS ({VALIDATED_OFFERS_SQL})
SELECT alcaldia_id, operation, count(*) AS n_offers, CAST(sum(price) AS DOUBLE) / count(*) AS avg_price,
       count(*) FILTER (WHERE colonia_raw IS NOT NULL AND trim(colonia_raw) <> '') AS n_with_colonia
FROM v WHERE len(reject_reasons) = 0 GROUP BY 1, 2"""

RESOLVED_OFFER_NAMES_SQL = f"""WITH names_in AS (SELECT alcaldia_id AS p, colonia_raw AS raw FROM housing_offers),
{RESOLVED_NAMES_CTE}
SELECT p AS alcaldia_id, raw AS colonia_raw, match_status, colonia_id, distance FROM resolved"""

COLONIA_SALE_PRICES_SQL = f"""WITH names_in AS (SELECT alcaldia_id AS p, colonia_raw AS raw FROM housing_offers),
{RESOLVED_NAMES_CTE},
v AS ({VALIDATED_OFFERS_SQL}),
m AS (SELECT r.colonia_id, v.price FROM v JOIN resolved r ON r.p = v.alcaldia_id AND r.raw = v.colonia_raw
      WHERE len(v.reject_reasons) = 0 AND v.operation = 'venta' AND r.match_status IN ('exact', 'fuzzy')),
a AS (SELECT colonia_id, count(*) AS n, CAST(sum(price) AS DOUBLE) / count(*) AS avg_cost FROM m GROUP BY 1)
SELECT c.colonia_id, CAST(coalesce(a.n, 0) AS BIGINT) AS n_homes, a.avg_cost
FROM colonias c LEFT JOIN a USING (colonia_id)"""

RESOLVED_CLEAN_OFFERS_CTE = f"""names_in AS (SELECT alcaldia_id AS p, colonia_raw AS raw FROM housing_offers),
{RESOLVED_NAMES_CTE},
v AS ({VALIDATED_OFFERS_SQL}),
full_offers AS (SELECT DISTINCT offer_id, surface_m2 FROM housing_offers),
m AS (SELECT r.colonia_id, v.offer_id, v.operation, v.price, f.surface_m2
      FROM v JOIN resolved r ON r.p = v.alcaldia_id AND r.raw = v.colonia_raw
      JOIN full_offers f ON f.offer_id = v.offer_id
      WHERE len(v.reject_reasons) = 0 AND r.match_status IN ('exact', 'fuzzy'))"""

SALE_PRICE_PER_M2_SQL = f"""WITH {RESOLVED_CLEAN_OFFERS_CTE}
SELECT colonia_id, count(*) AS n_offers, quantile_cont(CAST(price AS DOUBLE) / surface_m2, 0.5) AS median_per_m2
FROM m WHERE operation = 'venta' AND surface_m2 > 0 GROUP BY 1"""

SALE_PRICE_OUTLIERS_SQL = f"""WITH v AS ({VALIDATED_OFFERS_SQL}),
full_offers AS (SELECT DISTINCT offer_id, surface_m2 FROM housing_offers),
o AS (SELECT v.offer_id, v.alcaldia_id, CAST(v.price AS DOUBLE) / f.surface_m2 AS value
      FROM v JOIN full_offers f USING (offer_id)
      WHERE len(v.reject_reasons) = 0 AND v.operation = 'venta' AND f.surface_m2 > 0),
q AS (SELECT alcaldia_id, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3 FROM o GROUP BY 1)
SELECT o.offer_id, o.alcaldia_id, o.value, q.q1, q.q3,
       o.value < q.q1 - 1.5 * (q.q3 - q.q1) OR o.value > q.q3 + 1.5 * (q.q3 - q.q1) AS is_outlier
FROM o JOIN q ON q.alcaldia_id IS NOT DISTINCT FROM o.alcaldia_id"""

RENT_VS_NIGHTLY_SQL = f"""WITH {PLACED_CURRENT_CTE}, rent AS (WITH {RESOLVED_CLEAN_OFFERS_CTE}
  SELECT colonia_id, count(*) AS n, quantile_cont(CAST(price AS DOUBLE), 0.5) AS med FROM m
  WHERE operation = 'renta' GROUP BY 1),
nightly AS (SELECT colonia_id, count(*) AS n, quantile_cont(price, 0.5) AS med FROM enr
            WHERE room_type = 'Entire home/apt' AND colonia_id IS NOT NULL GROUP BY 1)
SELECT coalesce(r.colonia_id, n.colonia_id) AS colonia_id, coalesce(r.n, 0) AS n_rent, r.med AS median_rent,
       coalesce(n.n, 0) AS n_nightly, n.med AS median_nightly, 30 * n.med / r.med AS ratio
FROM rent r FULL JOIN nightly n ON n.colonia_id = r.colonia_id"""
