"""Each analysis below against SQL that restates it, run by DuckDB on the same tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pytest

from zonal.plans import crime_queries as crime
from zonal.plans import housing_queries as housing
from zonal.plans import listing_queries as listing
from zonal.plans import zone_queries as zone
from zonal import streaming
from zonal.streaming import feeds

CASES = [
    (streaming.crime_report_stream, crime.LATEST_REPORT_VERSIONS_SQL),
    (crime.crime_hotspot_cells, crime.HOTSPOT_CELLS_SQL),
    (crime.crime_monthly_trend, crime.MONTHLY_REPORTS_SQL),
    (crime.crime_hour_weekday, crime.HOUR_WEEKDAY_SQL),
    (crime.reporting_lag_profile, crime.REPORTING_LAG_SQL),
    (crime.crime_revision_audit, crime.REVISED_REPORTS_SQL),
    (crime.bulletin_ingest, crime.LATEST_BULLETINS_SQL),
    (crime.alcaldia_name_crosswalk, crime.ALCALDIA_SPELLINGS_SQL),
    (crime.crime_incidence, crime.ALCALDIA_INCIDENCE_SQL),
    (crime.safety_index, crime.ALCALDIA_SAFETY_SQL),
    (listing.clean_listings, listing.CLEANED_LISTINGS_SQL),
    (listing.latest_scrape, listing.LATEST_SCRAPE_SQL),
    (listing.listing_churn, listing.SCRAPE_CHURN_SQL),
    (listing.scrape_arrival_report, listing.SCRAPE_ARRIVALS_SQL),
    (listing.assign_colonias, listing.LISTING_COLONIAS_SQL),
    (listing.assign_alcaldias, listing.LISTING_ALCALDIAS_SQL),
    (listing.merge_listings, listing.MERGED_LISTINGS_SQL),
    (listing.summarize_listings, listing.LISTING_SUMMARY_SQL),
    (listing.room_type_mix, listing.ROOM_TYPE_SHARES_SQL),
    (listing.price_per_room_by_colonia, listing.PRICE_PER_ROOM_SQL),
    (listing.host_concentration, listing.HOST_CONCENTRATION_SQL),
    (listing.availability_profile, listing.AVAILABILITY_SQL),
    (listing.colonia_listing_growth, listing.LISTING_GROWTH_SQL),
    (listing.amenity_frequency, listing.AMENITY_FREQUENCY_SQL),
    (listing.amenity_price_premium, listing.AMENITY_PREMIUM_SQL),
    (listing.enrich_listings, listing.ENRICHED_LISTINGS_SQL),
    (housing.resolve_colonia_names, housing.RESOLVED_OFFER_NAMES_SQL),
    (housing.colonia_housing_cost, housing.COLONIA_SALE_PRICES_SQL),
    (crime.colonia_safety_index, crime.COLONIA_SAFETY_SQL),
    (zone.listing_map_job, listing.LISTING_MAP_SQL),
    (listing.price_histogram, listing.PRICE_HISTOGRAM_SQL),
    (listing.flag_price_outliers, listing.FLAGGED_PRICES_SQL),
    (listing.price_change_events, listing.PRICE_CHANGES_SQL),
    (listing.price_trend_by_scrape, listing.PRICE_TREND_SQL),
    (zone.zone_report_job, zone.ZONE_REPORT_SQL),
    (zone.zone_report_top, zone.TOP_PRICED_COLONIAS_SQL),
    (zone.safety_map_layer, zone.SAFETY_LAYER_SQL),
    (zone.listings_by_safety_class, zone.LISTINGS_BY_SAFETY_CLASS_SQL),
    (crime.crime_point_name_agreement, crime.POINT_NAME_AGREEMENT_SQL),
    (crime.colonia_monthly_crime, crime.COLONIA_MONTHLY_SQL),
    (crime.offence_catalog, crime.OFFENCE_CATALOG_SQL),
    (crime.bulletin_report_reconciliation, crime.BULLETIN_REPORT_GAPS_SQL),
    (housing.housing_cost_per_m2, housing.SALE_PRICE_PER_M2_SQL),
    (housing.housing_price_outliers, housing.SALE_PRICE_OUTLIERS_SQL),
    (housing.rent_vs_nightly, housing.RENT_VS_NIGHTLY_SQL),
    (listing.neighbourhood_label_check, listing.LABEL_CHECK_SQL),
    (listing.host_portfolio, listing.HOST_PORTFOLIO_SQL),
    (streaming.scrape_upsert, feeds.CURRENT_LISTINGS_SQL),
    (streaming.scrape_price_alerts, feeds.PRICE_ALERTS_SQL),
    (streaming.crime_weekly_windows, feeds.WEEKLY_REPORTS_SQL),
    (zone.zone_correlations, zone.CORRELATIONS_SQL),
    (zone.join_coverage, zone.COVERAGE_SQL),
    (listing.listing_ingest, listing.INGEST_ROUTING_SQL),
    (listing.data_quality_summary, listing.FEED_REJECTS_SQL),
    (crime.crimes_near_listings, crime.REPORTS_NEAR_LISTINGS_SQL),
    (zone.colonia_adjacency, zone.ADJACENT_COLONIAS_SQL),
    (zone.colonia_parent_check, zone.PARENT_CHECK_SQL),
    (housing.normalize_zone_names, housing.NAME_KEYS_SQL),
    (housing.housing_offer_ingest, housing.VALIDATED_OFFERS_SQL),
    (housing.housing_repost_groups, housing.REPOST_GROUPS_SQL),
    (housing.alcaldia_housing_cost, housing.ALCALDIA_OFFER_PRICES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def _sorted(rows):
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=lambda r: [(x is None, str(x)) for x in r])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    for f in sorted(os.listdir(folder)):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{folder}/{f}')")
    yield con
    con.close()


@pytest.mark.parametrize("query, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, duck, query, sql):
    got = _sorted(query(spark, folder).collect())
    want = _sorted(duck.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want
