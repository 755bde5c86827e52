"""Analyses without reference SQL, compared with plain computations over their inputs."""

import datetime as dt
import math

import pytest

from zonal.plans import crime_queries as crime
from zonal.plans import listing_queries as listing
from zonal.plans import runs
from zonal.plans import zone_queries as zone
from zonal.plans.study import Study
from zonal.sources.writers import read_committed


def test_approximate_quantiles_and_hosts_stay_within_their_error(spark, small):
    prices = {}
    for r in Study(spark, small).placed_listings.filter("colonia_id is not null").collect():
        prices.setdefault(r.colonia_id, []).append(r.price)
    found = listing.approx_price_quantiles(spark, small).collect()
    assert {r.colonia_id for r in found} == {*prices}
    for r in found:
        own = sorted(prices[r.colonia_id])
        assert [r.p10, r.p50, r.p90] == [own[max(0, math.ceil(p * len(own)) - 1)] for p in (0.1, 0.5, 0.9)]
    s = Study(spark, small)
    hosts, listings = {}, {}
    for r in s.place_alcaldia(s.scraped.select("host_id", "listing_id", "lon", "lat")).filter("zone_id is not null").collect():
        hosts.setdefault(r.zone_id, set()).add(r.host_id)
        listings.setdefault(r.zone_id, set()).add(r.listing_id)
    for r in listing.approx_distinct_hosts(spark, small).collect():
        assert r.hosts == pytest.approx(len(hosts[r.zone_id]), rel=0.05)
        assert r.listings == pytest.approx(len(listings[r.zone_id]), rel=0.05)


def test_smoothed_insecurity_is_the_fixed_point(spark, small):
    found = {r.colonia_id: r for r in crime.smoothed_insecurity(spark, small).collect()}
    near = {}
    for a, b, _ in zone.colonia_adjacency(spark, small).collect():
        if found[a].insecurity is not None and found[b].insecurity is not None:
            near.setdefault(a, []).append(b)
            near.setdefault(b, []).append(a)
    for i, r in found.items():
        around = near.get(i, [])
        assert r.n_neighbours == len(around)
        if r.insecurity is None:
            assert r.smoothed is None
        elif around:
            mean = sum(found[j].smoothed for j in around) / len(around)
            assert r.smoothed == pytest.approx((r.insecurity + mean) / 2, abs=1e-6)
        else:
            assert r.smoothed == r.insecurity


def test_weight_sensitivity_ranks_each_blend(spark, small):
    rows = crime.safety_weight_sensitivity(spark, small).collect()
    middle = {r.colonia_id: r.rank for r in rows if r.w == 0.5}
    for w in (0.0, 0.25, 0.5, 0.75, 1.0):
        own = sorted((r for r in rows if r.w == w), key=lambda r: (-r.insecurity, r.colonia_id))
        assert [r.rank for r in own] == list(range(1, len(middle) + 1))
        assert all(r.rank_shift == r.rank - middle[r.colonia_id] for r in own)


def test_density_counts_placed_listings(spark, small):
    rows = listing.listing_density(spark, small).collect()
    placed = Study(spark, small).placed_listings.filter("colonia_id is not null").count()
    assert sum(r.n_listings for r in rows) == placed
    assert all(r.density == pytest.approx(r.n_listings / r.area_km2) for r in rows if r.area_km2)


def test_study_run_resumes_and_matches_its_queries(spark, small, tmp_path):
    out = str(tmp_path / "out")
    first = {r.name: r.n_rows for r in runs.run_market_study(spark, small, out).collect()}
    started = dt.datetime.now().timestamp()
    again = {r.name: r.n_rows for r in runs.run_market_study(spark, small, out).collect()}
    assert first == again and len(first) == 8
    assert all(p.stat().st_mtime < started for p in (tmp_path / "out").rglob("_CURRENT"))
    model = read_committed(spark, f"{out}/price_model_job")
    assert model.columns == ["term", "mean", "sd", "n", "an", "bn", "log_evidence"] and model.count() == 7


def test_exports_read_back_unchanged(spark, small):
    rows = runs.export_report_tables(spark, small).collect()
    assert len(rows) == 4 and all(r.roundtrip_ok for r in rows)
