"""Point-in-polygon placement against a brute-force check of every zone."""

from __future__ import annotations

import json
import math
import os

import pytest

from zonal.operators.spatial import ZoneIndex, assign_zones
from zonal.plans import listing_queries as listing
from zonal.plans.study import Study


def _on_edge(px, py, x1, y1, x2, y2):
    if not (min(x1, x2) <= px <= max(x1, x2) and min(y1, y2) <= py <= max(y1, y2)):
        return False
    return (x2 - x1) * (py - y1) == (y2 - y1) * (px - x1)


def _part_covers(part, px, py):
    inside = False
    for ring in part:
        for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
            if _on_edge(px, py, x1, y1, x2, y2):
                return True
            if (y1 > py) != (y2 > py):
                if px < x1 + (x2 - x1) * (py - y1) / (y2 - y1):
                    inside = not inside
    return inside


def _parts(text):
    g = json.loads(text)
    return [g["coordinates"]] if g["type"] == "Polygon" else g["coordinates"]


def _brute(points, zones):
    """zone id covering each point: every part of every zone is tested."""
    out = {}
    for pid, lon, lat in points:
        ok = (
            lon is not None and lat is not None and not math.isnan(lon) and not math.isnan(lat)
            and -180 <= lon <= 180 and -90 <= lat <= 90
        )
        hits = [zid for zid, parts in zones if ok and any(_part_covers(p, lon, lat) for p in parts)]
        out[pid] = min(hits) if hits else None
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    path = f"{data_root}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_assign_colonias_matches_brute_force(spark, folder):
    s = Study(spark, folder)
    zones = [(r["colonia_id"], _parts(r["geometry"])) for r in s.colonias.select("colonia_id", "geometry").collect()]
    parent = {r["colonia_id"]: r["alcaldia_id"] for r in s.colonias.select("colonia_id", "alcaldia_id").collect()}
    points = [(r["listing_id"], r["lon"], r["lat"]) for r in s.listings.select("listing_id", "lon", "lat").collect()]
    want = _brute(points, zones)
    got = listing.assign_colonias(spark, folder).collect()
    assert len(got) == len(points)
    for r in got:
        assert r["colonia_id"] == want[r["listing_id"]], r
        assert r["alcaldia_id"] == parent.get(r["colonia_id"])


def test_assign_alcaldias_matches_brute_force(spark, folder):
    s = Study(spark, folder)
    zones = [(r["zone_id"], _parts(r["geometry"])) for r in s.neighbourhoods.select("zone_id", "geometry").collect()]
    points = [(r["listing_id"], r["lon"], r["lat"]) for r in s.listings.select("listing_id", "lon", "lat").collect()]
    want = _brute(points, zones)
    got = {r["listing_id"]: r["zone_id"] for r in listing.assign_alcaldias(spark, folder).collect()}
    assert got == want


def test_grid_size_and_join_strategy_do_not_change_placement(spark, small):
    s = Study(spark, small)
    points = s.listings.select("listing_id", "lon", "lat")
    results = []
    for cell, limit in [(0.005, 1 << 30), (0.05, 1 << 30), (0.013, 0)]:
        index = ZoneIndex.build(s.colonias, "colonia_id", "alcaldia_id", cell_deg=cell, broadcast_limit=limit)
        placed = assign_zones(points, index, "lon", "lat", "colonia_id", "alcaldia_id")
        results.append(sorted((r["listing_id"], r["colonia_id"] or -1) for r in placed.collect()))
    assert results[0] == results[1] == results[2]


def test_placement_plan_has_no_nested_loop_or_cartesian_join(spark, small):
    df = listing.assign_colonias(spark, small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan
    assert "NestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_nearest_colonia_of_listings_off_the_map(spark, small):
    s = Study(spark, small)
    outside = s.current_placed.where("colonia_id IS NULL").select("listing_id", "lon", "lat").collect()
    edges = [
        (r.colonia_id, a, b)
        for r in s.colonias.select("colonia_id", "geometry").collect()
        for part in _parts(r.geometry)
        for ring in part
        for a, b in zip(ring, ring[1:])
    ]

    def distance(px, py, a, b):
        dx, dy = b[0] - a[0], b[1] - a[1]
        length2 = dx * dx + dy * dy
        t = min(1, max(0, ((px - a[0]) * dx + (py - a[1]) * dy) / length2)) if length2 else 0
        return math.hypot(px - a[0] - t * dx, py - a[1] - t * dy)

    found = {r.listing_id: r for r in listing.nearest_colonia(spark, small).collect()}
    assert outside and {*found} == {r.listing_id for r in outside}
    for r in outside:
        near, zone = (None, None) if r.lon is None else min((distance(r.lon, r.lat, a, b), z) for z, a, b in edges)
        got = found[r.listing_id]
        if near is None or near > 0.01:
            assert (got.colonia_id, got.distance_deg) == (None, None)
        else:
            assert got.distance_deg == pytest.approx(near, abs=1e-12)
            assert distance_to_zone(edges, got.colonia_id, r, distance) == pytest.approx(near, abs=1e-12)


def distance_to_zone(edges, zone, point, distance):
    return min(distance(point.lon, point.lat, a, b) for z, a, b in edges if z == zone)
