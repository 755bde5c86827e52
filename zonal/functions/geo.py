"""Geometry expressions over GeoJSON text, as Spark arrays.

A geometry becomes ``array<array<array<array<double>>>>``: parts, then rings,
then positions, then ``[lon, lat]``. A Polygon is a one-part MultiPolygon.
The first ring of a part is its shell, the rest are holes.

Point tests use the planar even-odd rule with an exact on-segment check; all
arithmetic is plain double arithmetic inside Spark higher-order functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARTS_TYPE = "array<array<array<array<double>>>>"
POLYGON_TYPE = "array<array<array<double>>>"

EARTH_RADIUS_KM = 6371.0088


def geometry_parts(geojson: Column | str) -> Column:
    """Parts of a GeoJSON Polygon or MultiPolygon; null for any other text."""
    geojson = F.col(geojson) if isinstance(geojson, str) else geojson
    kind = F.get_json_object(geojson, "$.type")
    coords = F.get_json_object(geojson, "$.coordinates")
    polygon = F.from_json(coords, POLYGON_TYPE)
    return (
        F.when((kind == "Polygon") & polygon.isNotNull(), F.array(polygon))
        .when(kind == "MultiPolygon", F.from_json(coords, PARTS_TYPE))
    )


def _position_ok(q: Column) -> Column:
    return (
        (F.size(q) >= 2)
        & q[0].isNotNull()
        & q[1].isNotNull()
        & ~F.isnan(q[0])
        & ~F.isnan(q[1])
    )


def _ring_ok(r: Column) -> Column:
    return (
        (F.size(r) >= 4)
        & F.forall(r, _position_ok)
        & (F.slice(r[0], 1, 2) == F.slice(F.element_at(r, -1), 1, 2))
    )


def geometry_valid(parts: Column | str) -> Column:
    """True when every part has a ring and every ring is closed with 4+ positions."""
    parts = F.col(parts) if isinstance(parts, str) else parts
    return F.coalesce(
        parts.isNotNull()
        & (F.size(parts) >= 1)
        & F.forall(parts, lambda p: (F.size(p) >= 1) & F.forall(p, _ring_ok)),
        F.lit(False),
    )


def ring_edges(ring: Column) -> Column:
    """Segments between consecutive positions of a ring, as x1, y1, x2, y2 structs."""
    return F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(ring) - 2, F.lit(0))),
        lambda i: F.struct(
            ring[i][0].alias("x1"),
            ring[i][1].alias("y1"),
            ring[i + 1][0].alias("x2"),
            ring[i + 1][1].alias("y2"),
        ),
    )


def part_edges(part: Column) -> Column:
    """All ring segments of one part (shell and holes together)."""
    return F.flatten(F.transform(part, ring_edges))


def on_segment(e: Column, px: Column, py: Column) -> Column:
    """The point lies on the closed segment ``e`` (exact cross-product test)."""
    return (
        ((e["x2"] - e["x1"]) * (py - e["y1"]) == (e["y2"] - e["y1"]) * (px - e["x1"]))
        & (px >= F.least(e["x1"], e["x2"]))
        & (px <= F.greatest(e["x1"], e["x2"]))
        & (py >= F.least(e["y1"], e["y2"]))
        & (py <= F.greatest(e["y1"], e["y2"]))
    )


def crosses(e: Column, px: Column, py: Column) -> Column:
    """The ray from the point towards +x crosses segment ``e`` (half-open rule)."""
    straddles = (e["y1"] > py) != (e["y2"] > py)
    x_at = e["x1"] + (e["x2"] - e["x1"]) * (py - e["y1"]) / (e["y2"] - e["y1"])
    return F.when(straddles, px < x_at).otherwise(F.lit(False))


def covers(edges: Column, px: Column, py: Column) -> Column:
    """Even-odd cover test of one part, given all of its ring segments.

    Points on any segment are covered; points strictly inside a hole are not.
    """
    on_edge = F.exists(edges, lambda e: on_segment(e, px, py))
    crossings = F.aggregate(
        edges, F.lit(0), lambda acc, e: acc + F.when(crosses(e, px, py), 1).otherwise(0)
    )
    return on_edge | (crossings % 2 == 1)


def point_segment_distance(e: Column, px: Column, py: Column) -> Column:
    """Planar distance from a point to a closed segment, in coordinate units."""
    dx = e["x2"] - e["x1"]
    dy = e["y2"] - e["y1"]
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, ((px - e["x1"]) * dx + (py - e["y1"]) * dy) / len2).otherwise(0.0)
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    cx = e["x1"] + t * dx
    cy = e["y1"] + t * dy
    return F.sqrt((px - cx) * (px - cx) + (py - cy) * (py - cy))


def valid_point(lon: Column, lat: Column) -> Column:
    """Longitude and latitude present, not NaN and within range."""
    return F.coalesce(
        lon.isNotNull()
        & lat.isNotNull()
        & ~F.isnan(lon)
        & ~F.isnan(lat)
        & lon.between(-180.0, 180.0)
        & lat.between(-90.0, 90.0),
        F.lit(False),
    )


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6371.0088 km."""
    p1 = F.radians(lat1)
    p2 = F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    a = F.least(F.greatest(a, F.lit(0.0)), F.lit(1.0))
    return 2 * EARTH_RADIUS_KM * 1000.0 * F.asin(F.sqrt(a))
