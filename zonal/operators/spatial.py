"""Spatial operators: zone shapes, a grid index and point-in-polygon joins.

A bare containment predicate between points and polygons plans as a nested
loop join. Instead, zones are cut into grid cells of ``cell_deg`` degrees.
For every cell the index keeps, per candidate part, only the ring segments
that can decide a point of that cell: segments whose y-range meets the
cell's horizontal strip and whose right end lies at or right of the cell.
These are exactly the segments a +x ray from the point can cross, plus any
segment the point can lie on, so the even-odd test on them is exact and the
grid only changes speed.

Points are joined to the index by their cell key. The index depends on the
zone table and ``cell_deg`` only, never on the point data; its size is
measured before it is broadcast, and above the limit the join shuffles on
the cell key instead (with adaptive skew handling for dense cells). Either
way each point row meets its cell's candidate list once and is decided
inside one row, so there is no per-point regrouping and exactly one output
row per input row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.session import checkpoint_root
from zonal.functions.geo import (
    covers,
    geometry_parts,
    geometry_valid,
    part_edges,
    point_segment_distance,
    valid_point,
)

DEFAULT_CELL_DEG = 0.005
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024

# WGS84 ellipsoid: semi-major axis in metres and first eccentricity squared.
WGS84_A = 6378137.0
WGS84_E2 = 6.69437999014e-3


def _cell(v: Column, cell_deg: float) -> Column:
    return F.floor(v / F.lit(cell_deg)).cast("long")


def zone_shapes(
    zones: DataFrame,
    id_col: str,
    parent_col: str | None = None,
    geometry: str = "geometry",
) -> DataFrame:
    """Parse zone geometry text: ``zone_id, parent_id, parts, valid``."""
    parent = F.col(parent_col).cast("long") if parent_col else F.lit(None).cast("long")
    parts = geometry_parts(geometry)
    return zones.select(
        F.col(id_col).cast("long").alias("zone_id"),
        parent.alias("parent_id"),
        parts.alias("parts"),
    ).withColumn("valid", geometry_valid("parts"))


def zone_part_edges(shapes: DataFrame) -> DataFrame:
    """One row per valid part: its segments and bounding box."""
    parts = shapes.filter("valid").select(
        "zone_id", "parent_id", F.posexplode("parts").alias("part_no", "part")
    )
    edges = part_edges(F.col("part"))
    return parts.select(
        "zone_id",
        "parent_id",
        "part_no",
        edges.alias("edges"),
    ).select(
        "*",
        F.array_min(F.transform("edges", lambda e: F.least(e["x1"], e["x2"]))).alias("xmin"),
        F.array_max(F.transform("edges", lambda e: F.greatest(e["x1"], e["x2"]))).alias("xmax"),
        F.array_min(F.transform("edges", lambda e: F.least(e["y1"], e["y2"]))).alias("ymin"),
        F.array_max(F.transform("edges", lambda e: F.greatest(e["y1"], e["y2"]))).alias("ymax"),
    )


@dataclass
class ZoneIndex:
    """Grid index of zone polygons for point-in-polygon joins.

    ``cells`` has one row per grid cell touched by some part's bounding box:
    ``cx, cy, cands`` where each candidate carries ``zone_id``, ``parent_id``,
    the part's box and the segments that decide points of that cell.
    """

    cells: DataFrame
    cell_deg: float
    broadcast_limit: int = BROADCAST_LIMIT_BYTES
    _bytes: int | None = field(default=None, repr=False)

    @classmethod
    def build(
        cls,
        zones: DataFrame,
        id_col: str,
        parent_col: str | None = None,
        geometry: str = "geometry",
        cell_deg: float = DEFAULT_CELL_DEG,
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    ) -> "ZoneIndex":
        parts = zone_part_edges(zone_shapes(zones, id_col, parent_col, geometry))
        c = cell_deg
        seg = parts.select(
            "zone_id", "part_no", F.explode("edges").alias("e")
        ).select(
            "zone_id",
            "part_no",
            "e",
            _cell(F.greatest(F.col("e.x1"), F.col("e.x2")), c).alias("ex_hi"),
            F.explode(
                F.sequence(
                    _cell(F.least(F.col("e.y1"), F.col("e.y2")), c),
                    _cell(F.greatest(F.col("e.y1"), F.col("e.y2")), c),
                )
            ).alias("cy"),
        )
        boxes = parts.select(
            "zone_id", "parent_id", "part_no", "xmin", "xmax", "ymin", "ymax",
            F.explode(F.sequence(_cell(F.col("xmin"), c), _cell(F.col("xmax"), c))).alias("cx"),
            F.explode(F.sequence(_cell(F.col("ymin"), c), _cell(F.col("ymax"), c))).alias("cy"),
        )
        per_cand = (
            boxes.join(seg, ["zone_id", "part_no", "cy"])
            .filter(F.col("ex_hi") >= F.col("cx"))
            .groupBy("cx", "cy", "zone_id", "parent_id", "part_no", "xmin", "xmax", "ymin", "ymax")
            .agg(F.collect_list("e").alias("edges"))
        )
        cells = per_cand.groupBy("cx", "cy").agg(
            F.collect_list(
                F.struct("zone_id", "parent_id", "xmin", "xmax", "ymin", "ymax", "edges")
            ).alias("cands")
        )
        return cls(cells=cells, cell_deg=cell_deg, broadcast_limit=broadcast_limit)

    def materialized(self) -> "ZoneIndex":
        """The same index with its cells checkpointed to the shared checkpoint folder.

        The index depends only on the zone layer, so it is built once and
        every later join reads the stored cells instead of recomputing them.
        """
        checkpoint_root(self.cells.sparkSession)
        return ZoneIndex(self.cells.checkpoint(eager=True), self.cell_deg, self.broadcast_limit)

    def size_bytes(self) -> int:
        """Estimated in-memory size of the index, measured once."""
        if self._bytes is None:
            row = self.cells.agg(
                F.count(F.lit(1)).alias("n_cells"),
                F.coalesce(F.sum(F.size("cands")), F.lit(0)).alias("n_cands"),
                F.coalesce(
                    F.sum(F.aggregate("cands", F.lit(0), lambda a, x: a + F.size(x["edges"]))),
                    F.lit(0),
                ).alias("n_edges"),
            ).first()
            self._bytes = int(row["n_cells"] * 64 + row["n_cands"] * 96 + row["n_edges"] * 48)
        return self._bytes

    def broadcastable(self) -> bool:
        return self.size_bytes() <= self.broadcast_limit


def _with_cells(points: DataFrame, lon: str, lat: str, cell_deg: float) -> DataFrame:
    px, py = F.col(lon), F.col(lat)
    ok = valid_point(px, py)
    return points.withColumns(
        {
            "__cx": F.when(ok, _cell(px, cell_deg)),
            "__cy": F.when(ok, _cell(py, cell_deg)),
        }
    )


def _join_cells(points: DataFrame, index: ZoneIndex) -> DataFrame:
    cells = index.cells.select(
        F.col("cx").alias("__cx"), F.col("cy").alias("__cy"), F.col("cands").alias("__cands")
    )
    if index.broadcastable():
        cells = F.broadcast(cells)
    return points.join(cells, ["__cx", "__cy"], "left")


def _covering(px: Column, py: Column) -> Column:
    def test(c: Column) -> Column:
        in_box = (px >= c["xmin"]) & (px <= c["xmax"]) & (py >= c["ymin"]) & (py <= c["ymax"])
        return in_box & covers(c["edges"], px, py)

    return F.filter(F.col("__cands"), test)


def assign_zones(
    points: DataFrame,
    index: ZoneIndex,
    lon: str = "lon",
    lat: str = "lat",
    zone_col: str = "zone_id",
    parent_col: str | None = "parent_id",
) -> DataFrame:
    """Add the covering zone (lowest id on overlap) and its parent to each point.

    Edges are covered, holes are not, ring direction does not matter. Points
    that are null, NaN or out of range, or covered by no zone, get nulls.
    Exactly one output row per input row; ``index.cell_deg`` changes speed only.
    """
    px, py = F.col(lon), F.col(lat)
    joined = _join_cells(_with_cells(points, lon, lat, index.cell_deg), index)
    best = F.array_min(
        F.transform(_covering(px, py), lambda c: F.struct(c["zone_id"].alias("z"), c["parent_id"].alias("p")))
    )
    out = joined.withColumn("__best", best).withColumn(zone_col, F.col("__best.z"))
    if parent_col:
        out = out.withColumn(parent_col, F.col("__best.p"))
    return out.drop("__cx", "__cy", "__cands", "__best")


def covering_zone_ids(
    points: DataFrame,
    index: ZoneIndex,
    lon: str = "lon",
    lat: str = "lat",
    out_col: str = "zone_ids",
) -> DataFrame:
    """Add the sorted distinct ids of every zone covering each point."""
    px, py = F.col(lon), F.col(lat)
    joined = _join_cells(_with_cells(points, lon, lat, index.cell_deg), index)
    ids = F.array_sort(F.array_distinct(F.transform(_covering(px, py), lambda c: c["zone_id"])))
    return joined.withColumn(out_col, F.coalesce(ids, F.array().cast("array<bigint>"))).drop(
        "__cx", "__cy", "__cands"
    )


# ---------------------------------------------------------------------------
# Nearest boundary within a distance
# ---------------------------------------------------------------------------


def nearest_zone(
    points: DataFrame,
    zones: DataFrame,
    id_col: str,
    max_deg: float = 0.01,
    lon: str = "lon",
    lat: str = "lat",
    geometry: str = "geometry",
    zone_col: str = "zone_id",
    distance_col: str = "distance_deg",
    broadcast_limit: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Nearest zone boundary within ``max_deg`` (planar degrees) of each point.

    Segments are listed under every grid cell (of side ``max_deg``) that
    their box widened by ``max_deg`` touches, so a point finds every segment
    within reach in its own cell. Ties go to the lowest zone id.
    """
    c = max_deg
    margin = max_deg * (1 + 1e-9)
    parts = zone_part_edges(zone_shapes(zones, id_col, None, geometry))
    seg = parts.select("zone_id", F.explode("edges").alias("e"))
    cells = (
        seg.select(
            "zone_id",
            "e",
            F.explode(
                F.sequence(
                    _cell(F.least("e.x1", "e.x2") - margin, c),
                    _cell(F.greatest("e.x1", "e.x2") + margin, c),
                )
            ).alias("cx"),
        )
        .select(
            "zone_id",
            "e",
            "cx",
            F.explode(
                F.sequence(
                    _cell(F.least("e.y1", "e.y2") - margin, c),
                    _cell(F.greatest("e.y1", "e.y2") + margin, c),
                )
            ).alias("cy"),
        )
        .groupBy("cx", "cy", "zone_id")
        .agg(F.collect_list("e").alias("edges"))
        .groupBy("cx", "cy")
        .agg(F.collect_list(F.struct("zone_id", "edges")).alias("cands"))
    )
    index = ZoneIndex(cells=cells, cell_deg=c, broadcast_limit=broadcast_limit).materialized()
    px, py = F.col(lon), F.col(lat)
    joined = _join_cells(_with_cells(points, lon, lat, c), index)
    scored = F.transform(
        F.col("__cands"),
        lambda x: F.struct(
            F.array_min(F.transform(x["edges"], lambda e: point_segment_distance(e, px, py))).alias("d"),
            x["zone_id"].alias("z"),
        ),
    )
    best = F.array_min(F.filter(scored, lambda s: s["d"] <= F.lit(max_deg)))
    return (
        joined.withColumn("__best", best)
        .withColumn(zone_col, F.col("__best.z"))
        .withColumn(distance_col, F.col("__best.d"))
        .drop("__cx", "__cy", "__cands", "__best")
    )


# ---------------------------------------------------------------------------
# Zone tables: validation summary, adjacency, area, containment in a parent
# ---------------------------------------------------------------------------


def shape_summary(shapes: DataFrame) -> DataFrame:
    """Parts, holes, positions and bounding box of valid shapes; nulls otherwise."""
    v = F.col("valid")
    positions = F.flatten(F.flatten(F.col("parts")))
    return shapes.select(
        "zone_id",
        "parent_id",
        "valid",
        F.when(v, F.size("parts")).alias("n_parts"),
        F.when(v, F.aggregate("parts", F.lit(0), lambda a, p: a + F.size(p) - 1)).alias("n_holes"),
        F.when(v, F.size(positions)).alias("n_positions"),
        F.when(v, F.array_min(F.transform(positions, lambda q: q[0]))).alias("xmin"),
        F.when(v, F.array_min(F.transform(positions, lambda q: q[1]))).alias("ymin"),
        F.when(v, F.array_max(F.transform(positions, lambda q: q[0]))).alias("xmax"),
        F.when(v, F.array_max(F.transform(positions, lambda q: q[1]))).alias("ymax"),
    )


def boundary_segments(shapes: DataFrame) -> DataFrame:
    """(zone_id, p, q): the undirected ring segments of ``zone_shapes``, without those of no length."""
    seg = shapes.filter(F.col("parts").isNotNull()).select(
        "zone_id", F.explode(F.flatten(F.transform("parts", part_edges))).alias("e")
    )
    a = F.struct(F.col("e.x1").alias("x"), F.col("e.y1").alias("y"))
    b = F.struct(F.col("e.x2").alias("x"), F.col("e.y2").alias("y"))
    return seg.filter(a != b).select("zone_id", F.least(a, b).alias("p"), F.greatest(a, b).alias("q"))


def zone_adjacency(zones: DataFrame, id_col: str, geometry: str = "geometry") -> DataFrame:
    """Pairs of zones sharing at least one boundary segment (``zone_a < zone_b``).

    Segments are undirected; endpoints match when both coordinates are equal
    as doubles. Zero-length segments are ignored, so touching at a corner is
    not adjacency. ``n_shared_edges`` counts distinct shared segments.
    """
    undirected = boundary_segments(zone_shapes(zones, id_col, None, geometry))
    # Each segment is shared by a bounded number of polygons (two in a
    # proper tessellation), so the per-segment sets stay small.
    by_edge = undirected.groupBy("p", "q").agg(
        F.array_sort(F.collect_set("zone_id")).alias("ids")
    ).filter(F.size("ids") >= 2)
    pairs = by_edge.select(
        F.explode(
            F.flatten(
                F.transform(
                    F.sequence(F.lit(0), F.size("ids") - 2),
                    lambda i: F.transform(
                        F.slice("ids", i + 2, F.size("ids")),
                        lambda z: F.struct(F.col("ids")[i].alias("a"), z.alias("b")),
                    ),
                )
            )
        ).alias("pair")
    )
    return pairs.groupBy(F.col("pair.a").alias("zone_a"), F.col("pair.b").alias("zone_b")).agg(
        F.count(F.lit(1)).alias("n_shared_edges")
    )


def _ring_area_m2(ring: Column, lat0: Column) -> Column:
    """Absolute shoelace area of a ring on a local ellipsoidal tangent plane."""
    phi = F.radians(lat0)
    w = F.sqrt(1 - F.lit(WGS84_E2) * F.pow(F.sin(phi), 2))
    n_radius = F.lit(WGS84_A) / w
    m_radius = F.lit(WGS84_A * (1 - WGS84_E2)) / F.pow(w, 3)
    kx = n_radius * F.cos(phi) * F.lit(math.pi / 180.0)
    ky = m_radius * F.lit(math.pi / 180.0)
    x0 = ring[0][0]
    y0 = ring[0][1]
    twice = F.aggregate(
        F.sequence(F.lit(0), F.greatest(F.size(ring) - 2, F.lit(0))),
        F.lit(0.0),
        lambda acc, i: acc
        + ((ring[i][0] - x0) * kx) * ((ring[i + 1][1] - y0) * ky)
        - ((ring[i + 1][0] - x0) * kx) * ((ring[i][1] - y0) * ky),
    )
    return F.abs(twice) / 2


def zone_area_km2(shapes: DataFrame) -> DataFrame:
    """Area on the earth of each valid shape: shells minus holes, all parts."""
    lat0 = F.col("lat0")
    with_lat = shapes.withColumn(
        "lat0",
        F.aggregate(
            F.flatten(F.flatten("parts")), F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("n")),
            lambda a, q: F.struct((a["s"] + q[1]).alias("s"), (a["n"] + 1).alias("n")),
            lambda a: a["s"] / a["n"],
        ),
    )
    area = F.aggregate(
        F.col("parts"),
        F.lit(0.0),
        lambda acc, p: acc
        + _ring_area_m2(p[0], lat0)
        - F.aggregate(F.slice(p, 2, F.greatest(F.size(p) - 1, F.lit(0))), F.lit(0.0),
                      lambda h, r: h + _ring_area_m2(r, lat0)),
    )
    return with_lat.select("zone_id", F.when(F.col("valid"), area / 1e6).alias("area_km2"))
