"""Simplified borders against lines walked through the network of all segments."""

import json
import math
from collections import defaultdict

import pytest

from zonal.operators.borders import simplified_borders
from zonal.plans.zone_queries import simplified_colonia_layer


def segment_distance(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    length2 = dx * dx + dy * dy
    t = min(1, max(0, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / length2)) if length2 else 0
    return math.hypot(p[0] - a[0] - t * dx, p[1] - a[1] - t * dy)


def split(line, tolerance):
    inner = line[1:-1]
    far = max((segment_distance(p, line[0], line[-1]) for p in inner), default=0)
    if far <= tolerance:
        return {line[0], line[-1]}
    middle = min(p for p in inner if segment_distance(p, line[0], line[-1]) == far)
    cut = line.index(middle, 1)
    return split(line[: cut + 1], tolerance) | split(line[cut:], tolerance)


def positions_that_stay(shapes, tolerance):
    near = defaultdict(set)
    for ring in (r for parts in shapes.values() for part in parts for r in part):
        for a, b in zip(ring, ring[1:]):
            if a != b:
                near[tuple(a)].add(tuple(b))
                near[tuple(b)].add(tuple(a))
    stay, seen = set(), set()

    def walk(start):
        for step in sorted(near[start]):
            line = [start, step]
            while len(near[line[-1]]) == 2 and line[-1] != start:
                line.append(next(p for p in near[line[-1]] if p != line[-2]))
            seen.update(line)
            stay.update(split(min(line, line[::-1]), tolerance))

    for p in sorted(near):
        if len(near[p]) != 2:
            walk(p)
    for p in sorted(near):
        if p not in seen:
            walk(p)
    return stay


def by_hand(shapes, tolerance):
    stay, out = positions_that_stay(shapes, tolerance), {}
    for zone, parts in shapes.items():
        kept = []
        for part in parts:
            rings = [[q for q in ring[:-1] if tuple(q) in stay] for ring in part]
            if len({tuple(q) for q in rings[0]}) >= 3:
                kept.append([r + r[:1] for r in rings if len({tuple(q) for q in r}) >= 3])
        before, after = (sum(len(r) for p in g for r in p) for g in (parts, kept))
        out[zone] = (before, after, kept)
    return out


def parts_of(text):
    shape = json.loads(text)
    return [shape["coordinates"]] if shape["type"] == "Polygon" else shape["coordinates"]


def rows_of(table, key):
    return {r[key]: (r.n_positions, r.n_kept, r.geometry) for r in table.collect()}


def test_colonias_match_lines_of_the_whole_network(spark, small):
    colonias = spark.read.parquet(f"{small}/colonias.parquet").select("colonia_id", "geometry").collect()
    found = rows_of(simplified_colonia_layer(spark, small), "colonia_id")
    assert found == by_hand({r.colonia_id: parts_of(r.geometry) for r in colonias}, 0.001)


@pytest.mark.parametrize("tolerance", [0.0, 0.15, 0.5, 3.0])
def test_shared_lines_islands_and_invalid_shapes(spark, tolerance):
    middle = [[2.0, 0.0], [2.1, 1.0], [1.9, 1.5], [2.4, 2.0], [2.0, 2.5], [2.0, 2.5], [2.0, 4.0]]
    island = [[0.5, 1.0], [1.0, 0.6], [1.5, 1.0], [1.4, 1.4], [1.0, 1.6], [0.6, 1.4], [0.5, 1.0]]
    shapes = {
        1: [[[[0.0, 0.0], *middle, [0.0, 4.0], [0.0, 0.0]], island]],
        2: [[[[4.0, 0.0], [4.0, 4.0], *middle[::-1], [4.0, 0.0]]]],
        3: [[island[::-1]], [[[9.0, 9.0], [9.1, 9.0], [9.1, 9.1], [9.0, 9.0]]]],
    }
    rows = [(i, json.dumps({"type": "MultiPolygon", "coordinates": parts})) for i, parts in shapes.items()]
    open_ring = {"type": "Polygon", "coordinates": [[[2.0, 4.0], [3.0, 1.0], [1.9, 1.5], [2.4, 2.0]]]}
    rows += [(4, None), (5, '{"type":"Point","coordinates":[2.1,1.0]}'), (6, json.dumps(open_ring))]
    zones = spark.createDataFrame(rows, "id long, geometry string")
    found = rows_of(simplified_borders(zones, "id", tolerance), "zone_id")
    assert found == by_hand(shapes, tolerance) | dict.fromkeys([4, 5, 6], (None, None, None))
    assert simplified_borders(zones.limit(0), "id", tolerance).count() == 0
