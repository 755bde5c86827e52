"""Zone borders with fewer positions, where neighbours still share the same line.

Borders are cut where other than two distinct segments meet, so a line between
two cuts belongs to the same zones over its whole length. Every ring that
follows a line simplifies it in the same direction and so keeps the same
positions: no gap or overlap can open between neighbours.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.operators.spatial import boundary_segments, zone_shapes


def stays_in_line(x: np.ndarray, y: np.ndarray, tolerance: float) -> np.ndarray:
    """Which positions of a line stay: its ends, and the farthest of each piece if beyond ``tolerance``."""
    stays = np.zeros(len(x), bool)
    stays[[0, -1]] = True
    pieces = [(0, len(x) - 1)]
    while pieces:
        a, b = pieces.pop()
        if b - a < 2:
            continue
        px, py = x[a + 1 : b], y[a + 1 : b]
        dx, dy = x[b] - x[a], y[b] - y[a]
        length2 = dx * dx + dy * dy
        t = np.clip(((px - x[a]) * dx + (py - y[a]) * dy) / length2, 0, 1) if length2 > 0 else 0.0
        far = np.hypot(px - (x[a] + t * dx), py - (y[a] + t * dy))
        if far.max() > tolerance:
            ties = np.flatnonzero(far == far.max())
            middle = a + 1 + ties[np.lexsort((py[ties], px[ties]))[0]]
            stays[middle] = True
            pieces += [(a, middle), (middle, b)]
    return stays


def stays_in_ring(x: np.ndarray, y: np.ndarray, cut: np.ndarray, tolerance: float) -> np.ndarray:
    """Which positions of a ring, given without its closing one, stay; ``cut`` marks the ends of lines."""
    every = x + 1j * y
    new = every != np.roll(every, 1)  # repeated positions have no say
    if not new.any():
        return np.ones(len(x), bool)
    x, y, cut = x[new], y[new], cut[new]
    if not cut.any():
        low = np.lexsort((y, x))[0]
        cut = (x == x[low]) & (y == y[low])
    stays = cut.copy()
    cuts = np.flatnonzero(cut)
    for first, last in zip(cuts, [*cuts[1:], cuts[0] + len(x)]):
        line = np.arange(first, last + 1) % len(x)
        points = list(zip(x[line], y[line]))
        if points[::-1] < points:
            line = line[::-1]
        stays[line[stays_in_line(x[line], y[line], tolerance)]] = True
    return np.isin(every, every[new][stays])


def _turns(ring: Column) -> Column:
    """Positions of an open ring at which it goes back the way it came."""
    n = F.size(ring)
    return F.filter(ring, lambda q, i: F.get(ring, F.pmod(i - 1, n)) == F.get(ring, F.pmod(i + 1, n)))


def simplified_borders(zones: DataFrame, id_col: str, tolerance: float) -> DataFrame:
    """(zone_id, n_positions, n_kept, geometry): zones with only the positions that shape their borders.

    ``tolerance`` is in coordinate units. The geometry holds parts, rings and
    positions in stored order; a ring starts and closes at its first position
    that stays. Rings left with fewer than three different positions go, and
    with a shell its whole part; a zone may end up with no part. Invalid
    geometries give nulls and do not affect their neighbours. A position at which
    a ring turns back on itself always stays, like the ends of lines.
    """
    shapes = zone_shapes(zones, id_col, None).withColumn("parts", F.when(F.col("valid"), F.col("parts")))
    rings = shapes.select("zone_id", F.posexplode("parts").alias("part", "rings")).select(
        "zone_id", "part", F.posexplode("rings").alias("ring", "positions")
    )
    rings = rings.withColumn("positions", F.slice("positions", F.lit(1), F.size("positions") - 1))
    points = F.transform("positions", lambda q: F.struct(q[0].alias("x"), q[1].alias("y")))
    meeting = (
        boundary_segments(shapes)
        .select("p", "q")
        .distinct()
        .select(F.explode(F.array("p", "q")).alias("at"))
        .groupBy("at")
        .count()
        .where("count <> 2")
        .select("at")
    )
    cuts = meeting.union(rings.select(F.explode(_turns(points)))).distinct().withColumn("cut", F.lit(True))
    marked = (
        rings.select("zone_id", "part", "ring", F.posexplode("positions").alias("i", "position"))
        .withColumn("at", F.struct(F.col("position")[0].alias("x"), F.col("position")[1].alias("y")))
        .join(cuts, "at", "left")
        .groupBy("zone_id", "part", "ring")
        .agg(F.sort_array(F.collect_list(F.struct("i", "position", F.coalesce("cut", F.lit(False)).alias("cut")))).alias("r"))
    )

    @F.pandas_udf("array<boolean>")
    def stays(x: pd.Series, y: pd.Series, cut: pd.Series) -> pd.Series:
        return pd.Series([stays_in_ring(*ring, tolerance) for ring in zip(x, y, cut)])

    column = lambda get: F.transform("r", get)
    kept = marked.withColumn(
        "stays", stays(column(lambda q: q.position[0]), column(lambda q: q.position[1]), column(lambda q: q.cut))
    ).select(
        "zone_id", "part", "ring", F.size("r").alias("n"),
        F.transform(F.filter("r", lambda q, i: F.col("stays")[i]), lambda q: q.position).alias("open"),
    )
    different = F.size(F.array_distinct(F.transform("open", lambda q: F.slice(q, 1, 2))))
    closed = F.when(different >= 3, F.concat("open", F.slice("open", 1, 1)))
    per_zone = kept.groupBy("zone_id").agg(
        F.sum(F.col("n") + 1).alias("n_positions"),
        F.sort_array(F.collect_list(F.struct("part", "ring", closed.alias("positions")))).alias("rings"),
    )
    left = F.filter("rings", lambda r: r.positions.isNotNull())
    parts = F.transform(
        F.filter(left, lambda r: r.ring == 0),
        lambda shell: F.transform(F.filter(left, lambda r: r.part == shell.part), lambda r: r.positions),
    )
    found = per_zone.select("zone_id", "n_positions", parts.alias("geometry"))
    return shapes.select("zone_id").join(found, "zone_id", "left").select(
        "zone_id",
        "n_positions",
        F.when(F.col("geometry").isNotNull(), F.size(F.flatten(F.flatten("geometry")))).cast("long").alias("n_kept"),
        "geometry",
    )
