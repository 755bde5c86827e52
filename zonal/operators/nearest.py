"""The nearest rows of the same kind, exactly and without comparing all pairs.

The globe is halved again and again into square cells. A row starts in the
smallest cell that holds enough rows of its kind: their farthest corner bounds
how far its nearest ones can be. Counting the cell's rows by distance narrows
that to a circle that still holds enough of them. Only cells that the circle
touches are searched, at the same level, and only rows inside it are ranked. A
row alone in the country searches wide cells and one downtown narrow ones, and
no cell is searched by more than a few dozen rows at any level. The depth of
the grid changes speed only.

Rows at one point share their search, and of those found there only the first
few by id can count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonal.functions.geo import EARTH_RADIUS_KM, haversine_m
from zonal.session import checkpoint_root

FINEST_LEVEL = 20
RADIUS_M = EARTH_RADIUS_KM * 1000
ROUNDING_M = 0.01
RINGS = 8  # distances at which the rows of the first cell are counted


def _cell(value: Column, span: int, level: Column) -> Column:
    """Number of a coordinate's cell; each level halves the cells of the one before."""
    cells = F.pow(F.lit(2.0), level)
    return F.least(F.floor((value + span / 2) / span * cells), cells - 1).cast("long")


def _bound_m(lat: Column, lon: Column) -> Column:
    """No row of the cell is farther than this; the cell's rows span south to north and west to east."""
    high = F.radians(F.greatest(lat - F.col("south"), F.col("north") - lat))
    wide = F.radians(F.least(F.greatest(lon - F.col("west"), F.col("east") - lon), F.lit(180.0)))
    widest = F.cos(F.radians(F.when((F.col("south") <= 0) & (F.col("north") >= 0), 0).otherwise(F.least(F.abs("south"), F.abs("north")))))
    a = F.pow(F.sin(high / 2), 2) + F.cos(F.radians(lat)) * widest * F.pow(F.sin(wide / 2), 2)
    return 2 * RADIUS_M * F.asin(F.sqrt(F.least(a, F.lit(1.0)))) + ROUNDING_M


def _searched_cells(queries: DataFrame) -> DataFrame:
    """Each query once for every cell that its circle may touch; longitudes wrap round."""
    angle = F.col("reach") / RADIUS_M
    high = F.degrees(angle) * (1 + 1e-9)
    polar = F.abs("lat") + high >= 90
    wide = F.when(polar, 180.0).otherwise(F.degrees(F.asin(F.least(F.sin(angle) / F.cos(F.radians("lat")), F.lit(1.0)))) * (1 + 1e-9))
    cells = F.pow(F.lit(2.0), "level").cast("long")
    column = lambda lon: F.floor((lon + 180) / 360 * cells).cast("long")
    first, last = column(F.col("lon") - wide), column(F.col("lon") + wide)
    row = lambda lat: _cell(F.greatest(F.least(lat, F.lit(90.0)), F.lit(-90.0)), 180, F.col("level"))
    return queries.withColumn("x", F.explode(F.sequence(first, F.least(last, first + cells - 1)))).select(
        "kind",
        "level",
        F.pmod("x", cells).alias("x"),
        F.explode(F.sequence(row(F.col("lat") - high), row(F.col("lat") + high))).alias("y"),
        "lon",
        "lat",
        "reach",
    )


def _narrowed(queries: DataFrame, candidates: DataFrame, distance: Column, k: int) -> DataFrame:
    """The queries with the smallest reach, of a few, that holds more than ``k`` rows of their own cell."""
    reaches = [F.col("reach") * i / RINGS for i in range(1, RINGS)]
    inside = [F.count_if(F.col("distance") + ROUNDING_M <= r).alias(f"n{i}") for i, r in enumerate(reaches)]
    enough = [F.when(F.col(f"n{i}") > k, r) for i, r in enumerate(reaches)]
    return (
        queries.join(candidates, ["kind", "level", "x", "y"])
        .select("kind", "lon", "lat", "level", "reach", distance.alias("distance"))
        .groupBy("kind", "lon", "lat", "level", "reach")
        .agg(*inside)
        .select("kind", "lon", "lat", "level", F.coalesce(*enough, "reach").alias("reach"))
    )


def nearest_of_kind(rows: DataFrame, k: int, finest: int = FINEST_LEVEL) -> DataFrame:
    """Add ``nearest``: up to ``k`` other rows of the same kind as (distance, id, value), nearest first.

    ``rows`` has id (unique), kind (of any type that can be compared, not null;
    use a struct for several columns that may be null), lon and lat (valid
    degrees) and value. Distances are great-circle metres, rounded to two
    decimals; ties go to the lower id.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()
    at_point = Window.partitionBy("kind", "lon", "lat").orderBy("id")
    found = rows.select("kind", "lon", "lat", "id", "value").withColumn("place", F.row_number().over(at_point))
    found = found.where(F.col("place") <= k + 1).checkpoint()

    levels = F.explode(F.sequence(F.lit(0), F.lit(finest))).alias("level")
    in_cell = [_cell(F.col("lon"), 360, F.col("level")).alias("x"), _cell(F.col("lat"), 180, F.col("level")).alias("y")]
    cells = (
        found.select("kind", "lon", "lat", levels)
        .select("kind", "level", *in_cell, "lon", "lat")
        .groupBy("kind", "level", "x", "y")
        .agg(
            F.count("*").alias("n"),
            F.min("lon").alias("west"),
            F.max("lon").alias("east"),
            F.min("lat").alias("south"),
            F.max("lat").alias("north"),
        )
        .where((F.col("n") > k) | (F.col("level") == 0))
    )
    points = found.where("place = 1")
    reach = F.when(F.col("n") > k, _bound_m(F.col("lat"), F.col("lon"))).otherwise(F.lit(4 * RADIUS_M))
    queries = (
        points.select("kind", "lon", "lat", levels)
        .select("kind", "level", *in_cell, "lon", "lat")
        .join(cells, ["kind", "level", "x", "y"])
        .groupBy("kind", "lon", "lat")
        .agg(F.max(F.struct("level", reach.alias("reach"), "x", "y")).alias("start"))
        .select("kind", "lon", "lat", "start.*")
        .checkpoint()
    )
    used = [r.level for r in queries.select("level").distinct().collect()]  # at most one for each level
    candidates = found.select(
        "kind", "lon", "lat", "id", "value", F.explode(F.array(*map(F.lit, used)).cast("array<int>")).alias("level")
    ).select("kind", "level", *in_cell, F.col("lon").alias("to_lon"), F.col("lat").alias("to_lat"), "id", "value")
    distance = F.round(haversine_m(F.col("lon"), F.col("lat"), F.col("to_lon"), F.col("to_lat")), 2)
    by_distance = Window.partitionBy("kind", "lon", "lat").orderBy("distance", "id")
    nearest = (
        _searched_cells(_narrowed(queries, candidates, distance, k))
        .join(candidates, ["kind", "level", "x", "y"])
        .select("kind", "lon", "lat", distance.alias("distance"), "id", "value", "reach")
        .where(F.col("distance") <= F.col("reach"))
        .withColumn("place", F.row_number().over(by_distance))
        .where(F.col("place") <= k + 1)
        .groupBy("kind", "lon", "lat")
        .agg(F.array_sort(F.collect_list(F.struct("distance", "id", "value"))).alias("around"))
    )
    others = F.slice(F.filter("around", lambda o: o["id"] != F.col("id")), 1, k)
    return rows.join(nearest, ["kind", "lon", "lat"]).withColumn("nearest", others).drop("around")
