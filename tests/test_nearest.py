import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonal.operators import nearest
from zonal.operators.nearest import nearest_of_kind
from zonal.plans.market_queries import comparable_price
from zonal.plans.study import Study


def distances(lon, lat, lons, lats):
    p, q = np.radians(lat), np.radians(lats)
    a = np.sin((q - p) / 2) ** 2 + np.cos(p) * np.cos(q) * np.sin(np.radians(lons - lon) / 2) ** 2
    return np.round(2 * 6371008.8 * np.arcsin(np.sqrt(np.minimum(a, 1))), 2)


def brute_force(rows, k):
    """{id: [(distance, id), ...]} over (id, kind, lon, lat) rows."""
    kinds = {}
    for r in rows:
        kinds.setdefault(r[1], []).append(r)
    result = {}
    for same in kinds.values():
        ids, lons, lats = (np.array([r[i] for r in same]) for i in (0, 2, 3))
        for i, _, lon, lat in same:
            far = distances(lon, lat, lons, lats)
            result[i] = [(far[j], ids[j]) for j in np.lexsort((ids, far)) if ids[j] != i][:k]
    return result


def some_points():
    choose = random.Random(3)
    city = [(choose.gauss(-99.1, 0.02), choose.gauss(19.4, 0.02)) for _ in range(250)]
    rounded = [(round(x, 2), round(y, 2)) for x, y in city[:120]]
    far = [(179.999, 10.0), (-179.999, 10.0), (180.0, 10.001), (-180.0, 10.0), (0.0, 90.0), (90.0, 89.99), (-90.0, 89.99), (0.0, -90.0), (0.0, 0.0)]
    points = city + rounded + far + [(-99.1, 19.4)] * 30
    return [(i, choose.choice(["a", "a", "a", "b", None]), *p) for i, p in enumerate(points)] + [(9000, "alone", 1.0, 1.0)]


@pytest.mark.parametrize("finest", [0, 5, 20])
def test_equals_all_distances(spark, finest):
    rows = some_points()
    table = spark.createDataFrame([(i, (kind,), x, y, 1.0) for i, kind, x, y in rows], "id long, kind struct<k:string>, lon double, lat double, value double")
    found = {r.id: [(o.distance, o.id) for o in r.nearest] for r in nearest_of_kind(table, 4, finest).collect()}
    assert found == brute_force(rows, 4)


def test_few_rows_are_ranked_for_each_query(spark, monkeypatch):
    choose = random.Random(5)
    places = [(i, ("a",), choose.uniform(-99.2, -99.0), choose.uniform(19.3, 19.5), 1.0) for i in range(3000)]
    table = spark.createDataFrame(places, "id long, kind struct<k:string>, lon double, lat double, value double")
    searched, reaches = nearest._searched_cells, []

    def noted(queries):
        reaches.extend(r.reach for r in queries.select("reach").collect())
        return searched(queries)

    monkeypatch.setattr(nearest, "_searched_cells", noted)
    found = nearest_of_kind(table, 10).select(F.element_at("nearest", -1)["distance"].alias("last")).collect()
    # A circle's area, and so the number of rows in it, grows with the square of its radius.
    assert sum(r * r for r in reaches) < 3 * sum(r.last**2 for r in found)


def test_comparable_prices(spark, small):
    listings = {r.listing_id: r for r in Study(spark, small).current.collect()}
    near = brute_force([(i, (r.room_type, r.rooms), r.lon, r.lat) for i, r in listings.items()], 10)
    found = comparable_price(spark, small).collect()
    assert len(found) == len(listings)
    for r in found:
        prices = [float(listings[i].price) for _, i in near[r.listing_id]]
        assert (r.price, r.n_comparable) == (float(listings[r.listing_id].price), len(prices))
        if prices:
            assert r.median_price == pytest.approx(np.median(prices)) and r.price_ratio == pytest.approx(r.price / np.median(prices))
            assert r.radius_m == near[r.listing_id][-1][0]
        else:
            assert (r.median_price, r.price_ratio, r.radius_m) == (None, None, None)
