"""Market analyses on small made-up tables with answers worked out by hand."""

import datetime as dt
import json

import pytest

from zonal.plans import market_queries as market
from zonal.plans import zone_queries as zone
from zonal.sources.schemas import TABLES


@pytest.fixture
def folder(spark, tmp_path):
    """Write input tables from partial rows; columns left out are null, tables left out empty."""

    def write(**tables):
        for name, schema in TABLES.items():
            rows = [tuple(row.get(c) for c in schema.names) for row in tables.get(name, [])]
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def square(x):
    return json.dumps({"type": "Polygon", "coordinates": [[[x, 0], [x + 1, 0], [x + 1, 1], [x, 1], [x, 0]]]})


def scraped(listing, scrape, price, x=0.5, host=7):
    at = dt.datetime(2024, scrape, 1)
    return dict(listing_id=listing, scrape_id=scrape, scraped_at=at, ingested_at=at, price_raw=str(price), lon=x, lat=0.5, host_id=host)


def test_index_ignores_listings_that_enter(spark, folder):
    rows = [scraped(1, 1, 100), scraped(2, 1, 200), scraped(1, 2, 110), scraped(2, 2, 242), scraped(3, 2, 900), scraped(3, 4, 950)]
    path = folder(
        neighbourhoods=[dict(zone_id=2, name="A", geometry=square(0)), dict(zone_id=3, name="B", geometry=square(5))],
        listings_scraped=rows + rows[:2],
    )
    found = market.listing_price_index(spark, path).orderBy("zone_id", "scrape_id").collect()
    assert [(r.zone_id, r.scrape_id, r.n_matched) for r in found] == [(2, 1, 0), (2, 2, 2), (2, 4, 1), (3, 1, 0), (3, 2, 0), (3, 4, 0)]
    assert found[1].relative == pytest.approx(1.153690, abs=1e-6)
    assert [r.price_index for r in found[:2]] == pytest.approx([100, 115.368973])
    assert found[2].price_index == pytest.approx(115.368973 * 950 / 900)
    assert found[3].relative is None and found[5].price_index == 100


def test_hosts_with_several_listings(spark, folder):
    places = [(1, 7, 0.5), (2, 7, 0.5), (3, 7, 1.5), (4, 8, 0.5), (5, 9, 1.5), (6, 9, 1.5)]
    path = folder(
        colonias=[dict(colonia_id=i, name="c", alcaldia_id=1, alcaldia_name="A", geometry=square(i - 1)) for i in (1, 2)],
        listings_scraped=[scraped(i, 1, 100, x, host) for i, host, x in places],
    )
    found = sorted(map(tuple, market.host_colonia_spread(spark, path).collect()))
    assert found == [(7, 1, 2, 2 / 3, 3, 2 / 3, 1), (7, 2, 1, 1 / 3, 3, 1 / 3, 1), (9, 2, 2, 2 / 3, 2, 1.0, 2)]


def test_clusters_along_a_chain(spark):
    values = spark.createDataFrame([(i, float(i)) for i in (1, 2, 3, 4)] + [(5, None), (6, 9.0)], "colonia_id long, x double")
    pairs = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (4, 5)], "a long, b long")
    found = {r.colonia_id: r for r in market.spatial_clusters(values, pairs).collect()}
    assert {i: r.cluster for i, r in found.items()} == {1: "low-low", 2: "low-low", 3: "high-high", 4: "high-high"}
    assert (found[1].moran_i, found[1].z_score) == pytest.approx((0.333333, 1.732051), abs=1e-6)


def test_refresh_with_everything_known_before(spark, small):
    rows = market.zone_report_refresh(spark, small, "2100-01-01 00:00:00").collect()
    assert rows and all(r[c] == r[f"{c}_before"] for r in rows for c in market.REPORT_VALUES)


def test_zone_ingest_describes_shapes(spark, folder):
    hole = [[0.2, 0.2], [0.4, 0.2], [0.4, 0.4], [0.2, 0.2]]
    shape = json.loads(square(0))
    shape["coordinates"].append(hole)
    path = folder(
        colonias=[dict(colonia_id=1, name="\t Ñ a \n", alcaldia_id=4, geometry=json.dumps(shape))],
        neighbourhoods=[dict(zone_id=1, name="B ", geometry='{"type":"Point","coordinates":[1,2]}')],
    )
    found = {r.layer: tuple(r)[1:] for r in zone.zone_ingest(spark, path).collect()}
    assert found["colonia"] == (1, "Ñ a", 4, True, 1, 1, 9, 0.0, 0.0, 1.0, 1.0)
    assert found["neighbourhood"] == (1, "B", None, False) + (None,) * 7
