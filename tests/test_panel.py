import datetime as dt
import statistics

import numpy as np
import pytest

from zonal.plans import crime_queries as crime
from zonal.plans import housing_queries as housing
from zonal.plans import listing_queries as listing
from zonal.plans.panel_queries import colonia_monthly_panel, housing_cost_drivers, within_fit
from zonal.plans.study import Study


@pytest.fixture(scope="module", params=["small", "odd"])
def panel(request, spark):
    folder = request.getfixturevalue(request.param)
    return folder, {(r.colonia_id, r.month): r for r in colonia_monthly_panel(spark, folder).collect()}


def test_every_colonia_has_every_month(spark, panel):
    folder, rows = panel
    colonias = {r.colonia_id for r in Study(spark, folder).colonias.collect()}
    months = [dt.date(2023 + i // 12, i % 12 + 1, 1) for i in range(24)]
    assert {*rows} == {(c, m) for c in colonias for m in months}


def test_listings_count_once_a_month(spark, panel):
    folder, rows = panel
    s = Study(spark, folder)
    places = {r.listing_id: r.colonia_id for r in s.place_colonia(s.merged).collect()}
    scraped_at = {(r.listing_id, r.scrape_id): r.scraped_at.date().replace(day=1) for r in s.scraped.collect()}
    last = {}
    for r in sorted(listing.priced_snapshots(s).filter("price != 0").collect(), key=lambda r: r.scrape_id):
        last[r.listing_id, scraped_at[r.listing_id, r.scrape_id]] = float(r.price)
    prices = {}
    for (i, month), price in last.items():
        if places[i] is not None:
            prices.setdefault((places[i], month), []).append(price)
    for key, r in rows.items():
        own = prices.get(key, [])
        assert r.n_listings == (len(own) if key[1] in {*scraped_at.values()} else None)
        assert r.median_price == (statistics.median(own) if own else None)


def test_totals_agree_with_the_other_analyses(spark, panel):
    folder, rows = panel
    per_colonia = {r.colonia_id: r for r in housing.colonia_housing_cost(spark, folder).collect()}
    published = Study(spark, folder).offers_resolved("venta").filter("published_at >= '2023-01-01' and published_at < '2025-01-01'")
    if published.count() == sum(r.n_homes for r in per_colonia.values()):
        for colonia, r in per_colonia.items():
            own = [q for (c, _), q in rows.items() if c == colonia]
            assert sum(q.n_homes for q in own) == r.n_homes
            if r.n_homes:
                assert sum(q.n_homes * q.avg_cost for q in own if q.n_homes) / r.n_homes == pytest.approx(r.avg_cost)
    monthly = {(r.colonia_id, r.month): (r.cases, r.rate) for r in crime.colonia_monthly_crime(spark, folder).collect()}
    assert {k: (r.cases, r.rate) for k, r in rows.items() if r.cases} == monthly


def test_fit_net_of_units_and_periods(spark):
    rows = list(zip([1, 1, 1, 2, 2, 2, 3, 3], [1, 2, 3, 1, 2, 3, 1, 2], [0.0, 1, 3, 1, 1, 2, 0, 2], [1.0, 2, 6, 3, 3, 4, 0, 3]))
    rows = [(u, p, float(x), float(y)) for u, p, x, y in rows]
    fit = lambda rows: within_fit(spark.createDataFrame(rows, "unit long, period long, x double, y double"), ["x"], "unit", "period").first()
    found = fit(rows)
    assert (found.mean, found.sd, found.n, found.n_units) == (pytest.approx(1.856082, abs=1e-6), pytest.approx(0.124848, abs=1e-6), 8, 3)
    raised = fit([(u, p, x, y + (u == 2) * 5 + (p == 3) * 7) for u, p, x, y in rows])
    assert (raised.mean, raised.sd) == pytest.approx((found.mean, found.sd))
    assert tuple(fit([]))[1:] == (0.0, 0.0, 0, 0)


def test_drivers_equal_a_dummy_regression(spark, small):
    rows = [r for r in colonia_monthly_panel(spark, small).collect() if None not in (r.avg_cost, r.n_listings, r.median_price)]
    found = {r.term: r for r in housing_cost_drivers(spark, small).collect()}
    assert {r.n for r in found.values()} == {len(rows)}
    if not rows:
        return
    colonias, months = ([r[c] for r in rows] for c in ("colonia_id", "month"))
    dummies = np.array([[c == u for u in {*colonias}] + [m == u for u in {*months}] for c, m in zip(colonias, months)], float)
    data = np.log([[r.avg_cost, r.n_listings, r.median_price, 1 + r.cases] for r in rows])
    net = data - dummies @ np.linalg.lstsq(dummies, data, rcond=None)[0]
    mean = np.linalg.solve(net[:, 1:].T @ net[:, 1:] + 0.001 * np.eye(3), net[:, 1:].T @ net[:, 0])
    assert [found[t].mean for t in ("ln_listings", "ln_price", "ln_cases")] == pytest.approx(list(mean), abs=1e-6)
