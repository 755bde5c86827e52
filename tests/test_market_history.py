"""Offers and listings over time, against plain loops over the same rows."""

import math

import numpy as np
import pytest

from zonal.operators.bayes import Prior
from zonal.plans import listing_queries as listing
from zonal.plans import market_queries as market
from zonal.plans import model_queries as model
from zonal.plans.study import Study


@pytest.mark.parametrize("name", ["small", "odd"])
def test_offers_know_only_what_had_arrived(spark, request, name):
    folder = request.getfixturevalue(name)
    s = Study(spark, folder)
    arrived = {(r.listing_id, r.scrape_id): r.ingested_at for r in s.scraped.collect()}
    rows = {}
    for r in s.place_alcaldia(listing.priced_snapshots(s).filter("price > 0")).collect():
        rows.setdefault(r.zone_id, []).append((r.scrape_id, arrived[r.listing_id, r.scrape_id], float(r.price)))
    found = market.offer_nightly_level(spark, folder).collect()
    assert len(found) == s.offers_clean.count()
    for r in found:
        known = [q for q in rows.get(r.alcaldia_id, []) if q[1] <= r.published_at]
        last = max((q[0] for q in known), default=None)
        prices = [q[2] for q in known if q[0] == last]
        assert (r.scrape_id, r.n_known) == (last, len(prices))
        assert r.price_level == (pytest.approx(math.exp(sum(map(math.log, prices)) / len(prices))) if prices else None)
    assert any(r.n_known for r in found)


@pytest.mark.parametrize("name", ["small", "odd"])
def test_spells_and_crimes_meanwhile(spark, request, name):
    folder = request.getfixturevalue(name)
    s = Study(spark, folder)
    seen, times = {}, {}
    for r in s.scraped.collect():
        seen.setdefault(r.listing_id, set()).add(r.scrape_id)
        times[r.scrape_id] = min(r.scraped_at, times.get(r.scrape_id, r.scraped_at))
    order = sorted(times)
    places = {r.listing_id: r.colonia_id for r in s.place_colonia(s.merged).collect()}
    crimes = {}
    for r in s.reports_in().filter("colonia_id is not null").collect():
        crimes.setdefault(r.colonia_id, []).append(r.occurred_at)
    wanted = {}
    for i, scrapes in seen.items():
        run = []
        for k, scrape in enumerate(order):
            if scrape in scrapes:
                run.append(scrape)
            if run and (scrape not in scrapes or k + 1 == len(order)):
                start, end = times[run[0]], None if scrape in scrapes else times[scrape]
                near = [t for t in crimes.get(places[i], []) if start <= t and (end is None or t < end)]
                days = end and pytest.approx((end - start).total_seconds() / 86400)
                wanted[i, run[0]] = (run[-1], len(run), start, end, days, places[i], None if places[i] is None else len(near))
                run = []
    found = market.listing_time_on_market(spark, folder).collect()
    assert {(r.listing_id, r.first_scrape_id): tuple(r)[2:] for r in found} == wanted and len(found) == len(wanted)


def test_extreme_values_weigh_less(spark, small):
    rows = spark.createDataFrame([(y, 1.0, float(x)) for x, y in enumerate([1.0, 3.0, 5.0, 20.0])], "y double, one double, x double")
    post = model.robust_fit(rows, ["one", "x"], Prior(scale=1.0))
    assert [*post.mean, math.sqrt(post.bn / post.an)] == pytest.approx([0.845876, 2.154326, 1.506681], abs=1e-6)
    with pytest.raises(ValueError):
        model.robust_fit(rows.limit(0), ["one", "x"])


def test_robust_price_model_equals_numpy(spark, small):
    s = Study(spark, small)
    rows = model.design(s.enriched.filter("colonia_id is not null"), model.PRICE_TERMS).toPandas().to_numpy(float)
    y, x, w = rows[:, 0], rows[:, 1:], np.ones(len(rows))
    for _ in range(200):
        precision = 0.001 * np.eye(x.shape[1]) + (x * w[:, None]).T @ x
        m = np.linalg.solve(precision, x.T @ (w * y))
        s2 = (1 + (w @ y**2 - m @ precision @ m) / 2) / (2 + len(y) / 2)
        w = 5 / (4 + (y - x @ m) ** 2 / s2)
    found = model.robust_price_model(spark, small).collect()
    assert [r.mean for r in found] == pytest.approx(list(m), abs=1e-5)
    assert found[0].n == len(y) and found[0].scale == pytest.approx(math.sqrt(s2), abs=1e-6)
