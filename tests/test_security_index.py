"""The index from bulletins against a plain computation on the incidence of each alcaldia."""

import pytest

from zonal.plans import crime_queries as crime


def test_index_blends_volume_and_rate(spark, small):
    rows = crime.reference_hybrid_index(spark, small).collect()
    full = [r for r in rows if r.rate is not None and r.cases is not None]
    assert full

    def scaled(value, values):
        return (value - min(values)) / (max(values) - min(values))

    cases, rates = [float(r.cases) for r in full], [r.rate for r in full]
    for r in full:
        assert r.rate == pytest.approx(100_000 * r.cases / r.population)
        blend = 50 * (scaled(float(r.cases), cases) + scaled(r.rate, rates))
        assert r.insecurity == pytest.approx(blend) and r.safety == pytest.approx(100 - blend)
    ranked = sorted(full, key=lambda r: r.safety_rank)
    assert [r.safety_rank for r in ranked] == list(range(1, len(full) + 1))
    assert all(a.safety >= b.safety and a.safety_class >= b.safety_class for a, b in zip(ranked, ranked[1:]))
