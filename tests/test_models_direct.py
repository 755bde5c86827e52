"""The price models against a direct NumPy computation on the collected rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from zonal.operators.bayes import Prior, solve
from zonal.plans import listing_queries as listing
from zonal.plans import model_queries as model
from zonal.plans.study import Study

ENTIRE, HOTEL, SHARED = "Entire home/apt", "Hotel room", "Shared room"


def _posterior(x, y, prior=0.001, a0=2.0, b0=1.0):
    n, p = x.shape
    ln = prior * np.eye(p) + x.T @ x
    m = np.linalg.solve(ln, x.T @ y)
    an = a0 + n / 2.0
    bn = b0 + (y @ y - m @ ln @ m) / 2.0
    sd = np.sqrt(bn / (an - 1.0) * np.diag(np.linalg.inv(ln)))
    le = (
        -(n / 2.0) * math.log(2 * math.pi)
        + (p * math.log(prior) - np.linalg.slogdet(ln)[1]) / 2.0
        + a0 * math.log(b0) - an * math.log(bn) + math.lgamma(an) - math.lgamma(a0)
    )
    return m, sd, an, bn, le, ln


@pytest.fixture(scope="module")
def larger(data_root):
    """Tables with enough complete rows for the whole price model."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def enriched(spark, small):
    return [r.asDict() for r in listing.enrich_listings(spark, small).collect()]


def _basic(rows):
    rows = [r for r in rows if r["price"] is not None and r["price"] > 0 and r["rooms"] is not None]
    x = np.array([[1.0, r["rooms"], 1.0 if r["room_type"] == ENTIRE else 0.0] for r in rows])
    y = np.log(np.array([r["price"] for r in rows]))
    return x, y


def test_bayes_fit(spark, small, enriched):
    x, y = _basic(enriched)
    m, sd, an, bn, le, _ = _posterior(x, y)
    got = {r["term"]: r for r in model.bayes_fit(spark, small).collect()}
    for i, term in enumerate(["intercept", "rooms", "entire"]):
        assert got[term]["mean"] == pytest.approx(m[i], rel=1e-7, abs=1e-9)
        assert got[term]["sd"] == pytest.approx(sd[i], rel=1e-7)
        assert got[term]["n"] == len(y)
        assert got[term]["bn"] == pytest.approx(bn, rel=1e-9)
        assert got[term]["log_evidence"] == pytest.approx(le, rel=1e-9)


def test_bayes_by_alcaldia(spark, small, enriched):
    got = {(r["alcaldia_id"], r["term"]): r for r in model.bayes_by_alcaldia(spark, small).collect()}
    alcaldias = {r["alcaldia_id"] for r in enriched if r["alcaldia_id"] is not None}
    for a in alcaldias:
        x, y = _basic([r for r in enriched if r["alcaldia_id"] == a])
        if len(y) == 0:
            continue
        m, sd, _, _, le, _ = _posterior(x, y)
        for i, term in enumerate(["intercept", "rooms", "entire"]):
            assert got[(a, term)]["mean"] == pytest.approx(m[i], rel=1e-6, abs=1e-9)
            assert got[(a, term)]["log_evidence"] == pytest.approx(le, rel=1e-9)


def _model_rows(rows):
    placed = [r for r in rows if r["colonia_id"] is not None]
    keep = []
    for a in {r["alcaldia_id"] for r in placed}:
        group = [r for r in placed if r["alcaldia_id"] == a]
        q1, q3 = np.percentile([r["price"] for r in group], [25, 75])
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        keep += [r for r in group if lo <= r["price"] <= hi]
    out = []
    for r in keep:
        vals = [r["price"], r["rooms"], r["avg_cost"], r["insecurity"]]
        if any(v is None for v in vals) or r["avg_cost"] <= 0 or r["price"] <= 0:
            continue
        t = r["room_type"]
        out.append((
            math.log(r["price"]),
            [1.0, float(r["rooms"]), float(t == ENTIRE), float(t == HOTEL), float(t == SHARED),
             math.log(r["avg_cost"]), r["insecurity"] / 100.0],
        ))
    y = np.array([o[0] for o in out])
    x = np.array([o[1] for o in out])
    return x, y


def test_price_model_and_predictions(spark, larger):
    enriched = [r.asDict() for r in listing.enrich_listings(spark, larger).collect()]
    x, y = _model_rows(enriched)
    m, sd, an, bn, le, ln = _posterior(x, y)
    terms = ["intercept", "rooms", "entire", "hotel", "shared", "ln_cost", "insecurity"]
    got = {r["term"]: r for r in model.price_model_job(spark, larger).collect()}
    assert len(y) and len(got) == len(terms)
    for i, term in enumerate(terms):
        row = got[term]
        assert row["mean"] == pytest.approx(m[i], rel=1e-6, abs=1e-8)
        assert row["n"] == len(y)
        assert row["log_evidence"] == pytest.approx(le, rel=1e-9)
    cov = np.linalg.inv(ln)
    preds = {r["listing_id"]: r for r in model.bayes_predict(spark, larger).collect()}
    for r in enriched:
        p = preds[r["listing_id"]]
        vals = [r["price"], r["rooms"], r["avg_cost"], r["insecurity"]]
        if any(v is None for v in vals) or r["avg_cost"] <= 0 or r["price"] <= 0:
            assert p["pred_mean"] is None
            continue
        t = r["room_type"]
        xv = np.array([1.0, r["rooms"], t == ENTIRE, t == HOTEL, t == SHARED,
                       math.log(r["avg_cost"]), r["insecurity"] / 100.0], dtype=float)
        assert p["pred_mean"] == pytest.approx(xv @ m, rel=1e-7, abs=1e-9)
        assert p["pred_sd"] == pytest.approx(math.sqrt(bn / (an - 1) * (1 + xv @ cov @ xv)), rel=1e-7)
        assert p["residual"] == pytest.approx(math.log(r["price"]) - xv @ m, rel=1e-6, abs=1e-9)


def test_comparison_of_predictor_sets(spark, larger):
    rows = model.price_model_rows(Study(spark, larger)).toPandas()
    found = {r.spec: r for r in model.bayes_compare(spark, larger).collect()}
    evidence = {name: _posterior(rows[terms].to_numpy(float), rows["y"].to_numpy(float))[4] for name, terms in model.SPECS.items()}
    total = sum(math.exp(e - max(evidence.values())) for e in evidence.values())
    assert len(rows) and {*found} == {*evidence}
    for name, r in found.items():
        assert (r.n_terms, r.n) == (len(model.SPECS[name]), len(rows))
        assert r.log_evidence == pytest.approx(evidence[name], rel=1e-6)
        assert r.post_prob == pytest.approx(math.exp(evidence[name] - max(evidence.values())) / total, abs=1e-6)


def test_evidence_of_a_small_example():
    x, y = np.array([[1.0, 0], [1, 1], [1, 2], [1, 3]]), np.array([1.0, 3, 5, 7])
    for columns, wanted in ((2, -8.562318), (1, -14.114594)):
        own, terms = x[:, :columns], ["one", "x"][:columns]
        assert solve(terms, 4, own.T @ own, own.T @ y, y @ y, Prior(scale=1.0)).log_evidence == pytest.approx(wanted, abs=1e-6)


def test_held_out_score(spark, larger):
    rows = model.price_model_rows(Study(spark, larger), ["listing_id"]).toPandas()
    x, y = rows[model.PRICE_TERMS].to_numpy(float), rows["y"].to_numpy(float)
    fold = rows["listing_id"].to_numpy() % 5
    found = {r.fold: r for r in model.bayes_kfold_score(spark, larger).collect()}
    assert len(found) > 1 and {*found} == {*fold}
    for f, r in found.items():
        test = fold == f
        m, _, an, bn, _, ln = _posterior(x[~test], y[~test])
        error, nu = y[test] - x[test] @ m, 2 * an
        scale = bn / an * (1 + np.einsum("ij,jk,ik->i", x[test], np.linalg.inv(ln), x[test]))
        density = math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2) - np.log(nu * math.pi * scale) / 2
        density -= (nu + 1) / 2 * np.log1p(error**2 / scale / nu)
        assert (r.n_train, r.n_test) == ((~test).sum(), test.sum())
        assert r.mean_log_pred == pytest.approx(density.mean(), rel=1e-6)
        assert r.rmse == pytest.approx(math.sqrt((error**2).mean()), rel=1e-6)


def test_anomalies_and_residuals_of_colonias(spark, larger):
    scored = [r for r in model.bayes_predict(spark, larger).collect() if r.residual is not None]
    far = {r.listing_id: r.residual / r.pred_sd for r in scored if abs(r.residual) > 0.5 * r.pred_sd}
    found = {r.listing_id: r.z for r in model.price_anomalies(spark, larger, k=0.5).collect()}
    assert far and found == pytest.approx(far)
    colonia = {r.listing_id: r.colonia_id for r in listing.enrich_listings(spark, larger).collect()}
    groups = {}
    for r in scored:
        groups.setdefault(colonia[r.listing_id], []).append(r.residual)
    groups.pop(None, None)
    rows = {r.colonia_id: r for r in model.residual_by_colonia(spark, larger).collect()}
    assert {*rows} == {*groups}
    for zone, values in groups.items():
        assert rows[zone].n_listings == len(values)
        assert rows[zone].mean_residual == pytest.approx(np.mean(values), abs=1e-9)
        spread = np.std(values, ddof=1) if len(values) > 1 else None
        assert rows[zone].sd_residual == (spread and pytest.approx(spread, abs=1e-9))
