"""Conjugate Bayesian linear regression from distributed sufficient statistics.

Model (normal-inverse-gamma): ``y ~ N(Xb, s2 I)``, ``b ~ N(0, s2 inv(L0))``,
``s2 ~ InvGamma(a0, b0)``. Everything the posterior needs is ``n``, ``X'X``,
``X'y`` and ``y'y``. Spark computes them in one aggregation pass (partial
sums on every partition, merged into one row), so only a p x p system ever
reaches the driver, whatever the number of rows. Grouped fits aggregate the
same sums per group key, one row per group.

The prior and the terms are this library's own choice; see ``Prior``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Prior:
    """Prior precision ``scale * I`` (or a full matrix) and inverse-gamma shape/rate."""

    scale: float = 0.001
    a0: float = 2.0
    b0: float = 1.0
    precision: tuple[tuple[float, ...], ...] | None = None

    def matrix(self, p: int) -> np.ndarray:
        if self.precision is not None:
            m = np.asarray(self.precision, dtype=float)
            if m.shape != (p, p):
                raise ValueError(f"prior precision must be {p}x{p}")
            return m
        return self.scale * np.eye(p)


@dataclass
class Posterior:
    terms: list[str]
    mean: np.ndarray
    precision: np.ndarray
    an: float
    bn: float
    n: int
    log_evidence: float
    prior: Prior = field(default_factory=Prior)

    @property
    def covariance_unit(self) -> np.ndarray:
        """``inv(Ln)``: the posterior covariance of b per unit of s2."""
        return np.linalg.inv(self.precision)

    def sd(self) -> np.ndarray:
        return np.sqrt(self.bn / (self.an - 1.0) * np.diag(self.covariance_unit))


def is_finite(c: Column) -> Column:
    """Non-null, not NaN and not infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def complete_rows(df: DataFrame, terms: dict[str, Column], target: Column) -> DataFrame:
    """Rows whose target and every term are finite, as columns ``y`` and the terms."""
    out = df.select(target.cast("double").alias("y"), *[c.cast("double").alias(t) for t, c in terms.items()])
    ok = is_finite(F.col("y"))
    for t in terms:
        ok = ok & is_finite(F.col(t))
    return out.filter(ok)


def _gram_aggs(names: list[str]) -> list[Column]:
    aggs = [F.count(F.lit(1)).alias("n"), F.sum(F.col("y") * F.col("y")).alias("yy")]
    for i, a in enumerate(names):
        aggs.append(F.sum(F.col(a) * F.col("y")).alias(f"xy_{i}"))
        for j in range(i, len(names)):
            aggs.append(F.sum(F.col(a) * F.col(names[j])).alias(f"xx_{i}_{j}"))
    return aggs


def _unpack(row, p: int) -> tuple[int, np.ndarray, np.ndarray, float]:
    n = int(row["n"] or 0)
    xx = np.zeros((p, p))
    xy = np.zeros(p)
    for i in range(p):
        xy[i] = row[f"xy_{i}"] or 0.0
        for j in range(i, p):
            xx[i, j] = xx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    return n, xx, xy, float(row["yy"] or 0.0)


def sufficient_stats(rows: DataFrame, terms: list[str], by: list[str] | None = None):
    """``(n, X'X, X'y, y'y)`` of ``rows`` (columns ``y`` plus the terms).

    With ``by``, a dict from group key tuple to the statistics; the groups
    are the distinct key values, so the driver receives one small row each.
    """
    if by:
        out = {}
        for row in rows.groupBy(*by).agg(*_gram_aggs(terms)).collect():
            out[tuple(row[c] for c in by)] = _unpack(row, len(terms))
        return out
    return _unpack(rows.agg(*_gram_aggs(terms)).first(), len(terms))


def solve(
    terms: list[str], n: int, xx: np.ndarray, xy: np.ndarray, yy: float, prior: Prior = Prior()
) -> Posterior:
    """Posterior from sufficient statistics (Cholesky solves, no explicit inverse)."""
    if n <= 0:
        raise ValueError("cannot fit a model on no rows")
    p = len(terms)
    l0 = prior.matrix(p)
    ln = l0 + xx
    chol = np.linalg.cholesky(ln)
    m = np.linalg.solve(chol.T, np.linalg.solve(chol, xy))
    an = prior.a0 + n / 2.0
    bn = prior.b0 + (yy - float(m @ ln @ m)) / 2.0
    logdet_ln = 2.0 * float(np.sum(np.log(np.diag(chol))))
    logdet_l0 = float(np.linalg.slogdet(l0)[1])
    log_ev = (
        -(n / 2.0) * math.log(2 * math.pi)
        + (logdet_l0 - logdet_ln) / 2.0
        + prior.a0 * math.log(prior.b0)
        - an * math.log(bn)
        + math.lgamma(an)
        - math.lgamma(prior.a0)
    )
    return Posterior(terms, m, ln, an, bn, n, log_ev, prior)


def fit(rows: DataFrame, terms: list[str], prior: Prior = Prior()) -> Posterior:
    """Fit on complete rows (``y`` plus ``terms``) in one aggregation pass."""
    n, xx, xy, yy = sufficient_stats(rows, terms)
    return solve(terms, n, xx, xy, yy, prior)


def sub_posterior(
    terms: list[str], stats: tuple[int, np.ndarray, np.ndarray, float], keep: list[str], prior: Prior
) -> Posterior:
    """Fit a sub-model from the statistics of a wider one (no new pass over the data)."""
    n, xx, xy, yy = stats
    idx = [terms.index(t) for t in keep]
    return solve(keep, n, xx[np.ix_(idx, idx)], xy[idx], yy, prior)


def linear_form(coef: np.ndarray, cols: list[Column]) -> Column:
    """``sum_j coef_j * col_j`` as one Spark expression with literal coefficients."""
    out = F.lit(0.0)
    for c, col in zip(coef, cols):
        out = out + F.lit(float(c)) * col
    return out


def quadratic_form(mat: np.ndarray, cols: list[Column]) -> Column:
    """``x' M x`` for symmetric ``M`` as one Spark expression."""
    out = F.lit(0.0)
    p = len(cols)
    for i in range(p):
        out = out + F.lit(float(mat[i, i])) * cols[i] * cols[i]
        for j in range(i + 1, p):
            out = out + F.lit(float(2.0 * mat[i, j])) * cols[i] * cols[j]
    return out


def predictive(post: Posterior, cols: list[Column]) -> tuple[Column, Column]:
    """Predictive mean ``x'm`` and sd ``sqrt(bn/(an-1) (1 + x' inv(Ln) x))``."""
    mean = linear_form(post.mean, cols)
    var = F.lit(post.bn / (post.an - 1.0)) * (F.lit(1.0) + quadratic_form(post.covariance_unit, cols))
    return mean, F.sqrt(var)


def student_t_logpdf(post: Posterior, y: Column, cols: list[Column]) -> Column:
    """Log density of ``y`` under the Student-t predictive (2 an degrees of freedom)."""
    nu = 2.0 * post.an
    loc = linear_form(post.mean, cols)
    scale2 = F.lit(post.bn / post.an) * (F.lit(1.0) + quadratic_form(post.covariance_unit, cols))
    const = math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2) - 0.5 * math.log(nu * math.pi)
    r = y - loc
    return (
        F.lit(const)
        - 0.5 * F.log(scale2)
        - F.lit((nu + 1) / 2) * F.log(F.lit(1.0) + r * r / (F.lit(nu) * scale2))
    )


def summary_rows(post: Posterior) -> list[tuple]:
    """One tuple per term: term, mean, sd, n, an, bn, log_evidence."""
    sd = post.sd()
    return [
        (t, float(post.mean[i]), float(sd[i]), int(post.n), float(post.an), float(post.bn), float(post.log_evidence))
        for i, t in enumerate(post.terms)
    ]


SUMMARY_SCHEMA = (
    "term string, mean double, sd double, n bigint, an double, bn double, log_evidence double"
)
