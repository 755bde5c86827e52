import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from zonal.operators.bayes import Prior, fit, predictive, solve, student_t_logpdf, sub_posterior, sufficient_stats


@pytest.fixture
def line(spark):
    return spark.createDataFrame([(1.0, float(x), 2.0 * x + 1.0) for x in range(4)], "intercept double, x double, y double")


def test_worked_example(line):
    post = fit(line, ["intercept", "x"], Prior(scale=1.0))
    assert post.mean == pytest.approx([0.923077, 1.897436], abs=1e-6)
    assert post.bn == pytest.approx(3.358974, abs=1e-6)
    assert post.log_evidence == pytest.approx(-8.562318, abs=1e-6)


def test_intercept_only_evidence(line):
    stats = sufficient_stats(line, ["intercept", "x"])
    post = sub_posterior(["intercept", "x"], stats, ["intercept"], Prior(scale=1.0))
    assert post.log_evidence == pytest.approx(-14.114594, abs=1e-6)


def test_prediction_at_four(spark, line):
    post = fit(line, ["intercept", "x"], Prior(scale=1.0))
    mean, sd = predictive(post, [F.lit(1.0), F.lit(4.0)])
    row = spark.range(1).select(mean.alias("m"), sd.alias("s")).first()
    assert row["m"] == pytest.approx(8.512821, abs=1e-6)
    assert row["s"] == pytest.approx(1.571302, abs=1e-6)


def test_wider_model_matches_numpy(spark):
    rng = np.random.default_rng(3)
    X = np.column_stack([np.ones(200), rng.normal(size=(200, 3))])
    y = X @ np.array([1.0, 0.5, -2.0, 0.25]) + rng.normal(scale=0.3, size=200)
    rows = [tuple(map(float, list(X[i]) + [y[i]])) for i in range(200)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, y double")
    post = fit(df, ["a", "b", "c", "d"])
    ln = 0.001 * np.eye(4) + X.T @ X
    m = np.linalg.solve(ln, X.T @ y)
    assert post.mean == pytest.approx(m, rel=1e-9)
    bn = 1 + (y @ y - m @ ln @ m) / 2
    assert post.bn == pytest.approx(bn, rel=1e-9)


def test_student_t_density_integrates(spark, line):
    post = fit(line, ["intercept", "x"], Prior(scale=1.0))
    grid = spark.range(0, 40001).select((F.col("id") / 1000.0 - 10.0).alias("y"))
    lp = student_t_logpdf(post, F.col("y") + F.lit(9.0), [F.lit(1.0), F.lit(4.0)])
    total = grid.select(F.sum(F.exp(lp) * 0.001)).first()[0]
    assert total == pytest.approx(1.0, abs=2e-3)


def test_no_rows_fails():
    with pytest.raises(ValueError):
        solve(["a"], 0, np.zeros((1, 1)), np.zeros(1), 0.0)
