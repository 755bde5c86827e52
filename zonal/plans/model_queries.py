"""Bayesian price models: ``(spark, folder) -> DataFrame``.

All fits read the data in one Spark aggregation pass that yields the
sufficient statistics (``n``, ``X'X``, ``X'y``, ``y'y``), per group where
needed; the driver then solves p x p systems. Per-row outputs (predictions,
residuals, held-out scores) are Spark expressions with the fitted
coefficients as literals, so they run as narrow, whole-stage-compiled
projections with no shuffle.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.operators.bayes import (
    SUMMARY_SCHEMA,
    Posterior,
    Prior,
    fit,
    is_finite,
    linear_form,
    predictive,
    solve,
    student_t_logpdf,
    sub_posterior,
    sufficient_stats,
    summary_rows,
)
from zonal.plans.publish import output_root, publish
from zonal.plans.study import Study

ENTIRE, HOTEL, SHARED = "Entire home/apt", "Hotel room", "Shared room"
PRICE_TERMS = ["intercept", "rooms", "entire", "hotel", "shared", "ln_cost", "insecurity"]
BASIC_TERMS = ["intercept", "rooms", "entire"]
SPECS = {
    "rooms": ["intercept", "rooms"],
    "type": ["intercept", "rooms", "entire", "hotel", "shared"],
    "cost": ["intercept", "rooms", "entire", "hotel", "shared", "ln_cost"],
    "safety": ["intercept", "rooms", "entire", "hotel", "shared", "insecurity"],
    "full": PRICE_TERMS,
}


def _is(room_type: str) -> Column:
    return F.coalesce(F.col("room_type") == room_type, F.lit(False)).cast("double")


def term_columns() -> dict[str, Column]:
    """Model terms built from an enriched listing row.

    ``ln_cost`` is the log of the colonia's average housing cost and
    ``insecurity`` is the colonia's score divided by 100.
    """
    return {
        "intercept": F.lit(1.0),
        "rooms": F.col("rooms").cast("double"),
        "entire": _is(ENTIRE),
        "hotel": _is(HOTEL),
        "shared": _is(SHARED),
        "ln_cost": F.when(F.col("avg_cost") > 0, F.log(F.col("avg_cost"))),
        "insecurity": F.col("insecurity") / 100.0,
    }


def design(df: DataFrame, terms: list[str], keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns, ``y = ln(price)`` and the terms, only rows complete in all of them."""
    cols = term_columns()
    y = F.when(F.col("price") > 0, F.log(F.col("price")))
    out = df.select(*(keep or []), y.alias("y"), *[cols[t].alias(t) for t in terms])
    ok = is_finite(F.col("y"))
    for t in terms:
        ok = ok & is_finite(F.col(t))
    return out.filter(ok)


def price_model_rows(s: Study, keep: list[str] | None = None) -> DataFrame:
    """Rows of the full price model: placed current listings less per-alcaldia outliers."""
    return design(s.model_rows, PRICE_TERMS, keep)


def price_posterior(s: Study, prior: Prior = Prior()) -> Posterior:
    return fit(price_model_rows(s), PRICE_TERMS, prior)


def _summary(spark: SparkSession, post: Posterior) -> DataFrame:
    return spark.createDataFrame(summary_rows(post), SUMMARY_SCHEMA)


def bayes_fit(spark: SparkSession, folder: str, prior: Prior = Prior()) -> DataFrame:
    """Posterior per term of log price on rooms and entire-home status."""
    s = Study(spark, folder)
    rows = design(s.placed_listings.filter((F.col("price") > 0) & F.col("rooms").isNotNull()), BASIC_TERMS)
    return _summary(spark, fit(rows, BASIC_TERMS, prior))


def posterior_table(s: Study, prior: Prior = Prior()) -> DataFrame:
    """Posterior summary per term of the full price model."""
    return _summary(s.spark, price_posterior(s, prior))


def prior_table(spark: SparkSession, prior: Prior = Prior()) -> DataFrame:
    """The prior of a price model as one row, to be written beside its posterior."""
    return spark.createDataFrame([(prior.scale, prior.a0, prior.b0)], "precision_scale double, a0 double, b0 double")


def price_model_job(spark: SparkSession, folder: str, prior: Prior = Prior()) -> DataFrame:
    """Full log-price model posterior per term, committed with the prior that produced it."""
    s = Study(spark, folder)
    root = output_root(spark, "price_model")
    publish(prior_table(spark, prior), f"{root}/prior")
    return publish(posterior_table(s, prior), f"{root}/posterior")


def robust_fit(rows: DataFrame, terms: list[str], prior: Prior = Prior(), nu: float = 4.0) -> Posterior:
    """Fit with Student t errors of ``nu`` degrees of freedom instead of normal ones.

    Rows far from the fit weigh less; fit and weights are repeated until no
    coefficient moves by more than 1e-8. Each repetition is one aggregation.
    """
    columns, weight, last = ["y", *terms], F.lit(1.0), None
    while True:
        weighted = rows.select(*[(F.sqrt(weight) * F.col(c)).alias(c) for c in columns])
        post = fit(weighted, terms, prior)
        if last is not None and np.abs(post.mean - last).max() <= 1e-8:
            return post
        last = post.mean
        error = F.col("y") - linear_form(post.mean, [F.col(t) for t in terms])
        weight = (nu + 1) / (nu + error * error / (post.bn / post.an))


def robust_price_model(spark: SparkSession, folder: str, prior: Prior = Prior()) -> DataFrame:
    """The price model with heavy-tailed errors, over all placed listings, extreme prices included."""
    s = Study(spark, folder)
    rows = s.stored(design(s.enriched.filter(F.col("colonia_id").isNotNull()), PRICE_TERMS))
    post = robust_fit(rows, PRICE_TERMS, prior)
    scale = math.sqrt(post.bn / post.an)
    found = [(t, float(m), float(sd), post.n, scale) for t, m, sd in zip(post.terms, post.mean, post.sd())]
    return spark.createDataFrame(found, "term string, mean double, sd double, n long, scale double")


def predictions(s: Study, post: Posterior) -> DataFrame:
    """Every enriched listing with predictive mean, sd and residual (null if inputs are incomplete)."""
    cols = term_columns()
    x = [cols[t] for t in post.terms]
    y = F.when(F.col("price") > 0, F.log(F.col("price")))
    ok = is_finite(y)
    for c in x:
        ok = ok & is_finite(c)
    mean, sd = predictive(post, x)
    return s.enriched.select(
        "listing_id", "colonia_id", "price",
        F.when(ok, mean).alias("pred_mean"),
        F.when(ok, sd).alias("pred_sd"),
        F.when(ok, y - mean).alias("residual"),
    )


def bayes_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Predictive mean, sd and residual of log price for every enriched listing."""
    s = Study(spark, folder)
    return predictions(s, price_posterior(s)).select("listing_id", "pred_mean", "pred_sd", "residual")


def price_anomalies(spark: SparkSession, folder: str, k: float = 3.0) -> DataFrame:
    """Listings whose log price lies more than ``k`` predictive sds from the model's mean."""
    s = Study(spark, folder)
    rows = predictions(s, price_posterior(s))
    return rows.filter(F.col("residual").isNotNull() & (F.abs("residual") > k * F.col("pred_sd"))).select(
        "listing_id", "colonia_id", "price", "pred_mean", "pred_sd", "residual",
        (F.col("residual") / F.col("pred_sd")).alias("z"),
    )


def residual_by_colonia(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and sample sd of the model residual per colonia."""
    s = Study(spark, folder)
    rows = predictions(s, price_posterior(s)).filter(
        F.col("residual").isNotNull() & F.col("colonia_id").isNotNull()
    )
    return rows.groupBy("colonia_id").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.avg("residual").alias("mean_residual"),
        F.stddev_samp("residual").alias("sd_residual"),
    )


def bayes_compare(spark: SparkSession, folder: str, prior: Prior = Prior()) -> DataFrame:
    """Log evidence and posterior probability of candidate term sets (equal prior odds).

    One pass gives the statistics of the full model; every candidate is a
    sub-matrix of them, fitted on the same complete rows.
    """
    s = Study(spark, folder)
    stats = sufficient_stats(price_model_rows(s), PRICE_TERMS)
    posts = {name: sub_posterior(PRICE_TERMS, stats, terms, prior) for name, terms in SPECS.items()}
    le = np.array([p.log_evidence for p in posts.values()])
    w = np.exp(le - le.max())
    prob = w / w.sum()
    rows = [
        (name, len(p.terms), int(p.n), float(p.log_evidence), float(prob[i]))
        for i, (name, p) in enumerate(posts.items())
    ]
    return spark.createDataFrame(
        rows, "spec string, n_terms int, n bigint, log_evidence double, post_prob double"
    )


def bayes_by_alcaldia(spark: SparkSession, folder: str, prior: Prior = Prior()) -> DataFrame:
    """Separate log-price fits (intercept, rooms, entire) for every alcaldia.

    One grouped aggregation gives each alcaldia's statistics; the driver
    solves one 3 x 3 system per alcaldia.
    """
    s = Study(spark, folder)
    rows = design(
        s.placed_listings.filter(F.col("alcaldia_id").isNotNull() & (F.col("price") > 0) & F.col("rooms").isNotNull()),
        BASIC_TERMS,
        ["alcaldia_id"],
    )
    out = []
    for (alcaldia_id,), st in sorted(sufficient_stats(rows, BASIC_TERMS, ["alcaldia_id"]).items()):
        post = solve(BASIC_TERMS, *st, prior)
        for term, mean, sd, n, _, _, le in summary_rows(post):
            out.append((int(alcaldia_id), term, mean, sd, n, le))
    return spark.createDataFrame(
        out, "alcaldia_id bigint, term string, mean double, sd double, n bigint, log_evidence double"
    )


def bayes_kfold_score(spark: SparkSession, folder: str, folds: int = 5, prior: Prior = Prior()) -> DataFrame:
    """Held-out log predictive density and RMSE of the price model, fold = listing_id mod 5.

    One grouped pass gives per-fold statistics; each training set is the
    total minus its fold. Scoring is one projection that picks the fold's
    coefficients by ``fold``.
    """
    s = Study(spark, folder)
    rows = price_model_rows(s, ["listing_id"]).withColumn("fold", F.pmod(F.col("listing_id"), F.lit(folds)).cast("int"))
    per_fold = sufficient_stats(rows, PRICE_TERMS, ["fold"])
    n_all = sum(st[0] for st in per_fold.values())
    tot = [sum(st[i] for st in per_fold.values()) for i in range(4)]
    p = len(PRICE_TERMS)
    # One parameter row per fold (at most ``folds`` rows of p*p numbers), joined
    # by fold: the scoring formula is written once over columns, not once per fold.
    params = []
    for (fold,), st in per_fold.items():
        train = [tot[i] - st[i] for i in range(4)]
        if train[0] <= 0:
            continue
        post = solve(PRICE_TERMS, *train, prior)
        nu = 2.0 * post.an
        const = math.lgamma((nu + 1) / 2) - math.lgamma(nu / 2) - 0.5 * math.log(nu * math.pi)
        cov = post.covariance_unit
        quad = [float(cov[i, j] * (1.0 if i == j else 2.0)) for i in range(p) for j in range(i, p)]
        params.append((int(fold), nu, float(post.bn / post.an), const, *map(float, post.mean), *quad))
    if not params:
        return spark.createDataFrame([], "fold int, n_train bigint, n_test bigint, mean_log_pred double, rmse double")
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    schema = ", ".join(
        ["fold int", "nu double", "scale double", "const double"]
        + [f"m{j} double" for j in range(p)]
        + [f"q{i}_{j} double" for i, j in pairs]
    )
    coef = F.broadcast(spark.createDataFrame(params, schema))
    x = [F.col(t) for t in PRICE_TERMS]
    loc = sum((F.col(f"m{j}") * x[j] for j in range(p)), F.lit(0.0))
    quad = sum((F.col(f"q{i}_{j}") * x[i] * x[j] for i, j in pairs), F.lit(0.0))
    scale2 = F.col("scale") * (F.lit(1.0) + quad)
    r = F.col("y") - loc
    lp = (
        F.col("const") - 0.5 * F.log(scale2)
        - (F.col("nu") + 1) / 2 * F.log(F.lit(1.0) + r * r / (F.col("nu") * scale2))
    )
    scored = rows.join(coef, "fold").select("fold", lp.alias("lp"), r.alias("r"))
    return scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg("lp").alias("mean_log_pred"),
        F.sqrt(F.avg(F.col("r") * F.col("r"))).alias("rmse"),
    ).select("fold", (F.lit(n_all) - F.col("n_test")).cast("long").alias("n_train"), "n_test", "mean_log_pred", "rmse")


HIER_TERMS = ["intercept", "rooms", "entire", "hotel", "shared"]


def hierarchical_price_model(
    spark: SparkSession, folder: str, draws: int = 2000, burn: int = 500, seed: int = 7,
    a0: float = 2.0, b0: float = 1.0, beta_precision: float = 0.001,
) -> DataFrame:
    """Log-price model with colonia and alcaldia random intercepts, by Gibbs sampling.

    ``y = x'b + u[colonia] + v[alcaldia] + e`` with ``e ~ N(0, s2)``,
    ``u ~ N(0, tc2)``, ``v ~ N(0, ta2)``, ``b ~ N(0, I/beta_precision)`` and
    inverse-gamma(a0, b0) priors on the three variances. Every conditional
    needs only per-colonia sums (``n``, ``sum y``, ``sum x``) and the global
    Gram matrix, which one grouped Spark aggregation produces; the sampler
    then runs on those zone-level statistics, whose size is fixed by the
    zone layer. Returns posterior mean, sd and 5%/95% quantiles of every
    fixed effect, variance and random intercept.
    """
    s = Study(spark, folder)
    rows = design(s.model_rows, HIER_TERMS, ["colonia_id", "alcaldia_id"])
    p = len(HIER_TERMS)
    aggs = [F.count(F.lit(1)).alias("n"), F.sum("y").alias("sy"), F.sum(F.col("y") * F.col("y")).alias("yy")]
    aggs += [F.sum(t).alias(f"sx_{i}") for i, t in enumerate(HIER_TERMS)]
    aggs += [F.sum(F.col(a) * F.col("y")).alias(f"xy_{i}") for i, a in enumerate(HIER_TERMS)]
    aggs += [F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}") for i, a in enumerate(HIER_TERMS) for j, b in enumerate(HIER_TERMS) if j >= i]
    groups = rows.groupBy("colonia_id", "alcaldia_id").agg(*aggs).orderBy("colonia_id").collect()
    if not groups:
        raise ValueError("cannot fit a model on no rows")
    col_ids = np.array([g["colonia_id"] for g in groups])
    alc_ids_raw = np.array([g["alcaldia_id"] for g in groups])
    alc_ids, alc_of = np.unique(alc_ids_raw, return_inverse=True)
    nc = np.array([g["n"] for g in groups], dtype=float)
    sy = np.array([g["sy"] for g in groups])
    sx = np.array([[g[f"sx_{i}"] for i in range(p)] for g in groups])
    yy = float(sum(g["yy"] for g in groups))
    xy = np.array([sum(g[f"xy_{i}"] for g in groups) for i in range(p)])
    xx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xx[i, j] = xx[j, i] = sum(g[f"xx_{i}_{j}"] for g in groups)
    n = nc.sum()
    C, A = len(col_ids), len(alc_ids)
    na = np.bincount(alc_of, weights=nc, minlength=A)

    rng = np.random.default_rng(seed)
    beta = np.linalg.solve(xx + beta_precision * np.eye(p), xy)
    u, v = np.zeros(C), np.zeros(A)
    s2, tc2, ta2 = 1.0, 1.0, 1.0
    keep = {"beta": [], "u": [], "v": [], "var": []}
    for it in range(draws):
        o = u + v[alc_of]
        prec = xx / s2 + beta_precision * np.eye(p)
        chol = np.linalg.cholesky(prec)
        rhs = (xy - sx.T @ o) / s2
        mean = np.linalg.solve(chol.T, np.linalg.solve(chol, rhs))
        beta = mean + np.linalg.solve(chol.T, rng.standard_normal(p))
        fit_c = sy - sx @ beta
        pu = nc / s2 + 1.0 / tc2
        u = (fit_c - nc * v[alc_of]) / s2 / pu + rng.standard_normal(C) / np.sqrt(pu)
        ra = np.bincount(alc_of, weights=fit_c - nc * u, minlength=A)
        pv = na / s2 + 1.0 / ta2
        v = ra / s2 / pv + rng.standard_normal(A) / np.sqrt(pv)
        o = u + v[alc_of]
        sse = yy - 2 * beta @ xy + beta @ xx @ beta - 2 * np.sum(o * fit_c) + np.sum(nc * o * o)
        s2 = 1.0 / rng.gamma(a0 + n / 2.0, 1.0 / (b0 + max(sse, 0.0) / 2.0))
        tc2 = 1.0 / rng.gamma(a0 + C / 2.0, 1.0 / (b0 + np.sum(u * u) / 2.0))
        ta2 = 1.0 / rng.gamma(a0 + A / 2.0, 1.0 / (b0 + np.sum(v * v) / 2.0))
        if it >= burn:
            keep["beta"].append(beta.copy())
            keep["u"].append(u.copy())
            keep["v"].append(v.copy())
            keep["var"].append([s2, tc2, ta2])

    def summarise(kind: str, names, ids, draws_arr):
        d = np.asarray(draws_arr)
        q05, q95 = np.quantile(d, 0.05, axis=0), np.quantile(d, 0.95, axis=0)
        return [
            (kind, names[k], None if ids is None else int(ids[k]), float(d[:, k].mean()), float(d[:, k].std(ddof=1)),
             float(q05[k]), float(q95[k]), int(d.shape[0]), int(n))
            for k in range(d.shape[1])
        ]

    out = summarise("fixed", HIER_TERMS, None, keep["beta"])
    out += summarise("variance", ["sigma2", "tau2_colonia", "tau2_alcaldia"], None, keep["var"])
    out += summarise("colonia", ["intercept"] * C, col_ids, keep["u"])
    out += summarise("alcaldia", ["intercept"] * A, alc_ids, keep["v"])
    return spark.createDataFrame(
        out,
        "kind string, term string, zone_id bigint, mean double, sd double, p05 double, p95 double, n_draws bigint, n bigint",
    )
