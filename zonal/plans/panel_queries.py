"""Colonias over time: short-term rentals, housing cost and crime side by side.

Each takes ``(spark, folder)``, with the input tables in ``folder``, and
returns a DataFrame.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.text import parse_price
from zonal.operators.bayes import linear_form, sufficient_stats
from zonal.operators.listings import latest_scrape, merge_listings, scrape_snapshots
from zonal.operators.stats import exact_median
from zonal.plans.publish import output_root, publish
from zonal.plans.study import Study

FIRST_MONTH, LAST_MONTH = "2023-01-01", "2024-12-01"
DRIVERS = ["ln_listings", "ln_price", "ln_cases"]


def _month(at: str) -> Column:
    return F.to_date(F.date_trunc("month", at))


def monthly_panel(s: Study) -> DataFrame:
    """One row per colonia and month, with or without data.

    The scrape history is reduced to one slim row per listing and scrape and
    stored; both the monthly prices and every listing's place come from it.
    """
    columns = ["scraped_at", "ingested_at", "price_raw", "room_type", "rooms", "lon", "lat"]
    snapshots = s.stored(scrape_snapshots(s.scraped, columns))
    latest = latest_scrape(snapshots, ["price_raw", "room_type", "rooms", "lon", "lat"])
    places = s.place_colonia(merge_listings(s.listings, latest)).select("listing_id", "colonia_id")
    priced = snapshots.withColumn("price", parse_price("price_raw")).filter(F.col("price") != 0)
    monthly = priced.groupBy("listing_id", _month("scraped_at").alias("month")).agg(F.max_by("price", "scrape_id").alias("price"))
    listings = (
        monthly.join(places.filter(F.col("colonia_id").isNotNull()), "listing_id")
        .groupBy("colonia_id", "month")
        .agg(F.count(F.lit(1)).alias("n"), exact_median("price").alias("median_price"))
    )
    scraped_months = snapshots.select(_month("scraped_at").alias("month")).distinct().withColumn("scraped", F.lit(True))
    homes = s.average_cost_by(_month("published_at")).withColumnRenamed("period0", "month")
    crime = (
        s.reports_in(FIRST_MONTH, "2025-01-01")
        .filter(F.col("colonia_id").isNotNull())
        .groupBy("colonia_id", _month("occurred_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("cases"))
    )
    months = F.explode(F.sequence(F.to_date(F.lit(FIRST_MONTH)), F.to_date(F.lit(LAST_MONTH)), F.expr("interval 1 month")))
    grid = s.colonias.select("colonia_id", months.alias("month")).join(s.colonia_population, "colonia_id", "left")
    keys = ["colonia_id", "month"]
    panel = grid.join(scraped_months, "month", "left").join(listings, keys, "left").join(homes, keys, "left").join(crime, keys, "left")
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return panel.select(
        *keys,
        F.when(F.col("scraped"), F.coalesce("n", F.lit(0))).alias("n_listings"),
        "median_price",
        count("n_homes"),
        "avg_cost",
        count("cases"),
        F.when(F.col("population") > 0, F.lit(100000.0) * F.col("cases") / F.col("population")).alias("rate"),
    )


def colonia_monthly_panel(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly panel of all colonias, committed as a table with one folder a month."""
    panel = monthly_panel(Study(spark, folder)).repartition("month")
    return publish(panel, output_root(spark, "monthly_panel"), partition_by=["month"])


def within_fit(rows: DataFrame, terms: list[str], unit: str, period: str, ridge: float = 0.001) -> DataFrame:
    """Linear model of ``y`` net of one effect for each unit and each period.

    ``rows`` has y, the terms, unit and period. Standard errors allow for any
    correlation inside a unit. One row per term: term, mean, sd, n (rows) and
    n_units. Units may be many; periods are columns of the model, so keep them
    to some dozens. The driver only sees sums over all rows.
    """
    periods = sorted(r[0] for r in rows.select(period).distinct().collect())
    dummies = [f"period{i}" for i in range(len(periods))]
    marked = rows.select(unit, "y", *terms, *[(F.col(period) == p).cast("double").alias(d) for d, p in zip(dummies, periods)])
    columns = ["y", *terms]
    # Take each unit's own average out of every column, those that mark the periods included.
    averages = marked.groupBy(unit).agg(*[F.avg(c).alias(f"mean_{c}") for c in [*columns, *dummies]])
    centred = marked.join(averages, unit).select(unit, *[(F.col(c) - F.col(f"mean_{c}")).alias(c) for c in [*columns, *dummies]])
    names = [*terms, *dummies]
    n, xx, xy, _ = sufficient_stats(centred, names)
    k = len(terms)
    if not n:
        return rows.sparkSession.createDataFrame([(t, 0.0, 0.0, 0, 0) for t in terms], "term string, mean double, sd double, n long, n_units long")
    # What the periods explain of y and of each term is taken out as well.
    explained = np.linalg.pinv(xx[k:, k:], rcond=1e-10, hermitian=True) @ np.column_stack([xy[k:], xx[k:, :k]])
    net = centred.select(unit, *[(F.col(c) - linear_form(explained[:, i], [F.col(d) for d in dummies])).alias(c) for i, c in enumerate(columns)])
    _, xx, xy, _ = sufficient_stats(net, terms)
    inverse = np.linalg.inv(xx + ridge * np.eye(k))
    mean = inverse @ xy
    error = F.col("y") - linear_form(mean, [F.col(t) for t in terms])
    scores = net.groupBy(unit).agg(*[F.sum(F.col(t) * error).alias(t) for t in terms]).withColumn("y", F.lit(0.0))
    units, spread, _, _ = sufficient_stats(scores, terms)
    sd = np.sqrt(np.diag(inverse @ spread @ inverse))
    found = [(t, float(mean[i]), float(sd[i]), n, units) for i, t in enumerate(terms)]
    return rows.sparkSession.createDataFrame(found, "term string, mean double, sd double, n long, n_units long")


def housing_cost_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """How a colonia's housing cost moves with its listings, nightly price and crime, net of citywide months."""
    s = Study(spark, folder)
    panel = s.stored(monthly_panel(s)).filter("avg_cost is not null and n_listings is not null and median_price is not null")
    rows = panel.select(
        "colonia_id",
        "month",
        F.log("avg_cost").alias("y"),
        F.log(F.col("n_listings").cast("double")).alias("ln_listings"),
        F.log("median_price").alias("ln_price"),
        F.log(1.0 + F.col("cases")).alias("ln_cases"),
    )
    return within_fit(rows, DRIVERS, "colonia_id", "month").withColumnRenamed("n_units", "n_colonias")
