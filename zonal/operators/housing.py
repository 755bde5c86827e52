"""Housing-offer operators: ingest checks, reposts and cost averages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.operators.listings import _reasons

# Columns that may differ between a repost and its original.
REPOST_FREE = ("offer_id", "portal", "published_at")


def _repost_key(offers: DataFrame) -> list[str]:
    return [c for c in offers.columns if c not in REPOST_FREE]


def housing_offer_ingest(offers: DataFrame) -> DataFrame:
    """Drop exact copies and reposts, normalise fields and add reject reasons.

    A repost equals another offer in every column but ``offer_id``,
    ``portal`` and ``published_at`` (nulls equal to nulls); only the earliest
    ``published_at``, then lowest ``offer_id``, stays. This is one
    aggregation on the repost key with map-side combining, so even a repost
    group holding a large share of all rows is reduced before the shuffle.
    Reasons: ``bad_price``, ``foreign_currency``, ``no_alcaldia``,
    ``bad_operation``. Rows are kept whatever their reasons.
    """
    key = _repost_key(offers)
    kept = offers.groupBy(*key).agg(
        F.min(
            F.struct(
                F.col("published_at").isNull().alias("__n"),
                "published_at",
                F.col("offer_id").isNull().alias("__i"),
                "offer_id",
                "portal",
            )
        ).alias("__k")
    ).select(*key, "__k.offer_id", "__k.portal", "__k.published_at")
    operation = F.lower(F.trim("operation"))
    currency = F.upper(F.trim("currency"))
    out = kept.withColumn("operation", operation).withColumn("currency", currency)
    reasons = _reasons(
        ("bad_price", F.col("price").isNull() | (F.col("price") <= 0)),
        ("foreign_currency", F.col("currency").isNull() | (F.col("currency") != "MXN")),
        ("no_alcaldia", F.col("alcaldia_id").isNull()),
        ("bad_operation", ~F.coalesce(F.col("operation").isin("venta", "renta"), F.lit(False))),
    )
    return out.withColumn("reject_reasons", reasons)


def housing_repost_groups(offers: DataFrame) -> DataFrame:
    """Groups of two or more distinct offers that are the same posted property."""
    key = _repost_key(offers)
    return (
        offers.groupBy(*key)
        .agg(
            F.min(
                F.struct(
                    F.col("published_at").isNull().alias("__n"),
                    "published_at",
                    F.col("offer_id").isNull().alias("__i"),
                    "offer_id",
                )
            ).alias("__k"),
            F.count_distinct("offer_id").alias("n_offers"),
            F.count_distinct("portal").alias("n_portals"),
            F.min("published_at").alias("first_published"),
            F.max("published_at").alias("last_published"),
        )
        .filter(F.col("n_offers") >= 2)
        .select(
            F.col("__k.offer_id").alias("kept_offer_id"),
            "n_offers",
            "n_portals",
            "first_published",
            "last_published",
        )
    )
