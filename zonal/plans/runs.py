"""End-to-end runs: the market study from input files to committed outputs, and export checks."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.operators.listings import listing_ingest as listing_ingest_rows
from zonal.plans.model_queries import posterior_table, prior_table
from zonal.plans.study import Study
from zonal.plans.zone_queries import listing_map_table, metrics_layer_table, zone_report_table
from zonal.session import scratch_folder
from zonal.sources.writers import feature_properties, is_committed, read_committed, write_committed


def study_outputs(s: Study) -> dict[str, Callable[[], DataFrame]]:
    """The market study's outputs, each a plan built only when it is needed."""
    return {
        "listing_map_job": lambda: listing_map_table(s),
        "zone_report_job": lambda: zone_report_table(s),
        "price_model_job": lambda: posterior_table(s),
        "colonia_housing_cost": lambda: s.housing_cost,
        "colonia_safety_index": lambda: s.safety,
        "bulletin_ingest": lambda: s.bulletin_figures,
        "listing_quarantine": lambda: listing_ingest_rows(s.listings).filter(F.col("destination") == "quarantine"),
        "housing_quarantine": lambda: s.offers_ingested.filter(F.size("reject_reasons") > 0).select(
            "offer_id", "alcaldia_id", "colonia_raw", "operation", "price", "currency", "reject_reasons"
        ),
    }


def run_market_study(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Write every study output to ``<output_folder>/<name>``, skipping those already committed.

    Each output is committed atomically, so a stopped run leaves finished
    outputs whole and unfinished ones invisible; a rerun with the same
    ``output_folder`` completes exactly the missing ones. Returns one row per
    output with the number of rows committed.
    """
    s = Study(spark, input_folder)
    out = output_folder.rstrip("/")
    counts = None
    for name, build in study_outputs(s).items():
        folder = f"{out}/{name}"
        if not is_committed(spark, folder):
            write_committed(build(), folder, "parquet")
        if name == "price_model_job" and not is_committed(spark, f"{out}/price_model_prior"):
            write_committed(prior_table(spark), f"{out}/price_model_prior")
        n = read_committed(spark, folder).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("name"), "n_rows"
        )
        counts = n if counts is None else counts.unionByName(n)
    return counts


def market_study_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole market study into a fresh output folder under the checkpoint root."""
    return run_market_study(spark, folder, scratch_folder(spark, "market_study"))


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both hold the same multiset of rows (compared distributed, not collected)."""
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def export_reports(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Write report, map and model tables under ``out`` and check each reads back unchanged.

    Writing again to the same ``out`` replaces each output atomically.
    """
    s = Study(spark, folder)
    out = out.rstrip("/")
    # Zone-level and per-term tables: computed once, then compared with what
    # each format gives back.
    report = s.stored(zone_report_table(s))
    layer = s.stored(metrics_layer_table(s))
    model = s.stored(posterior_table(s))
    jobs = [
        ("zone_report_job", "parquet", report),
        ("zone_report_job", "csv", report),
        ("colonia_metrics_layer", "geojson", layer),
        ("price_model_job", "parquet", model),
    ]
    rows = []
    for name, fmt, df in jobs:
        target = f"{out}/{name}/{fmt}"
        write_committed(df, target, fmt)
        if fmt == "geojson":
            props = df.drop("geometry").schema
            back = feature_properties(read_committed(spark, target, "geojson"), props).select(*df.columns)
        else:
            back = read_committed(spark, target, fmt, schema=df.schema).select(*df.columns)
        n = back.count()
        rows.append((name, fmt, int(n), bool(_same_rows(df, back))))
    return spark.createDataFrame(rows, "name string, format string, n_rows bigint, roundtrip_ok boolean")


def export_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Export the report tables to a fresh folder under the checkpoint root and verify them."""
    return export_reports(spark, folder, scratch_folder(spark, "export"))
