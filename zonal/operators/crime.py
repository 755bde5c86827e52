"""Crime operators: report versions, bulletin figures, incidence and the index.

The safety index is this library's own definition: severity-weighted volume
and a per-capita rate, each min-max scaled across the zones of one run and
blended with caller-given weights. Scores compare only within one run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.functions.text import name_key
from zonal.operators.listings import latest_per_key

DEFAULT_START = "2023-01-01"
DEFAULT_END = "2025-01-01"


def _nulls_last(c: str) -> list[Column]:
    return [F.col(c).isNull(), F.col(c)]


def report_order(columns: list[str]) -> list[Column]:
    """Ascending sort keys that put a report's latest version first.

    Greatest ``updated_at`` wins; ties go to the lowest ``offence`` then
    ``category`` (code-point order, nulls last), then to the rest of the row.
    """
    return [
        F.col("updated_at").isNull(),
        -F.unix_micros("updated_at"),
        *_nulls_last("offence"),
        *_nulls_last("category"),
        *[F.col(c) for c in columns if c not in ("updated_at", "offence", "category")],
    ]


def latest_report_versions(reports: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per report: its latest version (``report_order``), plus ``n_versions``.

    ``columns`` names those to return besides ``report_id`` (all by default),
    and no others are read. ``n_versions`` counts distinct ``updated_at``.
    """
    columns = [c for c in reports.columns if c != "report_id"] if columns is None else list(columns)
    rows = reports.select(*dict.fromkeys(["report_id", "updated_at", "offence", "category", *columns]))
    latest = latest_per_key(rows, "report_id", report_order(rows.columns), {"n_versions": "updated_at"})
    return latest.select("report_id", *columns, "n_versions")


def unique_key_lookup(df: DataFrame, key_of: Column, id_col: str, key: str = "name_key") -> DataFrame:
    """Map a name key to the id of the single row carrying it (null if several)."""
    return (
        df.select(key_of.alias(key), F.col(id_col).alias("__id"))
        .groupBy(key)
        .agg(F.count_distinct("__id").alias("__n"), F.min("__id").alias("__min"))
        .select(key, F.when(F.col("__n") == 1, F.col("__min")).alias(id_col))
    )


def bulletin_latest(bulletins: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Latest published figure per (alcaldia_key, period, offence_key).

    Highest ``revision`` wins, then latest ``published_at``, then the larger
    ``cases``. ``alcaldia_id`` is the neighbourhood whose name has the same
    key, null when none or several do.
    """
    keyed = bulletins.select(
        name_key("alcaldia").alias("alcaldia_key"),
        "period",
        name_key("offence").alias("offence_key"),
        "cases",
        "revision",
        "published_at",
    )
    pick = F.min_by(
        F.struct("cases", "revision", "published_at"),
        F.struct(
            F.col("revision").isNull(), -F.col("revision"),
            F.col("published_at").isNull(), -F.unix_micros("published_at"),
            F.col("cases").isNull(), -F.col("cases"),
        ),
    )
    latest = keyed.groupBy("alcaldia_key", "period", "offence_key").agg(pick.alias("r"))
    zones = unique_key_lookup(neighbourhoods, name_key("name"), "zone_id", "alcaldia_key")
    return latest.join(F.broadcast(zones), "alcaldia_key", "left").select(
        "alcaldia_key",
        F.col("zone_id").alias("alcaldia_id"),
        "period",
        "offence_key",
        F.col("r.cases").alias("cases"),
        F.col("r.revision").alias("revision"),
        F.col("r.published_at").alias("published_at"),
    )


def severity_weight(offence_key: Column, severity: dict[str, float] | None) -> Column:
    """Weight of an offence key; 1 for offences not in ``severity``."""
    if not severity:
        return F.lit(1.0)
    pairs = []
    for k, v in sorted(severity.items()):
        pairs += [F.lit(k), F.lit(float(v))]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), offence_key), F.lit(1.0))


def incidence(
    cases: DataFrame,
    zones: DataFrame,
    population: DataFrame,
    zone_col: str,
    cases_col: str | None = None,
) -> DataFrame:
    """Cases, weighted cases and rate per 100,000 for every zone of ``zones``.

    ``cases`` has ``zone_col``, ``weight`` and either one row per case or a
    ``cases_col`` count. ``population`` has ``zone_col`` and ``population``.
    Zones without cases get null cases and weighted; the rate is null
    without cases or without a population above 0.
    """
    n = F.col(cases_col) if cases_col else F.lit(1)
    per_zone = cases.groupBy(zone_col).agg(
        F.sum(n).cast("long").alias("cases"),
        F.sum(n * F.col("weight")).cast("double").alias("weighted"),
    )
    out = zones.select(zone_col).join(per_zone, zone_col, "left").join(population, zone_col, "left")
    rate = F.when(
        F.col("cases").isNotNull() & (F.col("population") > 0),
        F.lit(100000.0) * F.col("cases") / F.col("population"),
    )
    return out.withColumn("rate", rate)


def blend_index(df: DataFrame, weights: dict[str, float]) -> DataFrame:
    """Add ``insecurity`` and ``safety`` (0 to 100) from min-max scaled components.

    Rows with any null or NaN component get null scores and take no part in
    the scaling. Each component is ``z = (x - min)/(max - min)``, or 0 when
    constant; ``insecurity = 100 * sum(w*z)/sum(w)``. The minima and maxima
    come from one aggregation over the (zone-level) table; only those few
    numbers reach the driver.
    """
    complete = F.lit(True)
    for c in weights:
        complete = complete & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    scored = df.withColumn("__ok", complete)
    aggs = []
    for c in weights:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    bounds = scored.filter("__ok").agg(*aggs).first()
    total_w = float(sum(weights.values()))
    blended = F.lit(0.0)
    for c, w in weights.items():
        lo, hi = bounds[f"lo_{c}"], bounds[f"hi_{c}"]
        if lo is None or hi is None or not hi > lo:
            z = F.lit(0.0)
        else:
            z = (F.col(c) - F.lit(float(lo))) / F.lit(float(hi) - float(lo))
        blended = blended + F.lit(float(w)) * z
    clamped = F.least(F.greatest(F.lit(100.0) * blended / F.lit(total_w), F.lit(0.0)), F.lit(100.0))
    insecurity = F.when(F.col("__ok"), clamped)
    return (
        scored.withColumn("insecurity", insecurity)
        .withColumn("safety", F.lit(100.0) - F.col("insecurity"))
        .drop("__ok")
    )
