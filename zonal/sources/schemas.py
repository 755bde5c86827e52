"""Explicit schemas of the input tables. Nothing is inferred at read time."""

from __future__ import annotations

from pyspark.sql import types as T

_L, _S, _D, _I = T.LongType(), T.StringType(), T.DoubleType(), T.IntegerType()
_TS, _DT, _B = T.TimestampType(), T.DateType(), T.BooleanType()
_MONEY = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


NEIGHBOURHOODS = _schema(
    ("zone_id", _L), ("name", _S), ("neighbourhood_group", _S), ("geometry", _S)
)

COLONIAS = _schema(
    ("colonia_id", _L), ("cve_ut", _S), ("name", _S), ("alcaldia_id", _L),
    ("alcaldia_name", _S), ("geometry", _S),
)

COLONIA_POPULATION = _schema(
    ("colonia_id", _L), ("population", _L), ("households", _L), ("census_year", _I)
)

CRIME_BULLETINS = _schema(
    ("alcaldia", _S), ("period", _DT), ("offence", _S), ("cases", _L),
    ("published_at", _TS), ("revision", _I),
)

LISTINGS = _schema(
    ("listing_id", _L), ("title", _S), ("host_id", _L), ("host_name", _S),
    ("neighbourhood", _S), ("lat", _D), ("lon", _D), ("room_type", _S),
    ("price_raw", _S), ("rooms", _I), ("minimum_nights", _I),
    ("number_of_reviews", _I), ("last_review", _DT), ("availability_365", _I),
    ("license", _S), ("last_scraped", _DT),
)

LISTINGS_SCRAPED = _schema(
    ("scrape_id", _L), ("listing_id", _L), ("scraped_at", _TS), ("ingested_at", _TS),
    ("host_id", _L), ("price_raw", _S), ("room_type", _S), ("rooms", _I),
    ("bathrooms_text", _S), ("accommodates", _I), ("lon", _D), ("lat", _D),
    ("description", _S), ("amenities", T.ArrayType(_S)),
    ("review_scores_rating", _D), ("availability_30", _I), ("instant_bookable", _B),
)

CRIME_REPORTS = _schema(
    ("report_id", _L), ("occurred_at", _TS), ("reported_at", _TS), ("updated_at", _TS),
    ("offence", _S), ("category", _S), ("alcaldia", _S), ("colonia", _S),
    ("lon", _D), ("lat", _D),
)

HOUSING_OFFERS = _schema(
    ("offer_id", _L), ("alcaldia_id", _L), ("colonia_raw", _S), ("operation", _S),
    ("price", _MONEY), ("currency", _S), ("surface_m2", _D), ("bedrooms", _I),
    ("lon", _D), ("lat", _D), ("published_at", _TS), ("portal", _S),
)

TABLES: dict[str, T.StructType] = {
    "neighbourhoods": NEIGHBOURHOODS,
    "colonias": COLONIAS,
    "colonia_population": COLONIA_POPULATION,
    "crime_bulletins": CRIME_BULLETINS,
    "listings": LISTINGS,
    "listings_scraped": LISTINGS_SCRAPED,
    "crime_reports": CRIME_REPORTS,
    "housing_offers": HOUSING_OFFERS,
}
