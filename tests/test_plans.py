"""Plan shape: columns are pruned at the scan, keys are shuffled once, and no Python runs."""

import re

import pytest

from zonal.plans import crime_queries as crime
from zonal.plans import listing_queries as listing
from zonal.plans.study import Study


@pytest.fixture
def plan(spark):
    """The whole text of a query's plan; by default Spark shortens the lists of columns."""
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield lambda df: df._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")


def columns_read(text):
    found = re.findall(r"ReadSchema: struct<(.*)>", text)
    assert found
    return {field.split(":")[0] for schema in found for field in schema.split(",")}


def test_cleaning_reads_only_the_columns_it_uses(spark, small, plan):
    assert columns_read(plan(listing.clean_listings(spark, small))) == {"listing_id", "price_raw", "lon", "lat", "rooms"}


def test_hotspots_prune_report_columns(spark, small, plan):
    read = columns_read(plan(crime.crime_hotspot_cells(spark, small)))
    assert "lon" in read and not read & {"reported_at", "colonia", "alcaldia"}


def test_merge_shuffles_each_table_once_without_long_texts(spark, small, plan):
    text = plan(listing.merge_listings(spark, small))
    assert len(re.findall(r"Exchange hashpartitioning", text)) == 2
    read = columns_read(text)
    assert "price_raw" in read and not read & {"description", "amenities", "title"}


def test_flagging_does_not_shuffle_listings_by_room_type(spark, small, plan):
    assert "Exchange hashpartitioning" not in plan(listing.flag_price_outliers(spark, small))


def test_no_python_evaluation_in_listing_plans(spark, small, plan):
    for df in (listing.summarize_listings(spark, small), listing.price_change_events(spark, small)):
        assert not re.search("PythonUDF|EvalPython|InArrow|InPandas", plan(df))


def test_reports_and_offers_are_not_shuffled_by_name(spark, small, plan):
    study = Study(spark, small)
    for df in (study.report_colonias, study.offers_resolved("venta")):
        assert "BroadcastHashJoin" in plan(df)
        assert not re.search(r"Exchange hashpartitioning\([^)]*(text_alcaldia|colonia#\d+, \d|colonia_raw#\d+, \d)", plan(df))
