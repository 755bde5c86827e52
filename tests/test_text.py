from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from zonal.functions.text import digits_of, name_key, parse_price, strip_accents


@pytest.mark.parametrize(
    "text, expected",
    [
        ("$1,234.00", Decimal("1234.00")),
        ("1234", Decimal("1234.00")),
        ("900 MXN", Decimal("900.00")),
        ("900mxn", Decimal("900.00")),
        ("  $75.5  ", Decimal("75.50")),
        ("$0.00", Decimal("0.00")),
        ("1.234,50", None),
        ("-350", None),
        ("N/D", None),
        ("", None),
        (None, None),
        ("12,34", None),
        ("1,234,567.89 usd", Decimal("1234567.89")),
        ("$1.234", None),
        ("99999999999999999999", None),
    ],
)
def test_parse_price(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_price("t").alias("p")).first()["p"] == expected


@pytest.mark.parametrize(
    "raw, key",
    [
        (" Col. PEÑÓN  del Río", "penon del rio"),
        ("COLONIA Güero", "guero"),
        ("col col Centro", "col centro"),
        ("Santa María-la  Noria", "santa maria la noria"),
        ("Sector 1", "sector 1"),
        ("¡¡", ""),
        (None, None),
    ],
)
def test_name_key(spark, raw, key):
    df = spark.createDataFrame([(raw,)], "t string")
    assert df.select(name_key("t").alias("k")).first()["k"] == key


def test_key_of_key_is_stable(spark):
    df = spark.createDataFrame([("Álvaro Obregón",), ("  san  ÁNGEL inn ",)], "t string")
    rows = df.select(name_key("t").alias("k")).select("k", name_key("k").alias("kk")).collect()
    assert all(r["k"] == r["kk"] for r in rows)


def test_digits(spark):
    df = spark.createDataFrame([("sector 12 b 3",)], "t string")
    assert df.select(digits_of("t").alias("d")).first()["d"] == "123"


def test_name_keys_lower_every_character_without_case_tables(spark):
    """Keys are those of lower-cased names, but need no lower(), whose first call in an executor is slow."""
    codes = spark.range(0x20, 0x110000).where("id NOT BETWEEN 55296 AND 57343")  # no surrogates
    named = codes.select(F.decode(F.unhex(F.lpad(F.hex("id"), 8, "0")), "UTF-32").alias("name"))
    keys = named.select("name", name_key("name").alias("key"))
    assert "lower(" not in keys._jdf.queryExecution().optimizedPlan().toString()
    lowered = F.trim(F.regexp_replace(F.lower(strip_accents(F.col("name"))), "[^a-z0-9]+", " "))
    assert keys.where("key <> ''").count() > 62
    assert keys.where(F.col("key") != lowered).count() == 0
