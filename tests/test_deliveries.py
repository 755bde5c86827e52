"""Delivered CSV and GeoJSON files; their content is made up for the tests."""

import json

import pytest
from pyspark.sql import types as T
from zonal.sources.readers import read_csv
from zonal.sources.writers import read_committed, write_committed

SCHEMA = T.StructType([T.StructField("name", T.StringType()), T.StructField("rooms", T.IntegerType())])
SQUARE = [[[0.1, 0], [0, 1.5], [1, 1], [0.1, 0]]]


def test_text_survives_a_written_csv(spark, tmp_path):
    texts = [" a ", "", None, 'q"u,o\nte\\', "x\r\ny\r", "\\", '"', "\t"]
    table = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    write_committed(table, str(tmp_path), "csv")
    back = read_committed(spark, str(tmp_path), "csv", table.schema)
    assert sorted(map(tuple, back.collect())) == list(enumerate(texts))


def features(tmp_path, *shapes, ids=None):
    found = [
        {"type": "Feature", "geometry": g, "properties": {"name": f" Ñ {i} ", "id": i, "up": 9}}
        for i, g in zip(ids or range(len(shapes)), shapes)
    ]
    file = tmp_path / "zones.geojson"
    file.write_text(json.dumps({"features": found, "type": "FeatureCollection"}, indent=1), encoding="utf-8")
    return str(file)


def test_written_tables_keep_null_and_empty_text(spark, tmp_path):
    rows = [("", 1), (None, 2), (" a ", None), ('say "x",\nthen\\N', 4)]
    table = spark.createDataFrame(rows, "name string, n int")
    path = write_committed(table, str(tmp_path / "out"), "csv")
    assert {tuple(r) for r in read_csv(spark, path, table.schema).collect()} == {*rows}
