from pyspark.sql import functions as F

from zonal.llm import sharding
from zonal.llm.sharding import assign_shards, write_shards


def shards(rows, limit=None):
    return assign_shards(rows, F.octet_length("text"), **({"limit": limit} if limit else {}))


def test_only_shards_over_the_limit_are_split(documents, plain):
    rows = shards(documents(plain), 60_000).collect()
    assert len(rows) == len(plain)
    sizes, counts = {}, {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + r.row_bytes
        counts[r.shard] = counts.get(r.shard, 0) + 1
    assert all(r.shard_bytes == sizes[r.shard] for r in rows)
    assert all(size <= 60_000 or counts[s] == 1 for s, size in sizes.items())
    for shard in sizes:
        parent = shard[:-1]
        assert sum(size for s, size in sizes.items() if s.startswith(parent)) > 60_000
        assert not any(s != shard and s.startswith(shard) for s in sizes)


def test_equal_rows_are_dealt_into_parts_that_fit(documents):
    rows = shards(documents([(1, "x" * 100)] * 2000 + [(2, None)]).repartition(7), 20_050).toPandas()
    parts = rows[rows.row_bytes > 0].groupby("shard")
    assert len(rows) == 2001 and sorted(parts.row_bytes.sum()) == [20_000] * 10
    assert (parts.row_bytes.sum() == parts.shard_bytes.first()).all()
    two = shards(documents([(1, "x" * 40)] * 2), 60).collect()
    assert len({r.shard for r in two}) == 2 and {r.shard_bytes for r in two} == {40}


def test_maps_and_large_directories(spark, documents, plain, monkeypatch):
    rows = documents(plain).withColumn("notes", F.create_map(F.lit("id"), "doc_id"))
    usual = {(r.row.doc_id, r.shard, r.shard_bytes) for r in shards(rows, 60_000).collect()}
    assert len(usual) == len(plain)
    monkeypatch.setattr(sharding, "BROADCAST_ROWS", 1)
    assert {(r.row.doc_id, r.shard, r.shard_bytes) for r in shards(rows, 60_000).collect()} == usual


def test_small_empty_and_written(spark, documents, plain, tmp_path):
    assert {r.shard for r in shards(documents([(1, "a"), (2, "")])).collect()} == {""}
    assert shards(documents([])).count() == 0
    write_shards(documents(plain), F.octet_length("text"), str(tmp_path / "out"), 100_000)
    back = spark.read.option("basePath", str(tmp_path / "out")).parquet(str(tmp_path / "out"))
    assert sorted((r.doc_id, r.text or "") for r in back.collect()) == sorted((i, t or "") for i, t in plain)
