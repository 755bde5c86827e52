import numpy as np
import pytest
from pyspark.sql import functions as F

from zonal.llm import nearest_vectors as near

SCHEMA = "vec_id long, embedding array<float>, size string, rank int"


def by_hand(rows, asks):
    good = {i: np.array(v, dtype=np.float32).astype(float) for i, v in rows if i is not None and v and None not in v}
    good = {i: v for i, v in good.items() if np.isfinite(v).all() and v.any()}
    out = {}
    for q in filter(asks, good):
        cosine = lambda i: float((good[i] * good[q]).sum() / np.sqrt((good[i] ** 2).sum()) / np.sqrt((good[q] ** 2).sum()))
        near_ = sorted((-round(cosine(i), 12), i) for i in good if i != q and len(good[i]) == len(good[q]))
        out[q] = [i for _, i in near_[:5]]
    return out


@pytest.mark.parametrize("block", [20_000, 150])
def test_recall_and_order(spark, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK_VECTORS", block)
    monkeypatch.setattr(near, "BLOCK_QUERIES", block // 10)
    draw = np.random.default_rng(1)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.standard_normal((600, 16)))]
    rows += [(1000 + i, rows[0][1]) for i in range(200)]  # one vector many times
    odd = [(2000, None), (2010, [0.0] * 16), (2020, [1.0, None]), (2030, [float("nan")] * 16), (2040, [float("inf")] * 16), (None, rows[1][1])]
    table = spark.createDataFrame([(i, v, "s", 0) for i, v in rows + odd + rows[:3]], SCHEMA)
    found = near.nearest_vectors(table, F.col("vec_id") % 10 == 0).orderBy("query_id", "rank").collect()
    exact, got = by_hand(rows + odd, lambda i: i % 10 == 0), {}
    for r in found:
        assert r.rank == len(got.setdefault(r.query_id, [])) + 1
        got[r.query_id].append(r.vec_id)
    assert got[0] == exact[0] == [1000, 1001, 1002, 1003, 1004]
    hits = sum(len({*got[q]} & {*exact[q]}) for q in exact)
    assert got.keys() == exact.keys() and hits >= 0.9 * sum(map(len, exact.values()))


def test_few_and_no_rows(spark):
    make = lambda rows: spark.createDataFrame([(i, v, "s", 0) for i, v in rows], SCHEMA)
    found = near.nearest_vectors(make([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [1.0, 2.0, 3.0])]), F.col("vec_id") == 1)
    assert [(r.vec_id, round(r.score, 6)) for r in found.collect()] == [(2, 0.707107)]
    assert near.nearest_vectors(make([]), F.lit(True)).count() == 0
