import heapq

import pytest
from pyspark.sql import functions as F

from zonal.llm import source_mix
from zonal.llm.source_mix import fair_queue, mixed_documents, rising_weights, source_targets


def shares(sizes, weights, repeats=3):
    """Targets by sharing what is left again and again."""
    target, left = dict.fromkeys(sizes, 0.0), float(sum(sizes.values()))
    while left > 1e-9:
        below = [s for s in sizes if target[s] < repeats * sizes[s]]
        total, given = sum(weights[s] for s in below), 0.0
        for s in below:
            more = min(left * weights[s] / total, repeats * sizes[s] - target[s])
            target[s], given = target[s] + more, given + more
        left -= given
    return target


def queued(spark, rows, **options):
    return fair_queue(spark.createDataFrame(rows, "doc_id long, source string, size long, times string"), **options)


def test_targets_stop_at_the_limit(spark):
    sizes = {"a": 500, "b": 10, "c": 30, "d": 400, "e": 7, "é": 0}
    rows = spark.createDataFrame([*sizes.items()], "source string, source_size long")
    found = {r.source: r for r in source_targets(rows, rising_weights()).collect()}
    wanted = shares(sizes, {s: r.weight for s, r in found.items()})
    assert [found[s].weight for s in sizes] == [1, 2, 3, 1, 2, 3]
    assert {s: r.target for s, r in found.items()} == pytest.approx(wanted)


def test_equals_one_queue_served_step_by_step(spark, monkeypatch):
    monkeypatch.setattr(source_mix, "BLOCK_ROWS", 20)
    rows = [(i, ["a", "b", "c", None][min(i % 10, 3)], i * i % 37, "kept") for i in range(400)]
    found = queued(spark, rows).collect()
    sources = {}
    for r in found:
        sources.setdefault(r.row.source, []).append(r)
    heap, turns = [], {}
    for place, source in enumerate(sorted(sources, key=lambda s: (s is None, s or ""))):
        inside = sorted(sources[source], key=lambda r: (r.served, -r.row.size))
        assert [r.served for r in inside] == [sum(q.row.size for q in inside[: i + 1]) for i in range(len(inside))]
        turns[place] = iter([(r, k) for k in range(3) for r in inside if r.row.size])
        heap.append((-1.0, place, None))
    budget, wanted = sum(r[2] for r in rows), {}
    heapq.heapify(heap)
    while heap:
        time, place, row = heapq.heappop(heap)
        if row:
            if row.row.size > budget:
                break
            budget -= row.row.size
            wanted.setdefault(row.row.doc_id, []).append(time)
        following = next(turns[place], None)
        if following:
            r, k = following
            end = k * r.source_size + r.served
            if end - r.row.size < r.target:
                heapq.heappush(heap, (end / r.target, place, r))
    assert {r.row.doc_id: r.times for r in found if r.times} == wanted
    for inside in sources.values():
        taken = sum(r.row.size * len(r.times) for r in inside)
        assert abs(taken - inside[0].target) <= max(r.row.size for r in inside)
    assert found[0].row.times == "kept"


def test_odd_rows(spark, documents):
    rows = [(1, "a", 5, ""), (1, "a", 5, ""), (1, "b", None, ""), (2, None, 0, ""), (3, None, 9, "")]
    found = queued(spark, rows)
    assert found.count() == 5 and all(len(r.times) <= 3 for r in found.collect())
    assert sorted(map(str, found.collect())) == sorted(map(str, queued(spark, rows[::-1]).collect()))
    assert queued(spark, []).count() == 0
    assert [r.times for r in queued(spark, [(1, "a", 0, ""), (2, "b", None, "")]).collect()] == [[], []]


def test_mix_in_order(spark):
    texts = [(i, "web" if i % 5 else "books", "w " * (i % 9)) for i in range(200)] + [(900, "web", None), (901, "web", "")]
    documents = spark.createDataFrame(texts, "doc_id long, source string, text string")
    mix = mixed_documents(documents, F.when(F.col("source") == "books", 3).otherwise(1)).collect()
    assert [r.time for r in mix] == sorted(r.time for r in mix) and mix[0].document.text
    words = {s: sum(len(r.document.text.split()) for r in mix if r.document.source == s) for s in ("web", "books")}
    total = sum(len((t or "").split()) for _, _, t in texts)
    own = sum(len((t or "").split()) for _, s, t in texts if s == "books")
    assert total - 9 <= sum(words.values()) <= total and abs(words["books"] - min(3 * own, 0.75 * total)) <= 9
