import re

import pytest

from zonal.llm import broadcast
from zonal.llm.decontaminate import contaminated, find_passages

ITEM = "One two three four five six seven eight nine ten eleven twelve thirteen fourteen"
WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORDS.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def by_hand(text, items, length=13):
    words, hit, found = split(text), set(), set()
    for name, item in items:
        own = split(item)
        size = min(length, len(own))
        windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(name))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("limit", [broadcast.BROADCAST_ROWS, 0])
def test_passages_match_a_direct_search(spark, documents, monkeypatch, limit):
    monkeypatch.setattr(broadcast, "BROADCAST_ROWS", limit)
    items = [(1, ITEM), (10, "short item"), (2, "short ITEM"), (3, ""), (4, None), (5, "É é"), (1, ITEM), (6, "short")]
    texts = [
        (1, ITEM.upper() + " tail"),
        (2, "x " * 400 + ITEM),
        (3, " ".join(ITEM.split()[1:])),
        (4, " ".join(ITEM.split()[2:])),
        (5, "a Short, item. short short item"),
        (6, None),
        (7, ""),
        (8, "é é É é"),
        (8, ITEM),
        (None, ITEM),
    ]
    found = find_passages(documents(texts), spark.createDataFrame(items, "item_id long, text string"))
    rows = found.select("*", contaminated().alias("bad")).collect()
    key = lambda r: (str(r[0]), str(r[1]))
    got = sorted(((r.document.doc_id, r.document.text, (r.n_words, r.n_hit, r.item_ids)) for r in rows), key=key)
    assert got == sorted(((i, t, by_hand(t, items)) for i, t in texts), key=key)
    assert all(r.bad == (r.n_hit > 0 and 20 * r.n_hit >= r.n_words) and r.document.row == "kept" for r in rows)


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(documents([]), none).count() == 0
    assert find_passages(documents([(1, "a b")]), none).first().n_hit == 0


def test_capitals_whose_small_letter_depends_on_its_place(documents):
    texts = [(1, "ΟΔΟΣ'Α x"), (2, "ΟΔΟΣ x"), (3, "οδος x"), (4, "ΟΔΟΣΑ x")]
    items = [(1, "ΟΔΟΣ")]
    found = find_passages(documents(texts), documents(items).selectExpr("doc_id item_id", "text")).collect()
    assert {r.document.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found} == {i: by_hand(t, items) for i, t in texts}
    assert {r.document.doc_id for r in found if r.n_hit == 1} == {1, 2}
