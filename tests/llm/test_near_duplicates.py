import random

import pytest

from zonal.llm import near_duplicates as near


def shingles(text, size=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def by_hand(rows):
    """class_id, n_links and group_id of each document from all pairs."""
    first = {}
    for i, text in sorted(rows):
        first.setdefault(tuple((text or "").lower().split()) or i, i)
    sets = {i: shingles(" ".join(w)) for w, i in first.items() if isinstance(w, tuple)}
    links = {i: {j for j in sets if i != j and 5 * len(sets[i] & sets[j]) >= 4 * len(sets[i] | sets[j])} for i in sets}
    group = {i: i for i in first.values()}
    for _ in group:
        group = {i: min([group[i], *(group[j] for j in links.get(i, ()))]) for i in group}
    out = {}
    for i, text in rows:
        own = first[tuple((text or "").lower().split()) or i]
        out[i] = (own, len(links.get(own, ())), group[own])
    return out


@pytest.fixture(scope="module")
def varied():
    """Copies and near copies, made up: words of a few base texts are replaced at random."""
    draw, rows = random.Random(4), []
    word = lambda: "w" + str(draw.randrange(5000))
    for _ in range(6):
        base = [word() for _ in range(120)]
        for _ in range(20):
            copy = list(base)
            for _ in range(draw.randrange(4)):
                copy[draw.randrange(len(copy))] = word()
            rows.append(" ".join(copy))
    rows += ["a b", "A  b", "a b c d e", "", "", None, "one", "x " * 4000]
    draw.shuffle(rows)
    return list(enumerate(rows))


@pytest.mark.parametrize("block", [1000, 7])
def test_links_match_all_pairs(documents, varied, monkeypatch, block):
    monkeypatch.setattr(near, "BLOCK_TEXTS", block)
    rows = near.near_duplicates(documents(varied)).collect()
    assert {r.doc_id: (r.class_id, r.n_links, r.group_id) for r in rows} == by_hand(varied)


def test_one_document_of_each_group_stays(documents, varied):
    kept = near.first_of_groups(documents(varied))
    groups = {g for _, _, g in by_hand(varied).values()}
    assert sorted(r.doc_id for r in kept.collect()) == sorted(groups)
    assert kept.columns == documents([]).columns


def test_rows_that_share_an_id_are_judged_by_their_texts(documents):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (2, "a b c d e f"), (2, "only here"), (3, None), (None, "only here")]
    kept = near.first_of_groups(documents(rows)).collect()
    assert sorted((r.doc_id, r.text or "") for r in kept) == [(1, "a b c d e f"), (2, "only here"), (3, "")]


def test_odd_rows(documents):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (1, "other text"), (None, "a b c d e f")]
    assert {r.doc_id for r in near.near_duplicates(documents(rows)).collect()} == {1}
    assert near.near_duplicates(documents([])).count() == 0


def test_band_count_reaches_the_recall():
    bands = near.band_count(0.8)
    assert (1 - 0.8**near.BAND_ROWS) ** bands <= near.MISSED < (1 - 0.8**near.BAND_ROWS) ** (bands - 1)
