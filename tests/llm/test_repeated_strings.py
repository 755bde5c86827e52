import random

import numpy as np

from zonal.llm import repeated_strings
from zonal.llm.repeated_strings import LENGTH, first_holders, remove_repeats


def test_first_holders_match_a_dictionary():
    draw = random.Random(3)
    for length in (3, 5, 8):
        for _ in range(60):
            sizes = [draw.randrange(length, 25) for _ in range(draw.randrange(1, 9))]
            pieces = ["".join(draw.choice("ab\0") for _ in range(n)).encode() for n in sizes]
            holders = [draw.randrange(20) for _ in pieces]
            first = {}
            for piece, holder in zip(pieces, holders):
                for i in range(len(piece) - length + 1):
                    first[piece[i : i + length]] = min(first.get(piece[i : i + length], 99), holder)
            wanted = [[first[p[i : i + length]] for i in range(len(p) - length + 1)] for p in pieces]
            assert [f.tolist() for f in first_holders(pieces, np.array(holders), length)] == wanted


def by_hand(rows):
    first, out = {}, []
    data = [(i, (t or "").encode()) for i, t in rows]
    for i, text in data:
        for k in range(len(text) - LENGTH + 1):
            piece = text[k : k + LENGTH]
            first[piece] = min(first.get(piece, i), i)
    for i, text in data:
        gone = {b for k in range(len(text) - LENGTH + 1) if first[text[k : k + LENGTH]] < i for b in range(k, k + LENGTH)}
        out.append((i, bytes(b for k, b in enumerate(text) if k not in gone), len(gone), sum(k - 1 not in gone for k in gone)))
    return sorted(out)


def test_repeats_match_a_direct_search(documents):
    draw = random.Random(8)
    text = lambda n: "".join(draw.choice("abcdefgh é\n") for _ in range(n))
    line, page = text(60), text(400)
    rows = [
        (3, text(80) + line + text(90) + line),
        (1, text(30) + line),
        (2, page),
        (5, page),
        (4, text(70) + page[100:250] + text(20) + page[:49]),
        (6, "ab" * 500),
        (7, "ab" * 60),
        (8, None),
        (9, ""),
        (10, "é" * 24 + "x"),
        (11, page + text(100)),
        (3, line + "other text of the same document"),
    ]
    found = remove_repeats(documents(rows)).collect()
    assert sorted((r.doc_id, bytes(r.kept), r.n_removed, r.n_spans) for r in found) == by_hand(rows)


def test_empty_and_missing_ids(documents):
    assert remove_repeats(documents([])).count() == 0
    assert [r.n_removed for r in remove_repeats(documents([(None, "x" * 99), (1, "x" * 99)])).collect()] == [0, 0]


def test_number_of_tasks_changes_nothing(documents, plain, monkeypatch):
    rows = documents(plain)
    result = lambda: sorted((r.doc_id, bytes(r.kept), r.n_spans) for r in repeated_strings.remove_repeats(rows).collect())
    once = result()
    monkeypatch.setattr(repeated_strings, "ANCHOR_TASK_BYTES", 30_000)
    monkeypatch.setattr(repeated_strings, "SEARCH_TASK_BYTES", 20_000)
    assert result() == once and any(spans for _, _, spans in once)
