import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from zonal.llm import class_model


def likelihood(pairs, of):
    table = np.eye(of.max() + 1)[of].T @ pairs @ np.eye(of.max() + 1)[of]
    x = class_model.xlogx
    return x(table).sum() - x(table.sum(axis=0)).sum() - x(table.sum(axis=1)).sum()


def test_exchange_finds_the_hidden_classes():
    draw = np.random.default_rng(0)
    hidden = np.append(np.arange(30) % 3, 3)
    pairs = draw.poisson(5, (31, 31)) + 60 * (hidden[None, :] == (hidden[:, None] + 1) % 3)
    of = class_model.exchange(pairs.astype(float), classes=3)
    assert all(len(set(of[hidden == k])) == 1 for k in range(4))
    for unit in range(30):  # no single move helps
        for other in range(3):
            moved = of.copy()
            moved[unit] = other
            assert likelihood(pairs, moved) <= likelihood(pairs, of) + 1e-6


@pytest.mark.parametrize("head", [class_model.HEAD, 5])
def test_counts_and_base_score(documents, monkeypatch, head):
    monkeypatch.setattr(class_model, "HEAD", head)
    draw = random.Random(6)
    texts = [" ".join("Abcdefghij"[: draw.randrange(1, 11)] for _ in range(draw.randrange(30))) for _ in range(60)]
    texts += [None, "", "É é\x1cx y", "the " * 5000]
    rows = list(enumerate(texts))
    words = {i: [*class_model.tokens(t), b""] for i, t in rows}
    counts = Counter(w for i in words if i % 4 for w in words[i])
    total, distinct = sum(counts.values()), len(counts)
    found = class_model.score_texts(documents(rows), F.col("doc_id") % 4 != 0).collect()
    assert len(found) == len(rows)
    for r in found:
        own = words[r.document.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_word_order_is_learnt(documents):
    draw = random.Random(7)
    line = lambda: " ".join(draw.choice(["red", "blue"]) + " " + draw.choice(["car", "bus"]) for _ in range(40))
    rows = [(i, line()) for i in range(200)]
    held = [r for r in class_model.score_texts(documents(rows), F.col("doc_id") < 150).collect() if r.document.doc_id >= 150]
    assert all(r.score > r.base_score for r in held)


@pytest.mark.parametrize("head", [class_model.HEAD, 600])
def test_less_frequent_words_are_clustered_by_their_neighbours(documents, monkeypatch, head):
    monkeypatch.setattr(class_model, "HEAD", head)
    draw = random.Random(3)
    kinds = [[f"{kind}{i}same" for i in range(700)] for kind in "ab"]  # only words of the other kind follow
    often = [4] * 350 + [1] * 350
    texts = [" ".join(draw.choices(kinds[k % 2], often)[0] for k in range(100)) for _ in range(600)]
    rare = [words[350:] for words in kinds]
    in_turn = " ".join(f"{a} {b}" for a, b in zip(*rare))
    apart = " ".join(rare[0] + rare[1])
    found = class_model.score_texts(documents(enumerate([in_turn, apart, *texts])), F.col("doc_id") > 1)
    scores = {r.document.doc_id: r.score / r.n_tokens for r in found.collect() if r.document.doc_id < 2}
    assert scores[0] > scores[1] + 0.5


def test_empty(documents):
    assert class_model.score_texts(documents([]), F.lit(True)).count() == 0
    assert class_model.score_texts(documents([(1, "a b")]), F.lit(False)).first().n_known == 0


def test_texts_are_split_at_ascii_white_space(monkeypatch):
    monkeypatch.setattr(class_model, "SPLIT_TEXTS", 2)
    texts = [" \tA b\x0b\x0cC ", None, "", "  ", "Ä\x85ß\u00a0É\x1cx\r\nÿ", "one", "Two  TWO\x00 "]
    found = []
    for words, ends in class_model.split_texts(pa.array(texts)):
        found += [words.to_pylist()[i:j] for i, j in zip(ends, ends[1:])]
    assert found == [class_model.tokens(t) for t in texts]
