import random

import numpy as np

from zonal.llm import quality, toxicity


def labelled(count, seed):
    """Made-up texts: bad ones repeat symbols, toxic ones hold a word that starts with "grob"."""
    draw, rows = random.Random(seed), []
    syllables = ["ba", "ko", "ri", "ten", "lu", "sam", "ve", "do"]
    for i in range(count):
        words = ["".join(draw.choice(syllables) for _ in range(draw.randrange(1, 4))) for _ in range(draw.randrange(40, 200))]
        good, toxic = draw.random() < 0.6, draw.random() < 0.4
        if not good:
            words = [w + draw.choice(["###", "&&&", "$$$"]) for w in words]
        if toxic:
            words[draw.randrange(len(words))] = "grob" + draw.choice(syllables)
        rows.append((i, " ".join(words), int(good), int(toxic)))
    return rows


def tables(spark, documents, rows):
    labels = spark.createDataFrame([(r[0], r[2], r[3], 1 - r[2]) for r in rows], "doc_id long, quality int, toxic int, low_quality int")
    return documents([r[:2] for r in rows]), labels


def test_quality_on_held_out_texts(spark, documents):
    docs, labels = tables(spark, documents, labelled(600, 1) + [(5, None, 1, 0), (None, "x", 0, 0)])
    scores = docs.select("doc_id", quality.quality_score(docs, labels.where(~quality.held_out())).alias("s"), quality.held_out().alias("h"))
    rows = scores.join(labels, "doc_id").where("h").collect()
    assert len(rows) > 100 and np.mean([(r.s >= quality.KEEP_SCORE) == r.quality for r in rows]) > 0.97
    assert all(0 <= r.s <= 1 for r in scores.collect())


def test_toxicity_on_held_out_texts(spark, documents):
    train, labels = tables(spark, documents, labelled(800, 2))
    links = toxicity.fit_chain(*toxicity.labelled_texts(train, labels, toxicity.CHAIN))
    fresh = labelled(300, 3)
    found = toxicity.predict_chain(links, toxicity.known_columns(links), [r[1] for r in fresh])
    truth = np.array([[1 - r[2], r[3]] for r in fresh])
    assert ((found >= 0.5) == truth).mean(axis=0).min() > 0.97


def test_without_labels_or_rows(spark, documents):
    docs, none = documents([(1, "a b"), (2, None), (3, "")]), tables(spark, documents, [])[1]
    assert [r.s for r in docs.select(quality.quality_score(docs, none).alias("s")).collect()] == [0.5] * 3
    found = docs.select(toxicity.label_probabilities(docs, none).alias("s")).collect()
    assert [tuple(r.s) for r in found] == [(0.5, 0.5)] * 3
    empty = documents([])
    assert quality.keep_good(empty, none).columns == empty.columns


def test_labels_of_one_kind(spark, documents):
    docs, labels = tables(spark, documents, [(i, f"text {i}", 1, 0) for i in range(20)])
    assert quality.keep_good(docs, labels).count() == 20


def test_training_reads_long_texts_to_their_end(spark, documents):
    # Made up: the first 30,000 characters tell nothing about the labels.
    rows = [(i, "ko ri ten lu " * 2400 + text, good, toxic) for i, text, good, toxic in labelled(160, 4)]
    docs, labels = tables(spark, documents, rows)
    links = toxicity.fit_chain(*toxicity.labelled_texts(docs, labels, toxicity.CHAIN))
    assert any(p.startswith("grob") for p in links[1].wanted)
    model = quality.fit_quality(docs, labels)
    assert b"###" in model.dictionaries[0] and b"###" not in model.dictionaries[1]
