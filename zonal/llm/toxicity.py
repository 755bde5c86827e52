"""Predict toxicity labels with a chain of linear classifiers.

The labels are predicted one after another; each model also sees the
probabilities of the labels before it. While training, those probabilities come
from models that have not seen the text (out of fold), so that a later model
learns how far to trust them.

A model looks at whether a text holds certain words, word beginnings or
closing marks: those whose presence differs most between texts with and
without the label.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.llm.linear import LogisticModel, fit_logistic

CHAIN = ("low_quality", "toxic")
FEATURES = 300
FOLDS = 5
SAMPLE_TEXTS = 2000  # labelled texts, with and without the last label each, that training reads at most
TOXIC_SCORE = 0.5
CACHED_WORDS = 200_000


def parts(token: str) -> list[str]:
    """What a token shows: its word, the word's first letters, and the marks after it."""
    word = token.rstrip(punctuation)
    marks, word = token[len(word) :], word.lstrip(punctuation)
    return [f"={word}", word[:4], word[:5], word[:6], word[:7], f"${marks[-3:]}"]


class KnownColumns(dict):
    """The columns of the wanted parts in each token, worked out once; starts anew when it grows too large."""

    def __init__(self, wanted: dict[str, tuple[int, ...]]):
        self.wanted = wanted

    def __missing__(self, token: str) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        wanted = self.wanted
        self[token] = tuple({c for p in parts(token) if p in wanted for c in wanted[p]})
        return self[token]


@dataclass(frozen=True)
class HeldParts:
    """Which parts each text holds: parallel arrays with an entry for each text and part."""

    text: np.ndarray
    part: np.ndarray
    count: int

    names: list[str]

    @staticmethod
    def of(texts: Sequence[str]) -> HeldParts:
        ids: dict[str, int] = {}
        number = lambda token: [ids.setdefault(p, len(ids)) for p in parts(token)]
        held = [np.array(list({i for t in dict.fromkeys(x.lower().split()) for i in number(t)}), np.int32) for x in texts]
        owner = np.repeat(np.arange(len(held), dtype=np.int32), [len(h) for h in held])
        return HeldParts(owner, np.concatenate([np.zeros(0, np.int32), *held]), len(texts), list(ids))

    def telling(self, labels: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The FEATURES parts whose presence in the given rows depends most on the label (chi-squared)."""
        used = rows[self.text]
        total = np.bincount(self.part[used], minlength=len(self.names))
        hits = np.bincount(self.part[used & (labels[self.text] == 1)], minlength=len(self.names))
        share, n = labels[rows].mean() if rows.any() else 0.0, rows.sum()
        strength = (hits - total * share) ** 2 / (total * share * (1 - share) * (1 - total / (n + 1)) + 1)
        best = np.argsort(-strength, kind="stable")[:FEATURES]
        return best[total[best] > 0]

    def columns(self, wanted: np.ndarray) -> np.ndarray:
        place = np.full(len(self.names), -1)
        place[wanted] = np.arange(len(wanted))
        found = np.flatnonzero(place[self.part] >= 0)
        out = np.zeros((self.count, len(wanted)))
        out[self.text[found], place[self.part[found]]] = 1
        return out


@dataclass(frozen=True)
class Link:
    """One label's model: the parts it looks for, then the earlier labels' probabilities."""

    wanted: list[str]
    model: LogisticModel


def fit_link(held: HeldParts, earlier: np.ndarray, labels: np.ndarray, rows: np.ndarray) -> tuple[Link, np.ndarray]:
    """A link trained on the given rows, and its predictions for all rows."""
    wanted = held.telling(labels, rows)
    features = np.hstack([held.columns(wanted), earlier])
    model = fit_logistic(features[rows], labels[rows], ridge=3.0)
    return Link([held.names[p] for p in wanted], model), model.predict(features)


def fit_chain(texts: Sequence[str], labels: np.ndarray) -> list[Link]:
    """One link for each column of ``labels``, in order."""
    held, fold = HeldParts.of(texts), np.arange(len(texts)) % FOLDS
    earlier, links = np.zeros((len(texts), 0)), []
    for column in range(labels.shape[1]):
        own = labels[:, column]
        links.append(fit_link(held, earlier, own, fold >= 0)[0])
        if column + 1 < labels.shape[1]:
            unseen = np.zeros(len(texts))
            for k in range(FOLDS):
                unseen[fold == k] = fit_link(held, earlier, own, fold != k)[1][fold == k]
            earlier = np.hstack([earlier, unseen[:, None]])
    return links


def known_columns(links: Sequence[Link]) -> KnownColumns:
    """All links' parts side by side."""
    wanted: dict[str, tuple[int, ...]] = {}
    for column, part in enumerate(p for link in links for p in link.wanted):
        wanted[part] = (*wanted.get(part, ()), column)
    return KnownColumns(wanted)


def predict_chain(links: Sequence[Link], known: KnownColumns, texts: Sequence[str]) -> np.ndarray:
    """Each text's probability of each label."""
    held = np.zeros((len(texts), sum(len(link.wanted) for link in links)))
    for i, text in enumerate(texts):
        held[i, list({c for columns in map(known.__getitem__, set(text.lower().split())) for c in columns})] = 1
    out, first = np.zeros((len(texts), 0)), 0
    for link in links:
        own = held[:, first : first + len(link.wanted)]
        out = np.hstack([out, link.model.predict(np.hstack([own, out]))[:, None]])
        first += len(link.wanted)
    return out


def distinct_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each text as its distinct lower-case words, all that a model looks at."""
    for batch in batches:
        yield pa.array([" ".join(dict.fromkeys(t.lower().split())) for t in batch.to_pylist()], pa.string())


def labelled_texts(documents: DataFrame, labels: DataFrame, chain: Sequence[str]) -> tuple[list[str], np.ndarray]:
    """The distinct words of a bounded sample of texts, and their labels, spread evenly by a hash of their ids."""
    known = labels.select("doc_id", *chain).dropna().dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id")
    pick = lambda kind: known.where(F.col(chain[-1]) == kind).orderBy(order, "doc_id").limit(SAMPLE_TEXTS)
    ids = F.broadcast(pick(0).union(pick(1)))  # at most twice SAMPLE_TEXTS rows
    found = documents.select("doc_id", "text").dropna().join(ids, "doc_id").withColumn("text", F.arrow_udf(distinct_words, "string")("text"))
    rows = found.dropDuplicates(["doc_id"]).orderBy(order, "doc_id").collect()
    return [r.text for r in rows], np.array([[r[c] for c in chain] for r in rows], dtype=float).reshape(-1, len(chain))


def label_probabilities(documents: DataFrame, labels: DataFrame, chain: Sequence[str] = CHAIN) -> Column:
    """A struct with the probability of each label of the chain, for a text column named ``text``.

    ``labels`` has doc_id and a 0/1 column for each label; rows with a null are
    left out. Null texts count as empty. Without labelled texts every
    probability is one half.
    """
    links = fit_chain(*labelled_texts(documents, labels, chain))

    @F.arrow_udf("struct<" + ",".join(f"{c}:double" for c in chain) + ">")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = known_columns(links)
        for batch in batches:
            found = predict_chain(links, known, [t.as_py() or "" for t in batch])
            yield pa.StructArray.from_arrays([pa.array(c) for c in found.T], list(chain))

    return predict("text")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document.

    One row per row of ``documents``: doc_id, held_out (the quarter whose
    labels no model learns from), low_quality and score (probabilities of the
    chain's labels) and predicted (1 from TOXIC_SCORE on).
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select(
        "doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic"
    )
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    scored = documents.withColumn("found", label_probabilities(documents, labels.where(~held_out)))
    return scored.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "found.low_quality",
        F.col("found.toxic").alias("score"),
        (F.col("found.toxic") >= TOXIC_SCORE).cast("int").alias("predicted"),
    )
