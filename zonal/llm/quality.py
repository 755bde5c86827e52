"""Score text quality by how well two compression dictionaries fit it.

One zstandard dictionary is trained on good texts and one on bad texts. A text
is compressed in short pieces with both; the difference of the two sizes,
relative to their sum, says which kind it resembles. A logistic curve over
that difference, the two compression ratios and the length (short texts
compress worse), fitted on labelled texts that the dictionaries have not seen,
turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.llm.linear import LogisticModel, fit_logistic
from zonal.session import checkpoint_root

DICTIONARY_BYTES = 110_000
PIECE_BYTES = 1000
LEVEL = 3
SAMPLE_TEXTS = 3000  # labelled texts of each kind that training reads at most
TRAINING_PIECES = 10_000  # of each kind, from all parts of these texts, that a dictionary is trained on at most
KEEP_SCORE = 0.7


def train_dictionary(texts: Sequence[bytes]) -> bytes:
    """A dictionary for texts like these; too few to train on, they are the dictionary themselves."""
    pieces = [t[k : k + 2 * PIECE_BYTES] for t in texts for k in range(0, len(t), 2 * PIECE_BYTES)]
    if sum(map(len, pieces)) >= 10 * DICTIONARY_BYTES:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces).as_bytes()
    return b"".join(pieces)[:DICTIONARY_BYTES] or b" "


def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(
        level=LEVEL, dict_data=data, write_content_size=False, write_checksum=False, write_dict_id=False
    )


def compressed_sizes(texts: Sequence[bytes], dictionaries: Sequence[bytes]) -> np.ndarray:
    """For each text: the relative size difference, both compression ratios, log and inverse length."""
    sizes = np.zeros((len(texts), len(dictionaries)))
    for j, tool in enumerate(map(compressor, dictionaries)):
        for i, text in enumerate(texts):
            sizes[i, j] = sum(
                len(tool.compress(text[k : k + PIECE_BYTES])) for k in range(0, max(1, len(text)), PIECE_BYTES)
            )
    lengths = np.array([max(1, len(t)) for t in texts]).reshape(-1, 1)
    difference = (sizes[:, :1] - sizes[:, 1:]) / sizes.sum(axis=1, keepdims=True)
    return np.hstack([difference, sizes / lengths, np.log(lengths), 100 / lengths])


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries of bad and good texts and the calibration of their sizes."""

    dictionaries: tuple[bytes, bytes]
    calibration: LogisticModel

    def score(self, texts: Sequence[bytes]) -> np.ndarray:
        return self.calibration.predict(compressed_sizes(texts, self.dictionaries))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str) -> DataFrame:
    """At most SAMPLE_TEXTS whole texts of each label, spread evenly by a hash of their ids: doc_id, text, label.

    Rows without id, label or text are left out, and repeated ids count once.
    """
    known = labels.select("doc_id", F.col(label).alias("label")).dropna().dropDuplicates(["doc_id"])
    order = F.xxhash64("doc_id")
    pick = lambda kind: known.where(F.col("label") == kind).orderBy(order, "doc_id").limit(SAMPLE_TEXTS)
    ids = F.broadcast(pick(0).union(pick(1)))  # at most twice SAMPLE_TEXTS rows
    return documents.select("doc_id", "text").dropna().join(ids, "doc_id").dropDuplicates(["doc_id"])


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on labelled texts (1 good, 0 bad): one half for the dictionaries, one for the calibration.

    The calibration measures whole texts where they are; only its five numbers
    a text and the dictionaries' pieces reach the driver. Without labels of
    both kinds every text gets the same score, the share of good ones.
    """
    checkpoint_root(documents.sparkSession)
    sample = labelled_sample(documents, labels, "quality").checkpoint()
    seen = F.xxhash64("doc_id", F.lit("dictionary")) % 2 == 0
    pieces = sample.where(seen).select("label", F.explode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{2 * PIECE_BYTES}}}"), F.lit(0))).alias("piece"))
    pick = lambda kind: pieces.where(F.col("label") == kind).orderBy(F.xxhash64("piece"), "piece").limit(TRAINING_PIECES).collect()
    dictionaries = (train_dictionary([r.piece.encode() for r in pick(0)]), train_dictionary([r.piece.encode() for r in pick(1)]))

    @F.arrow_udf("array<double>")
    def sizes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = compressed_sizes([t.encode() for t in batch.to_pylist()], dictionaries)
            yield pa.array(found.tolist(), pa.list_(pa.float64()))

    held = sample.where(~seen).orderBy("doc_id").select("label", sizes("text").alias("sizes")).collect()
    features = np.array([r.sizes for r in held]).reshape(-1, 5)
    return QualityModel(dictionaries, fit_logistic(features, np.array([r.label for r in held], dtype=float)))


def held_out() -> Column:
    """The quarter of documents whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def quality_score(documents: DataFrame, labels: DataFrame) -> Column:
    """The probability, 0 to 1, that a text is good, for any text column named ``text``.

    Learns from the ``quality`` labels outside the held-out quarter. Null counts
    as empty; empty texts are scored like any other.
    """
    model = fit_quality(documents, labels.where(~held_out()))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array(model.score([(t.as_py() or "").encode() for t in batch]), pa.float64())

    return score("text")


def keep_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score at least KEEP_SCORE, with their columns as they are."""
    return documents.where(quality_score(documents, labels) >= KEEP_SCORE)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document: doc_id, held_out, score and predicted (1 from KEEP_SCORE on)."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    scored = documents.withColumn("score", quality_score(documents, labels))
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"),
    )
