"""Join documents whose word n-gram sets are similar, by MinHash banding.

Each text gets a MinHash signature, cut into bands. Two texts that agree on a
whole band become candidates; the numbers of bands and rows are chosen so that
a pair at the wanted similarity is missed with a probability of 1 in 10,000.
Candidates are verified on their full n-gram sets.

Copies are joined once, as one class. Candidate texts meet in groups, once
each, not once a band. Inside a group all similarities come from products of
membership matrices, so no pair is ever a row: the result holds each text's
number of links and its group. Large groups are cut into blocks, and every two
blocks are compared in a task of their own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.llm.components import connected_components
from zonal.llm.shingles import mix, ngram_hashes, slice_hashes, word_hashes
from zonal.session import checkpoint_root

NGRAM_WORDS = 5
SIMILARITY = 0.8
MISSED = 1e-4
BAND_ROWS = 6
BLOCK_TEXTS = 1000
COLUMNS = 4096  # of a membership matrix held at once


def band_count(similarity: float, rows: int = BAND_ROWS, missed: float = MISSED) -> int:
    """Bands needed so that a pair at this similarity shares none with probability ``missed``."""
    return math.ceil(math.log(missed) / math.log1p(-(similarity**rows)))


def blocks(batch: pa.Array, size: int = 1_000_000) -> Iterator[list[bytes]]:
    """The texts as UTF-8 in lists of limited total size; null counts as empty."""
    block, total = [], 0
    for item in batch:
        block.append((item.as_py() or "").encode())
        total += len(block[-1])
        if total >= size:
            yield block
            block, total = [], 0
    if block:
        yield block


def signatures(texts: Sequence[bytes], ngram: int, bands: int) -> tuple[np.ndarray, np.ndarray]:
    """Two hashes of each text's words, and its hash in each band; texts without words get zeros."""
    words, bounds = word_hashes(texts)
    copies = np.stack([slice_hashes(w, bounds[:-1], bounds[1:]) for w in (words, mix(words + np.uint64(1)))], axis=1)
    grams, ends = ngram_hashes(words, bounds, ngram)
    full = np.flatnonzero(np.diff(ends))
    out = np.zeros((len(texts), bands), np.uint64)
    if len(full):
        factors = mix(np.arange(1, bands * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
        for band in range(bands):
            joined = np.full(len(full), np.uint64(band))
            for factor in factors[band * BAND_ROWS : (band + 1) * BAND_ROWS]:
                joined = mix(joined + np.minimum.reduceat(grams * factor, ends[full]))
            out[full, band] = joined
    return copies, out


def sign(documents: DataFrame, ngram: int, bands: int) -> DataFrame:
    """(doc_id, copy, bands): ``copy`` is equal for texts with the same words, null without words."""

    @F.arrow_udf("struct<copy:binary,bands:array<long>>")
    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for block in blocks(batch):
                copies, hashes = signatures(block, ngram, bands)
                empty = ~hashes.any(axis=1)
                names = pa.array([None if e else c.tobytes() for e, c in zip(empty, copies)], pa.binary())
                ends = pa.array(np.arange(len(block) + 1, dtype=np.int32) * bands)
                lists = pa.ListArray.from_arrays(ends, pa.array(hashes.view(np.int64).ravel()))
                yield pa.StructArray.from_arrays([names, lists], ["copy", "bands"])

    return documents.select("doc_id", signed("text").alias("s")).select("doc_id", "s.copy", "s.bands")


def similar(texts: Sequence[bytes], ngram: int, similarity: float) -> np.ndarray:
    """Which texts are alike, as a symmetric matrix."""
    grams, bounds = ngram_hashes(*word_hashes(texts), ngram)
    owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
    values, column = np.unique(grams, return_inverse=True)
    cells = np.unique(column * len(texts) + owner)  # one cell for each text and distinct n-gram
    column, owner = cells // len(texts), cells % len(texts)
    sizes = np.bincount(owner, minlength=len(texts)).astype(np.float32)
    shared = np.bincount(column, minlength=len(values)) > 1
    keep = shared[column]
    column, owner = (np.cumsum(shared) - 1)[column[keep]], owner[keep]
    common = np.zeros((len(texts), len(texts)), np.float32)
    for first in range(0, int(shared.sum()), COLUMNS):
        lo, hi = np.searchsorted(column, [first, first + COLUMNS])
        member = np.zeros((len(texts), min(COLUMNS, int(shared.sum()) - first)), np.float32)
        member[owner[lo:hi], column[lo:hi] - first] = 1
        common += member @ member.T
    union = sizes[:, None] + sizes[None, :] - common
    alike = common >= similarity * union.astype(np.float64) - 1e-6
    np.fill_diagonal(alike, False)
    return alike


def linked(alike: np.ndarray) -> np.ndarray:
    """For each row the smallest row that it is connected to."""
    label = np.arange(len(alike))
    while True:
        new = np.minimum(label, np.where(alike, label[None, :], len(alike)).min(axis=1))
        new = new[new]
        if (new == label).all():
            return label
        label = new


def verify(candidates: DataFrame, ngram: int, similarity: float) -> DataFrame:
    """(id, links, linked_to) from candidates (id, text, group, blocks).

    A text comes once for each pair of blocks that it takes part in.
    """
    own = F.pmod(F.xxhash64("id"), "blocks")
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = candidates.select("id", "text", "group", own.alias("side"), others.alias("other"))

    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = table.select(["id", "text", "side"]).sort_by([("id", "ascending"), ("text", "ascending")])
        ids, first = np.unique(np.array(rows["id"]), return_index=True)  # repeated rows count once
        rows = rows.take(pa.array(first))
        alike = similar([t.as_py().encode() for t in rows["text"]], ngram, similarity)
        if key[1] != key[2]:  # each block's own pairs are compared in another task
            sides = np.array(rows["side"])
            alike &= sides[:, None] != sides[None, :]
        links = alike.sum(axis=1)
        found = links > 0
        return pa.table({"id": ids[found], "links": links[found], "linked_to": ids[linked(alike)][found]})

    return pairs.groupBy(
        "group", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")
    ).applyInArrow(compare, "id long, links long, linked_to long")


def near_duplicates(documents: DataFrame, ngram: int = NGRAM_WORDS, similarity: float = SIMILARITY) -> DataFrame:
    """Each document's copies, links and group.

    ``documents`` has an integer doc_id and a text. One row per doc_id:

    * class_id: the smallest doc_id with the same words in the same order;
    * n_links: how many other classes have an n-gram Jaccard similarity of at
      least ``similarity`` with this one;
    * group_id: the smallest doc_id that links lead to, over any number of steps.

    Texts with fewer words than an n-gram are one n-gram. Null texts and texts
    without words are like no other: each is its own class and group. Rows
    without a doc_id are left out; where rows with different texts share one, the
    first text in sort order is compared.
    """
    checkpoint_root(documents.sparkSession)
    documents = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = sign(documents, ngram, band_count(similarity)).checkpoint()
    classes = (
        signed.where(F.col("copy").isNotNull())
        .groupBy("copy")
        .agg(F.min(F.struct("doc_id", "bands")).alias("first"))
        .select("copy", F.col("first.doc_id").alias("class_id"), "first.bands")
        .checkpoint()
    )
    banded = classes.select(F.col("class_id").alias("id"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("least"), F.count("*").alias("n")).where("n > 1")
    candidates = connected_components(
        banded.join(shared, "band").where("id <> least").select(F.col("id").alias("a"), F.col("least").alias("b"))
    )
    sizes = candidates.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("long").alias("blocks"))
    grouped = candidates.join(sizes, "component").select("id", F.col("component").alias("group"), "blocks")
    texts = documents.withColumnRenamed("doc_id", "id").join(grouped, "id")
    links = verify(texts, ngram, similarity).checkpoint()
    groups = connected_components(links.select(F.col("id").alias("a"), F.col("linked_to").alias("b")))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    described = (
        classes.select("copy", "class_id")
        .join(counts, F.col("class_id") == counts.id, "left")
        .drop("id")
        .join(groups, F.col("class_id") == groups.id, "left")
        .select("copy", "class_id", "links", "component")
    )
    return signed.select("doc_id", "copy").join(described, "copy", "left").select(
        "doc_id",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", "class_id", "doc_id").alias("group_id"),
    )


def first_of_groups(documents: DataFrame) -> DataFrame:
    """The documents without near copies: of each group one row with the smallest doc_id stays.

    Rows are told apart by doc_id and text, so texts that share a doc_id are
    judged one by one, and rows equal in both count as one.
    """
    keyed = documents.select(F.struct("*").alias("document"), F.xxhash64("doc_id", "text").alias("key"))
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "document.text"))
    order = F.struct(F.col("document.doc_id").isNull(), "document.doc_id", "key")  # rows without an id come last
    ids = keyed.select("key", order.alias("place"))
    first = (
        groups.select(F.col("doc_id").alias("key"), "group_id")
        .distinct()
        .join(ids, "key")
        .groupBy("group_id")
        .agg(F.min("place").alias("place"))
        .select("place.key")
    )
    return keyed.join(first, "key", "left_semi").dropDuplicates(["key"]).select("document.*")


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Copies, links and groups of near duplicates among all documents of a folder."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
