"""Approximate nearest neighbours by cosine with a hash-prefix forest.

Each tree holds one long bit string a vector (signs against random directions)
in a sorted array. A search descends to the entries that share the longest
prefix with the query's string, then ascends in all trees at once, one bit at a
time, until enough candidates share a prefix; these are compared exactly.

The vectors are dealt into blocks of limited size with a forest each, and every
block of queries meets every block of vectors. How many candidates a search
needs for the wanted recall is measured against brute force on a sample.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

TREES = 16
BITS = 32
NEIGHBOURS = 5
RECALL = 0.96  # aimed at on the sample, to stay above 0.9 on all rows
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 5_000
SAMPLE_VECTORS = 5_000
SAMPLE_QUERIES = 200
QUERY_EVERY = 50


class Forest:
    """Sorted bit strings of one block's distinct vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        distinct, kind = np.unique(vectors[order], axis=0, return_inverse=True)
        self.vectors, self.norms = distinct, np.sqrt((distinct**2).sum(axis=1))
        by_kind = np.argsort(kind.ravel(), kind="stable")
        self.ids = ids[order][by_kind]  # of each distinct vector in a row, ascending
        self.bounds = np.searchsorted(kind.ravel()[by_kind], np.arange(len(distinct) + 1))
        random = np.random.default_rng(0)
        self.directions = random.standard_normal((TREES, vectors.shape[1], BITS))
        strings = self.strings(distinct)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.sorted = np.take_along_axis(strings, self.order, axis=1)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        """The bit string of each vector in each tree, as a number."""
        values = 1 << np.arange(BITS - 1, -1, -1, dtype=np.int64)
        return np.stack([(vectors @ d > 0) @ values for d in self.directions])

    def ranges(self, queries: np.ndarray, wanted: float) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query, the entries that share the longest prefix with ``wanted`` entries in all."""
        strings = self.strings(queries)
        low, high = np.zeros(strings.shape, np.int64), np.zeros(strings.shape, np.int64)
        open_ = np.arange(len(queries))
        for free in range(BITS + 1):  # bits at the end that may differ
            rest = (1 << free) - 1
            for tree, keys in enumerate(self.sorted):
                low[tree, open_] = np.searchsorted(keys, strings[tree, open_] & ~rest)
                high[tree, open_] = np.searchsorted(keys, strings[tree, open_] | rest, side="right")
            open_ = open_[(high - low)[:, open_].sum(axis=0) < wanted]
            if not len(open_):
                break
        return low, high

    def search(self, ids: np.ndarray, queries: np.ndarray, share: float) -> Iterator[tuple[int, int, float]]:
        """(query id, id, cosine) of the nearest vectors found for each query, itself left out."""
        low, high = self.ranges(queries, max(4 * NEIGHBOURS, share * len(self.vectors)) * TREES)
        for q, (own, query) in enumerate(zip(ids.tolist(), queries)):
            chosen = np.zeros(len(self.vectors), bool)
            for tree in range(TREES):
                chosen[self.order[tree, low[tree, q] : high[tree, q]]] = True
            found = np.flatnonzero(chosen)
            # Row sums, unlike a matrix product, are equal for equal rows in any block.
            cosine = (self.vectors[found] * query).sum(axis=1) / (self.norms[found] * np.sqrt((query**2).sum()))
            kept = min(len(found), NEIGHBOURS + 1)
            least = np.partition(cosine, len(found) - kept)[len(found) - kept]
            near = [
                (-cosine[i], int(v))
                for i in np.flatnonzero(cosine >= least)
                for v in self.ids[self.bounds[found[i]] : self.bounds[found[i] + 1]][: NEIGHBOURS + 1]
                if v != own
            ]
            yield from ((own, v, -c) for c, v in sorted(near)[:NEIGHBOURS])


def needed_share(vectors: np.ndarray) -> float:
    """The share of entries a search must look at to reach RECALL on these vectors."""
    ids, queries = np.arange(len(vectors)), vectors[:SAMPLE_QUERIES]
    forest = Forest(ids, vectors)
    exact = {(q, v) for q, v, _ in forest.search(ids[:SAMPLE_QUERIES], queries, 1.0)}
    share = 0.01
    while share < 1:
        found = {(q, v) for q, v, _ in forest.search(ids[:SAMPLE_QUERIES], queries, share)}
        if len(found & exact) >= RECALL * len(exact):
            return share
        share *= 1.3
    return 1.0


def usable(vector: Column) -> Column:
    """Neither null nor zero, all components finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return np.array(rows.flatten(), dtype=np.float64).reshape(len(rows), -1)


def nearest_vectors(vectors: DataFrame, queries: Column) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest other rows of each query row.

    ``vectors`` has an integer vec_id and an embedding; ``queries`` is a
    condition on its rows. Nearest first, equal cosines by vec_id. Vectors that
    are null, zero or hold null or non-finite components take no part, nor do
    rows without id; of rows that share an id, the smallest vector counts.
    Vectors of different lengths are not compared.
    """
    rows = (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"), queries.alias("asks"))
        .where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        .groupBy("vec_id", "asks")
        .agg(F.min("embedding").alias("embedding"))
        .withColumn("size", F.size("embedding"))
    )
    sample = rows.select("embedding", "size").orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_VECTORS).toPandas()
    common = sample[sample["size"] == sample["size"].mode()[0]] if len(sample) else sample
    share = needed_share(np.array(common["embedding"].tolist())) if len(common) else 1.0
    counts = rows.agg(F.count("*").alias("rows"), F.count_if("asks").alias("queries")).first()
    pieces = lambda count, size: max(1, -(-count // size))
    vector_blocks, query_blocks = pieces(counts["rows"], BLOCK_VECTORS), pieces(counts["queries"], BLOCK_QUERIES)

    def dealt(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Each row in its own block, once for every block of the other side."""
        return table.select(
            "vec_id",
            "embedding",
            "size",
            F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)).alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long"))).alias(other),
        )

    def search(block: pa.Table, asked: pa.Table) -> pa.Table:
        found: list[tuple[int, int, float]] = []
        if len(block) and len(asked):
            forest = Forest(np.array(block["vec_id"]), matrix(block["embedding"]))
            found = list(forest.search(np.array(asked["vec_id"]), matrix(asked["embedding"]), share))
        columns = zip(*found) if found else ([], [], [])
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], ["query_id", "vec_id", "score"])

    key = ("size", "vector_block", "query_block")
    near = (
        dealt(rows, "vector_block", vector_blocks, "query_block", query_blocks)
        .groupBy(*key)
        .cogroup(dealt(rows.where("asks"), "query_block", query_blocks, "vector_block", vector_blocks).groupBy(*key))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(
        F.col("rank") <= NEIGHBOURS
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every row whose vec_id is divisible by QUERY_EVERY."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(vectors, F.col("vec_id") % QUERY_EVERY == 0)
