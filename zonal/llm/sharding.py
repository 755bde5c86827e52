"""Deal rows into shards of limited size by extendible hashing.

A directory maps the first bits of a row's hash to a shard. It starts with one
shard for all rows; only a shard over the byte limit is split on one more bit,
until all fit. Shards are named by their bits, so a shard that did not split
keeps its rows and its name when the data grows elsewhere.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonal.llm.broadcast import BROADCAST_ROWS
from zonal.session import checkpoint_root

SHARD_BYTES = 64 << 20
HASH_BITS = 64
BITS_AT_ONCE = 6


def first_bits(value: str, depth: Column, bits: int = HASH_BITS) -> Column:
    """The first ``depth`` of a number's ``bits`` bits."""
    shifted = F.call_function("shiftrightunsigned", F.col(value), (F.lit(bits) - depth).cast("int"))
    return F.when(depth == 0, F.lit(0).cast("long")).otherwise(shifted)


def split_directory(sizes: DataFrame, limit: int) -> DataFrame:
    """(depth, bits, shard_bytes): the shards of rows given as (hash, bytes).

    Sizes are first added up in cells much finer than a shard; every shorter
    prefix is a sum of cells, and a cell's shard is the shortest prefix that
    fits. Only cells that are too large themselves are looked at again with
    more bits. Equal hashes cannot be split and end at full depth.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    low, directory = 0, None
    high = min(HASH_BITS, BITS_AT_ONCE + max(0, math.ceil(math.log2(max(1, total / limit)))))
    while True:
        cells = sizes.groupBy(first_bits("hash", F.lit(high)).alias("cell")).agg(F.sum("bytes").alias("bytes"))
        prefixes = cells.select("cell", "bytes", F.explode(F.sequence(F.lit(low), F.lit(high))).alias("depth"))
        prefixes = prefixes.withColumn("bits", first_bits("cell", F.col("depth"), high))
        full = F.lit(high == HASH_BITS) & (F.col("depth") == HASH_BITS)
        sums = prefixes.groupBy("depth", "bits").agg(F.sum("bytes").alias("shard_bytes"))
        fits = sums.where((F.col("shard_bytes") <= limit) | full)
        found = (
            prefixes.join(fits, ["depth", "bits"])
            .groupBy("cell")
            .agg(F.min(F.struct("depth", "bits", "shard_bytes")).alias("shard"))
            .checkpoint()
        )
        shards = found.select("shard.*").distinct()
        directory = shards if directory is None else directory.union(shards)
        if high == HASH_BITS:
            return directory.checkpoint()
        rest = sizes.withColumn("cell", first_bits("hash", F.lit(high))).join(found, "cell", "left_anti")
        sizes = rest.select("hash", "bytes").checkpoint()
        if sizes.isEmpty():
            return directory.checkpoint()
        low, high = high + 1, min(HASH_BITS, high + BITS_AT_ONCE)


def row_hash(rows: DataFrame) -> Column:
    """A hash of all columns; maps, which Spark does not hash, count as JSON."""
    return F.xxhash64(*[F.to_json(F.struct(c)) if "map<" in kind else F.col(c) for c, kind in rows.dtypes])


def deal_equal_rows(rows: DataFrame, limit: int) -> DataFrame:
    """Deal rows (hash, row, row_bytes, shard) with too large a hash in turn into parts that fit.

    Rows are numbered where they are stored, and each stored part starts after
    the rows of the parts before it, so no task holds all rows of a hash.
    """
    rows = rows.withColumn("stored", F.spark_partition_id()).checkpoint()
    starts = (
        rows.groupBy("hash", "stored")
        .agg(F.count("*").alias("n"), F.max("row_bytes").alias("most"))
        .select(
            "hash",
            "stored",
            (F.sum("n").over(Window.partitionBy("hash").orderBy("stored")) - F.col("n")).alias("start"),
            F.greatest(F.lit(1), F.floor(limit / F.max("most").over(Window.partitionBy("hash")))).alias("fit"),
        )
    )
    place = F.row_number().over(Window.partitionBy("hash", "stored").orderBy("row_bytes")) - 1 + F.col("start")
    dealt = rows.join(starts, ["hash", "stored"]).withColumn("part", F.floor(place / F.col("fit")))
    return dealt.select(
        "row",
        "row_bytes",
        F.concat("shard", F.lit("-"), F.col("part").cast("string")).alias("shard"),
        F.sum("row_bytes").over(Window.partitionBy("hash", "part")).alias("shard_bytes"),
    )


def assign_shards(rows: DataFrame, size: Column, limit: int = SHARD_BYTES) -> DataFrame:
    """Each row as a struct ``row`` with its ``row_bytes``, ``shard`` and ``shard_bytes``.

    A row's hash covers all its columns. ``shard`` holds the leading bits as
    text, empty if all rows fit in one. Rows that are equal in every column and
    together exceed the limit are dealt into numbered parts that fit; a single row
    over the limit is a shard of its own. Null sizes count as 0, and an empty
    table gives no rows.
    """
    checkpoint_root(rows.sparkSession)
    hashed = rows.select(
        F.struct("*").alias("row"), row_hash(rows).alias("hash"), F.coalesce(size, F.lit(0)).cast("long").alias("row_bytes")
    )
    sizes = hashed.groupBy("hash").agg(F.sum("row_bytes").alias("bytes")).checkpoint()
    directory = split_directory(sizes, limit)
    depths = [r.depth for r in directory.select("depth").distinct().collect()] or [0]  # at most one for each bit
    prefixes = F.array(*[F.struct(F.lit(d).alias("depth"), first_bits("hash", F.lit(d)).alias("bits")) for d in depths])
    name = F.expr(f"right(lpad(bin(bits), {HASH_BITS}, '0'), depth)")

    def located(table: DataFrame, directory: DataFrame) -> DataFrame:
        found = table.select("*", F.inline(prefixes)).join(directory, ["depth", "bits"])
        return found.select(*table.columns, name.alias("shard"), "shard_bytes")

    if directory.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS:
        found = located(hashed, F.broadcast(directory))
    else:  # find the shards of the hashes alone, so that rows move only once
        found = hashed.join(located(sizes.select("hash"), directory), "hash")
    result = ["row", "row_bytes", "shard", "shard_bytes"]
    if directory.where(F.col("shard_bytes") > limit).isEmpty():
        return found.select(*result)
    equal = (F.col("shard_bytes") > limit) & (F.col("row_bytes") < F.col("shard_bytes"))
    return found.where(~equal).select(*result).union(deal_equal_rows(found.where(equal), limit))


def write_shards(rows: DataFrame, size: Column, path: str, limit: int = SHARD_BYTES) -> None:
    """Write the rows as Parquet with one folder and file for each shard."""
    shards = assign_shards(rows, size, limit).select("row.*", F.concat(F.lit("s"), "shard").alias("shard"))
    shards.repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document: doc_id, n_bytes, shard and shard_bytes (of all texts in it)."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = assign_shards(documents, F.octet_length("text"))
    return found.select("row.doc_id", F.col("row_bytes").alias("n_bytes"), "shard", "shard_bytes")
