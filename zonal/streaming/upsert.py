"""Keyed tables that Structured Streaming micro-batches keep current.

A ``StreamState`` is a folder of keyed tables. The rows of each table are dealt
into buckets by a hash of their key. A batch rewrites only the buckets that its
keys fall in, as new Parquet folders; then one small manifest, replaced by an
atomic rename, names the current folder of every bucket of every table. So:

* a reader sees all tables before or after a batch, never in between;
* after a stop, Spark's checkpoint replays the unfinished batch on the state it
  met the first time, and a batch that the manifest already names is skipped,
  so nothing counts twice;
* folders written by a batch that stopped before its manifest are never read.

Replaced folders stay in place, so a reader that started earlier can finish.
"""

from __future__ import annotations

import json
import math
import uuid
from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonal.sources.writers import is_directory, list_names, read_pointer, write_pointer

BUCKETS = 64
BATCHES = 4  # for all files that wait when a stream starts


@dataclass(frozen=True)
class KeyedTable:
    """Rows of ``schema``, dealt by ``key`` into ``buckets``.

    A bucket is rewritten as a whole by one task, so there should be enough of
    them to keep each below about a gigabyte. Their number is fixed by the
    first batch.
    """

    schema: T.StructType
    key: tuple[str, ...]
    buckets: int = BUCKETS


@dataclass(frozen=True)
class Rewrite:
    """New content of some buckets, which counts once it is committed."""

    table: str
    version: str
    replaced: tuple[int, ...]
    written: tuple[int, ...]  # buckets left without rows have no folder


def no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty table that the optimizer knows to be empty."""
    return spark.range(1).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema]).limit(0)


class StreamState:
    """Keyed tables in one folder that change together, a batch at a time."""

    def __init__(self, spark: SparkSession, folder: str, tables: dict[str, KeyedTable]):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.tables = tables

    def manifest(self) -> dict:
        """The last batch and, for each table, its number of buckets and the buckets held by each version."""
        text = read_pointer(self.spark, self.folder)
        if text is not None:
            return json.loads(text)
        return {"batch": -1, "tables": {n: {"buckets": t.buckets, "versions": {}} for n, t in self.tables.items()}}

    def last_batch(self) -> int:
        """Id of the last committed batch, or -1."""
        return self.manifest()["batch"]

    def bucket(self, name: str) -> Column:
        """The bucket of a row of table ``name``, from its key columns."""
        buckets = self.manifest()["tables"][name]["buckets"]
        return F.pmod(F.xxhash64(*self.tables[name].key), F.lit(buckets)).cast("int")

    def all_buckets(self, name: str) -> list[int]:
        return list(range(self.manifest()["tables"][name]["buckets"]))

    def buckets_of(self, name: str, rows: DataFrame) -> list[int]:
        """The buckets that the keys of ``rows`` fall in; all of them, without a look at ``rows``, if none is written."""
        if not self.manifest()["tables"][name]["versions"]:
            return self.all_buckets(name)
        return sorted(r[0] for r in rows.select(self.bucket(name)).distinct().collect())

    def _rows(self, name: str, versions: dict[str, list[int]]) -> DataFrame:
        schema = self.tables[name].schema
        paths = [f"{self.folder}/{name}/{v}/bucket={b}" for v, held in versions.items() for b in held]
        return self.spark.read.schema(schema).parquet(*paths) if paths else no_rows(self.spark, schema)

    def read(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        """The current rows of a table, or of some of its buckets only."""
        versions = self.manifest()["tables"][name]["versions"]
        if buckets is not None:
            versions = {v: [b for b in held if b in buckets] for v, held in versions.items()}
        return self._rows(name, versions)

    def deal(self, name: str, rows: DataFrame) -> DataFrame:
        """``rows`` of a table with their ``bucket``, shuffled so that each bucket is a partition of its own."""
        placed = rows.select(*self.tables[name].schema.names, self.bucket(name).alias("bucket"))
        return placed.repartitionById(len(self.all_buckets(name)), F.col("bucket"))

    def rewrite(self, name: str, rows: DataFrame, buckets: list[int]) -> Rewrite:
        """Write ``rows`` as the whole new content of ``buckets``; readers don't see it before ``commit``.

        Rows that ``deal`` has placed, and that still have their ``bucket``, are not shuffled again.
        """
        version = uuid.uuid4().hex
        path = f"{self.folder}/{name}/{version}"
        placed = rows if "bucket" in rows.columns else self.deal(name, rows)
        placed.write.partitionBy("bucket").parquet(path)
        written = [int(n.removeprefix("bucket=")) for n in list_names(self.spark, path) if n.startswith("bucket=")]
        return Rewrite(name, version, tuple(buckets), tuple(sorted(written)))

    def written(self, new: Rewrite) -> DataFrame:
        """The rows of a rewrite, committed or not."""
        return self._rows(new.table, {new.version: list(new.written)})

    def commit(self, batch_id: int, rewrites: list[Rewrite]) -> None:
        """Make all rewrites of a batch current at once."""
        manifest = self.manifest()
        for new in rewrites:
            table = manifest["tables"][new.table]
            kept = {v: [b for b in held if b not in new.replaced] for v, held in table["versions"].items()}
            kept[new.version] = list(new.written)
            table["versions"] = {v: held for v, held in kept.items() if held}
        write_pointer(self.spark, self.folder, json.dumps(manifest | {"batch": batch_id}))


def run_stream(
    spark: SparkSession,
    source: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, int], None],
) -> None:
    """Run ``source`` through ``handle`` until every available input is processed.

    ``availableNow`` processes what is there in bounded batches and stops; the
    checkpoint records the source offsets so a later call resumes after them.
    """
    query = (
        source.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_stream(
    spark: SparkSession, folder: str, name: str, schema: T.StructType, files_per_batch: int | None = None
) -> DataFrame:
    """Stream table ``name`` of ``folder``: ``<name>.parquet`` as one file or as a folder of parts.

    New part files landing in the folder are picked up by later runs. A batch
    may rewrite all buckets, so by default the files are dealt into at most
    BATCHES batches: each row is then rewritten a few times, however many files
    there are.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema)
    if not is_directory(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    if files_per_batch is None:
        files = len(spark.read.schema(schema).parquet(path).inputFiles())
        files_per_batch = max(1, math.ceil(files / BATCHES))
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)
