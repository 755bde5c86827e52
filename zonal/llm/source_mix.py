"""Mix the documents of several sources to target shares by weighted fair queueing.

Every source serves its documents in shuffled order, over and over up to a
limit. A copy's virtual finish time is the number of words its source has
served by then, divided by the source's target: all sources reach their targets
at time 1. Sorted by finish time, the copies of all sources form the mix, which
ends where the next copy would exceed the budget, the words of all documents.

Running sums are made in blocks of a source's shuffled documents and then over
the blocks, so a source with most of the rows is spread over many tasks. Only
tables with one row for each source are put in order as a whole.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonal.llm.broadcast import small
from zonal.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"
MOST_REPEATS = 3
BLOCK_ROWS = 10_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def rising_weights() -> Column:
    """Weights 1, 2, 3, 1, 2, 3 and so on for sources in order of their names."""
    return (F.col("place") - 1) % 3 + 1


def source_targets(sizes: DataFrame, weight: Column, repeats: int = MOST_REPEATS) -> DataFrame:
    """Add place, weight and target to a table with one row for each source and its source_size.

    Sources share the words of all by weight, but none gets more than
    ``repeats`` times its own; what it leaves goes to the others by weight.
    ``weight`` is a positive number and may use source, source_size and place
    (from 1, by code point, null last).
    """
    everything = Window.partitionBy(F.lit(0))
    by_name = everything.orderBy(F.col("source").asc_nulls_last())
    placed = sizes.withColumn("place", F.row_number().over(by_name)).withColumn("weight", weight)
    most = repeats * F.col("source_size")
    # The first sources to reach their limits are those with the least words for their weight.
    earlier = everything.orderBy(most / F.col("weight"), "place").rowsBetween(Window.unboundedPreceding, -1)
    left = lambda total, gone: F.sum(total).over(everything) - F.coalesce(F.sum(gone).over(earlier), F.lit(0))
    level = left(F.col("source_size"), most) / left(F.col("weight"), F.col("weight"))
    # The level rises with every source that stops at its limit and falls after the last of them.
    return (
        placed.withColumn("level", level)
        .withColumn("target", F.least(most.cast("double"), F.max("level").over(everything) * F.col("weight")))
        .drop("level")
    )


def fair_queue(rows: DataFrame, weight: Column | None = None, repeats: int = MOST_REPEATS) -> DataFrame:
    """When the mix takes each row: ``row`` (a struct of all its columns), source_size, target, served, times.

    ``rows`` has doc_id, source and size (words; null counts as 0). ``served``
    is the number of words that the source has served with this row, the first
    time round. ``times`` holds the finish time of every copy that the mix
    takes, at most ``repeats``; it is empty for a row without words. Null is a
    source of its own. The order depends on doc_id and size only: rows equal in
    both, repeated ones too, each keep their place and are interchangeable. An
    empty table gives an empty result.
    """
    checkpoint_root(rows.sparkSession)
    order = F.xxhash64("doc_id", "size")
    words = F.coalesce("size", F.lit(0)).cast("long")
    slim = rows.select("source", order.alias("order"), words.alias("words"))
    bits = max(1, math.ceil(math.log2(max(2, slim.count() / BLOCK_ROWS))))
    block = F.shiftright("order", 64 - bits)
    blocks = slim.groupBy("source", block.alias("block")).agg(F.sum("words").alias("words")).checkpoint()
    sizes = blocks.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, rising_weights() if weight is None else weight, repeats).checkpoint()
    earlier = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        F.col("source").alias("of"), F.col("block").alias("at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")
    )
    offsets = offsets.join(small(targets), F.col("of").eqNullSafe(F.col("source"))).drop("source", "weight").checkpoint()

    so_far = Window.partitionBy("source", "block").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    ordered = rows.select(
        F.struct("*").alias("row"), "source", "doc_id", "size", order.alias("order"), block.alias("block"), words.alias("words")
    ).withColumn("in_block", F.sum("words").over(so_far))
    served = ordered.join(small(offsets), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at"))).select(
        "row", "words", "place", "source_size", "target", (F.col("before") + F.col("in_block")).alias("served")
    )
    # A source stops once it has served its target, so at most one of its copies ends after time 1.
    copy = lambda number: F.struct(
        ((number * F.col("source_size") + F.col("served")) / F.col("target")).alias("time"), F.col("place").alias("place")
    )
    begun = lambda number: number * F.col("source_size") + F.col("served") - F.col("words") < F.col("target")
    numbers = F.filter(F.sequence(F.lit(0), F.lit(repeats - 1)), begun)
    queue = served.withColumn("copies", F.when(F.col("words") > 0, F.transform(numbers, copy)).otherwise(F.array()))
    last = _last_copy(queue, targets)
    taken = F.filter("copies", lambda c: (c["time"] <= 1) | (c <= last))
    return queue.select("row", "source_size", "target", "served", F.transform(taken, lambda c: c["time"]).alias("times"))


def _last_copy(queue: DataFrame, targets: DataFrame) -> Column:
    """The last copy, in order of finish time, with which the mix stays within the budget."""
    copies = queue.select("words", F.explode("copies").alias("copy"))
    late = F.col("copy.time") > 1
    in_time = copies.where(~late).agg(F.coalesce(F.sum("words"), F.lit(0)).alias("in_time"))
    budget = targets.agg(F.coalesce(F.sum("source_size"), F.lit(0)).alias("budget"))
    room = in_time.join(budget).select((F.col("budget") - F.col("in_time")).alias("room"))
    by_time = Window.partitionBy(F.lit(0)).orderBy("copy").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        copies.where(late)
        .withColumn("total", F.sum("words").over(by_time))
        .join(F.broadcast(room), F.col("total") <= F.col("room"))
        .agg(F.max("copy").alias("copy"))
        .first()
        .copy
    )
    return F.struct(F.lit(last.time if last else 1.0).alias("time"), F.lit(last.place if last else 0).alias("place"))


def mixed_documents(documents: DataFrame, weight: Column | None = None, repeats: int = MOST_REPEATS) -> DataFrame:
    """The mix itself: every copy taken, as ``document`` (a struct of all columns) and ``time``, in order of time.

    ``documents`` has doc_id, source, text and any other columns.
    """
    sized = documents.select(F.struct("*").alias("document"), "doc_id", "source", word_count(F.col("text")).alias("size"))
    copies = fair_queue(sized, weight, repeats).select("row.document", F.explode("times").alias("time"))
    return copies.orderBy("time", "document.source", "document.doc_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document go into a mix of all sources, in the order of their first turn.

    One row per row of ``documents``: doc_id, size, source_size, target (of its
    source) and taken (words, repeats counted).
    """
    checkpoint_root(spark)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    sizes = documents.select("doc_id", "source", word_count(F.col("text")).alias("size")).checkpoint()
    queue = fair_queue(sizes).orderBy(F.try_divide("served", "target"), "row.doc_id")
    taken = F.col("row.size") * F.size("times")
    return queue.select("row.doc_id", "row.size", "source_size", "target", taken.cast("long").alias("taken"))
