"""Find benchmark passages inside training documents, with SQL functions only.

A benchmark item is cut into windows of consecutive words. A document holds a
window only if it holds the window's rarest word, so that word alone (the
necessary prefix of the window's words, ordered by rarity over all documents)
is joined with the documents' words. A candidate must leave room for the whole
window before and after that word, and is then compared word by word.

Lower-casing touches A to Z only; words are runs of ASCII letters, ASCII
digits and any characters beyond ASCII.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.llm.broadcast import small
from zonal.session import checkpoint_root

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 13


def words(text: Column) -> Column:
    """The words of a text whose letters A to Z are lower-case already."""
    return F.array_remove(F.split(text, SEPARATORS), "")


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def folded(text: Column) -> Column:
    """Lower case for join keys; a capital sigma gives the same letter wherever it stands."""
    return F.translate(F.lower(text), "ς", "σ")


def word_key(word: Column) -> Column:
    """A join key that is equal for words equal up to case."""
    return F.xxhash64(folded(word))


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """(item_id, window): every run of ``length`` words; a shorter item is one window."""
    split = items.select("item_id", words(lower_ascii(F.col("text"))).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1)))
    return split.select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id", F.slice("words", F.col("start"), length).alias("window")
    ).distinct()


def rarest_words(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """(key, offset, item_id, window): each window with its rarest word in the documents.

    A window with a word that no document has cannot occur and is left out.
    """
    placed = windows.select("*", F.posexplode("window").alias("offset", "word")).withColumn("key", word_key(F.col("word")))
    wanted = small(placed.select("key").distinct())
    found = (
        documents.select(F.explode_outer(words(folded(F.col("text")))).alias("word"))
        .select(F.xxhash64("word").alias("key"))
        .join(wanted, "key")
        .groupBy("key")
        .agg(F.count("*").alias("n"))
    )
    return (
        placed.join(found, "key", "left")
        .groupBy("item_id", "window")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "key", "offset")).alias("rarest"))
        .where("rarest.n > 0")
        .select("rarest.key", "rarest.offset", "item_id", "window")
    )


def find_passages(documents: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Each document with the benchmark windows that it holds.

    ``documents`` has doc_id, text and any other columns; ``items`` has item_id
    and text. The result has one row per document row: ``document`` (a struct
    of all its columns), n_words, n_hit (words inside any occurrence of a
    window) and item_ids (sorted strings). Null and empty texts hold no words;
    null and empty items have no windows, and repeated items count once. Rows
    that share a doc_id are judged by their own texts.
    """
    checkpoint_root(documents.sparkSession)
    rarest = small(rarest_words(documents, item_windows(items, window_words)).checkpoint())
    start = F.col("pos") - F.col("offset")
    candidates = (
        documents.select("doc_id", F.posexplode_outer(words(folded(F.col("text")))).alias("pos", "word"))
        .select("doc_id", "pos", F.xxhash64("word").alias("key"))
        .join(rarest, "key")
        .where(start >= 0)
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct(start.alias("start"), "item_id", "window")).alias("candidates"))
    )
    rows = documents.select(F.struct("*").alias("document"))
    joined = rows.join(candidates, F.col("document.doc_id").eqNullSafe(F.col("doc_id")), "left")
    text = F.col("document.text")
    # A one-element explode works a column out once; a filter on the result would else repeat it.
    once = lambda column: F.explode(F.array(column))
    lowered = F.when(F.col("candidates").isNull(), F.lower(text)).otherwise(lower_ascii(text))
    compared = joined.select("document", "candidates", once(words(lowered)).alias("words"))
    fits = lambda c: c["start"] + F.size(c["window"]) <= F.size("words")
    same = lambda c: F.slice(F.col("words"), c["start"] + 1, F.size(c["window"])) == c["window"]
    hits = F.filter("candidates", lambda c: fits(c) & same(c))
    matched = compared.select(
        "document",
        F.greatest(F.size("words"), F.lit(0)).cast("long").alias("n_words"),
        once(F.coalesce(hits, F.array())).alias("hits"),
    )
    covered = F.transform("hits", lambda h: F.sequence(h["start"], h["start"] + F.size(h["window"]) - 1))
    return matched.select(
        "document",
        "n_words",
        F.size(F.array_distinct(F.flatten(covered))).cast("long").alias("n_hit"),
        F.array_sort(
            F.array_distinct(F.array_compact(F.transform("hits", lambda h: h["item_id"].cast("string"))))
        ).alias("item_ids"),
    )


def contaminated() -> Column:
    """At least a twentieth of a document's words are benchmark passages."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text.

    One row per row of ``documents``: doc_id, n_words, n_hit, n_items,
    items_sha256 (of the comma-joined item ids) and contaminated.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_passages(documents, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "document.doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
