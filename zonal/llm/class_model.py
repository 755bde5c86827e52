"""Score texts with a class-based bigram language model.

Words are assigned to classes by exchange: a word moves to the class that most
raises the likelihood of the class bigrams, until no move helps. A token's
probability is that of its class after the class before it, times that of the
word in its class, both with additive smoothing.

Every word that occurs at least MIN_COUNT times is clustered by itself. The
exchange first moves the FREQUENT most frequent words and ENDINGS groups of all
other words, which share the same last letters. Each clustered word then starts
in the class of its ending, and rounds over all texts move the words to the
classes that fit their neighbours best. Only rarer and unseen words stay with
their ending.

Counts of the HEAD most frequent words are sent to every task. Only the other
words are joined with the table of counts, so no frequent word is shuffled. To
tell their classes, tasks get nine bytes for each other clustered word.
"""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.session import checkpoint_root

CLASSES = 64
FREQUENT = 512
ENDINGS = 512
ANCHORS = FREQUENT + ENDINGS + 1  # what the first exchange moves, and the end of a text
MIN_COUNT = 5  # rarer words say too little about their neighbours to be clustered alone
HEAD = 200_000
SMOOTHING = 0.1
SWEEPS = 20
LEAST_GAIN = 1e-3  # of log likelihood a token, for another round over the texts
END = b""  # stands for the end of a text among the words
COUNTED_WORDS = 400_000  # held in a task's counter before they are passed on
SPLIT_TEXTS = 2000  # cut into words at once
LINKED_TOKENS = 4_000_000  # whose pairs a task counts at once, and about as many in a bucket


def tokens(text: str | None) -> list[bytes]:
    """Runs without ASCII white space, with A to Z in lower case."""
    return (text or "").encode().lower().split()


def split_texts(batch: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """``tokens`` of many texts: all words one after another, and where each text's words start and end."""
    for start in range(0, len(batch), SPLIT_TEXTS):
        texts = pc.fill_null(batch.slice(start, SPLIT_TEXTS), "")
        lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = lists.flatten().cast(pa.binary())
        filled = np.asarray(pc.binary_length(words)) > 0  # outer white space leaves empty words
        ends = np.cumsum(np.append(0, np.asarray(pc.list_value_length(lists))))
        yield words.filter(pa.array(filled)), np.append(0, np.cumsum(filled))[ends]


def ending_unit(word: bytes) -> int:
    return FREQUENT + zlib.crc32(word[-3:]) % ENDINGS


def word_hash(word: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little", signed=True)


def count_words(texts: DataFrame) -> DataFrame:
    """(word, n) over all texts; END is counted once a text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            words, counts = pa.array(counter.keys(), pa.binary()), pa.array(counter.values(), pa.int64())
            return pa.RecordBatch.from_arrays([words, counts], ["word", "n"])

        for batch in batches:
            for words, _ in split_texts(batch["text"]):
                for word, n in zip(*(c.to_pylist() for c in pc.value_counts(words).flatten())):
                    counter[word] += n
                if len(counter) >= COUNTED_WORDS:
                    yield counted()
                    counter.clear()
            counter[END] += batch.num_rows
        yield counted()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The most frequent words with their counts, and hashes of the other clustered words.

    Units are what has a class: first the anchors (frequent words, endings and
    END), then the other clustered words. ``start`` is the anchor that each
    unit starts with.
    """

    words: list[bytes]
    counts: np.ndarray
    hashes: np.ndarray  # in ascending order
    endings: np.ndarray  # of the hashed words

    def __post_init__(self) -> None:
        self.hashed_from = ANCHORS + max(0, int((self.counts >= MIN_COUNT).sum()) - FREQUENT)
        self.unit = np.array([self.unit_of(w, i) for i, w in enumerate(self.words)] + [0], dtype=np.int64)
        own = [ending_unit(w) for w in self.words[FREQUENT : FREQUENT + self.hashed_from - ANCHORS]]
        self.start = np.concatenate([np.arange(ANCHORS), np.array(own, np.int64), self.endings])

    def unit_of(self, word: bytes, rank: int) -> int:
        if word == END:
            return ANCHORS - 1
        if rank < FREQUENT:
            return rank
        return ANCHORS + rank - FREQUENT if self.counts[rank] >= MIN_COUNT else ending_unit(word)

    def frequent(self) -> pa.Array:
        return pa.array(self.words, pa.binary())

    def units(self, words: pa.Array, frequent: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Each word's place among the most frequent, -1 if it has none, and its unit."""
        at = np.asarray(pc.fill_null(pc.index_in(words, frequent), -1)).astype(np.int64)
        units = self.unit[at]
        rest = np.flatnonzero(at < 0)
        if len(rest):
            others = words.take(pa.array(rest)).dictionary_encode()
            units[rest] = self.other_units(others.dictionary.to_pylist())[np.asarray(others.indices)]
        return at, units

    def other_units(self, words: list[bytes]) -> np.ndarray:
        """Units of words that are not among the most frequent."""
        units = np.array([ending_unit(w) for w in words], np.int64)
        if len(self.hashes):
            hashes = np.array([word_hash(w) for w in words], np.int64)
            found = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            units = np.where(self.hashes[found] == hashes, self.hashed_from + found, units)
        return units


def read_vocabulary(counts: DataFrame) -> Vocabulary:
    top = counts.orderBy(F.desc("n"), "word").limit(HEAD).toArrow()
    words, times = top["word"].to_pylist(), np.array(top["n"], dtype=np.float64)
    hashes = endings = np.zeros(0, np.int64)
    if len(words) == HEAD and times[-1] >= MIN_COUNT:
        last, n = F.lit(bytearray(words[-1])), F.lit(int(times[-1]))
        others = counts.where((F.col("n") >= MIN_COUNT) & ((F.col("n") < n) | ((F.col("n") == n) & (F.col("word") > last))))

        def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [w for w in batch["word"].to_pylist() if w != END]
                columns = [pa.array(map(word_hash, found), pa.int64()), pa.array(map(ending_unit, found), pa.int16())]
                yield pa.RecordBatch.from_arrays(columns, ["hash", "ending"])

        table = others.select("word").mapInArrow(described, "hash long, ending short").toArrow()
        order = np.argsort(np.array(table["hash"], dtype=np.int64))
        hashes, endings = (np.array(table[c], dtype=np.int64)[order] for c in ("hash", "ending"))
    return Vocabulary(words, times, hashes, endings)


def link_units(texts: DataFrame, vocabulary: Vocabulary, buckets: int) -> DataFrame:
    """How often units follow each other, as (bucket, before, links); texts begin after an END.

    ``links`` packs three rows of numbers: units, their neighbours and counts.
    The neighbours come before the units or after them. All links of a clustered
    word are in one bucket; those between two anchors are spread over all.
    """
    size = len(vocabulary.start)

    def packed(tokens: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(tokens), return_counts=True)
        first, second = pairs // size, pairs % size
        rows = []
        for before, unit, other in ((False, first, second), (True, second, first)):
            kept = (unit >= ANCHORS) | ((other < ANCHORS) & (not before))
            links = np.stack([unit, other, n])[:, kept].astype(np.uint32)
            bucket = np.where(links[0] >= ANCHORS, links[0], links[0] + links[1]) % buckets
            order = np.argsort(bucket, kind="stable")
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            links = links[:, order]
            rows += [(k, before, links[:, i:j].tobytes()) for k, (i, j) in enumerate(zip(ends, ends[1:])) if i < j]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int32(), pa.bool_(), pa.binary()))]
        return pa.RecordBatch.from_arrays(columns, ["bucket", "before", "links"])

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, held, n = vocabulary.frequent(), [], 0
        for batch in batches:
            for words, ends in split_texts(batch["text"]):
                units = np.insert(vocabulary.units(words, frequent)[1], ends[1:], ANCHORS - 1)
                held.append(np.append(ANCHORS - 1, units[:-1]) * size + units)
                n += len(units)
                if n >= LINKED_TOKENS:
                    yield packed(held)
                    held, n = [], 0
        if held:
            yield packed(held)

    return texts.select("text").mapInArrow(link, "bucket int, before boolean, links binary").repartition("bucket")


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, np.ndarray]]:
    for batch in batches:
        for bucket, before, links in zip(*batch.columns):
            yield bucket.as_py(), before.as_py(), np.frombuffer(links.as_buffer(), np.uint32).reshape(3, -1)


def count_pairs(links: DataFrame, of: np.ndarray, groups: int) -> np.ndarray:
    """How often each group of units follows each other one."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(groups * groups, np.int64)
        for _, before, (unit, other, n) in unpacked(batches):
            if before:  # links between two clustered words are also among those after a unit
                kept = other < ANCHORS
                unit, other, n = other[kept], unit[kept], n[kept]
            np.add.at(total, of[unit].astype(np.int64) * groups + of[other], n.astype(np.int64))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pair", "n"])

    table = links.mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(groups * groups)  # the table has at most as many rows
    out[np.array(table["pair"], dtype=np.int64)] = table["n"]
    return out.reshape(groups, groups)


def xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def exchange(pairs: np.ndarray, classes: int = CLASSES) -> np.ndarray:
    """The class of each unit; the last unit has the last class to itself.

    Starts with the units dealt out by frequency, then moves one at a time to
    the class with the highest likelihood.
    """
    units = len(pairs)
    counts = pairs.sum(axis=0)
    order = np.argsort(-counts[:-1], kind="stable")
    of = np.full(units, classes)
    of[order] = np.arange(units - 1) % classes
    member = np.eye(classes + 1)[of]
    table = member.T @ pairs @ member
    for _ in range(SWEEPS):
        moved = 0
        for unit in order[counts[order] > 0]:
            after = np.bincount(of, pairs[unit], classes + 1)
            before = np.bincount(of, pairs[:, unit], classes + 1)
            own, twice = of[unit], pairs[unit, unit]
            after[own] -= twice
            before[own] -= twice
            table[own] -= after
            table[:, own] -= before
            table[own, own] -= twice
            # Joining class c adds ``after`` to its row, ``before`` to its column, and all three where they cross.
            rows = xlogx(table + after).sum(axis=1) - xlogx(table).sum(axis=1)
            columns = xlogx(table + before[:, None]).sum(axis=0) - xlogx(table).sum(axis=0)
            corner, here = np.diag(table), np.arange(classes + 1)
            cross = (
                xlogx(corner + after[here] + before[here] + twice)
                - xlogx(corner + after[here])
                - xlogx(corner + before[here])
                + xlogx(corner)
            )
            out, into = table.sum(axis=1), table.sum(axis=0)
            gain = rows + columns + cross
            gain -= xlogx(out + after.sum() + twice) - xlogx(out) + xlogx(into + before.sum() + twice) - xlogx(into)
            best = int(np.argmax(gain[:classes]))
            if gain[best] <= gain[own] + 1e-6:
                best = own
            table[best] += after
            table[:, best] += before
            table[best, best] += twice
            moved += best != own
            of[unit] = best
        if not moved:
            break
    return of


def likelihood(table: np.ndarray) -> float:
    """The part of the log likelihood that depends on the classes, from the counts of their pairs."""
    return float(xlogx(table).sum() - xlogx(table.sum(axis=0)).sum() - xlogx(table.sum(axis=1)).sum())


def best_classes(links: DataFrame, of: np.ndarray, table: np.ndarray, buckets: int) -> np.ndarray:
    """The classes after each clustered word has moved to where its neighbours are most likely."""
    size, classes = len(of), len(table)
    smooth = table + SMOOTHING
    change = np.log(smooth) - np.log(smooth.sum(axis=1, keepdims=True)) - np.log(smooth.sum(axis=0))
    fit = np.vstack([change.T, change])[:, :-1]  # of neighbours after and before a word; END keeps its class

    def move(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        around: dict[int, np.ndarray] = {}
        for bucket, before, (unit, other, n) in unpacked(batches):
            if bucket not in around:
                around[bucket] = np.zeros((size // buckets + 1) * 2 * classes, np.float32)
            cell = (unit // buckets).astype(np.int64) * 2 * classes + before * classes + of[other]
            np.add.at(around[bucket], cell, n.astype(np.float32))
        for bucket, sums in around.items():
            sums = sums.reshape(-1, 2 * classes)
            units = np.arange(len(sums)) * buckets + bucket
            moved = np.flatnonzero((units >= ANCHORS) & sums.any(axis=1))
            best = np.argmax(sums[moved] @ fit, axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(units[moved]), pa.array(best)], ["unit", "class"])

    found = links.mapInArrow(move, "unit long, class long").toArrow()
    out = of.copy()
    out[np.array(found["unit"], dtype=np.int64)] = np.array(found["class"], dtype=np.int64)
    return out


def cluster(links: DataFrame, vocabulary: Vocabulary, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The class of each unit, and how often each class follows each other one."""
    of = exchange(count_pairs(links, vocabulary.start, ANCHORS))[vocabulary.start].astype(np.uint8)
    table = count_pairs(links, of, CLASSES + 1)
    for _ in range(SWEEPS):
        moved = best_classes(links, of, table, buckets)
        after = count_pairs(links, moved, CLASSES + 1)
        gain = likelihood(after) - likelihood(table)
        if gain > 0:
            of, table = moved, after
        if gain <= LEAST_GAIN * table.sum():
            break
    return of, table


@dataclass
class ClassModel:
    """Everything that scoring needs besides the counts of rare words.

    ``of`` is the class of each unit. ``step[a, b]`` is the log10 probability of
    class b after class a, over the smoothed number of words in b.
    """

    vocabulary: Vocabulary
    of: np.ndarray
    step: np.ndarray

    def score(self, texts: pa.Array, frequent: pa.Array) -> Iterator[tuple[int, float, float, int, Counter[bytes]]]:
        """For each text its tokens, class part, log10 counts and number of frequent words, and the rare words."""
        logs = np.log10(self.vocabulary.counts + SMOOTHING)
        for words, ends in split_texts(texts):
            closed = np.insert(np.arange(len(words)), ends[1:], len(words))  # END follows each text
            words = pa.concat_arrays([words, pa.array([END], pa.binary())]).take(pa.array(closed))
            at, units = self.vocabulary.units(words, frequent)
            classes = self.of[units]
            ends = ends + np.arange(len(ends))
            before = np.append(self.of[ANCHORS - 1], classes[:-1])
            before[ends[:-1]] = self.of[ANCHORS - 1]
            steps = self.step[before, classes]
            places = np.flatnonzero(at < 0)
            rare = words.take(pa.array(places)).to_pylist()
            cuts = np.searchsorted(places, ends)
            for i, j, k, m in zip(ends, ends[1:], cuts, cuts[1:]):
                known = at[i:j][at[i:j] >= 0]
                yield int(j - i), float(steps[i:j].sum()), float(logs[known].sum()), len(known), Counter(rare[k:m])


def fit_classes(texts: DataFrame, counts: DataFrame, n_tokens: int) -> ClassModel:
    """Train on texts, their word counts and the sum of these."""
    vocabulary = read_vocabulary(counts)
    buckets = n_tokens // LINKED_TOKENS + 1
    of, table = cluster(link_units(texts, vocabulary, buckets).checkpoint(), vocabulary, buckets)

    @F.arrow_udf("long")
    def class_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        frequent = vocabulary.frequent()
        for words in batches:
            yield pa.array(of[vocabulary.units(words, frequent)[1]], pa.int64())

    distinct = np.zeros(CLASSES + 1)
    for row in counts.select(class_of("word").alias("class")).groupBy("class").count().collect():  # a row a class
        distinct[row["class"]] = row["count"]
    words = table.sum(axis=0) + SMOOTHING * (distinct + 1)
    table = table + SMOOTHING
    change = np.log10(table / table.sum(axis=1, keepdims=True))
    return ClassModel(vocabulary, of, change - np.log10(words))


def score_texts(documents: DataFrame, learn: Column) -> DataFrame:
    """Each document's log10 probability under the model and under plain word counts.

    The model learns from the rows for which ``learn`` is true. One row per
    row, as a struct ``document`` of its columns without the text, with
    n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score and score. Null texts count as empty.
    """
    checkpoint_root(documents.sparkSession)
    training = documents.where(learn)
    counts = count_words(training).where("n > 0").checkpoint()
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count("*").alias("words")).first()
    model = fit_classes(training, counts, totals.tokens)

    @F.arrow_udf("struct<tokens:long,steps:double,logs:double,known:long,rare:array<struct<word:binary,n:long>>>")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        frequent = model.vocabulary.frequent()
        kinds = (pa.int64(), pa.float64(), pa.float64(), pa.int64())
        for batch in batches:
            *numbers, rare = zip(*model.score(batch, frequent))
            ends = np.cumsum([0, *map(len, rare)]).astype(np.int32)
            words = pa.array([w for r in rare for w in r], pa.binary())
            times = pa.array([n for r in rare for n in r.values()], pa.int64())
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([words, times], ["word", "n"]))
            columns = [pa.array(c, k) for c, k in zip(numbers, kinds)]
            yield pa.StructArray.from_arrays([*columns, lists], ["tokens", "steps", "logs", "known", "rare"])

    others = [c for c in documents.columns if c != "text"]
    scored = documents.select(
        F.struct(*others).alias("document"), score("text").alias("s"), F.monotonically_increasing_id().alias("row")
    ).checkpoint()
    rare = (
        scored.select("row", F.inline("s.rare").alias("word", "times"))
        .join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + F.lit(SMOOTHING))).alias("logs"),
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("known"),
        )
    )
    logs = F.col("s.logs") + F.coalesce(rare.logs, F.lit(0.0))
    scale = float(np.log10(totals.tokens + SMOOTHING * (totals.words + 1)))
    return scored.join(rare, "row", "left").select(
        "document",
        F.col("s.tokens").alias("n_tokens"),
        (F.col("s.known") + F.coalesce(rare.known, F.lit(0))).alias("n_known"),
        F.lit(totals.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("s.tokens") * F.lit(scale)).alias("base_score"),
        (logs + F.col("s.steps")).alias("score"),
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a tenth of them, told by their id, is held out from training.

    One row per row of ``documents``: doc_id, held_out, n_tokens, n_known,
    train_tokens, base_score, score and perplexity (per token).
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    remainder = F.crc32(F.col("doc_id").cast("string")) % 10
    scored = score_texts(documents, remainder != 0).withColumn("doc_id", F.col("document.doc_id"))
    return scored.select(
        "doc_id",
        F.coalesce(remainder == 0, F.lit(False)).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )
