"""Remove long byte strings that documents repeat from earlier ones.

Equal strings are found with a Burrows-Wheeler transform: starting from the
empty string, all intervals of equal prefixes are extended by one byte to the
left at a time, breadth first, which gives the common prefixes of neighbouring
suffixes by increasing length. The search stops at the wanted length; suffixes
not told apart by then begin with the same string.

To split the work, every string gets an anchor: of the short pieces in it, the
one with the smallest hash. Equal strings have equal anchors, so each anchor's
surroundings can go to a task of their own. Only anchors that several texts
share are looked at, equal surroundings count once, and of equal texts only one.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.llm.near_duplicates import blocks
from zonal.llm.shingles import LETTERS, MULTIPLIER, mix
from zonal.session import checkpoint_root

LENGTH = 50
ANCHOR_BYTES = 16
ANCHOR_TASK_BYTES = 32 << 20  # of text for each task that compares anchors
SEARCH_TASK_BYTES = 6 << 20  # of text for each task that searches
SEARCH_PIECES = 1000  # in one search, or more if they have one anchor


def anchors(texts: Sequence[bytes], length: int = LENGTH) -> tuple[np.ndarray, ...]:
    """Runs of successive string starts with the same anchor: hash, text, first start, number of starts."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none.astype(np.uint64), none, none, none
    hashes, width = LETTERS[data], 1
    while width < ANCHOR_BYTES:  # hashes of pieces of twice the width
        power = np.uint64(pow(MULTIPLIER, width, 2**64))
        hashes, width = hashes[:-width] * power + hashes[width:], 2 * width
    least, width, pieces = mix(hashes), 1, length - ANCHOR_BYTES + 1
    while width < pieces:
        step = min(width, pieces - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    ends = np.cumsum([len(t) for t in texts])
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])[: len(least)]
    inside = np.arange(len(least)) + length <= ends[owner]
    change = np.append(True, (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (inside[1:] != inside[:-1]))
    first = np.flatnonzero(change)
    count = np.diff(np.append(first, len(least)))
    first, count = first[inside[first]], count[inside[first]]
    return least[first], owner[first], first - (ends - [len(t) for t in texts])[owner[first]], count


def suffix_order(symbols: np.ndarray, length: int) -> np.ndarray:
    """The positions sorted by the ``length`` or more symbols that follow them."""
    ahead = lambda values, by: np.concatenate([values[by:], np.zeros(min(by, len(values)), values.dtype)])
    key = np.zeros(len(symbols), np.int64)
    for k in range(7):  # symbols have nine bits
        key = key << 9 | ahead(symbols, k)
    width = 7
    while True:
        order = np.argsort(key)
        if width >= length:
            return order
        ordered = key[order]
        rank = np.empty(len(key), np.int64)
        rank[order] = np.cumsum(np.append(1, ordered[1:] != ordered[:-1]))
        key, width = rank << 32 | ahead(rank, width), 2 * width


def common_prefixes(last: np.ndarray, length: int) -> np.ndarray:
    """For each border between neighbours in suffix order, whether they share ``length`` symbols.

    ``last`` is the Burrows-Wheeler transform, in which 0 ends a piece of text.
    """
    n = len(last)
    order = np.argsort(last.astype(np.uint16), kind="stable")
    to = np.empty(n, np.int64)  # where the suffix that is one symbol longer stands
    to[order] = np.arange(n)
    same = last[order[1:]] == last[order[:-1]]
    after, before = np.full(n, n), np.full(n, -1)  # the next and previous position with the same symbol
    after[order[:-1][same]] = order[1:][same]
    before[order[1:][same]] = order[:-1][same]
    unknown = np.ones(n + 1, bool)
    unknown[[0, n]] = False
    low, high = np.array([0]), np.array([n])
    for size in range(length):
        counts = high - low
        shift = np.repeat(low - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts)
        place = np.arange(len(shift)) + shift
        starts = before[place] < np.repeat(low, counts)
        stops = after[place] >= np.repeat(high, counts)
        if size:  # nothing goes on beyond the start of its piece
            starts &= last[place] > 0
            stops &= last[place] > 0
        low, high = np.sort(to[place[starts]]), np.sort(to[place[stops]]) + 1
        new = unknown[high]
        low, high = low[new], high[new]
        unknown[high] = False
        if not len(low):
            break
    return unknown


def first_holders(pieces: Sequence[bytes], holders: np.ndarray, length: int = LENGTH) -> list[np.ndarray]:
    """For each string start in each piece, the smallest holder of any piece with that string."""
    joined = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int64) + 1
    sizes = np.array([len(p) + 1 for p in pieces])
    ends = np.cumsum(sizes)
    joined[ends - 1] = 0
    order = suffix_order(joined, length)
    alike = common_prefixes(joined[order - 1], length)
    groups = np.flatnonzero(~alike[:-1])
    least = np.minimum.reduceat(np.repeat(holders, sizes)[order], groups)
    found = np.empty(len(joined), np.int64)
    found[order] = np.repeat(least, np.diff(np.append(groups, len(joined))))
    return [found[end - size : end - length] for end, size in zip(ends, sizes)]


def shortened(hashes: np.ndarray, tasks: int) -> np.ndarray:
    """Anchor hashes cut to 32 bits for each task; what two texts then share by chance is found out later."""
    return hashes % np.uint64(tasks << 32)


def shared_anchors(texts: DataFrame, tasks: int) -> DataFrame:
    """(text_key, anchor) for anchors in texts with different keys, from (text_key, text).

    Anchors are ``shortened``. A task gets them text by text, in order, with
    each text's key and number of anchors once.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, first, found, owners = np.array(batch["text_key"]), 0, [], []
            for block in blocks(batch["text"]):
                hashes, owner, _, _ = anchors(block)
                order = np.lexsort((hashes, owner))
                hashes, owner = hashes[order], owner[order]
                new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
                found.append(hashes[new])
                owners.append(keys[first + owner[new]])
                first += len(block)
            hashes, owner = shortened(np.concatenate(found), tasks), np.concatenate(owners)
            task = (hashes % np.uint64(tasks)).astype(np.int64)
            order = np.lexsort((hashes, owner, task))
            task, short, owner = task[order], (hashes[order] // np.uint64(tasks)).astype(np.uint32), owner[order]
            texts = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (task[1:] != task[:-1]))[: len(owner)])
            sizes = np.diff(np.append(texts, len(owner))).astype(np.uint32)
            cuts, runs = np.searchsorted(task, np.arange(tasks + 1)), np.searchsorted(task[texts], np.arange(tasks + 1))
            packed = [
                pa.array([values[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())
                for values, at in ((short, cuts), (owner[texts], runs), (sizes, runs))
            ]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(tasks)), *packed], ["task", "anchors", "keys", "sizes"])

    def compare(table: pa.Table) -> pa.Table:
        unpacked = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        task = np.uint64(table["task"][0].as_py())
        hashes = (unpacked("anchors", np.uint32).astype(np.uint64) * np.uint64(tasks) + task).view(np.int64)
        keys = np.repeat(unpacked("keys", np.int64), unpacked("sizes", np.uint32))
        order = np.lexsort((keys, hashes))
        hashes, keys = hashes[order], keys[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (keys[1:] != keys[:-1]))[: len(hashes)]
        hashes, keys = hashes[new], keys[new]
        groups = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1])[: len(hashes)])
        ends = np.append(groups[1:], len(hashes))
        shared = np.repeat(keys[groups] != keys[ends - 1], ends - groups)
        return pa.table({"text_key": keys[shared], "anchor": hashes[shared]})

    packed = texts.select("text_key", "text").mapInArrow(pack, "task long, anchors binary, keys binary, sizes binary")
    return packed.groupBy("task").applyInArrow(compare, "text_key long, anchor long")


def anchored_pieces(texts: DataFrame, tasks: int, distinct: bool) -> DataFrame:
    """The strings around each wanted anchor of each text, from (doc_id, text_key, text, wanted).

    Either every one with its place, or each once a batch with the smallest
    and largest doc_id, so that a piece of many texts is not shuffled for each.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, seen = 0, {}
            for block in blocks(batch["text"]):
                hashes, owner, start, count = anchors(block)
                own = np.split(shortened(hashes, tasks).view(np.int64), np.searchsorted(owner, np.arange(1, len(block))))
                hashes = hashes.view(np.int64)
                wanted = batch["wanted"][first : first + len(block)]
                keep = np.flatnonzero(np.concatenate([np.isin(h, w.values) for h, w in zip(own, wanted)]))
                runs = zip(owner[keep].tolist(), start[keep].tolist(), count[keep].tolist())
                pieces = [block[o][s : s + c + LENGTH - 1] for o, s, c in runs]
                docs, keys = (np.array(batch[c])[first + owner[keep]] for c in ("doc_id", "text_key"))
                first += len(block)
                if distinct:
                    for found, doc in zip(zip(hashes[keep].tolist(), pieces), docs.tolist()):
                        low, high = seen.get(found, (doc, doc))
                        seen[found] = min(low, doc), max(high, doc)
                else:
                    places = [pa.array(c) for c in (docs, keys, start[keep])]
                    columns = [pa.array(hashes[keep]), pa.array(pieces, pa.binary()), *places]
                    yield pa.RecordBatch.from_arrays(columns, ["anchor", "piece", "doc_id", "text_key", "start"])
            if distinct:
                rows = [pa.array([a for a, _ in seen], pa.int64()), pa.array([p for _, p in seen], pa.binary())]
                rows += [pa.array([docs[i] for docs in seen.values()], pa.int64()) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays(rows, ["anchor", "piece", "first_doc", "last_doc"])

    place = "first_doc long, last_doc long" if distinct else "doc_id long, text_key long, start long"
    found = texts.select("doc_id", "text_key", "text", "wanted").mapInArrow(cut, f"anchor long, piece binary, {place}")
    return found.withColumn("piece_key", F.xxhash64("anchor", "piece"))


def earlier_strings(pieces: DataFrame, tasks: int) -> DataFrame:
    """(piece_key, offset, count, first_doc): string starts in each distinct piece and who has them first."""

    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("anchor")
        anchor = np.array(table["anchor"])
        borders = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
        # Pieces of different anchors share no string, and short searches stay in the processor's cache.
        wanted = np.arange(0, len(anchor), SEARCH_PIECES)
        cuts = np.unique(np.append(borders[np.searchsorted(borders, wanted, side="right") - 1], len(anchor))).tolist()
        out: list[tuple[int, int, int, int]] = []
        for begin, end in zip(cuts, cuts[1:]):
            part = table.slice(begin, end - begin)
            firsts = first_holders(part["piece"].to_pylist(), np.array(part["first_doc"]))
            for key, last, least in zip(part["piece_key"].to_pylist(), part["last_doc"].to_pylist(), firsts):
                runs = np.flatnonzero(np.append(True, least[1:] != least[:-1])).tolist()
                holders = zip(runs, [*runs[1:], len(least)], least[runs].tolist())
                out += [(key, a, b - a, doc) for a, b, doc in holders if doc < last]
        columns = zip(*out) if out else ([],) * 4
        return pa.table([pa.array(c, pa.int64()) for c in columns], ["piece_key", "offset", "count", "first_doc"])

    return (
        pieces.withColumn("task", F.pmod("anchor", F.lit(tasks)))
        .repartition("task")  # serves both groupings
        .groupBy("task", "anchor", "piece", "piece_key")
        .agg(F.min("first_doc").alias("first_doc"), F.max("last_doc").alias("last_doc"))
        .groupBy("task")
        .applyInArrow(search, "piece_key long, offset long, count long, first_doc long")
    )


def without_strings(texts: pa.Array, strings: pa.Array) -> pa.Array:
    """Each text without the bytes that the strings starting in the given ranges cover."""
    kept, removed, spans = [], [], []
    for text, ranges in zip(texts, strings):
        data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
        depth = np.zeros(len(data) + 1, np.int64)
        for r in ranges.as_py() or []:
            depth[r["start"]] += 1
            depth[r["start"] + r["count"] + LENGTH - 1] -= 1
        covered = np.cumsum(depth)[:-1] > 0
        kept.append(data[~covered].tobytes())
        removed.append(int(covered.sum()))
        spans.append(int(np.diff(covered, prepend=False)[covered].sum()))
    columns = [pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
    return pa.StructArray.from_arrays(columns, ["kept", "n_removed", "n_spans"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove every byte in a string of LENGTH bytes that also starts in a document with a smaller doc_id.

    ``documents`` has an integer doc_id and a text. One row per row: doc_id,
    text, kept (the remaining bytes, which may end inside a character),
    n_removed and n_spans. Strings are judged on the texts as given and never
    cross documents. Null texts count as empty. Rows without doc_id neither
    lose bytes nor make others lose any.
    """
    checkpoint_root(documents.sparkSession)
    keyed = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    known = keyed.where(F.col("doc_id").isNotNull() & (F.octet_length("text") >= LENGTH))
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    firsts = known.groupBy("text_key").agg(F.min("doc_id").alias("first_doc")).checkpoint()
    tasks = 1 + size // ANCHOR_TASK_BYTES
    shared = shared_anchors(known, tasks)
    wanted = firsts.join(shared.groupBy("text_key").agg(F.collect_list("anchor").alias("wanted")), "text_key").checkpoint()
    # The texts are shuffled by key once, for all the joins below. Spark reuses that shuffle only where nothing is
    # pushed below it; coalesce keeps the condition above.
    dealt = keyed.repartition("text_key")
    first_copy = F.coalesce(F.col("doc_id") <= F.col("first_doc"), F.lit(False))
    texts = dealt.join(wanted, "text_key").where(first_copy)
    earlier = earlier_strings(anchored_pieces(texts, tasks, distinct=True), 1 + size // SEARCH_TASK_BYTES)
    repeated = (
        anchored_pieces(texts, tasks, distinct=False)
        .select("piece_key", "doc_id", "text_key", "start")
        .join(earlier, "piece_key")
        .where("first_doc < doc_id")
        .groupBy(F.col("doc_id").alias("first_doc"), "text_key")
        .agg(F.collect_list(F.struct((F.col("start") + F.col("offset")).alias("start"), "count")).alias("strings"))
    )
    marked = firsts.join(repeated, ["first_doc", "text_key"], "left")
    starts = (F.octet_length("text") - LENGTH + 1).cast("long")
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), starts.alias("count")))
    copy = F.col("doc_id") > F.col("first_doc")
    strings = F.when(copy, whole).when(F.col("doc_id") == F.col("first_doc"), F.col("strings"))
    joined = dealt.join(marked, "text_key", "left").withColumn("strings", strings)
    cut = F.arrow_udf(without_strings, "struct<kept:binary,n_removed:long,n_spans:long>")
    return joined.withColumn("r", cut("text", "strings")).select("doc_id", "text", "r.*")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What every document keeps: doc_id, n_bytes, n_removed, n_spans and kept_sha256."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    return remove_repeats(documents).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )
