"""Byte-pair encoding and decoding with a pair occurrence index.

The words of a block of texts that are not yet known are encoded together.
An index maps every mergeable pair of symbols to all its positions in the
block; merges are applied in ascending rank, each to its whole position list,
and only the lists of the neighbouring pairs change. A word's ids are kept for
later blocks in a cache of limited size, so memory does not grow with the
input.

The vocabulary is a JSON file of the public ``tokenizers`` format: BPE with an
end-of-word suffix over byte-level characters, texts in NFC and lower case.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

VOCABULARY_FILE = "word_bpe_49k.json"
WORD_END = "</w>"
# Unicode white space; the separators U+001C to U+001F are ordinary characters here.
SPACE = "\t-\r \x85\xa0  -     　"
SPACES = regex.compile(f"[{SPACE}]+")
WORD = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
CACHED_WORDS = 150_000
PAIR = 1 << 32  # a pair of symbols as one number: left * PAIR + right
END, GONE = -1, -2  # between words; merged into the symbol before it


def split_words(chunk: str) -> list[str]:
    """The words of text without white space, normalised and in lower case."""
    if not chunk.isascii():
        chunk = unicodedata.normalize("NFC", chunk)
    # Letters are lowered one by one: at a word's end, a whole string's sigma would become another letter.
    lower = "".join([c.lower() for c in chunk]) if "Σ" in chunk else chunk.lower()
    return [lower] if lower.isalpha() else WORD.findall(lower)


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Ids, merge ranks and special strings of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.text_of = {i: token for token, i in [*ids.items(), *self.special.items()]}
        characters = byte_characters()
        self.inner = np.array([ids[c] for c in characters])
        self.final = np.array([ids[c + WORD_END] for c in characters])
        merges = [(ids[a], ids[b], ids[a + b]) for a, b in spec["model"]["merges"]]
        self.merges = np.array(merges, dtype=np.int64).reshape(-1, 3)
        keys = self.merges[:, 0] * PAIR + self.merges[:, 1]
        self.rank_of = np.argsort(keys, kind="stable")
        self.keys = np.append(keys[self.rank_of], np.iinfo(np.int64).max)
        first_use: dict[int, int] = {}
        for rank, (left, right, _) in enumerate(merges):
            first_use.setdefault(left, rank)
            first_use.setdefault(right, rank)
        # Merges whose result already takes part in a merge of a lower rank.
        self.out_of_order = {r for r, m in enumerate(merges) if first_use.get(m[2], r) < r}

    def mergeable(self, symbols: np.ndarray, after: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Those positions whose pair of symbols merges, ordered by the pairs' ranks, and the ranks."""
        pairs = symbols[at] * PAIR + symbols[after[at]]
        found = np.searchsorted(self.keys, pairs)
        hit = self.keys[found] == pairs
        ranks, at = self.rank_of[found[hit]], at[hit]
        order = np.argsort(ranks, kind="stable")
        return at[order], ranks[order]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words (lower-case UTF-8, none empty) in a row, and each word's number of ids."""
        # A word's bytes are its first symbols; END closes each word and stands before the first.
        joined = np.frombuffer(b"\0" + b"\0".join(words) + b"\0", np.uint8)
        ends = np.cumsum([0] + [len(w) + 1 for w in words])
        symbols = self.inner[joined]
        symbols[ends[1:] - 1] = self.final[joined[ends[1:] - 1]]
        symbols[ends] = END
        after = np.arange(1, len(symbols) + 1)
        after[-1] = len(symbols) - 1
        before = np.arange(-1, len(symbols) - 1)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def enter(at: np.ndarray) -> None:
            """Add positions to the lists of the pairs that now start there."""
            at, ranks = self.mergeable(symbols, after, at)
            if not len(at):
                return
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            starts = [0, *cuts.tolist(), len(at)]
            for rank, lo, hi in zip(ranks[starts[:-1]].tolist(), starts, starts[1:]):
                if rank in places:
                    places[rank].append(at[lo:hi])
                else:
                    places[rank] = [at[lo:hi]]
                    heapq.heappush(active, rank)

        enter(np.arange(len(symbols)))
        while active:
            rank = heapq.heappop(active)
            left, right, merged = self.merges[rank].tolist()
            lists = places.pop(rank)
            at = np.unique(np.concatenate(lists)) if len(lists) > 1 else lists[0]
            at = at[(symbols[at] == left) & (symbols[after[at]] == right)]
            if not len(at):
                continue
            if rank in self.out_of_order:  # a new pair may go first: one merge a word, then look again
                word = np.searchsorted(ends, at)
                first = np.append(True, word[1:] != word[:-1])
                if not first.all():
                    places[rank] = [at[~first]]
                    heapq.heappush(active, rank)
                at = at[first]
            elif left == right:  # in a run of equal symbols, every other position merges
                linked = np.append(False, after[at[:-1]] == at[1:])
                start = np.maximum.accumulate(np.where(linked, 0, np.arange(len(at))))
                at = at[(np.arange(len(at)) - start) % 2 == 0]
            other = after[at]
            symbols[at], symbols[other] = merged, GONE
            after[at] = after[other]
            before[after[at]] = at
            enter(np.union1d(at, before[at]))
        symbols[ends] = GONE
        kept = symbols != GONE
        return symbols[kept], np.add.reduceat(kept, ends[:-1], dtype=np.int64)

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens' strings, separated by spaces."""
        return " ".join([self.text_of[i] for i in ids])


class Codec:
    """Encodes and decodes texts, remembering the words of earlier blocks."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[str, bytes] = {}
        self.special = regex.compile(
            "(" + "|".join(map(regex.escape, sorted(vocabulary.special, key=len, reverse=True))) + ")"
        ) if vocabulary.special else None

    def chunks(self, text: str) -> list[str]:
        """Runs without white space; special strings stand alone."""
        parts = [text]
        if self.special and any(s in text for s in self.vocabulary.special):
            parts = self.special.split(text)
        out: list[str] = []
        for part in parts:
            if part in self.vocabulary.special:
                out.append(part)
            elif any(c in part for c in "\x1c\x1d\x1e\x1f"):
                out += [c for c in SPACES.split(part) if c]
            else:
                out += part.split()
        return out

    def learn(self, chunks: set[str]) -> None:
        """Encode chunks that are not known yet."""
        special = self.vocabulary.special
        split = {c: split_words(c) for c in chunks if c not in special}
        words = list({w for found in split.values() for w in found})
        packed = {}
        if words:
            ids, counts = self.vocabulary.encode_words([w.encode("utf-8") for w in words])
            data, ends = ids.astype("<u4").tobytes(), (np.cumsum(counts) * 4).tolist()
            packed = {w: data[lo:hi] for w, lo, hi in zip(words, [0, *ends], ends)}
        self.known.update({c: b"".join([packed[w] for w in found]) for c, found in split.items()})
        self.known.update({c: np.uint32(special[c]).tobytes() for c in chunks if c in special})

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        new: set[str] = set()
        for text in texts:
            new.update(self.chunks(text or ""))
        new -= self.known.keys()
        if new:
            if self.known and len(self.known) + len(new) > CACHED_WORDS:
                self.known.clear()
                new = set().union(*(self.chunks(t or "") for t in texts))
            self.learn(new)
        known = self.known
        return [b"".join([known[c] for c in self.chunks(t or "")]) for t in texts]

    def decode(self, packed: list[bytes]) -> list[str]:
        """The text of each sequence of packed ids."""
        text_of = self.vocabulary.text_of
        return [" ".join([text_of[i] for i in memoryview(p).cast("I")]) for p in packed]


def blocks(values: pa.Array, length: int = 4_000_000) -> Iterator[list]:
    """The strings in order, in lists of limited total length (one long string may exceed it)."""
    block, size = [], 0
    for item in values:
        value = item.as_py()
        block.append(value)
        size += len(value or "")
        if size >= length:
            yield block
            block, size = [], 0
    if block:
        yield block


def encoded(text: str | Column, vocabulary_path: str | None = None) -> Column:
    """A text's token ids, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids. Repeated and very long texts are encoded
    whole. ``vocabulary_path`` defaults to the word vocabulary in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    vocabulary = Vocabulary(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))

    @F.arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(vocabulary)
        for batch in batches:
            for block in blocks(batch):
                yield pa.array(codec.encode(block), pa.binary())

    return encode(text)


def decoded(ids: str | Column, vocabulary_path: str | None = None) -> Column:
    """The text of packed token ids: the tokens' strings, separated by spaces."""
    vocabulary = Vocabulary(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = Codec(vocabulary)
        for batch in batches:
            for block in blocks(batch):
                yield pa.array(codec.decode([ids or b"" for ids in block]), pa.string())

    return decode(ids)


def encode_documents(documents: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Documents with their packed ``token_ids`` and ``n_tokens`` in place of the text.

    Null and empty texts have no tokens. Columns that already have these names
    are replaced; all others stay.
    """
    ids = documents.withColumn("token_ids", encoded("text", vocabulary_path)).drop("text")
    return ids.withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; token counts and digests of both results.

    One row per row of ``documents``: doc_id, n_tokens, ids_sha256 (of the ids
    as little-endian unsigned 32-bit integers) and decoded_sha256 (of the
    decoded text in UTF-8). Null and empty texts have no tokens.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    both = encode_documents(documents).withColumn("decoded", decoded("token_ids"))
    return both.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
