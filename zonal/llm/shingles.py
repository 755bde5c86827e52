"""Hashes of words and word n-grams for many texts at once.

Words are runs of ASCII letters (in lower case), ASCII digits and bytes beyond
ASCII in a UTF-8 text. All functions give the same hashes on every machine.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

MULTIPLIER = 0x9E3779B97F4A7C15  # odd, so that it has an inverse modulo 2**64
PAD = np.uint64(0x2545F4914F6CDD1D)  # stands for the missing words of very short texts


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def word_bytes() -> np.ndarray:
    """For each byte its lower-case form if it belongs to a word, else 0."""
    table = np.zeros(256, np.uint8)
    for first, last in (("0", "9"), ("a", "z"), ("\x80", "\xff")):
        table[ord(first) : ord(last) + 1] = np.arange(ord(first), ord(last) + 1)
    table[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return table


WORD_BYTES = word_bytes()
LETTERS = mix(np.arange(1, 257, dtype=np.uint64))


class Powers:
    """Powers of a constant modulo 2**64, extended as needed."""

    def __init__(self, base: int):
        self.base, self.values = np.uint64(base), np.ones(1, np.uint64)

    def upto(self, count: int) -> np.ndarray:
        if len(self.values) < count:
            self.values = np.full(count, self.base)
            self.values[0] = 1
            np.multiply.accumulate(self.values, out=self.values)
        return self.values[:count]


UP, DOWN = Powers(MULTIPLIER), Powers(pow(MULTIPLIER, -1, 2**64))


def slice_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each slice of a sequence, equal for equal slices wherever they lie."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * UP.upto(len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * DOWN.upto(len(values) + 1)[starts])


def word_hashes(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all texts' words in a row, and where each text's words begin and end."""
    data = WORD_BYTES[np.frombuffer(b"\0".join(texts) + b"\0", np.uint8)]
    edges = np.flatnonzero(np.diff(data != 0, prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    bounds = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    return slice_hashes(LETTERS[data], starts, ends), bounds


def ngram_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's runs of ``size`` words, and their bounds.

    A text with fewer words, but not none, has one n-gram of all its words.
    """
    counts = np.diff(bounds)
    padded = np.where(counts > 0, np.maximum(counts, size), 0)
    new_bounds = np.concatenate([[0], np.cumsum(padded)])
    filled = np.full(new_bounds[-1], PAD)
    filled[np.arange(len(words)) + np.repeat(new_bounds[:-1] - bounds[:-1], counts)] = words
    owner = np.repeat(np.arange(len(counts)), padded)
    starts = np.flatnonzero(owner[: len(owner) - size + 1] == owner[size - 1 :])
    grams = slice_hashes(filled, starts, starts + size)
    return grams, np.concatenate([[0], np.cumsum(np.maximum(padded - size + 1, 0) * (padded > 0))])
