"""Vectorised words and n-gram hashes of whole texts, shared by the corpus operators.

A run of texts becomes one array of codes (bytes or code points). Every substring has a
64-bit polynomial hash that follows from two prefix sums, so words and character n-grams
are hashed without a Python step per word. Hashes depend on the text alone: every task,
retry and cluster computes the same ones.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
RUN_CODES = 1 << 18  # texts are taken together up to this many codes; a longer text is alone


@functools.lru_cache(maxsize=4)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a run of texts, in order: bounds in ``codes``, text number and hash."""

    codes: np.ndarray
    sums: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    rows: int

    def hash_spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of codes[start:end] for arrays of bounds; equal spans hash alike."""
        back = _powers(_size(len(self.sums)))[1]
        return mix((self.sums[end] - self.sums[start]) * back[start] + (end - start).astype(np.uint64))

    def hash_groups(self, first: np.ndarray, n: int) -> np.ndarray:
        """Hash of the n words from each index in ``first``."""
        total = np.zeros(len(first), np.uint64)
        for k in range(n):
            total = total * np.uint64(BASE) + self.hash[first + k]
        return mix(total + np.uint64(n))

    @functools.cached_property
    def hash(self) -> np.ndarray:
        return self.hash_spans(self.start, self.end)

    @functools.cached_property
    def first(self) -> np.ndarray:
        """Index of the first word of each text, and the number of words at the end."""
        return np.searchsorted(self.row, np.arange(self.rows + 1))


def _size(n: int) -> int:
    return max(RUN_CODES * 2, 1 << (n - 1).bit_length())


def words_of(codes: np.ndarray, ends: np.ndarray, kinds: np.ndarray) -> Words:
    """Words are maximal runs of codes of one kind but 0; ``ends`` are separators."""
    kind = np.zeros(len(codes) + 2, np.uint8)
    kind[1:-1] = kinds[codes]
    kind[ends + 1] = 0
    edges = np.flatnonzero(kind[1:] != kind[:-1])
    forward = _powers(_size(len(codes) + 1))[0]
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * forward[: len(codes)], out=sums[1:])
    inside = np.flatnonzero(kind[edges + 1])
    start, end = edges[inside], edges[inside + 1] if len(inside) else edges[:0]
    return Words(codes, sums, start, end, np.searchsorted(ends, start), len(ends))


def runs(texts: list, longest: int = RUN_CODES) -> Iterator[tuple[int, list]]:
    """Split texts into consecutive runs of bounded total length: (first index, texts)."""
    first, total = 0, 0
    for i, text in enumerate(texts):
        size = len(text) + 1
        if i > first and total + size > longest:
            yield first, texts[first:i]
            first, total = i, 0
        total += size
    if first < len(texts):
        yield first, texts[first:]


def byte_words(texts: list[str], kinds: np.ndarray) -> Words:
    """Words by a table over the 256 bytes of UTF-8, with A-Z lower-cased."""
    parts = [t.encode("utf-8", "replace").lower() for t in texts]
    ends = np.cumsum([len(p) + 1 for p in parts], dtype=np.int64) - 1
    return words_of(np.frombuffer(b"\n".join(parts) + b"\n", np.uint8), ends, kinds)


@functools.cache
def letters() -> np.ndarray:
    """Which code points are letters."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


@functools.cache
def letters_digits_signs() -> np.ndarray:
    """Kinds of code points: 0 white space, 1 letters, 2 digits, 3 everything else."""
    kinds = np.full(0x110000, 3, np.uint8)
    kinds[letters()] = 1
    kinds[np.fromiter((chr(c).isdigit() for c in range(0x110000)), bool, 0x110000)] = 2
    kinds[np.fromiter((chr(c).isspace() for c in range(0x110000)), bool, 0x110000)] = 0
    return kinds


def char_words(texts: list[str], kinds: np.ndarray | None = None) -> Words:
    """Words over code points of the lower-cased texts; by default runs of letters."""
    parts = [t.lower() for t in texts]
    ends = np.cumsum([len(p) + 1 for p in parts], dtype=np.int64) - 1
    joined = ("\n".join(parts) + "\n").encode("utf-32-le", "surrogatepass")
    return words_of(np.frombuffer(joined, np.uint32), ends, letters() if kinds is None else kinds)


def bytes_except(*spans: tuple[int, int]) -> np.ndarray:
    """Table over bytes that is true outside the given inclusive spans."""
    table = np.ones(256, bool)
    for low, high in spans:
        table[low : high + 1] = False
    return table


SPACED = bytes_except((0x20, 0x20), (0x09, 0x0D))  # words between ASCII white space
ALNUM = bytes_except((0x00, 0x2F), (0x3A, 0x60), (0x7B, 0x7F))  # digits, a-z and non-ASCII


def groups_of(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, index of the first word) of all n consecutive words within one text."""
    count = len(words.hash) - n + 1
    if count <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    first = np.flatnonzero(words.row[:count] == words.row[n - 1 :])
    return words.hash_groups(first, n), first
