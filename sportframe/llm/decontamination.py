"""Benchmark passages in training texts, found by winnowed fingerprints.

Of every few consecutive k-gram hashes of a benchmark item the smallest is kept. A text that
shares a whole window of words with an item shares that window's fingerprint, wherever it
lies, so looking for fingerprints alone misses nothing. Around each hit the match is extended:
every window that holds the fingerprint is compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportframe.llm.tally import lookup
from sportframe.llm.textcodes import ALNUM, Words, byte_words, groups_of, runs

MOST_WORDS = 20_000_000
MARK_BITS = 22


@dataclass
class BenchmarkIndex:
    """Per k: marks by the low bits of fingerprints, the fingerprints, and window hashes.

    ``windows`` maps a window's length to its sorted hashes, and ``owners`` to the items that
    hold them, as (start in the list, list).
    """

    items: list[str]
    grams: dict[int, tuple[np.ndarray, np.ndarray]]
    windows: dict[int, np.ndarray]
    owners: dict[int, tuple[np.ndarray, np.ndarray]]
    gram_of: dict[int, int]


def winnow(words: Words, k: int, window: int) -> np.ndarray:
    """Smallest k-gram hash of every ``window`` consecutive words: the kept fingerprints."""
    grams, first = groups_of(words, k)
    span = window - k + 1
    if len(grams) < span:
        return np.zeros(0, np.uint64)
    views = np.lib.stride_tricks.sliding_window_view(grams, span)
    same = words.row[first[: len(views)]] == words.row[first[span - 1 :]]
    return np.unique(views[same].min(1))


def index_benchmark(benchmark: DataFrame, window: int = 10, k: int = 5, most_words: int = MOST_WORDS) -> BenchmarkIndex:
    """Fingerprints and windows of all items of ``benchmark`` (item_id, text).

    Items of fewer words than a window are a window of their own length. The index is sent to
    every executor; a benchmark of more than ``most_words`` words is refused, not cut.
    """
    size = benchmark.agg(F.sum(F.length("text"))).first()[0] or 0
    if size > most_words * 8:
        raise ValueError(f"the benchmark has about {size // 8} words; index it in parts of up to {most_words}")
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string").alias("i"), "text").toArrow()
    items, texts = rows["i"].to_pylist(), rows["text"].to_pylist()
    names = sorted(set(items))
    number = {name: i for i, name in enumerate(names)}
    of = np.array([number[i] for i in items], np.int64)
    grams: dict[int, list[np.ndarray]] = {}
    spans: dict[int, list[np.ndarray]] = {}
    gram_of = {}
    for first, part in runs(texts):
        words = byte_words(part, ALNUM)
        length = np.minimum(np.diff(words.first), window)
        for size in np.unique(length[length > 0]).tolist():
            chosen = np.flatnonzero(length == size)
            own = byte_words([part[i] for i in chosen], ALNUM)
            gram_of[size] = min(k, (size + 1) // 2)
            grams.setdefault(gram_of[size], []).append(winnow(own, gram_of[size], size))
            hashes, at = groups_of(own, size)
            spans.setdefault(size, []).append(np.stack([hashes, of[first + chosen[own.row[at]]].astype(np.uint64)]))
    windows, owners = {}, {}
    for size, found in spans.items():
        pairs = np.unique(np.concatenate(found, axis=1), axis=1)
        windows[size], start = np.unique(pairs[0], return_index=True)
        owners[size] = np.append(start, pairs.shape[1]), pairs[1].astype(np.int64)
    kept = {}
    for n, found in grams.items():
        marks = np.zeros(1 << MARK_BITS, bool)
        prints = np.unique(np.concatenate(found))
        marks[(prints & np.uint64((1 << MARK_BITS) - 1)).astype(np.int64)] = True
        kept[n] = marks, prints
    return BenchmarkIndex(names, kept, windows, owners, gram_of)


def find_windows(words: Words, index: BenchmarkIndex) -> tuple[np.ndarray, np.ndarray]:
    """(which words lie in a benchmark window, distinct (text, item) pairs) of a run of texts."""
    cover, pairs = np.zeros(len(words.start) + 1, np.int64), [np.zeros((2, 0), np.int64)]
    hits = {}
    for n, (marks, prints) in index.grams.items():
        hashes, first = groups_of(words, n)
        near = np.flatnonzero(marks[(hashes & np.uint64((1 << MARK_BITS) - 1)).astype(np.int64)])
        hits[n] = first[near[lookup(prints, hashes[near]) >= 0]]
    for size, known in index.windows.items():
        n = index.gram_of[size]
        starts = np.unique((hits[n][:, None] - np.arange(size - n + 1)).ravel())
        starts = starts[(starts >= 0) & (starts + size <= len(words.start))]
        starts = starts[words.row[starts] == words.row[starts + size - 1]]
        row = lookup(known, words.hash_groups(starts, size))
        starts, row = starts[row >= 0], row[row >= 0]
        np.add.at(cover, starts, 1)
        np.add.at(cover, starts + size, -1)
        begin, owner = index.owners[size]
        count = begin[row + 1] - begin[row]
        spot = np.repeat(begin[row] - np.cumsum(count) + count, count) + np.arange(count.sum())
        pairs.append(np.stack([np.repeat(words.row[starts], count), owner[spot]]))
    return np.cumsum(cover)[:-1] > 0, np.unique(np.concatenate(pairs, axis=1), axis=1)


def mark_contamination(docs: DataFrame, index: BenchmarkIndex, keep: list[str] | None = None) -> DataFrame:
    """``keep`` (default: all columns) of every row with what its whole ``text`` shares with items.

    Adds ``n_words, n_hit`` (words inside a shared window), ``items`` (ids, sorted as strings)
    and ``contaminated``. Null and empty texts have no words and no hits; repeated rows stay,
    and columns that have the new names already are replaced.
    """
    new = "n_words bigint, n_hit bigint, items array<string>, contaminated boolean"
    names = [x.split()[0] for x in new.split(", ")]
    keep = [c for c in keep or docs.columns if c not in names]
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def mark(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, hit, items = [], [], []
            for _, texts in runs([t or "" for t in batch.column("text").to_pylist()]):
                words = byte_words(texts, ALNUM)
                inside, pairs = find_windows(words, shared.value)
                size.append(np.diff(words.first))
                hit.append(np.bincount(words.row[inside], minlength=len(texts)))
                bounds = np.searchsorted(pairs[0], np.arange(len(texts) + 1))
                items += [[shared.value.items[i] for i in pairs[1, a:b]] for a, b in zip(bounds, bounds[1:], strict=False)]
            hits = np.concatenate([*hit, np.zeros(0, np.int64)])
            more = [pa.array(np.concatenate([*size, np.zeros(0, np.int64)])), pa.array(hits), pa.array(items, pa.list_(pa.string())), pa.array(hits > 0)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *more], [*keep, *names])

    kinds = [F.lit(None).cast(x.split()[1]).alias(x.split()[0]) for x in new.split(", ")]
    return docs.select(*{*keep, "text"}).mapInArrow(mark, docs.select(*keep, *kinds).schema)

