"""Language identification by word frequencies, backing off to character n-grams.

A known word scores by its log frequency in each language. For a word that training has not
seen, the longest character n-grams that are known stand in: four letters, then three, two, one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportframe.llm.tally import frequent, lookup
from sportframe.llm.textcodes import Words, char_words, mix, runs

NGRAMS = (4, 3, 2, 1)
SHARE = 1e-6  # of a language's counted words and n-grams; n-grams stand in for rarer words
EVIDENCE = 30  # words whose evidence a long text's score may rest on


@dataclass
class LanguageModel:
    """Sorted hashes of known words and n-grams with their log frequency by language."""

    languages: list[str]
    keys: np.ndarray
    logs: np.ndarray


def _gram_keys(words: Words, which: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(keys, position in ``which``) of all character n-grams of the chosen words."""
    count = np.maximum(words.end[which] - words.start[which] - n + 1, 0)
    owner = np.repeat(np.arange(len(which)), count)
    start = words.start[which][owner] + np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    return mix(words.hash_spans(start, start + n) + np.uint64(n)), owner


def train_language_model(docs: DataFrame, share: float = SHARE) -> LanguageModel:
    """Count words and n-grams of every row of ``docs`` (text, lang) whose lang is not null."""
    docs = docs.where("lang is not null and text is not null").select("text", "lang")
    languages = sorted(r[0] for r in docs.select("lang").distinct().collect())  # one row a language
    bits = np.uint64(max(1, (len(languages) - 1).bit_length()))
    number = {name: i for i, name in enumerate(languages)}

    def count(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        lang = np.array([number[x] for x in batch.column("lang").to_pylist()], np.uint64)
        for first, texts in runs(batch.column("text").to_pylist()):
            words = char_words(texts)
            tagged = (words.hash << bits) | lang[first + words.row]
            keys, at, n = np.unique(tagged, return_index=True, return_counts=True)
            yield keys, n
            for size in NGRAMS:
                grams, owner = _gram_keys(words, at, size)
                yield (grams << bits) | lang[first + words.row[at[owner]]], n[owner]

    keys, n = frequent(docs, count, share, int(bits))
    known, row = np.unique(keys >> bits, return_inverse=True)
    counts = np.zeros((len(known), max(1, len(languages))), np.float64)
    counts[row, (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)] = n
    total = counts.sum(0)
    smooth = np.maximum(total, 1) * share / 2  # for entries below the language's share
    return LanguageModel(languages, known, np.log((counts + smooth) / np.maximum(total, 1)).astype(np.float32))


def score_texts(texts: list[str], model: LanguageModel) -> Iterator[tuple[str, float]]:
    """(language, score) of each text; ``und`` and 0 for texts without a letter."""
    bits = np.uint64(max(1, (len(model.languages) - 1).bit_length()))
    cut = (np.uint64(1) << (np.uint64(64) - bits)) - np.uint64(1)
    for _, part in runs(texts):
        words = char_words(part)
        keys, at, back = np.unique(words.hash & cut, return_index=True, return_inverse=True)
        found = lookup(model.keys, keys)
        scores = np.zeros((len(keys), model.logs.shape[1]), np.float32)
        scores[found >= 0] = model.logs[found[found >= 0]]
        unseen = np.flatnonzero(found < 0)
        for n in NGRAMS:
            grams, owner = _gram_keys(words, at[unseen], n)
            row = lookup(model.keys, grams & cut)
            owner, row = owner[row >= 0], row[row >= 0]
            held = np.bincount(owner, minlength=len(unseen))
            for k in range(scores.shape[1]):
                scores[unseen, k] = np.bincount(owner, model.logs[row, k], len(unseen)) / np.maximum(held, 1)
            unseen = unseen[held == 0]
        each = scores[back]
        size = np.diff(words.first)
        total = np.stack([np.bincount(words.row, each[:, k], words.rows) for k in range(each.shape[1])], 1)
        total *= (np.minimum(size, EVIDENCE) / np.maximum(size, 1))[:, None]
        chance = np.exp(total - total.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        best = chance.argmax(1)
        for i in range(words.rows):
            known = size[i] > 0 and len(model.languages) > 0
            yield (model.languages[best[i]], float(chance[i, best[i]])) if known else ("und", 0.0)


def identify_languages(docs: DataFrame, model: LanguageModel, keep: list[str] | None = None) -> DataFrame:
    """``keep`` (default: all columns) of every row with ``lang_pred`` and ``score`` (0 to 1).

    The prediction reads the whole ``text``.

    Texts that are null or hold no letter are ``und`` with score 0. Other columns, nulls and
    repeated rows stay as they are; columns that already have the two names are replaced.
    Equal scores go to the language that sorts first.
    """
    keep = [c for c in keep or docs.columns if c not in ("lang_pred", "score")]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(score_texts([t or "" for t in batch.column("text").to_pylist()], shared.value))
            more = [pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *more], [*keep, "lang_pred", "score"])

    schema = docs.select(*keep, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.select(*{*keep, "text"}).mapInArrow(predict, schema)
