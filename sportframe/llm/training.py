"""Training rows for classifiers of documents, and the split that keeps some rows unseen."""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sportframe.llm.textcodes import SPACED, byte_words, groups_of, mix, runs
from sportframe.session import cut_lineage

MOST_EXAMPLES = 20_000


def fold(doc_id: str, folds: int) -> Column:
    """Fold of a row by its id alone; null for a null id, which no split may train on."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


def least_shingle(texts: list[str], n: int = 3) -> np.ndarray:
    """Smallest n-gram hash of each text: near copies mostly have the same one.

    A text of fewer words is one n-gram, so different short texts stay apart.
    """
    out = np.zeros(len(texts), np.uint64)
    for first, part in runs(texts):
        words = byte_words(part, SPACED)
        grams, at = groups_of(words, n)
        least = np.full(len(part), np.iinfo(np.uint64).max, np.uint64)
        np.minimum.at(least, words.row[at], grams)
        for i in np.flatnonzero(np.diff(words.first) < n):
            least[i] = functools.reduce(lambda total, h: mix(total + h), words.hash[words.first[i] : words.first[i + 1], None], np.zeros(1, np.uint64))[0]
        out[first : first + len(part)] = least
    return out


def labelled_examples(docs: DataFrame, labels: DataFrame, label: str, most: int = MOST_EXAMPLES) -> DataFrame:
    """Up to ``most`` labelled documents as ``text, label``, one of each group of copies.

    ``docs`` holds the rows that may be learned from. The sample takes the labels whose ids
    have the smallest hashes, so it is the same in every run; it is broadcast, which ``most``
    bounds. Ids that are null or have contradicting labels are left out.
    """
    chosen = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("other"))
        .where("label = other")
        .select("doc_id", "label")
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )

    def keyed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = least_shingle([t or "" for t in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(key.view(np.int64))], ["text", "label", "key"])

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.coalesce("text", F.lit("")).alias("text"), "label")
    one = found.mapInArrow(keyed, "text string, label int, key bigint").groupBy("key", "label").agg(F.min("text").alias("text"))
    return cut_lineage(one.select("text", "label"), "examples")
