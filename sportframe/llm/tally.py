"""Frequent items of a corpus, counted in every task and added up by Spark."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportframe.session import cut_lineage

MERGE_AT = 1 << 19
SEND_AT = 1 << 22  # distinct keys that a task holds before it sends their counts on


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts added up."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[new], np.add.reduceat(counts, new)


def _merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    return summed(np.concatenate([k for k, _ in parts]), np.concatenate([n for _, n in parts]))


def _as_batch(keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "n"])


def frequent(
    docs: DataFrame, count: Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]], share: float, class_bits: int = 0
) -> tuple[np.ndarray, np.ndarray]:
    """Keys that make up at least ``share`` of the counts of their class over the whole of ``docs``.

    ``count`` turns a batch into (keys, counts) pairs; the lowest ``class_bits`` bits of a key
    are its class. Every count is added up before the share is taken, so the result doesn't
    depend on how the rows are dealt to tasks, nor one class on the size of another. Returns
    the keys, in order, and their totals: at most 1 / share of them for each class.
    """

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        total, parts, waiting = none, [], 0
        for batch in batches:
            for pair in count(batch):
                parts.append(summed(*pair))
                waiting += len(parts[-1][0])
                if waiting > max(MERGE_AT, len(total[0])):  # so that the sorted total is seldom sorted again
                    total, parts, waiting = _merged([total, *parts]), [], 0
                if len(total[0]) > SEND_AT:
                    yield _as_batch(*total)
                    total = none
        yield _as_batch(*_merged([total, *parts]))

    totals = cut_lineage(docs.mapInArrow(tally, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n")), "tally")
    totals = totals.withColumn("class", F.col("key").bitwiseAND(F.lit((1 << class_bits) - 1)))
    least = totals.groupBy("class").agg((F.sum("n") * share).alias("least"))
    table = totals.join(F.broadcast(least), "class").where("n >= least").select("key", "n").toArrow()
    keys = table["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table["n"].to_numpy()[order]


def lookup(keys: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Index of each wanted value in the sorted keys, -1 if it isn't there."""
    if not len(keys):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, at, -1)
