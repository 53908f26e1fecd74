"""Exact top-k search by inner product: term-at-a-time accumulation of integer weights.

Each component of a vector is a term whose postings are the rows with a non-zero weight.
Queries scatter their weight times the postings' weights into dense score arrays, one per
query over a block of rows. A partial selection keeps the best k of each block.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
BLOCK_QUERIES = 512
BROADCAST_MB = 64


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, weights``: floor(scale * component); vectors with a null or non-finite one go."""
    number = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col("embedding").isNotNull() & sound).select("vec_id", number.alias("weights"))


def _matrix(column: pa.Array) -> np.ndarray:
    """Lists as rows of one matrix; shorter ones are filled up with 0, which adds nothing."""
    size = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(size), int(size.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < size[:, None]] = column.flatten().to_numpy()
    return out


def accumulate(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all queries with all rows, one term after another."""
    scores = np.zeros((len(queries), len(rows)), np.int64)
    for term in range(min(queries.shape[1], rows.shape[1])):
        postings, asking = np.flatnonzero(rows[:, term]), np.flatnonzero(queries[:, term])
        if len(postings) == len(rows) and len(asking) == len(queries):
            scores += queries[:, term, None] * rows[:, term]
        elif len(postings) and len(asking):
            scores[np.ix_(asking, postings)] += queries[asking, term, None] * rows[postings, term]
    return scores


def top_k(vectors: DataFrame, every: int = 100, k: int = 10, scale: int = 1024) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the k best rows for each query, ties to smaller ids.

    ``vectors`` has ``vec_id, embedding``. Queries are the rows whose vec_id is divisible by
    ``every``; each is held against all rows but those with its own id. A query with fewer
    other rows gets all of them. Rows with a null vec_id, a null vector or a null or non-finite
    component take no part, other columns are ignored, repeated rows count once each, and a
    repeated query id asks with each of its vectors once, keeping the k best rows of them all.

    Queries are broadcast in groups of at most ``BROADCAST_MB``; every group reads all rows.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors.where("vec_id is not null"), scale)
    asked = rows.where(F.col("vec_id") % every == 0)
    size = asked.agg(F.sum(F.size("weights") + 1)).first()[0] or 0
    groups = int(size * 8 // (BROADCAST_MB << 20)) + 1
    found = None
    for group in range(groups):
        mine = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(groups)) == group).toArrow()
        if not len(mine) and found is not None:
            continue
        ids = mine["vec_id"].to_numpy()
        shared = spark.sparkContext.broadcast((ids, _matrix(mine["weights"].combine_chunks()) if len(mine) else np.zeros((0, 0), np.int64)))
        part = rows.mapInArrow(_best_of(shared, k), "query_id bigint, vec_id bigint, score bigint")
        found = part if found is None else found.union(part)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _best_of(shared, k: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking, queries = shared.value
        for batch in batches:
            for at in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(at, BLOCK_ROWS)
                ids, rows = block.column("vec_id").to_numpy(), _matrix(block.column("weights"))
                order = np.argsort(ids, kind="stable")
                ids, rows = ids[order], rows[order]
                for first in range(0, len(asking), BLOCK_QUERIES):
                    own = asking[first : first + BLOCK_QUERIES]
                    scores = accumulate(queries[first : first + BLOCK_QUERIES], rows)
                    q, r = _selected(scores, own[:, None] != ids, k)
                    yield pa.RecordBatch.from_arrays([pa.array(own[q]), pa.array(ids[r]), pa.array(scores[q, r])], ["query_id", "vec_id", "score"])

    return search


def _selected(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(query, row) of the k best allowed rows of each query; columns are in order of id."""
    least = np.iinfo(np.int64).min
    held = np.where(allowed, scores, least)
    if held.shape[1] > k:
        bar = -np.partition(-np.maximum(held, least + 1), k - 1, axis=1)[:, k - 1 : k]
        above, level = held > bar, (held == bar) & allowed
        keep = above | (level & (np.cumsum(level, axis=1) <= k - above.sum(1, keepdims=True)))
    else:
        keep = allowed
    return np.nonzero(keep & allowed)
