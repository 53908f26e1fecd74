"""Near-duplicate groups by b-bit MinHash.

Each text has a set of word n-grams, and each set the minima of ``HASHES`` hash functions. Sets
that agree in a whole band of minima are candidates. Of all minima only the lowest two bits are
kept, packed into words: the bits in which two signatures agree, less those that agree by
chance, estimate the similarity. Candidates that may be similar are compared by their full sets,
so every link is exact; one at the threshold is missed with a chance of one in ten million.

Groups of candidates may be of any size. Their members are held against one centre each, and
only those that aren't close to it against the others, in blocks of bounded size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportframe.llm.components import components
from sportframe.llm.shingle_join import shingle_sets
from sportframe.llm.textcodes import mix
from sportframe.session import cut_lineage

HASHES = 192
BANDS, ROWS = 32, 5  # bands of minima; they use the first 160
CHANCE = 1 / 4  # that two bits of different minima agree
MARGIN = 0.16  # more than five standard deviations of the estimate
CHUNK = 1 << 12
BLOCK_BYTES = 1 << 20
FILTER_BITS = 24

_seeds = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32).reshape(2, HASHES, 1)
FLIP, FACTOR = _seeds[0], _seeds[1] | np.uint32(1)


def minima(tokens: np.ndarray) -> np.ndarray:
    """Least value of each hash function over a set of n-gram hashes."""
    least = np.full(HASHES, np.iinfo(np.uint32).max, np.uint32)
    short = (tokens >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), CHUNK):
        np.minimum(least, ((short[at : at + CHUNK] ^ FLIP) * FACTOR).min(1), out=least)
    return least


def bands_of(least: np.ndarray) -> np.ndarray:
    """A hash of the minima of each band, by row of ``least``."""
    total = np.zeros((len(least), BANDS), np.uint64) + np.arange(BANDS, dtype=np.uint64)
    parts = least[:, : BANDS * ROWS].reshape(-1, BANDS, ROWS).astype(np.uint64)
    for k in range(ROWS):
        total = mix(total + parts[:, :, k])
    return total.view(np.int64)


def signature(least: np.ndarray) -> np.ndarray:
    """The two lowest bits of each minimum, packed: all first bits, then all second ones."""
    return np.packbits(np.concatenate([least & 1, least >> 1 & 1], axis=1).astype(bool), axis=1)


class Signatures:
    """Sets by their packed bits; close ones may be similar."""

    def __init__(self, sizes: np.ndarray, data: list[bytes], threshold: int):
        self.sizes, self.threshold = sizes, threshold / 100
        self.bits = np.frombuffer(b"".join(data), np.uint64).reshape(len(data), 2, -1)

    def close(self, i: np.ndarray | int, j: np.ndarray | slice) -> np.ndarray:
        a, b = self.bits[i], self.bits[j]
        differ = np.bitwise_count((a[..., 0, :] ^ b[..., 0, :]) | (a[..., 1, :] ^ b[..., 1, :])).sum(-1)
        similar = (1 - differ / HASHES - CHANCE) / (1 - CHANCE)
        small, large = np.minimum(self.sizes[i], self.sizes[j]), np.maximum(self.sizes[i], self.sizes[j])
        return (similar >= self.threshold - MARGIN) & (small >= self.threshold * large - 1e-6)


class FullSets:
    """Sets by all their n-grams; close ones are similar."""

    def __init__(self, sizes: np.ndarray, data: list[bytes], threshold: int):
        self.sizes, self.threshold = sizes, threshold
        tokens, self.flat = np.unique(np.frombuffer(b"".join(data), np.uint64), return_inverse=True)
        self.end = np.cumsum(sizes)
        self.held = np.zeros(len(tokens), np.int64)

    def close(self, i: np.ndarray | int, j: np.ndarray | slice) -> np.ndarray:
        if isinstance(i, np.ndarray):
            return np.array([self._overlap(a, b) for a, b in zip(i, j, strict=True)], bool)
        own = self.flat[self.end[i] - self.sizes[i] : self.end[i]]
        self.held[own] = 1
        both = np.add.reduceat(self.held[self.flat], self.end - self.sizes)
        self.held[own] = 0
        return (100 * both >= self.threshold * (self.sizes + self.sizes[i] - both))[j]

    def _overlap(self, a: int, b: int) -> bool:
        one, two = (self.flat[self.end[k] - self.sizes[k] : self.end[k]] for k in (a, b))
        both = len(np.intersect1d(one, two, assume_unique=True))
        return 100 * both >= self.threshold * (len(one) + len(two) - both)


def _with_centre(batches: Iterable[pa.RecordBatch], kind: type, threshold: int, slice_rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """Add whether each member is close to the centre of its group."""
    for batch in (b.slice(at, slice_rows) for b in batches for at in range(0, b.num_rows, slice_rows)):
        n = batch.num_rows
        sizes = np.concatenate([batch.column(c).to_numpy() for c in ("size", "centre_size")])
        sets = kind(sizes, batch.column("data").to_pylist() + batch.column("centre_data").to_pylist(), threshold)
        close = sets.close(np.arange(n), np.arange(n, 2 * n))
        names = ["group", "id", "size", "data", "centre"]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), pa.array(close)], [*names, "close"])


def _whole_groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Rows sorted by integer keys to one table for each group."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if rest is None else [*rest.to_batches(), batch])
        if not len(table):
            continue
        values = np.stack([table[k].to_numpy() for k in keys])
        cuts = np.flatnonzero((values[:, 1:] != values[:, :-1]).any(0)) + 1
        for a, b in zip([0, *cuts], cuts, strict=False):
            yield table.slice(a, b - a)
        rest = table.slice(cuts[-1] if len(cuts) else 0)
    if rest is not None:
        yield rest


def _link_rest(batches: Iterable[pa.RecordBatch], kind: type, threshold: int) -> Iterator[pa.RecordBatch]:
    """Links of members that aren't close to their centre with the rest of a block, one for each two parts."""
    for table in _whole_groups(batches, ["group", "low", "high"]):
        asks = np.flatnonzero(table["asks"].to_numpy())
        if not len(asks) or len(asks) == len(table):
            continue
        ids, edges = table["id"].combine_chunks(), []
        sets = kind(table["size"].to_numpy(), table["data"].to_pylist(), threshold)
        part = np.where(table["close"].to_numpy(), -1, np.unique(ids.to_numpy(zero_copy_only=False), return_inverse=True)[1])
        for i in asks:
            near = np.flatnonzero(sets.close(int(i), slice(None)) & (part != part[i]))
            found, first = np.unique(part[near], return_index=True)
            edges += [(i, j) for j in near[first]]
            part[np.isin(part, found)] = part[i]
        if edges:
            yield pa.RecordBatch.from_arrays([ids.take(pa.array([e[k] for e in edges])) for k in (0, 1)], ["a", "b"])


def close_within(members: DataFrame, kind: type, threshold: int) -> DataFrame:
    """Edges ``a, b`` that connect all close members (group, id, size, data, weight) of each group.

    The member of most weight is the centre of its group. Those not close to it are sent to
    every block of the group, so the work grows with their number times that of all members.
    """
    id_type = members.schema["id"].dataType.simpleString()
    best = F.max_by(F.struct("id", "size", "data"), F.struct("weight", "id")).alias("c")
    centres = members.groupBy("group").agg(best, F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high")
    pairs = members.join(centres.select("group", F.col("c.id").alias("centre"), F.col("c.size").alias("centre_size"), F.col("c.data").alias("centre_data")), "group")
    ddl = f"group bigint, id {id_type}, size bigint, data binary, centre {id_type}, close boolean"
    tried = cut_lineage(pairs.drop("weight").mapInArrow(lambda b: _with_centre(b, kind, threshold), ddl), "minhash")

    blocks = lambda which: F.ceil(F.sum(F.when(which, F.length("data")).otherwise(0)) / BLOCK_BYTES)
    left = ~F.col("close")
    open_groups = tried.groupBy("group").agg(blocks(left).alias("lows"), blocks(F.lit(True)).alias("highs"), F.count("*").alias("n"))
    rest = tried.drop("centre").join(open_groups.where("lows > 0 and n > 2"), "group")
    block = lambda count: F.pmod(F.xxhash64("id"), count)
    others = lambda count: F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(count) - 1))
    asking = rest.where(left).select("group", block("lows").alias("low"), others("highs").alias("high"), "id", "size", "data", "close", F.lit(True).alias("asks"))
    asked = rest.select("group", others("lows").alias("low"), block("highs").alias("high"), "id", "size", "data", "close", F.lit(False).alias("asks"))
    found = (
        asking.union(asked)
        .repartition("group", "low", "high")
        .sortWithinPartitions("group", "low", "high")
        .mapInArrow(lambda b: _link_rest(b, kind, threshold), f"a {id_type}, b {id_type}")
    )
    return tried.where("close").select(F.col("id").alias("a"), F.col("centre").alias("b")).union(found)


def _key(tokens: np.ndarray) -> bytes | None:
    return hashlib.blake2b(tokens.tobytes(), digest_size=16).digest() if len(tokens) else None


def _sketches(batches: Iterable[pa.RecordBatch], n: int, slice_rows: int = 1024) -> Iterator[pa.RecordBatch]:
    for batch in (b.slice(at, slice_rows) for b in batches for at in range(0, b.num_rows, slice_rows)):
        sizes, keys, least = [], [], []
        for tokens in shingle_sets([t or "" for t in batch.column("text").to_pylist()], n):
            sizes.append(len(tokens))
            keys.append(_key(tokens))
            least.append(minima(tokens))
        least = np.stack(least)
        bands = pa.FixedSizeListArray.from_arrays(pa.array(bands_of(least).ravel()), BANDS).cast(pa.list_(pa.int64()))
        ids = [None if k is None else int.from_bytes(k[:8], "little", signed=True) for k in keys]
        columns = [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), pa.array(keys, pa.binary()), pa.array([s.tobytes() for s in signature(least)], pa.binary()), bands]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", "n_shingles", "id", "key", "bits", "bands"])


def _full_sets(docs: DataFrame, n: int, wanted: DataFrame) -> DataFrame:
    """``id, key, size, data`` for the wanted ids, each set once for a task.

    A map of the wanted ids' last bits, of one size for any input, keeps most others from moving.
    """
    low = (1 << FILTER_BITS) - 1
    marks = np.zeros(low + 1, bool)
    marks[wanted.select(F.col("id").bitwiseAND(F.lit(low)).alias("bit")).distinct().toArrow()["bit"].to_numpy()] = True
    marked = docs.sparkSession.sparkContext.broadcast(np.packbits(marks))

    def chosen(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            found = []
            for tokens in shingle_sets([t or "" for t in batch.column("text").to_pylist()], n):
                key = _key(tokens)
                if key is None or key in seen:
                    continue
                bit = int.from_bytes(key[:8], "little") & low
                if marked.value[bit >> 3] >> (7 - (bit & 7)) & 1:
                    seen.add(key)
                    found.append({"id": int.from_bytes(key[:8], "little", signed=True), "key": key, "size": len(tokens), "data": tokens.tobytes()})
            yield pa.RecordBatch.from_pylist(found, pa.schema([("id", pa.int64()), ("key", pa.binary()), ("size", pa.int64()), ("data", pa.binary())]))

    sets = docs.select("text").mapInArrow(chosen, "id bigint, key binary, size bigint, data binary")
    return sets.join(wanted, "id").groupBy("id", "key").agg(*(F.first(c).alias(c) for c in ("size", "data", "group", "weight")))


def minhash_groups(docs: DataFrame, n: int = 5, threshold: int = 80) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (doc_id, text).

    Rows link when 100 * intersection >= threshold * union of their sets of word n-grams, and a
    component holds all rows that links connect; its id is its smallest doc_id, and rows with
    this id are kept. A text with fewer than n words is one n-gram; one without words, null
    included, has an empty set and links with nothing. Rows with a null doc_id count as texts,
    get their component's id and are kept only if it is null too. Repeated rows return once
    each, other columns are ignored, and an empty table returns no rows.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    ddl = f"doc_id {kind}, n_shingles bigint, id bigint, key binary, bits binary, bands array<bigint>"
    rows = cut_lineage(docs.select("doc_id", "text").mapInArrow(lambda b: _sketches(b, n), ddl), "minhash")
    sets = rows.where("key is not null").groupBy("id", "key").agg(F.first("n_shingles").alias("size"), F.first("bits").alias("data"), F.first("bands").alias("bands"))
    sets = cut_lineage(sets, "minhash")
    banded = sets.select("id", F.explode("bands").alias("group"))
    shared = banded.groupBy("group").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low <> high").select("group")
    shared = cut_lineage(banded.join(shared, "group"), "minhash")
    members = shared.join(sets.select("id", "size", "data"), "id").withColumn("weight", F.lit(0))

    near = components(close_within(members, Signatures, threshold))
    near = near.union(near.select("root", "root").distinct()).toDF("id", "group")
    # The text that others were copied from shares more bands than its copies.
    near = cut_lineage(near.join(shared.groupBy("id").agg(F.count("*").alias("weight")), "id"), "minhash")
    full = cut_lineage(_full_sets(docs, n, near), "minhash")
    links = close_within(full.select("group", F.col("key").alias("id"), "size", "data", "weight"), FullSets, threshold)

    keyed = rows.select("doc_id", "n_shingles", "key").join(components(links).withColumnRenamed("node", "key"), "key", "left")
    keyed = keyed.select("doc_id", "n_shingles", F.coalesce("root", "key").alias("class"))
    first = keyed.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    out = keyed.join(first, "class", "left").select("doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
