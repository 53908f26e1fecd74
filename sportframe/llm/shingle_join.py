"""Near-duplicate groups: a prefix-tree join of word n-gram sets by Jaccard similarity.

The join is exact. Two sets can only be similar if few n-grams differ, so when the n-grams
are dealt to more parts than may differ, some part is the same in both. Equal parts gather
the sets that may be similar into small groups; each set leaves out the parts that most others
share, so passages that stand in many texts don't bring unrelated ones together. Outlines of the sets, counts of n-grams by hash, show
which of them differ too much, and only the sets that are left move. Within a group the
sets lie in a prefix tree in one global order; a set walks the tree once, sharing the overlap
of common prefixes and leaving subtrees whose remaining length cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sportframe.llm.components import components
from sportframe.llm.textcodes import SPACED, byte_words, groups_of, mix, runs
from sportframe.session import cut_lineage, drop_written

TOKEN_BYTES = 6  # of the 8 bytes of an n-gram's hash, enough to tell those of two texts apart
FILTER_BITS = 22
CELLS = 128  # of a set's outline
SLICE_ROWS = 1024
TREE_SETS = 1024  # sets of one prefix tree
TREE_GRAMS = 1 << 22  # n-grams of all its sets
STRETCH = 256  # steps of a branch between two looks at its bound


def shingle_sets(texts: list[str], n: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of the word n-grams of each text (all words if fewer)."""
    for _, part in runs(texts):
        words = byte_words(part, SPACED)
        grams, first = groups_of(words, n)
        row = words.row[first]
        order = np.lexsort((grams, row))
        grams, row = grams[order], row[order]
        keep = np.ones(len(grams), bool)
        keep[1:] = (grams[1:] != grams[:-1]) | (row[1:] != row[:-1])
        grams = grams[keep]
        bounds = np.searchsorted(row[keep], np.arange(len(part) + 1))
        for i in range(len(part)):
            if bounds[i] < bounds[i + 1]:
                yield grams[bounds[i] : bounds[i + 1]]
            else:  # fewer than n words
                own = words.hash[words.first[i] : words.first[i + 1]]
                total = np.zeros(min(1, len(own)), np.uint64)
                for h in own:
                    total = mix(total + h)
                yield total


def pack(tokens: np.ndarray) -> bytes:
    return tokens.view(np.uint8).reshape(-1, 8)[:, 8 - TOKEN_BYTES :].tobytes()


def unpack(blob: bytes) -> np.ndarray:
    out = np.zeros((len(blob) // TOKEN_BYTES, 8), np.uint8)
    out[:, :TOKEN_BYTES] = np.frombuffer(blob, np.uint8).reshape(-1, TOKEN_BYTES)
    return out.view(np.uint64).ravel()


def _sets(batches: Iterable[pa.RecordBatch], n: int, own: list[str]) -> Iterator[pa.RecordBatch]:
    import hashlib

    for batch in (b.slice(at, SLICE_ROWS) for b in batches for at in range(0, b.num_rows, SLICE_ROWS)):
        sizes, keys, blobs, outlines = [], [], [], []
        for tokens in shingle_sets([t or "" for t in batch.column("text").to_pylist()], n):
            sizes.append(len(tokens))
            keys.append(hashlib.blake2b(tokens.tobytes(), digest_size=16).digest() if len(tokens) else None)
            blobs.append(pack(tokens))
            outlines.append(outline(tokens))
        ids = [None if k is None else int.from_bytes(k[:8], "little", signed=True) for k in keys]
        more = [pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), *(pa.array(x, pa.binary()) for x in (keys, blobs, outlines))]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in own), *more], [*own, "n_shingles", "id", "key", "tokens", "outline"])


def outline(tokens: np.ndarray) -> bytes:
    """Counts of the n-grams by the first bits of their hash, 255 at most.

    The outlines of two sets differ by no more than the sets do.
    """
    cells = np.bincount((tokens >> np.uint64(64 - CELLS.bit_length() + 1)).astype(np.int64), minlength=CELLS)
    return np.minimum(cells, 255).astype(np.uint8).tobytes()


def size_levels(threshold: float) -> np.ndarray:
    """Lower bounds of size classes so wide that similar sets lie in one or in neighbours."""
    out = [1]
    while out[-1] < 1 << 40:
        out.append(max(out[-1] + 1, int(np.ceil(out[-1] * max(1.25, 1.05 / threshold)))))
    return np.array(out)


def part_signatures(tokens: np.ndarray, threshold: float, levels: np.ndarray) -> np.ndarray:
    """Hashes of parts of a set, each with the number of parts its set may yet leave out.

    With D n-grams at most that may differ and D + 1 + 2e parts, 2e + 1 parts of two similar
    sets agree. A set leaves out its e parts of lowest rank (fewest n-grams first). Of the parts
    that agree, at most the e lowest go, so e + 1 are left in both sets.
    """
    n, out = len(tokens), [np.zeros((2, 0), np.uint64)]
    own = int(np.searchsorted(levels, n, "right")) - 1
    for level in (own, own + 1):
        if level > own and int(n / threshold + 1e-9) < levels[level]:
            break
        differ = int((levels[level + 1] - 1) * (1 - threshold) / threshold + 1e-9)
        if not differ:
            continue  # only equal sets are similar
        spare = differ // 4
        parts = differ + 1 + 2 * spare
        part = (mix(tokens + np.uint64(level)) % np.uint64(parts)).astype(np.int64)
        count = np.bincount(part, minlength=parts)
        order = np.argsort(part, kind="stable")
        filled = np.flatnonzero(count)
        total = np.zeros(parts, np.uint64)
        total[filled] = np.add.reduceat(mix(tokens[order] ^ np.uint64(0x5851F42D4C957F2D)), (np.cumsum(count) - count)[filled])
        signature = mix(total + mix(np.arange(parts, dtype=np.uint64) + np.uint64(level << 32)))
        kept = signature[np.lexsort((signature, count))[spare:]]
        out.append(np.stack([kept, np.full(len(kept), spare, np.uint64)]))
    return np.concatenate(out, axis=1)


def _signatures(batches: Iterable[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    levels = size_levels(threshold)

    def rows(found: list[np.ndarray], ids: list[np.ndarray]) -> pa.RecordBatch:
        signature, spare = np.concatenate(found, axis=1).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(signature), pa.array(np.concatenate(ids)), pa.array(spare)], ["signature", "id", "spare"])

    for batch in batches:
        found, ids, total = [], [], 0
        own, at = np.unique(batch.column("id").to_numpy(), return_index=True)
        for i, blob in zip(own, batch.column("tokens").take(pa.array(at)).to_pylist(), strict=True):
            found.append(part_signatures(unpack(blob), threshold, levels))
            ids.append(np.full(found[-1].shape[1], i))
            total += len(ids[-1])
            if total > 1 << 18:
                yield rows(found, ids)
                found, ids, total = [], [], 0
        if total:
            yield rows(found, ids)


def _pairs(a: np.ndarray, b: np.ndarray, *names: str) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], list(names))


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by (signature, id), the distinct ones whose signature has several ids."""
    last, waiting = (None, None), None  # the row before, and it again if it is alone so far
    for batch in batches:
        sign, ids = (batch.column(k).to_numpy(zero_copy_only=False) for k in (0, 1))
        new = np.ones(len(sign), bool)
        new[1:] = (sign[1:] != sign[:-1]) | (ids[1:] != ids[:-1])
        if len(sign):
            new[0] = (sign[0], ids[0]) != last
        batch, sign, ids = batch.filter(pa.array(new)), sign[new], ids[new]
        if not len(sign):
            continue
        same = np.concatenate([[sign[0] == last[0]], sign[1:] == sign[:-1]])
        keep = same | np.append(same[1:], False)
        if same[0] and waiting is not None:
            yield waiting
        last = (sign[-1], ids[-1])
        waiting = None if keep[-1] else batch.slice(len(sign) - 1)
        yield batch.filter(pa.array(keep))


def _rarest(shared: DataFrame) -> DataFrame:
    """Leave out the ``spare`` most widespread signatures of each set.

    All sets rank signatures alike and similar ones share more than ``spare``, so the rarest
    that both have stays in both. A text that shares only some passages keeps none of theirs.
    """
    spread = shared.groupBy("signature").agg(F.count("*").alias("sets"))
    place = F.row_number().over(Window.partitionBy("id", "spare").orderBy(F.desc("sets"), "signature"))
    return shared.join(spread, "signature").withColumn("place", place).where("place > spare").select("signature", "id")


def _close(one: np.ndarray, size: int, outlines: np.ndarray, sizes: np.ndarray, threshold: float) -> np.ndarray:
    """Whether sets may be similar to one, by what their outlines differ at least."""
    differ = np.abs(outlines.astype(np.int16) - one.astype(np.int16)).sum(1)
    return differ <= (1 - threshold) / (1 + threshold) * (sizes + size) + 1e-6


def _links_of(ids: np.ndarray, sizes: np.ndarray, outlines: np.ndarray, threshold: float) -> Iterator[tuple[int, int]]:
    """Edges that connect all pairs of one signature that may be similar.

    Those close to the first set are connected through it. The others are held against all
    that they are not yet connected with, and one edge joins each two parts.
    """
    part = np.arange(1, len(ids) + 1)
    part[_close(outlines[0], sizes[0], outlines, sizes, threshold)] = 0
    part[0] = 0
    yield from ((ids[0], i) for i in ids[part == 0][1:])
    for k in np.flatnonzero(part):
        other = np.flatnonzero(part != part[k])
        near = other[_close(outlines[k], sizes[k], outlines[other], sizes[other], threshold)]
        found, at = np.unique(part[near], return_index=True)
        yield from ((ids[k], i) for i in ids[near[at]])
        part[np.isin(part, found)] = part[k]


def _edges(batches: Iterable[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    """Rows sorted by signature (signature, id, n_shingles, outline) to edges (a, b)."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        sign = table["signature"].to_numpy()
        if not len(sign):
            continue
        cut = int(np.searchsorted(sign, sign[-1]))  # the last signature may go on
        rest = table.slice(cut)
        yield from _edges_of(table.slice(0, cut), threshold)
    if rest is not None:
        yield from _edges_of(rest, threshold)


def _edges_of(table: pa.Table, threshold: float) -> Iterator[pa.RecordBatch]:
    if not len(table):
        return
    sign, ids, sizes = (table[c].to_numpy() for c in ("signature", "id", "n_shingles"))
    outlines = np.frombuffer(b"".join(table["outline"].to_pylist()), np.uint8).reshape(-1, CELLS)
    bounds = np.append(np.flatnonzero(np.concatenate([[True], sign[1:] != sign[:-1]])), len(sign))
    edges = {e for a, b in zip(bounds, bounds[1:], strict=False) for e in _links_of(ids[a:b], sizes[a:b], outlines[a:b], threshold)}
    yield _pairs(np.array([e[0] for e in edges], np.int64), np.array([e[1] for e in edges], np.int64), "a", "b")


class PrefixTree:
    """Sets in one global order, stored as the branches that leave earlier paths.

    ``rank`` orders n-grams by how many sets hold them, most first, so that similar sets
    share long prefixes. Branches are kept by depth of branching: those of one level are
    walked together, each going on from the overlap its parent path has already gathered.
    """

    def __init__(self, sets: list[np.ndarray]):
        tokens, count = np.unique(np.concatenate(sets), return_counts=True)
        self.tokens = tokens
        self.rank = np.empty(len(tokens), np.int64)
        self.rank[np.lexsort((tokens, -count))] = np.arange(len(tokens))
        paths = [np.sort(self.rank[np.searchsorted(tokens, s)]) for s in sets]
        self.order = sorted(range(len(sets)), key=lambda i: paths[i].astype(">i8").tobytes())
        self.size = np.array([len(sets[i]) for i in self.order])
        stack: list[tuple[int, int]] = []  # branches along the last path, each with its start
        levels: list[list[tuple[int, int, int]]] = []
        self.steps, before = [], np.zeros(0, np.int64)
        level_of = []
        for k, i in enumerate(self.order):
            path = paths[i]
            short = min(len(path), len(before))
            differ = np.flatnonzero(path[:short] != before[:short])
            shared = int(differ[0]) if len(differ) else short
            while stack and stack[-1][1] >= shared:
                stack.pop()
            parent = stack[-1][0] if stack else -1
            level = level_of[parent] + 1 if parent >= 0 else 0
            level_of.append(level)
            levels.extend([] for _ in range(level + 1 - len(levels)))
            levels[level].append((k, parent, shared))
            self.steps.append(path[shared:])
            stack.append((k, shared))
            before = path
        self.levels = [tuple(np.array(x) for x in zip(*level, strict=True)) for level in levels]
        self.start = np.zeros(len(sets), np.int64)
        for k, _, shared in (x for level in levels for x in level):
            self.start[k] = shared
        self.ends = np.cumsum([len(s) for s in self.steps])
        self.flat = np.concatenate(self.steps)
        # the longest path that passes through a branch, for the bound on remaining length
        self.longest = self.size.copy()
        for branch, parent, _ in reversed(self.levels[1:]):
            np.maximum.at(self.longest, parent, self.longest[branch])
        self.member = np.zeros(len(tokens), np.int32)
        self.held = np.empty(len(self.flat), np.int32)  # overlap up to each step that is walked

    def similar(self, tokens: np.ndarray, threshold: int) -> np.ndarray:
        """Indices of the stored sets with 100 * intersection >= threshold * union.

        Branches are walked a stretch at a time and left once the rest can't reach the
        threshold; those that leave a path after that point are never looked at.
        """
        at = np.minimum(np.searchsorted(self.tokens, tokens), len(self.tokens) - 1)
        mine = np.sort(self.rank[at[self.tokens[at] == tokens]])
        self.member[mine] = 1
        need = threshold / (100 + threshold)
        offset = self.ends - self.size  # of a path's positions within the steps
        overlap = np.full(len(self.size), -1)  # of paths walked to their end
        reach = np.zeros(len(self.size), np.int64)
        for branch, parent, shared in self.levels:
            live = (parent < 0) | (reach[parent] >= shared)
            go, at, before = branch[live], shared[live], parent[live]
            have = np.where(before < 0, 0, self.held[offset[before] + at - 1])
            width = STRETCH
            while len(go):
                reach[go] = at
                done = at == self.size[go]
                overlap[go[done]] = have[done]
                step = np.minimum(offset[go] + at, len(self.flat) - 1)
                left = np.where(done, 0, len(mine) - np.searchsorted(mine, self.flat[step]))
                more = np.minimum(left, self.longest[go] - at)
                on = ~done & (have + more >= need * (len(tokens) + at + more) - 1e-6)
                go, at, have = go[on], at[on], have[on]
                if not len(go):
                    break
                length = np.minimum(width, self.size[go] - at)
                last = np.cumsum(length)
                steps = np.repeat(offset[go] + at - last + length, length) + np.arange(last[-1])
                total = np.cumsum(self.member[self.flat[steps]])
                earlier = np.concatenate([[0], total[last[:-1] - 1]])
                self.held[steps] = total + np.repeat(have - earlier, length)
                at, have = at + length, have + total[last - 1] - earlier
                width *= 2
        self.member[mine] = 0
        hit = (overlap >= 0) & (100 * overlap >= threshold * (len(tokens) + self.size - overlap))
        return np.array(self.order)[hit]


class Forest:
    """Sets joined by links; ``edges`` keeps the links that joined two parts."""

    def __init__(self, size: int):
        self.root, self.edges = list(range(size)), []

    def top(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = self.root[i]
        return i

    def link(self, i: int, j: int) -> None:
        a, b = self.top(i), self.top(j)
        if a != b:
            self.root[max(a, b)] = min(a, b)
            self.edges.append((i, j))


def _links_within(key: tuple, table: pa.Table, *, threshold: int) -> pa.Table:
    """Links that connect the similar sets of a block, as edges (a, b).

    Every block of a group also holds the group's lead. Only sets that are not yet connected
    with it are looked up in the tree, so a block of copies takes one walk. If the group has
    more blocks, the sets that stay apart from the lead are returned too, with a null b.
    """
    table = table.sort_by([("lead", "descending"), ("key", "ascending")])
    keys, sets = table["key"].to_pylist(), [unpack(b) for b in table["tokens"].to_pylist()]
    forest = Forest(len(sets))
    if len(sets) > 1:
        tree = PrefixTree(sets)
        for q in range(len(sets)):
            if q == 0 or forest.top(q) != forest.top(0):
                for i in tree.similar(sets[q], threshold):
                    forest.link(int(i), q)
    apart = [k for i, k in enumerate(keys) if forest.top(i) != forest.top(0)] if key[2].as_py() > 1 else []
    a, b = [keys[i] for i, _ in forest.edges] + apart, [keys[j] for _, j in forest.edges] + [None] * len(apart)
    return pa.table({"a": pa.array(a, pa.binary()), "b": pa.array(b, pa.binary())})


def _links_across(table: pa.Table, *, threshold: int) -> pa.Table:
    """Links between the sets of a block and those that ask for similar ones, as edges (a, b)."""
    keys, sets = table["key"].to_pylist(), [unpack(b) for b in table["tokens"].to_pylist()]
    asks = table["asks"].to_numpy()
    stored, forest = np.flatnonzero(~asks), Forest(len(sets))
    if len(stored):
        tree = PrefixTree([sets[i] for i in stored])
        for q in np.flatnonzero(asks):
            for i in stored[tree.similar(sets[q], threshold)]:
                forest.link(int(i), int(q))
    return pa.table({"a": pa.array([keys[i] for i, _ in forest.edges], pa.binary()), "b": pa.array([keys[j] for _, j in forest.edges], pa.binary())})


def _group_links(members: DataFrame, threshold: int, tree_sets: int, tree_grams: int) -> DataFrame:
    """Edges (a, b) between keys that connect all similar sets of each group.

    ``members`` has ``group, id, key, tokens``. Groups are dealt to blocks of bounded size. Sets
    connected with their group's lead, the member whose id names the group, need not meet
    again; only those apart from it are held against the other blocks.
    """
    grams = F.length("tokens") / TOKEN_BYTES
    blocks = F.ceil(F.greatest(F.count("*") / tree_sets, F.sum(grams) / tree_grams)).cast("int")

    def number(of: str) -> Column:
        return F.sequence(F.lit(0), F.col(of) - 1)

    def place(of: str) -> Column:
        return F.pmod(F.xxhash64("key"), F.col(of)).cast("int")

    large = members.groupBy("group").agg(blocks.alias("blocks")).where("blocks > 1")
    dealt = members.join(large, "group", "left").withColumns({"blocks": F.coalesce("blocks", F.lit(1)), "lead": F.col("id") == F.col("group")})
    within = cut_lineage(
        dealt.withColumn("block", F.explode(F.when(F.col("lead"), number("blocks")).otherwise(F.array(place("blocks")))))
        .select("group", "block", "blocks", "lead", "key", "tokens")
        .groupBy("group", "block", "blocks")
        .applyInArrow(lambda key, table: _links_within(key, table, threshold=threshold), "a binary, b binary"),
        "shingles",
    )
    apart = dealt.where("blocks > 1").join(within.where("b is null").select(F.col("a").alias("key")), "key", "left_semi")
    rounds = apart.groupBy("group").agg(blocks.alias("rounds"))
    asking = apart.join(rounds, "group").withColumns({"block": F.explode(number("blocks")), "round": place("rounds"), "asks": F.lit(True)})
    stored = dealt.where("blocks > 1").join(rounds, "group").withColumns({"block": place("blocks"), "round": F.explode(number("rounds")), "asks": F.lit(False)})
    own = ["group", "block", "round", "asks", "key", "tokens"]
    across = (
        asking.select(own)
        .union(stored.select(own))
        .groupBy("group", "block", "round")
        .applyInArrow(lambda table: _links_across(table, threshold=threshold), "a binary, b binary")
    )
    return within.where("b is not null").union(across)


def near_duplicate_groups(
    docs: DataFrame, n: int = 3, threshold: int = 90, tree_sets: int = TREE_SETS, tree_grams: int = TREE_GRAMS, carry: str | None = None
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, class`` for each row of ``docs`` (doc_id, text).

    Rows link when 100 * intersection >= threshold * union of their word n-gram sets, and a
    component holds all rows that links connect; its id is its smallest doc_id. A text without
    words, null included, has an empty set, size 0 and links with nothing; rows with a null
    doc_id count as texts and get the component's id. Repeated rows return once each. ``class``
    tells components apart where ids repeat, and is null for an empty set. Other columns are
    ignored, but for ``carry``, which stays with its row. Candidate groups of more than
    ``tree_sets`` different texts or ``tree_grams`` n-grams are split into blocks, each a task of its own.
    """
    spark = docs.sparkSession
    own = ["doc_id", *([carry] if carry else [])]
    new = {"n_shingles": "bigint", "id": "bigint", "key": "binary", "tokens": "binary", "outline": "binary"}
    schema = docs.select(*own, *(F.lit(None).cast(kind).alias(name) for name, kind in new.items())).schema
    sets = cut_lineage(docs.select(*own, "text").mapInArrow(partial(_sets, n=n, own=own), schema), "shingles")
    shared = cut_lineage(
        sets.where("id is not null")
        .select("id", "tokens")
        .mapInArrow(partial(_signatures, threshold=threshold / 100), "signature bigint, id bigint, spare bigint")
        .repartition("signature")
        .sortWithinPartitions("signature", "id")
        .mapInArrow(_shared, "signature bigint, id bigint, spare bigint"),
        "shingles",
    )
    outlines = sets.where("key is not null").select("id", "key", "n_shingles", "outline")
    edges = (
        _rarest(shared).join(outlines.groupBy("id", "key", "n_shingles").agg(F.first("outline").alias("outline")), "id")
        .select("signature", "id", "n_shingles", "outline")
        .repartition("signature")
        .sortWithinPartitions("signature", "id")
        .mapInArrow(partial(_edges, threshold=threshold / 100), "a bigint, b bigint")
    )
    near = components(edges)
    near = cut_lineage(near.union(near.select("root", "root").distinct()).toDF("id", "group"), "shingles")

    # Bounded by its number of bits at any size; it only keeps most other sets from moving.
    marks = np.zeros(1 << FILTER_BITS, bool)
    marks[near.select(F.col("id").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)).alias("bit")).distinct().toArrow()["bit"].to_numpy()] = True
    marked = spark.sparkContext.broadcast(marks)

    def candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        for batch in batches:
            ids, keys = batch.column("id").to_numpy(), batch.column("key").to_pylist()
            keep = marked.value[ids & ((1 << FILTER_BITS) - 1)]
            for i in np.flatnonzero(keep):  # copies within the task go once
                keep[i] = keys[i] not in seen
                seen.add(keys[i])
            yield batch.filter(pa.array(keep))

    kept = sets.where("key is not null").select("id", "key", "tokens").mapInArrow(candidates, "id bigint, key binary, tokens binary")
    members = cut_lineage(kept.join(near, "id").groupBy("id", "key").agg(F.first("group").alias("group"), F.first("tokens").alias("tokens")), "shingles")
    links = _group_links(members, threshold, tree_sets, tree_grams)
    rows = cut_lineage(sets.select(*own, "n_shingles", "key"), "shingles")
    drop_written(sets)  # by far the largest table, and all that follows reads the others
    root = components(links)
    keyed = rows.join(root.withColumnRenamed("node", "key"), "key", "left")
    keyed = keyed.select(*own, "n_shingles", F.coalesce("root", "key").alias("class"))
    first = keyed.where("class is not null").groupBy("class").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    return keyed.join(first, "class", "left").select(
        "doc_id", "n_shingles", F.coalesce("first_id", "doc_id").alias("component_id"), "class", *own[1:]
    )

