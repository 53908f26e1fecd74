"""Merkle manifest of a dataset: a digest of every row, one root over all, and the proof between them.

The rows of each group are the leaves of a tree, in order, and the roots of the groups are the
leaves of one more tree on top. Leaves are appended one by one. Every open subtree keeps the
witnesses of the leaves below it, and when its siblings are complete they extend these
witnesses. A task appends the leaves of one aligned block; the roots of the blocks are appended
in turn, in blocks again, so no task sees more than ``BLOCK`` nodes of a tree at once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sportframe.session import cut_lineage

FANOUT = 16
BLOCK = FANOUT**3  # aligned, so a block is a whole subtree
STEP = "struct<before:string,after:string>"


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes, so that no two rows read alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf and its witness give."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(witness: Column) -> Column:
    """All digests of a witness in one text, from the leaf's level up."""
    return F.array_join(F.transform(witness, lambda step: F.concat(step["before"], step["after"])), "")


def append_all(digests: list[str], size: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Append the nodes of one block of a tree of ``size``: (root of the block, witness of each node)."""
    height = 0
    while size > 1 and FANOUT**height < BLOCK:
        size, height = -(-size // FANOUT), height + 1
    witnesses: list[list[tuple[str, str]]] = [[] for _ in digests]
    waiting: list[list[tuple[str, int, int]]] = [[] for _ in range(height + 1)]  # by level: digest, first and last leaf

    def complete(level: int) -> None:
        run, waiting[level] = waiting[level], []
        for i, (_, first, end) in enumerate(run):
            step = "".join(d for d, *_ in run[:i]), "".join(d for d, *_ in run[i + 1 :])
            for witness in witnesses[first:end]:
                witness.append(step)
        append(level + 1, (hashlib.sha256("".join(d for d, *_ in run).encode()).hexdigest(), run[0][1], run[-1][2]))

    def append(level: int, node: tuple[str, int, int]) -> None:
        waiting[level].append(node)
        if level < height and len(waiting[level]) == FANOUT:
            complete(level)

    for i, digest in enumerate(digests):
        append(0, (digest, i, i + 1))
    for level in range(height):
        if waiting[level]:
            complete(level)
    return waiting[height][0][0], witnesses


def _roots(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        nodes = zip(batch.column("digests").to_pylist(), batch.column("size").to_pylist(), strict=True)
        roots = pa.array([append_all(digests, size)[0] for digests, size in nodes], pa.string())
        yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("block"), batch.column("size"), roots], ["tree", "pos", "size", "digest"])


def _witnesses(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks with the witness of their root to a row for each node with its whole witness."""
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1)
            above = [(s["before"], s["after"]) for s in block.column("above")[0].as_py()]
            found = [w + above for w in append_all(block.column("digests")[0].as_py(), block.column("size")[0].as_py())[1]]
            steps = pa.StructArray.from_arrays([pa.array([s[k] for w in found for s in w], pa.string()) for k in (0, 1)], ["before", "after"])
            ends = [0]
            for w in found:
                ends.append(ends[-1] + len(w))
            once = pa.array([0] * len(found))
            yield pa.RecordBatch.from_arrays(
                [block.column("rows")[0].values, *(block.column(c).take(once) for c in ("subroot", "root")), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps)],
                ["row", "subroot", "root", "witness"],
            )


def _numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """Add ``pos``, the place of a node in its tree, and ``size``, the number of nodes of the tree.

    Nodes are sorted over all tasks; what the tasks before hold of a tree comes from their counts.
    """
    ordered = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered = cut_lineage(ordered.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33)), "manifest")
    runs = ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    runs = runs.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ordered.join(runs, ["tree", "part"]).withColumn("pos", F.col("at") + F.col("shift")).drop("at", "part", "shift")


def _blocks(nodes: DataFrame) -> DataFrame:
    """Aligned blocks of nodes (tree, pos, size, digest, row), each one row."""
    found = nodes.groupBy("tree", F.floor(F.col("pos") / BLOCK).alias("block"), "size").agg(
        F.sort_array(F.collect_list(F.struct("pos", "digest", "row"))).alias("nodes")
    )
    return found.select("tree", "block", "size", F.col("nodes.digest").alias("digests"), F.col("nodes.row").alias("rows"))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Append nodes, then the roots of their blocks, until each tree has one root: (blocks by level, roots)."""
    levels = []
    while True:
        levels.append(cut_lineage(_blocks(nodes), "manifest"))
        roots = levels[-1].select("tree", "block", "size", "digests").mapInArrow(_roots, "tree string, pos bigint, size bigint, digest string")
        roots = cut_lineage(roots.withColumn("size", F.ceil(F.col("size") / BLOCK)), "manifest")
        if (roots.agg(F.max("size")).first()[0] or 1) == 1:
            return levels, roots
        nodes = roots.withColumn("row", F.struct("tree", "pos"))


def _descend(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """Extend the witnesses of the nodes by those of the blocks above (tree, pos, above, subroot, root)."""
    for blocks in reversed(levels):
        row = blocks.schema["rows"].dataType.elementType.simpleString()
        joined = blocks.join(above.withColumnRenamed("pos", "block"), ["tree", "block"])
        found = joined.mapInArrow(_witnesses, f"row {row}, subroot string, root string, witness array<{STEP}>")
        above = found.select("row.*", F.col("witness").alias("above"), "subroot", "root") if blocks is not levels[0] else found
    return above


def dataset_manifest(rows: DataFrame, digest: str, group: str, order: str) -> DataFrame:
    """Return each row with ``subroot``, ``root`` and ``witness``; its columns of these names are replaced.

    ``digest`` names the column with the rows' own digests. A group's rows are leaves by
    ascending ``order``, nulls first and equal values by their digests; repeated rows are leaves
    of their own. While several nodes are left, every ``FANOUT`` in a row, the last ones fewer,
    become the digest of their joined digests, and the last one left is the subroot. The
    subroots, by group in bytewise order with null first, give the root in the same way.
    ``witness`` holds for each level the digests before and after the row's own node;
    ``folded`` computes the root from it. An empty table returns no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    row = F.struct(*(c for c in rows.columns if c not in ("subroot", "root", "witness")))
    leaves = rows.select(tree.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), row.alias("row"))
    levels, subroots = _climb(_numbered(leaves, "order", "digest").drop("order"))
    one = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("group"), "digest", F.struct("tree", "digest").alias("row"))
    above, root = _climb(_numbered(one, "group").drop("group"))
    top = root.select("tree", "pos", F.array().cast(f"array<{STEP}>").alias("above"), F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"))
    tops = _descend(above, top).select("row.tree", F.lit(0).cast("bigint").alias("pos"), F.col("witness").alias("above"), F.col("row.digest").alias("subroot"), "root")
    return _descend(levels, tops).select("row.*", "subroot", "root", "witness")
