import hashlib
import random

from pyspark.sql import functions as F

from sportframe.llm.merkle_manifest import dataset_manifest, folded, row_digest, siblings


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def levels_of(nodes):
    """All levels of one tree, by slicing whole lists."""
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha("".join(out[-1][i : i + 16])) for i in range(0, len(out[-1]), 16)])
    return out


def others(levels, i):
    """Digests beside the path from node i to the root."""
    out = ""
    for level in levels[:-1]:
        run = i // 16 * 16
        out += "".join(level[run:i]) + "".join(level[i + 1 : run + 16])
        i //= 16
    return out


def plain(rows):
    """Leaf, subroot, root and proof of rows (id, source, text) without Spark."""
    leaf = lambda r: sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in r))
    trees = {}
    for r in rows:
        trees.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, leaf(r), r))
    order = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: levels_of([x[2] for x in sorted(trees[s], key=lambda x: x[:3])]) for s in order}
    top = levels_of([built[s][-1][0] for s in order])
    out = []
    for k, s in enumerate(order):
        for i, (*_, digest, r) in enumerate(sorted(trees[s], key=lambda x: x[:3])):
            out.append((*r, digest, built[s][-1][0], top[-1][0], sha(others(built[s], i) + others(top, k))))
    return sorted(out, key=str)


def manifest_of(spark, rows):
    docs = spark.createDataFrame(rows, "id long, source string, text string").withColumn("tree", F.lit(1)).repartition(7)
    found = dataset_manifest(docs.withColumn("leaf", row_digest(*(F.col(c) for c in ("id", "source", "text")))), "leaf", "source", "id")
    return found.select("id", "source", "text", "leaf", "subroot", "root", F.sha2(siblings(F.col("witness")), 256), folded(F.col("leaf"), F.col("witness")).alias("again"))


def test_proofs_equal_a_tree_built_whole(spark):
    rng = random.Random(3)
    sizes = {None: 3, "": 1, "a": 16, "b": 17, "é": 257, "z": 9000, "ab": 4096}  # a source of several blocks among small ones
    rows = [(rng.randrange(10**6), s, rng.choice(["x", "Ü ", "", None])) for s, n in sizes.items() for _ in range(n)]
    rows += [rows[0], (None, "a", "no id"), (None, "z", None)]
    got = manifest_of(spark, rows).collect()
    assert sorted((tuple(r)[:-1] for r in got), key=str) == plain(rows)
    assert all(r.again == r.root for r in got)


def test_many_sources_and_single_rows(spark):
    for rows in ([(i, f"s{i}", "t") for i in range(300)], [(5, None, None)]):
        assert sorted((tuple(r)[:-1] for r in manifest_of(spark, rows).collect()), key=str) == plain(rows)


def test_empty_table(spark):
    assert manifest_of(spark, []).collect() == []
