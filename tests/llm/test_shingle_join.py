import itertools
import random
import re

import numpy as np

from sportframe.llm.shingle_join import PrefixTree, _rarest, near_duplicate_groups


def brute(rows, n=3, threshold=90):
    """All pairs by plain Python sets."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        grams = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
        sets.append(grams or ({tuple(words)} if words else set()))
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in itertools.combinations(range(len(rows)), 2):
        both = len(sets[a] & sets[b])
        if sets[a] and sets[b] and 100 * both >= threshold * (len(sets[a]) + len(sets[b]) - both):
            root[max(top(a), top(b))] = min(top(a), top(b))
    ids = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            ids[top(i)] = min(ids.get(top(i), doc), doc)
    return sorted(((d, len(s), ids.get(top(i))) for i, ((d, _), s) in enumerate(zip(rows, sets, strict=True))), key=str)


def made_up_rows():
    """Texts made up for the test: random words, edited copies, shared passages and odd rows."""
    rng = random.Random(5)
    vocab = [f"w{i}" for i in range(300)]
    passage = [rng.choice(vocab) for _ in range(60)]
    rows = []
    for size in (4, 9, 12, 25, 60, 150, 400):
        for _ in range(4):
            base = [rng.choice(vocab) for _ in range(size)] + (passage if rng.random() < 0.5 else [])
            for _ in range(12):
                words = list(base)
                for _ in range(rng.randrange(0, 1 + size // 20)):
                    words[rng.randrange(len(words))] = rng.choice(vocab)
                rows.append(" ".join(words))
    rows += [None, "", " \n\t", "One", "one", "TWO words", "two  words", "É é", "é é", "a b c " * 3000, "a b c " * 2999, "\x1cx\xa0y z w"]
    rng.shuffle(rows)
    ids = [rng.randrange(10_000) for _ in rows]
    ids[3] = None
    return list(zip(ids, rows, strict=True))


def test_groups_equal_all_pairs(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, component_id string").repartition(5)
    for blocks in (1024, 8):
        got = near_duplicate_groups(docs, tree_sets=blocks).drop("class").collect()
        assert sorted(map(tuple, got), key=str) == brute(rows)
    got = near_duplicate_groups(docs, tree_grams=500).drop("class").collect()
    assert sorted(map(tuple, got), key=str) == brute(rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert near_duplicate_groups(docs).collect() == []


def test_tree_finds_every_similar_set():
    rng = np.random.default_rng(2)
    base = rng.integers(0, 400, 60)
    sets = [np.unique(np.concatenate([rng.choice(base, 50), rng.integers(0, 400, rng.integers(0, 9))])).astype(np.uint64) for _ in range(80)]
    tree = PrefixTree(sets[:50])
    for query in sets:
        want = {i for i, s in enumerate(sets[:50]) if 100 * len(np.intersect1d(s, query)) >= 70 * len(np.union1d(s, query))}
        assert set(tree.similar(query, 70)) == want


def test_unrelated_sets_leave_the_tree_early():
    rng = np.random.default_rng(3)
    base = rng.choice(1 << 40, 20_000, replace=False)
    common = np.sort(base)[:4000]  # every set holds these, so all of them meet at the top of the tree
    sets = [np.union1d(common, rng.choice(1 << 40, 16_000)).astype(np.uint64) for _ in range(60)]
    tree = PrefixTree(sets)

    def walked(query):
        tree.held[:] = -1
        found = set(tree.similar(query, 90))
        return found, int((tree.held >= 0).sum())

    found, similar = walked(sets[7])
    assert found == {7}
    found, unrelated = walked(rng.choice(1 << 40, 20_000).astype(np.uint64))
    assert not found and unrelated < similar / 10
    assert similar < len(tree.flat) / 2


def test_widespread_signatures_are_left_out_first(spark):
    # Sets 0 and 1 share five signatures, two of them with all others; each may leave out two.
    rows = [(s, i, 2) for i in (0, 1) for s in range(5)] + [(s, i, 2) for i in range(2, 9) for s in (0, 1)]
    left = _rarest(spark.createDataFrame(rows, "signature bigint, id bigint, spare bigint"))
    assert sorted(map(tuple, left.collect())) == [(s, i) for s in (2, 3, 4) for i in (0, 1)]
