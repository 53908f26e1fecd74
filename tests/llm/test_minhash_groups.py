import random

import numpy as np
import pytest

from sportframe.llm import minhash_groups
from sportframe.llm.minhash_groups import BANDS, FullSets, Signatures, bands_of, minima, signature
from tests.llm.test_shingle_join import brute, made_up_rows


@pytest.mark.parametrize("block_bytes", [1 << 20, 2_000])
def test_groups_equal_all_pairs(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(minhash_groups, "BLOCK_BYTES", block_bytes)  # small blocks split groups over tasks
    rng = random.Random(2)
    text = [f"w{rng.randrange(99)}" for _ in range(60)]  # many copies of one made-up text, some at the threshold
    copies = [" ".join("new%d" % rng.randrange(9) if rng.random() < 0.03 else w for w in text) for _ in range(150)]
    rows = [*made_up_rows(), *((20_000 + i, t) for i, t in enumerate(copies))]
    docs = spark.createDataFrame([(d, t, "x") for d, t in rows], "doc_id long, text string, kept string").repartition(5)
    got = minhash_groups.minhash_groups(docs, n=3, threshold=85).collect()
    assert sorted((tuple(r)[:3] for r in got), key=str) == brute(rows, 3, 85)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_empty_table(spark):
    assert minhash_groups.minhash_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_bands_and_bits_follow_similarity():
    rng = np.random.default_rng(4)
    for share in (0.5, 0.85):
        found, estimates = 0, []
        for _ in range(200):
            both, rest = rng.integers(0, 2**63, int(400 * share)).astype(np.uint64), rng.integers(0, 2**63, 400 - int(400 * share)).astype(np.uint64)
            half = len(rest) // 2
            sets = [np.concatenate([both, rest[:half]]), np.concatenate([both, rest[half:]])]
            least = np.stack([minima(np.unique(s)) for s in sets])
            found += bool((bands_of(least)[0] == bands_of(least)[1]).any())
            bits = np.unpackbits(signature(least), axis=1).reshape(2, 2, -1)
            agree = (bits[0] == bits[1]).all(0).mean()
            estimates.append((agree - 1 / 4) / (3 / 4))
        assert abs(np.mean(estimates) - share) < 0.02 and np.std(estimates) < 0.06
        assert found == 200 if share == 0.85 else found < 200
    assert bands_of(least).shape == (2, BANDS)


def test_signatures_let_no_similar_set_go():
    rng = np.random.default_rng(6)
    base = rng.integers(0, 2**63, 300).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(300) > rng.random() / 4], rng.integers(0, 2**63, 9).astype(np.uint64)])) for _ in range(80)]
    sizes = np.array([len(s) for s in sets])
    exact = FullSets(sizes, [s.tobytes() for s in sets], 85)
    packed = Signatures(sizes, [s.tobytes() for s in signature(np.stack([minima(s) for s in sets]))], 85)
    for i in range(80):
        want = [100 * len(np.intersect1d(sets[i], s)) >= 85 * len(np.union1d(sets[i], s)) for s in sets]
        assert exact.close(i, slice(None)).tolist() == want
        assert exact.close(np.full(80, i), np.arange(80)).tolist() == want
        assert packed.close(i, slice(None))[want].all()
