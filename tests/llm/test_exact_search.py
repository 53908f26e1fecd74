import math
import random

from sportframe.llm.exact_search import top_k


def test_equals_all_products(spark):
    rng = random.Random(3)
    rows = [(i * 7 % 1501, [rng.choice([0.0, rng.uniform(-1, 1), 0.5]) for _ in range(6)]) for i in range(1500)]
    rows += [(5, [0.5] * 6), (100, [0.5] * 6), (None, [1.0] * 6), (7, None), (9, [None] + [1.0] * 5), (11, [math.nan] * 6), (13, [math.inf] * 6), (15, [0.25] * 4), (17, [])]
    got = top_k(spark.createDataFrame([(a, b, 1) for a, b in rows], "vec_id long, embedding array<float>, score int").repartition(5)).collect()
    import numpy as np

    whole = [(i, [math.floor(float(np.float32(x)) * 1024) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    want = []
    for q in sorted({i for i, _ in whole if i % 100 == 0}):
        own = [v for i, v in whole if i == q]
        scored = sorted((-sum(a * b for a, b in zip(v, w, strict=False)), i) for v in own for i, w in whole if i != q)
        want += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scored[:10])]
    assert sorted(map(tuple, got)) == want


def test_fewer_rows_than_k(spark):
    docs = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [2.0])], "vec_id long, embedding array<double>")
    assert [tuple(r) for r in top_k(docs).orderBy("rank").collect()] == [(0, 1, 1, 2048 * 1024), (0, 2, 2, 2048 * 1024)]
    assert top_k(docs.where("vec_id > 5")).collect() == []
