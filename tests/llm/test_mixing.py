import re
from collections import Counter

from sportframe.llm.mixing import mix_sources


def brute_targets(sizes, weights=(5, 2, 1), most=3):
    """Hand out the total by weight, cap, and hand out what is left until nothing is above."""
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()), set()
    while True:
        free = [s for s in order if s not in capped]
        left = total - sum(most * sizes[s] for s in capped)
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s for s in free if share[s] > most * sizes[s]}
        if not above:
            return {s: share.get(s, most * sizes[s]) for s in order}
        capped |= above


def made_up(n=900):
    names = ["a", "b", "B", "é", "z", None, "\U0001f600", "￮"]
    rows = [(i % 700, "w " * ((i * 37) % 90), names[min(7, (i * i) % 31)], 5) for i in range(n)]
    return rows + [(None, "x y z", "a", 5), (3, None, "a", 5), (3, "", "only empty", 5)] * 2


def test_each_source_meets_its_target(spark):
    rows = made_up()
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, taken int").repartition(7)
    worth = spark.createDataFrame([(i, 2.0 if i % 2 else 0.0) for i in range(700)], "doc_id long, worth double")
    for quality in (None, worth):
        got = mix_sources(docs, quality=quality).collect()
        assert len(got) == len(rows)
        sizes = Counter()
        for _, text, source, _ in rows:
            sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        want = brute_targets(dict(sizes))
        taken = Counter()
        for r in got:
            taken[r.source] += r.taken
            assert 0 <= r.taken <= 3 * r["size"]
            assert r.source_size == sizes[r.source] and abs(r.target - want[r.source]) < 1e-6 * (1 + r.target)
        assert all(abs(taken[s] - want[s]) <= 1 for s in want)
        again = mix_sources(docs.repartition(3), quality=quality).collect()
        assert Counter(map(str, got)) == Counter(map(str, again))


def test_higher_worth_comes_first(spark):
    docs = spark.createDataFrame([(i, "w w", "big") for i in range(4000)] + [(i, "w", "small") for i in range(4000, 4010)], "doc_id long, text string, source string")
    worth = spark.createDataFrame([(i, 4.0 if i < 2000 else 1.0) for i in range(4000)], "doc_id long, worth double")
    got = mix_sources(docs, weights=(1, 400), quality=worth, most_epochs=200).where("source = 'big'").toPandas()
    part = got.taken - got.taken.min()
    assert part[got.doc_id < 2000].sum() > 1.3 * part[got.doc_id >= 2000].sum()


def test_empty_table(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
