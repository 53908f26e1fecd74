import random
import re

from sportframe.llm.decontamination import index_benchmark, mark_contamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items, window=10):
    own, hit, found = words(text), set(), set()
    for name, item in items:
        item = words(item)
        n = min(window, len(item))
        spans = {tuple(item[i : i + n]) for i in range(len(item) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in spans:
                hit.update(range(i, i + n))
                found.add(str(name))
    return len(own), len(hit), sorted(found), bool(hit)


def test_equals_every_window(spark):
    rng = random.Random(11)  # texts made up for the test from few words, so that many windows repeat

    def make(n, v=4):
        return " ".join(rng.choice(["a", "B", "é9", "dd", "x-y"][:v]) for _ in range(n))

    items = [(i, make(n, 5)) for i, n in enumerate([1, 2, 3, 5, 9, 10, 11, 14, 40, 60] * 2)] + [(30, ""), (31, None), (7, make(12)), (200, "rare word here")]
    texts = [make(rng.randrange(60), 5) for _ in range(150)] + [items[9][1] + " . " + items[8][1], None, "", "...", "rare, WORD! here", make(30_000, 5)]
    texts += [" ".join(words(items[9][1])[5:16]), " ".join(words(items[9][1])[5:14])]
    few = [x for x in items if x[0] > 4 and x[0] not in (10, 11, 12, 13)]
    for known in (few, items):
        index = index_benchmark(spark.createDataFrame(known, "item_id long, text string"))
        docs = spark.createDataFrame(list(enumerate(texts)), "n_hit long, text string").withColumnRenamed("n_hit", "doc_id")
        got = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in mark_contamination(docs, index, ["doc_id"]).collect()}
        assert got == {i: brute(t, known) for i, t in enumerate(texts)}


def test_empty_benchmark_and_documents(spark):
    index = index_benchmark(spark.createDataFrame([], "item_id long, text string"))
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert [tuple(r) for r in mark_contamination(docs, index).collect()] == [(1, "a b c", 3, 0, [], False)]
    assert mark_contamination(docs.where("doc_id > 1"), index).collect() == []
