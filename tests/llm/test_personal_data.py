import hashlib
import random
import re
import time

from sportframe.llm.personal_data import find_personal_data, personal_data_digest

KINDS = ["email", "ip", "card", "phone"]


def luhn(digits):
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(int(x) for x in reversed(digits))) % 10 == 0


def brute(text):
    """Each pattern as plainly as it can be said."""
    tests = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(d := re.sub("[^0-9]", "", m[0])) <= 19 and luhn(d)),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15),
    ]
    return [f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in zip(KINDS, tests, strict=True) for m in re.finditer(p, text or "") if ok(m)]


def test_base_spans_equal_plain_matching(spark):
    rng = random.Random(8)  # all data made up for the test
    bits = ["a.b", "@", "x-1.org", ".", "_", "+", "+49", " ", "-", "(", "0", "255", "256", "10.0.0.1", "4111 1111 1111 1111", "4111111111111112", "5500-0000-0000-0004", "7", "é", "\U0001f600", "30 123456"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(25))) for _ in range(600)]
    texts += [None, "", "a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "00000000255.1.1.1", "a" * 60_000, "1 " * 30_000, "x@" + "y." * 9000 + "z"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] * 2, "doc_id long, text string, base int")
    for r in personal_data_digest(find_personal_data(docs)).collect():
        want = brute(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest(), texts[r.doc_id][:200]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(w.startswith(k) for w in want) for k in KINDS]
        assert set(want) <= set(r.spans.split(",")) | {""}


def test_labels_of_known_data_reveal_unseen_identifiers(spark):
    # Members made up for the test: most give a phone number, a few a number of unknown form.
    texts = [f"Some words. Contact: +4930{i:07d} and more" for i in range(20)] + [f"Other words. Contact: QX{i}77-Z" for i in range(3)]
    texts += [f"Version: 3.{i}-rc1" for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "contextual"] for r in find_personal_data(docs).collect()}
    assert {i: v for i, v in got.items() if v} == {20 + i: [f"QX{i}77-Z"] for i in range(3)}


def test_words_before_known_data_reveal_unseen_identifiers(spark):
    # Numbers made up for the test. "since 20190" stands after words that introduce nothing known.
    texts = [f"Hello, my direct line is +4930{i:07d}, call me." for i in range(20)] + [f"Hello, my direct line is QX{i}77-Z." for i in range(3)]
    texts += [f"It has been so since 2019{i}." for i in range(20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "contextual"] for r in find_personal_data(docs).collect()}
    assert {i: v for i, v in got.items() if v} == {20 + i: [f"QX{i}77-Z"] for i in range(3)}


def test_time_does_not_grow_with_the_square_of_matches(spark):
    n = 50_000
    text = "é mail: a1@b.org " * n  # made up for the test
    began = time.monotonic()
    row = personal_data_digest(find_personal_data(spark.createDataFrame([(1, text)], "doc_id long, text string"))).first()
    assert row.n_email == n and row.spans.endswith(f"email:{17 * (n - 1) + 8}:{17 * n - 1}")
    assert time.monotonic() - began < 60


def test_long_labels_reveal_identifiers(spark):
    # Numbers made up for the test.
    texts = [f"Sozialversicherungsnummer: +4930{i:07d} und mehr" for i in range(20)] + ["Sozialversicherungsnummer: QX577-Z"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans if s.kind == "contextual"] for r in find_personal_data(docs).collect()}
    assert got[20] == ["QX577-Z"]


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
