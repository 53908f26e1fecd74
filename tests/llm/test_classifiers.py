"""Classifiers of documents against held-out rows; all texts are made up for the tests."""

import random

import numpy as np
import pytest

from sportframe.llm.language_id import identify_languages, train_language_model
from sportframe.llm.quality import score_quality, train_quality
from sportframe.llm.training import labelled_examples
from sportframe.llm.toxicity import restore, score_toxicity, train_character_model, train_toxicity

PLAIN = "the river runs past every old stone house while children walk along its quiet green banks and talk about summer".split()
RUDE = ["blorgface", "snarkwit", "grumbletoad"]  # invented insults
SIGNS = str.maketrans({"o": "0", "a": "4", "e": "3", "i": "!", "s": "$"})
ODD = [(None, None), (-1, ""), (-2, "12 !? 34"), (-3, "stone " * 30_000)]


def disguised(word: str, rng: random.Random) -> str:
    way = rng.randrange(4)
    return [word, word.translate(SIGNS), " ".join(word), word.replace("a", "aaaa").replace("u", "uuu")][way]


def words(rng: random.Random, vocabulary: list[str], n: int = 40) -> list[str]:
    return [rng.choice(vocabulary) for _ in range(n)]


def with_odd_rows(spark, rows):
    """Test rows between repeated, null, empty and very long ones, with a clashing column."""
    return spark.createDataFrame([(i, t, "x") for i, t in [*rows, rows[0], *ODD]], "doc_id long, text string, score string")


def toxic_rows(seed: int, n: int):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        text = words(rng, PLAIN)
        if i % 4 == 0:
            text[rng.randrange(40)] = disguised(rng.choice(RUDE), rng)
        rows.append((i, " ".join(text)))
    return rows


def test_disguised_words_are_restored(spark):
    docs = spark.createDataFrame([(" ".join(PLAIN + RUDE),)] * 20, "text string")
    model = train_character_model(docs)
    for rude in ("bl0rgf4c3", "b l o r g f a c e", "blorgfaaaace"):
        assert restore(f"you {rude} there", model) == "you blorgface there"
    assert restore("In 1999 we paid 20 for it", model) == "in 1999 we paid 20 for it"


def test_slight_disguises_are_restored_and_junk_signs_are_not(spark):
    rng = random.Random(7)
    known = [*PLAIN, "you", *RUDE, "vass", "zub"]  # invented insults
    docs = spark.createDataFrame([(" ".join(words(rng, known)),) for _ in range(200)], "text string")
    model = train_character_model(docs)
    spellings = {"va$$": "vass", "snarkwi7": "snarkwit", "snaarkwit": "snarkwit", "z u b": "zub", "y o u s n a r k w i t": "you snarkwit"}
    assert {s: restore(f"past {s} there", model) for s in spellings} == {s: f"past {w} there" for s, w in spellings.items()}
    assert restore("river$$$ stone!! green! summer$$$ walk", model).split() == ["river", "stone", "green", "summer", "walk"]


def test_toxicity_of_unseen_rows(spark):
    train = toxic_rows(1, 900)
    docs = spark.createDataFrame([(t, int(i % 4 == 0)) for i, t in train], "text string, label int")
    model = train_toxicity(docs.select("text"), docs)
    rows = score_toxicity(with_odd_rows(spark, toxic_rows(2, 200)), model).collect()
    assert len(rows) == 205 and all(0 <= r.score <= 1 for r in rows)
    seen = [r for r in rows if r.doc_id is not None and r.doc_id >= 0]
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 4 == 0) for r in seen]) > 0.97
    assert all(r.score < 0.5 for r in rows if r.doc_id is None or r.doc_id < 0)


def test_language_of_unseen_rows_and_words(spark):
    vocabulary = {"de": "der die nicht straße über kleine wege schön häuser".split(), "en": "the with every stone through thing house water".split()}
    rng = random.Random(3)
    rows = [(" ".join(words(rng, vocabulary[lang], 12)), lang) for _ in range(100) for lang in vocabulary]
    train = spark.createDataFrame([*rows, ("no language", None), (None, "en")], "text string, lang string")
    fresh = [(i, " ".join(words(rng, vocabulary[["de", "en"][i % 2]], 6))) for i in range(50)]
    unseen = [(100, "wegen häuschen schöne"), (101, "stones withing thinghouse")]
    got = {r.doc_id: r for r in identify_languages(with_odd_rows(spark, fresh + unseen), train_language_model(train)).collect()}
    assert [got[i].lang_pred for i in range(50)] == ["de", "en"] * 25
    assert got[100].lang_pred == "de" and got[101].lang_pred == "en" and got[-3].lang_pred == "en"
    assert all((got[i].lang_pred, got[i].score) == ("und", 0.0) for i in (None, -1, -2))
    assert all(0 <= r.score <= 1 for r in got.values())


def test_rare_language_keeps_its_words(spark):
    rng = random.Random(6)  # both languages are made of the same syllables, so only whole words tell them apart
    made = sorted({"".join(rng.choices(["ka", "lo", "mi", "ne", "tu", "ra"], k=3)) for _ in range(120)})
    rng.shuffle(made)
    common, rare = made[:40], made[40:80]
    rows = [(" ".join(words(rng, common, 1000)), "aa") for _ in range(500)] + [(" ".join(rare[i % 2 :: 2]), "bb") for i in range(5)]  # 0.02% of the words
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"))
    fresh = [(i, " ".join(words(rng, [common, rare][i % 2], 8))) for i in range(100)]
    got = identify_languages(spark.createDataFrame(fresh, "doc_id long, text string"), model).collect()
    assert np.mean([r.lang_pred == ["aa", "bb"][r.doc_id % 2] for r in got]) == 1


def test_quality_of_unseen_rows(spark):
    def rows(seed, n):
        rng = random.Random(seed)
        spam = "click buy cheap now offer win free best price deal".split()
        return [(i, " ".join(words(rng, PLAIN if i % 3 else PLAIN[:4] + spam))) for i in range(n)]

    docs = spark.createDataFrame([(t, int(i % 3 > 0)) for i, t in rows(4, 600)], "text string, label int")
    model = train_quality(docs.select("text"), docs)
    got = score_quality(with_odd_rows(spark, rows(5, 150)), model).collect()
    assert len(got) == 155 and all(0 <= r.score <= 1 for r in got)
    assert np.mean([(r.score >= 0.5) == (r.doc_id % 3 > 0) for r in got if r.doc_id is not None and r.doc_id >= 0]) > 0.97


@pytest.mark.parametrize("train, score", [(train_toxicity, score_toxicity), (train_quality, score_quality)])
def test_no_rows_to_learn_from(spark, train, score):
    none = spark.createDataFrame([], "text string, label int")
    model = train(none.select("text"), none)
    assert score(none, model).collect() == []
    assert all(0 <= r.score <= 1 for r in score(with_odd_rows(spark, [(1, "a stone")]), model).collect())


def test_short_texts_all_reach_training(spark):
    texts = [f"word{i} w{i % 7}" for i in range(200)] + [f"single{i}" for i in range(50)] + ["twin text", "Twin  TEXT", "", None]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, 1) for i in range(len(texts))], "doc_id long, toxic int")
    assert labelled_examples(docs, labels, "toxic").count() == 252
