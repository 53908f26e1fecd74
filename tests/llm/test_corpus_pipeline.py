import random

import corpus_pipeline


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(1)  # documents, benchmark and secrets made up for the test
    vocab = {"en": ["the", "house", "river", "with", "every", "stone"], "de": ["der", "weg", "nicht", "über", "straße", "kleine"]}
    clean = [(i, " ".join(rng.choice(vocab[lang]) + rng.choice(["", "", "s", "ly", "er"]) for _ in range(60)), lang, f"s{i % 2}", 0) for i in range(60) for lang in [["en", "de"][i % 2]]]
    item = " ".join(rng.choice(vocab["en"]) for _ in range(14)) + " benchmark"
    odd = [(100, "12 + 34 !!", "en", "s0", 0), (101, None, None, None, None), clean[3], clean[3], (102, clean[4][1], "en", "s1", 0), (None, clean[5][1], None, None, 0)]
    odd += [(103, "before it " + item + " after it", "en", "s0", 0), (104, "the key is password = abcdefgh12345 with every stone", None, "s1", 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(clean + odd, schema).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs, seen = spark.read.parquet(f"{tmp_path}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        seen[name] = sorted((r.doc_id for r in docs.collect()), key=str)
    ids = [*range(60), 103, 104]
    assert set(ids) <= set(seen["languages"]) and not {100, 101} & set(seen["languages"])
    assert seen["near_duplicates"] == sorted(ids, key=str)
    assert seen["decontamination"] == seen["secrets"] == sorted([*range(60), 104], key=str)
    last = {r.doc_id: r for r in docs.collect()}
    assert last[104].text == "the key is [secret] with every stone" and last[104].lang == "en"
    assert all(last[d].text == t for d, t, *_ in clean)
    mix = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in mix} <= set(last) and sum(r.taken for r in mix) > 1000


def test_near_copies_with_two_changed_words_go(spark):
    words = [f"word{i}" for i in range(100)]  # texts made up for the test
    near = [*words[:30], "changed", *words[31:60], "changed", *words[61:]]  # 86 of 106 five-word sequences are shared
    far = [{20: "a", 40: "b", 60: "c"}.get(i, w) for i, w in enumerate(words)]  # 81 of 111
    rows = [(1, " ".join(words)), (2, " ".join(near)), (3, " ".join(far))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()) == [1, 3]


def test_documents_stay_if_none_names_its_language(spark):
    rows = [(1, "the house by the river", None), (2, None, None), (3, "12", "en")]  # made up for the test
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()) == [1, 2, 3]
