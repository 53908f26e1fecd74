"""Jobs on small tables made up for the test, with a known answer planted in them."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sportframe.operators import full_match, minute_table, models, stage_checks
from sportframe.plans import audit_recipes, evaluation_jobs, feature_jobs


def test_rows_of_one_event_id_keep_their_own_shot_quality(spark):
    rows = [(f"e{i // 2}", f"m{i % 3}", 1, "Goal! x" if i % 4 == 0 else "Attempt missed.", 3 if i % 2 == 0 else 15) for i in range(200)]
    rows = [(e, "m", t, text, loc, 10, 1, "a", i) for i, (e, _, t, text, loc) in enumerate(rows)]
    events = spark.createDataFrame(rows, "id_event string, id_odsp string, event_type int, text string, location int, time long, side int, event_team string, sort_order long")
    for name in ("bodypart", "assist_method", "situation", "fast_break", "shot_place", "shot_outcome", "event_type2"):
        events = events.withColumn(name, F.lit(None).cast("int"))
    scored = models.with_shot_quality(events)
    near, far = (scored.where(F.col("location") == place).select("xg").distinct().collect() for place in (3, 15))
    assert len(near) == len(far) == 1 and near[0].xg > far[0].xg  # both rows of an id, each by its own place
    minute = full_match.minute_level(scored).where("time = 10").first()
    assert minute.home_xg == pytest.approx(100 * near[0].xg + 100 * far[0].xg)
    assert minute.event_activity_momentum == minute.home_event == 200 and minute.sort_order_velocity_roll_5 == 199


def test_stage_diff_measures_all_lists(spark, sf_tiny):
    before = spark.createDataFrame([(1, None, "x"), (2, 3, "y")], "a int, b int, c string")
    after = spark.createDataFrame([(1.5, None)], "a double, d string")
    got = {r["item"]: (r["value"], r["details"]) for r in stage_checks.stage_diff(before, after, ["e"]).collect()}
    assert (got["rows_in"][0], got["rows_out"][0], got["null_cells_in"][0], got["null_cells_out"][0]) == (2, 1, 1, 1)
    assert {k: got[f"columns_{k}"][1] for k in ("created", "dropped", "updated", "kept", "skipped")} == {
        "created": "d", "dropped": "b,c", "updated": "a", "kept": "", "skipped": "e"}
    skipped = {r["item"]: r["details"] for r in audit_recipes.run_stage_diff(spark, sf_tiny).collect()}["columns_skipped"].split(",")
    assert {"home_second_yellow_card", "away_second_yellow_card"} <= set(skipped) and "home_corner" not in skipped


def test_match_activity_adds_up_the_event_proxy(spark, sf_tiny):
    features = feature_jobs.run_first_half_features(spark, sf_tiny, with_context=False).select("id_odsp", "total_events_proxy").toPandas()
    want = features.groupby("id_odsp")["total_events_proxy"].sum().to_dict()
    got = {r.id_odsp: r.activity for r in evaluation_jobs.half_time_context(spark, sf_tiny).collect()}
    assert {k: v for k, v in got.items() if k in want} == want and want


def test_context_flags_by_cutoffs_of_training_matches(spark, sf_small):
    features = feature_jobs.run_first_half_features(spark, sf_small, with_context=False)
    context = minute_table.match_context(features)
    ids = [r.id_odsp for r in context.select("id_odsp").orderBy("id_odsp").collect()]
    train = spark.createDataFrame([(i,) for i in ids[: len(ids) // 2]], "id_odsp string")
    cut = minute_table.fit_context_cutoffs(context, train)
    flags = minute_table.context_flags(context, cut).toPandas().set_index("id_odsp")
    assert sorted(flags.index) == ids and set(minute_table.CONTEXT_FLAGS) <= set(flags.columns)
    assert flags[list(minute_table.CONTEXT_FLAGS)].isin([0, 1]).all().all()
    assert 0 < flags[list(minute_table.CONTEXT_FLAGS)].to_numpy().mean() < 1


def test_correlations_rank_the_planted_feature_first(spark):
    rows = [(i % 2, (i // 2) % 2, i % 2 + (i % 5) / 10, (i % 7) / 7, 1.0) for i in range(140)]
    df = spark.createDataFrame(rows, "y int, z int, near double, far double, same double")
    got = models.target_correlations(df, ["near", "far", "same"], ["y", "z"], top=2).toPandas()
    table = pd.DataFrame(rows, columns=["y", "z", "near", "far", "same"])
    assert got[got["rank"] == 1].set_index("target")["feature"]["y"] == "near"
    for r in got.dropna(subset=["r"]).itertuples():
        assert r.r == pytest.approx(table[r.target].corr(table[r.feature]))
    assert len(got) == 4 and "same" not in set(got[got["rank"] == 1]["feature"])


def test_forest_finds_the_planted_feature(spark):
    df = spark.createDataFrame([(i % 2, float(i % 2) + (i % 3) / 10, float(i % 11)) for i in range(300)], "y int, signal double, noise double")
    found = dict(models.forest_importance(df, ["noise", "signal"], "y", trees=10, depth=4))
    assert found["signal"] > 0.9
