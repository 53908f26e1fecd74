"""Models on planted signal: shot quality ranks goals, the feature report finds the driver feature."""

import random

import pytest

from sportframe.operators import models

COLS = ("id_event string, id_odsp string, event_type int, text string, location int, bodypart int, "
        "assist_method int, situation int, fast_break int, shot_place int, shot_outcome int")


def _events(goal_rate):
    # Made-up commentary rows for the test: on-target shots from the box score often.
    rnd = random.Random(11)
    rows = []
    for i in range(1200):
        loc = rnd.choice([3, 15, None])
        outcome = rnd.choice([1, 2, 3])
        p = goal_rate(loc, outcome)
        goal = rnd.random() < p
        text = "Goal! Made-up scorer." if goal else "Attempt missed."
        rows.append((f"e{i}", f"m{i // 40}", 1, text, loc, rnd.choice([1, 2, 3]), rnd.choice([0, 1]),
                     rnd.choice([1, 2]), rnd.choice([0, 1]), rnd.choice([2, 5, None]), outcome))
    for i in range(50):
        rows.append((f"n{i}", f"m{i}", 3, None, None, None, None, None, None, None, None))
    return rows


def _auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y]
    neg = [s for s, y in zip(scores, labels) if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_shot_quality_ranks_planted_goals(spark):
    rows = _events(lambda loc, outcome: 0.6 if (outcome == 1 and loc == 3) else 0.05)
    df = spark.createDataFrame(rows, COLS)
    xg = {r.id_event: r.xg for r in models.shot_quality(df).collect()}
    assert len(xg) == len(rows)
    assert all(xg[f"n{i}"] == 0.0 for i in range(50))
    attempts = [r for r in rows if r[2] == 1]
    scores = [xg[r[0]] for r in attempts]
    labels = [r[3].startswith("Goal!") for r in attempts]
    assert all(0.0 < s < 1.0 for s in scores)
    assert _auc(scores, labels) > 0.75
    box_on = [xg[r[0]] for r in attempts if r[4] == 3 and r[10] == 1]
    other = [xg[r[0]] for r in attempts if not (r[4] == 3 and r[10] == 1)]
    assert sum(box_on) / len(box_on) > sum(other) / len(other)


def test_shot_quality_is_zero_with_one_class(spark):
    df = spark.createDataFrame(_events(lambda loc, outcome: 0.0), COLS)
    assert {r.xg for r in models.shot_quality(df).collect()} == {0.0}


def test_regression_feature_report_finds_planted_feature(spark):
    import pandas as pd

    rnd = random.Random(5)
    rows = []
    for i in range(600):
        f1, f2 = rnd.random(), rnd.random()
        f3 = None if i % 10 == 0 else rnd.choice([0.0, 1.0])
        rows.append((i, f1, f2, f3, 5 * f1 + 0.1 * rnd.random()))
    df = spark.createDataFrame(rows, "id long, f1 double, f2 double, f3 double, y double")
    got = {r.feature: r for r in models.regression_feature_report(df, ["f1", "f2", "f3"], "y", trees=20).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "f1", "f2", "f3", "y"])
    complete = pdf.dropna()
    assert max(got, key=lambda f: got[f].importance) == "f1"
    for f in ("f1", "f2", "f3"):
        assert got[f].missing_rate == pytest.approx(pdf[f].isna().mean())
        assert got[f].correlation == pytest.approx(complete[f].corr(complete.y))
        assert got[f].distinct_values == complete[f].nunique()
        assert got[f].complete_rows == len(complete)
