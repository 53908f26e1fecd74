"""Forecast at half time: will each side score in the second half?

The model is linear in counts of first-half events, by side and third of the half, so that a
stream can keep its input as running sums. It is stored as a small table of weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sportframe.operators import football

HALF = 45
COLUMNS = ("time", "side", "event_type", "event_type2", "shot_outcome", "location", "is_goal")
SIDES = {"home": 1, "away": 2}
TARGETS = {"home_goal_2h": "home_scores_next_half", "away_goal_2h": "away_scores_next_half"}


def _measures() -> dict[str, Column]:
    return {
        "events": F.lit(True),
        "attempts": football.is_attempt(),
        "on_target": F.col("shot_outcome") == 1,
        "key_passes": football.is_key_pass(),
        "corners": football.is_corner(),
        "in_box": football.in_box(),
        "fouls": F.col("event_type") == 3,
        "cards": F.col("event_type").isin(4, 5, 6),
        "goals": football.is_goal(),
    }


def feature_sums() -> list[Column]:
    """One count for each measure, side and third of the first half."""
    third = F.floor((F.col("time") - 1) / (HALF / 3))
    first_half = F.col("time").between(1, HALF)
    return [
        F.count(F.when(first_half & (F.col("side") == code) & (third == k) & test, 1)).alias(f"{side}_{name}_{k + 1}")
        for name, test in _measures().items() for side, code in SIDES.items() for k in range(3)
    ]


def feature_names() -> list[str]:
    return [f"{side}_{name}_{k}" for name in _measures() for side in SIDES for k in (1, 2, 3)]


def fit(events: DataFrame, reg: float = 0.05) -> DataFrame:
    """Weights of a logistic model per target: (target, feature, weight); the intercept has no feature.

    ``events`` are those of matches that are over. A target that never or always happens gets
    its smoothed rate as the intercept and no weights.
    """
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler

    names = feature_names()
    table = football.clean_events(events).groupBy("id_odsp").agg(*feature_sums()).join(football.next_half_labels(events), "id_odsp")
    table = VectorAssembler(inputCols=names, outputCol="features").transform(table).select("features", *TARGETS.values()).cache()
    rows = []
    for target, label in TARGETS.items():
        counts = table.agg(F.count("*").alias("n"), F.coalesce(F.sum(label), F.lit(0)).alias("goals")).first()
        n, goals = counts["n"], counts["goals"]
        if 0 < goals < n:
            model = LogisticRegression(labelCol=label, regParam=reg).fit(table.withColumn(label, F.col(label).cast("double")))
            rows += [(target, f, float(w)) for f, w in zip(names, model.coefficients.toArray(), strict=True)] + [(target, None, float(model.intercept))]
        else:
            from math import log

            rows.append((target, None, log((goals + 1) / (n - goals + 1))))
    table.unpersist()
    return events.sparkSession.createDataFrame(rows, "target string, feature string, weight double")


def probabilities(model: DataFrame) -> dict[str, Column]:
    """The chance of each target from the feature sums, by stored weights."""
    weights: dict[str, list] = {t: [] for t in TARGETS}
    for r in model.collect():  # some hundred rows at any data size
        weights[r["target"]].append((r["feature"], r["weight"]))
    return {t: 1 / (1 + F.exp(-sum((F.col(f) * w if f else F.lit(w) for f, w in sorted(ws, key=str)), F.lit(0.0)))) for t, ws in weights.items()}
