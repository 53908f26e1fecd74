"""Isotonic fits by ranges, the calibration report and the comparison of trained variants."""

import math
import random

import pytest

from sportframe.operators import calibration, evaluation, matches

SCORES = "model string, split string, target string, id_odsp string, label int, prob double"


def plain_fit(points):
    """Pool adjacent violators over sorted (prob, label), one value after another."""
    pools = []
    for x in sorted({p for p, _ in points}):
        labels = [y for p, y in points if p == x]
        pools.append([x, x, sum(labels), len(labels)])
        while len(pools) > 1 and pools[-2][2] / pools[-2][3] > pools[-1][2] / pools[-1][3]:
            _, end, y, n = pools.pop()
            pools[-1][1:] = [end, pools[-1][2] + y, pools[-1][3] + n]
    return [(x, y / n) for a, b, y, n in pools for x in (a, b)]


def interpolated(fit, x):
    if x <= fit[0][0]:
        return fit[0][1]
    for (a, u), (b, v) in zip(fit, fit[1:]):
        if a <= x <= b:
            return v if a == b else u + (v - u) * (x - a) / (b - a)
    return fit[-1][1]


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_isotonic_equals_the_plain_algorithm(spark, partitions):
    rng = random.Random(8)
    rows = []
    for model, n in (("m", 900), ("few", 5), ("one", 20)):
        for i in range(n):
            p = round(rng.random(), rng.choice((1, 2, 8)))
            label = 1 if model == "one" else int(rng.random() < p * p)
            rows.append((model, "validation", "home_goal_2h", f"v{i}", label, p))
    rows.append(("few", "validation", "home_goal_2h", "v", 1, None))
    tests = [(m, "test", "home_goal_2h", f"t{i}", 0, x) for m in ("m", "few", "one", "new") for i, x in enumerate([-0.5, 0.0, 1.0, 1.5, *(rng.random() for _ in range(300))])]
    data = spark.createDataFrame(rows, SCORES)
    fits = {m: plain_fit([(r[5], r[4]) for r in rows if r[0] == m and r[5] is not None]) for m in ("m", "few")}
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")
    old = [spark.conf.get(k) for k in keys]
    try:
        spark.conf.set(keys[0], partitions)  # several ranges, which must give the fit of one
        spark.conf.set(keys[1], "false")
        got = calibration.apply_isotonic(spark.createDataFrame(tests, SCORES), calibration.fit_isotonic(data)).collect()
    finally:
        for k, v in zip(keys, old):
            spark.conf.set(k, v)
    assert len(got) == len(tests)
    for r in got:
        want = interpolated(fits[r.model], r.prob) if r.model in fits else min(max(r.prob, 0.0), 1.0)
        assert r.calibrated == pytest.approx(want, abs=1e-12), r


def auc(rows):
    pos, neg = [p for p, y in rows if y], [p for p, y in rows if not y]
    return sum((a > b) + 0.5 * (a == b) for a in pos for b in neg) / (len(pos) * len(neg))


def test_variants_without_run_or_history_keep_their_metrics(spark):
    rows = [(m, s, "home_goal_2h", f"{m}{i}", i % 2, 0.2 + i / 10) for m in ("seq_all_features", "a", "b", "c", "d") for s in ("test", "validation") for i in range(4)]
    rows = [r for r in rows if r[:2] != ("d", "test")]
    runs = [("seq_all_features", "run0", 200), ("a", "run1", None), ("b", None, 5), ("e", "run1", 1), ("d", "run1", 1)]
    history = [(r, e, 1.0 / e, 0.9 + (e - 2) ** 2) for r in ("run0", "run1") for e in (1, 2, 3)]
    got = {r.model: r for r in evaluation.experiment_comparison(
        spark.createDataFrame(rows, SCORES), spark.createDataFrame(runs, "model string, run string, feature_count int"),
        spark.createDataFrame(history, "run string, epoch int, loss double, val_loss double")).collect()}
    assert got.keys() == {"seq_all_features", "a", "b", "c"}
    found = {m: (r.run, r.feature_count, r.best_epoch, r.final_val_loss) for m, r in got.items()}
    assert found == {"seq_all_features": ("run0", 200, None, None), "a": ("run1", None, 2, 1.9), "b": (None, 5, None, None), "c": (None, None, None, None)}
    assert all(r.accuracy == 0.75 for r in got.values())


def test_every_status_of_goal_reconciliation(spark):
    events = [("a", 1, 1, 9), ("a", 1, 1, 9), ("a", 1, 2, None), ("b", 0, 1, 3), ("c", 1, 1, 1), ("x", 1, 2, 1), ("n", None, 1, 1)]
    results = [("a", 1, 1), ("b", 0, 1), ("c", 1, None), ("d", 0, 0), ("n", 0, 0)]
    got = matches.goal_reconciliation(spark.createDataFrame(events, "id_odsp string, is_goal int, side int, time int"), spark.createDataFrame(results, "id_odsp string, fthg long, ftag long"))
    assert sorted(map(tuple, got.collect())) == [
        ("a", 1, 1, 1, 1, "agree"), ("b", 0, 0, 0, 1, "differ"), ("c", 1, 0, 1, None, "no_result"),
        ("d", 0, 0, 0, 0, "no_events"), ("n", 0, 0, 0, 0, "agree"), ("x", 0, 1, None, None, "unknown_match"),
    ]
