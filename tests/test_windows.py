"""Forecasts made after fewer minutes."""

import random

from sportframe.plans.dataset_jobs import compare_windows


def test_only_windows_that_hold_the_signal_find_it(spark):
    draw, rows = random.Random(3), []
    for i in range(300):  # made-up matches: what happens in minute 15 decides both labels
        label = i % 2
        steps = [[draw.gauss(0, 0.1)] for _ in range(45)]
        steps[14] = [6.0 if label else -6.0]
        rows.append((str(i), ("train", "validation", "test")[i // 2 % 3], steps, label, label))
    schema = "id_odsp string, split string, sequence array<array<double>>, home_scores_next_half int, away_scores_next_half int"
    got = {(r.minutes, r.target): r.roc_auc for r in compare_windows(spark.createDataFrame(rows, schema), (10, 20)).collect()}
    assert len(got) == 4
    for (minutes, _), auc in got.items():
        assert auc > 0.95 if minutes == 20 else 0.3 < auc < 0.7
