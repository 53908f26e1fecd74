"""Jobs without reference SQL, checked against pandas / NumPy brute force on the same rows."""

import math
import os

import numpy as np
import pandas as pd
import pytest

from sportframe.plans import audit_jobs as aj
from sportframe.plans import evaluation_jobs as ej
from sportframe.plans import match_jobs as mj


def _pdf(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_null_report_and_overview_match_pandas(spark, sf_small, odd_dir, which):
    base = sf_small if which == "sf" else odd_dir
    report = {(r.table, r.column): r for r in aj.run_null_report(spark, base).collect()}
    overview = {r.table: r for r in aj.run_dataset_overview(spark, base).collect()}
    for table in ("match_events", "match_info", "plays", "shots"):
        pdf = _pdf(base, table)
        for col in pdf.columns:
            nulls = int(pdf[col].isna().sum())
            if nulls == 0:
                assert (table, col) not in report
                continue
            r = report[(table, col)]
            assert r.nulls == nulls
            assert r.null_percent == pytest.approx(nulls / len(pdf))
            assert r.distinct == pdf[col].nunique(dropna=True)
        o = overview[table]
        assert (o.rows, o.columns, o.missing_cells) == (len(pdf), pdf.shape[1], int(pdf.isna().sum().sum()))
        assert o.missing_rate == pytest.approx(pdf.isna().sum().sum() / pdf.size)


def test_approx_percentiles_are_within_stated_rank_error(spark, sf_small):
    accuracy = 10000
    got = aj.run_approx_column_percentiles(spark, sf_small).collect()
    pdf = _pdf(sf_small, "match_events")
    assert got
    for r in got:
        values = np.sort(pdf[r.column].dropna().astype("float64").to_numpy())
        n = len(values)
        assert r.value in set(values)
        lo = np.searchsorted(values, r.value, side="left")
        hi = np.searchsorted(values, r.value, side="right")
        target = r.p * n
        slack = n / accuracy + 1
        assert lo - slack <= target <= hi + slack, (r.column, r.p)


def test_grouped_split_is_whole_disjoint_seeded_and_proportional(spark, sf_small):
    first = {r.id_odsp: r.split for r in mj.run_grouped_split(spark, sf_small).collect()}
    second = {r.id_odsp: r.split for r in mj.run_grouped_split(spark, sf_small).collect()}
    assert first == second
    events = _pdf(sf_small, "match_events")
    with_events = set(events["id_odsp"].dropna())
    assert set(first) == with_events
    counts = pd.Series(first).value_counts()
    n = len(first)
    assert set(counts.index) == {"train", "validation", "test"}
    assert abs(counts["train"] - 0.7 * n) <= 1
    assert abs(counts["validation"] - 0.1 * n) <= 1
    assert abs(counts["test"] - 0.2 * n) <= 1


def _scores(base):
    return _pdf(base, "match_scores").drop_duplicates()


def _platt_numpy(x, y, l2=1.0, iters=100):
    a = b = 0.0
    for _ in range(iters):
        s = 1 / (1 + np.exp(-(a * x + b)))
        w = s * (1 - s)
        ga, gb = np.sum((s - y) * x) + l2 * a, np.sum(s - y)
        haa, hab, hbb = np.sum(w * x * x) + l2, np.sum(w * x), np.sum(w)
        det = haa * hbb - hab * hab
        da, db = (hbb * ga - hab * gb) / det, (haa * gb - hab * ga) / det
        a, b = a - da, b - db
        if max(abs(da), abs(db)) < 1e-12:
            break
    return a, b


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_platt_calibration_matches_newton_fit(spark, sf_small, odd_dir, which):
    base = sf_small if which == "sf" else odd_dir
    s = _scores(base).dropna(subset=["prob"])
    got = {(r.model, r.target, r.id_odsp): r.calibrated for r in ej.run_platt_calibration(spark, base).collect()}
    test = s[s.split == "test"]
    assert len(got) == len(test.drop_duplicates(["model", "target", "id_odsp"]))
    for (m, t), val in s[s.split == "validation"].groupby(["model", "target"]):
        part = test[(test.model == m) & (test.target == t)]
        if val.label.nunique() < 2:
            expect = dict(zip(part.id_odsp, part.prob))
        else:
            a, b = _platt_numpy(val.prob.to_numpy(), val.label.astype("float64").to_numpy())
            expect = dict(zip(part.id_odsp, 1 / (1 + np.exp(-(a * part.prob + b)))))
        for k, v in expect.items():
            assert got[(m, t, k)] == pytest.approx(v, abs=1e-9)


def _isotonic_numpy(x, y):
    """Pool adjacent violators over distinct x (mean label, count weight)."""
    d = pd.DataFrame({"x": x, "y": y}).groupby("x")["y"].agg(["mean", "count"]).reset_index()
    blocks = []  # [x_first, x_last, weighted mean, weight]
    for xv, mv, cv in zip(d["x"], d["mean"], d["count"]):
        blocks.append([xv, xv, mv, cv])
        while len(blocks) > 1 and blocks[-2][2] > blocks[-1][2]:
            b2 = blocks.pop()
            b1 = blocks.pop()
            w = b1[3] + b2[3]
            blocks.append([b1[0], b2[1], (b1[2] * b1[3] + b2[2] * b2[3]) / w, w])
    bx, by = [], []
    for x0, x1, m, _ in blocks:
        bx.append(x0)
        by.append(m)
        if x1 != x0:
            bx.append(x1)
            by.append(m)
    return np.array(bx), np.array(by)


def test_isotonic_calibration_matches_pool_adjacent_violators(spark, sf_small):
    s = _scores(sf_small).dropna(subset=["prob"])
    got = {(r.model, r.target, r.id_odsp): r.calibrated for r in ej.run_isotonic_calibration(spark, sf_small).collect()}
    test = s[s.split == "test"]
    for (m, t), val in s[s.split == "validation"].groupby(["model", "target"]):
        part = test[(test.model == m) & (test.target == t)]
        if val.label.nunique() < 2:
            continue
        bx, by = _isotonic_numpy(val.prob.to_numpy(), val.label.astype("float64").to_numpy())
        for k, p in zip(part.id_odsp, part.prob):
            want = float(np.clip(np.interp(p, bx, by), 0.0, 1.0))
            assert got[(m, t, k)] == pytest.approx(want, abs=1e-9), (m, t, k, p)
        ordered = sorted((p, got[(m, t, k)]) for k, p in zip(part.id_odsp, part.prob))
        assert all(a[1] <= b[1] + 1e-12 for a, b in zip(ordered, ordered[1:]))
        assert not any(math.isnan(v) for _, v in ordered)


def test_margin_baseline_matches_pandas(spark, sf_small):
    from sportframe.plans import basketball_jobs as bj

    snap = bj.run_checkpoint_snapshot(spark, sf_small)
    split = bj.game_split(snap)
    pdf = snap.join(split, "game_id").select("game_id", "split", "score_diff_change_after_checkpoint").toPandas()
    got = bj.run_margin_baseline(spark, sf_small).collect()
    test = pdf[pdf.split == "test"]["score_diff_change_after_checkpoint"].astype("float64")
    if test.empty:
        assert got == []
        return
    mean = pdf[pdf.split == "train"]["score_diff_change_after_checkpoint"].astype("float64").mean()
    err = test - mean
    r = got[0]
    assert (r.model, r.rows) == ("train_mean", len(test))
    assert r.mae == pytest.approx(err.abs().mean())
    assert r.mse == pytest.approx((err ** 2).mean())
    assert r.rmse == pytest.approx(math.sqrt((err ** 2).mean()))
    if len(test) < 2:
        assert r.r2 is None
    elif test.var(ddof=0) > 0:
        assert r.r2 == pytest.approx(1 - (err ** 2).mean() / test.var(ddof=0))
