"""Coded event flags, the first-half minute table and the 90-minute windows against pandas."""

import os

import numpy as np
import pandas as pd
import pytest

from sportframe.functions.codebooks import BOX_ZONE_CODES, CODE_BOOKS
from sportframe.plans import feature_jobs as xj


def _events(base):
    return pd.read_parquet(os.path.join(base, "match_events.parquet"))


def _norm(v):
    if v is None or (isinstance(v, float) and np.isnan(v)):
        return None
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    return v


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_event_code_flags_match_pandas(spark, sf_tiny, odd_dir, which):
    base = sf_tiny if which == "sf" else odd_dir
    got_df = xj.run_event_code_flags(spark, base)
    cols = got_df.columns
    ev = _events(base)
    out = ev.drop(columns=list(CODE_BOOKS) + ["player", "player2", "player_in", "player_out"])
    out["player"] = ev["player"].fillna("unknown_player")
    out["has_player2"] = ev["player2"].notna().astype(int)
    for source, book in CODE_BOOKS.items():
        for name, codes, _ in book:
            out[name] = ev[source].isin(codes).astype(int)
    want = sorted({tuple(_norm(v) for v in row) for row in out[cols].itertuples(index=False)}, key=repr)
    got = [tuple(_norm(v) for v in r) for r in got_df.collect()]
    assert len(got) == len(set(got))
    assert sorted(got, key=repr) == want


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_first_half_minute_table_matches_pandas(spark, sf_tiny, odd_dir, which):
    base = sf_tiny if which == "sf" else odd_dir
    got = {(r.id_odsp, r.time): r for r in xj.run_first_half_minute_table(spark, base).collect()}
    ev = _events(base).drop_duplicates()
    info = pd.read_parquet(os.path.join(base, "match_info.parquet")).set_index("id_odsp")
    measures = {
        "home_attempt": (ev.side == 1) & (ev.event_type == 1),
        "away_corner": (ev.side == 2) & (ev.event_type == 2),
        "home_key_pass": (ev.side == 1) & (ev.event_type2 == 12),
        "away_box_zone": (ev.side == 2) & ev.location.isin(BOX_ZONE_CODES),
        "home_goal": (ev.side == 1) & (ev.is_goal == 1),
        "away_goal": (ev.side == 2) & (ev.is_goal == 1),
    }
    matches = sorted(ev.id_odsp.unique())
    assert set(got) == {(m, t) for m in matches for t in range(1, 46)}
    for m in matches:
        in_match = ev.id_odsp == m
        late = in_match & (ev.time > 45)
        h2, a2 = int((late & measures["home_goal"]).sum()), int((late & measures["away_goal"]).sum())
        running = {"home": 0, "away": 0}
        for t in range(1, 46):
            r = got[(m, t)]
            at_t = in_match & (ev.time == t)
            for name, mask in measures.items():
                assert getattr(r, name) == int((at_t & mask).sum()), (m, t, name)
            running["home"] += r.home_goal
            running["away"] += r.away_goal
            assert r.home_score_first_half_so_far == running["home"]
            assert r.away_score_first_half_so_far == running["away"]
            assert r.score_diff_first_half_so_far == running["home"] - running["away"]
            assert (r.second_half_home_goals, r.second_half_away_goals) == (h2, a2)
            assert (r.home_scores_next_half, r.away_scores_next_half) == (int(h2 > 0), int(a2 > 0))
            assert r.ht == (info.ht[m] if m in info.index else None)


def test_full_match_momentum_and_rates_match_pandas(spark, sf_tiny):
    from sportframe.operators.full_match import MOMENTUM
    from sportframe.plans import dataset_jobs as dj

    pdf = dj.run_full_match_features(spark, sf_tiny).toPandas().sort_values(["match_id", "time"])
    assert (pdf.groupby("match_id").size() == 90).all()
    assert (pdf.groupby("match_id")["time"].apply(lambda t: list(t) == list(range(1, 91)))).all()
    for _, g in pdf.groupby("match_id"):
        for c in MOMENTUM:
            v = g[c].astype("float64").to_numpy()
            last5 = np.array([v[max(0, i - 4):i + 1].sum() for i in range(len(v))])
            prev5 = np.array([v[max(0, i - 9):max(0, i - 4)].sum() for i in range(len(v))])
            assert np.allclose(g[f"{c}_momentum"].astype("float64"), last5 - prev5), c
        for s in ("home", "away"):
            cum_att = g[f"{s}_attempt"].astype("float64").cumsum().to_numpy()
            cum_xg = g[f"{s}_xg"].astype("float64").cumsum().to_numpy()
            assert np.allclose(g[f"{s}_cum_attempt"], cum_att)
            assert np.allclose(g[f"{s}_cum_xg"], cum_xg)
            per_min = np.maximum(g["time"].to_numpy(), 1)
            assert np.allclose(g[f"{s}_attempts_per_minute"], cum_att / per_min)
            assert np.allclose(g[f"{s}_xg_per_minute"], cum_xg / per_min)
        assert np.allclose(g["attempt_rate_diff"], g["home_attempts_per_minute"] - g["away_attempts_per_minute"])


def test_wide_rows_are_dealt_by_their_number(spark, sf_tiny, monkeypatch):
    """Spark would put the few narrow bytes of many events into one or two tasks."""
    from sportframe.operators import timeline

    events = spark.range(1000).selectExpr("cast(id % 200 as string) as id_odsp", "id")
    monkeypatch.setattr(timeline, "ROWS_OF_A_TASK", 50)
    dealt = timeline.dealt_for_wide_rows(events, "id_odsp")
    assert dealt.rdd.getNumPartitions() == 21 and dealt.distinct().count() == 1000
    table = xj.run_first_half_minute_table(spark, sf_tiny)
    n = spark.read.parquet(os.path.join(sf_tiny, "match_events.parquet")).count()
    assert table.rdd.getNumPartitions() == max(8, n // 50 + 1)
    from sportframe.plans import dataset_jobs as dj

    assert dj.run_sliding_sequences(spark, sf_tiny).rdd.getNumPartitions() == max(8, n // 50 + 1)
