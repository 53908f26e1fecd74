"""Tracking jobs against a plain-Python reading of the same documents."""

import json
import math
import os

import numpy as np
import pandas as pd
import pytest

from sportframe.plans import basketball_jobs as bj


def _docs(base):
    return pd.read_parquet(os.path.join(base, "tracking_docs.parquet"))


def _parse(body):
    try:
        d = json.loads(body)
    except ValueError:
        return None
    return d if isinstance(d, dict) else None


def _game_id(doc, file_name):
    return str(doc["gameid"]) if doc.get("gameid") is not None else file_name[: -len(".json")]


def _moments(base, stride=1):
    for _, row in _docs(base).iterrows():
        doc = _parse(row["body"])
        if doc is None:
            continue
        gid = _game_id(doc, row["file_name"])
        for pos, ev in enumerate(doc.get("events") or []):
            for i, m in enumerate(ev.get("moments") or []):
                if i % stride:
                    continue
                if len(m) < 6:
                    continue
                ents = [e for e in (m[5] or []) if len(e) >= 4]
                yield gid, pos, ev.get("eventId"), i, m, ents


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_tracking_frames_match_python(spark, sf_small, odd_dir, which):
    base = sf_small if which == "sf" else odd_dir
    want = {}
    for gid, pos, eid, i, m, ents in _moments(base):
        balls = [e for e in ents if e[0] == -1 or e[1] == -1]
        b = balls[-1] if balls else None
        want[(gid, pos, i)] = (int(m[0]), float(m[2]), None if m[3] is None else float(m[3]), len(ents),
                               None if b is None else float(b[2]), None if b is None else float(b[3]))
    got = {(r.game_id, r.event_pos, r.moment_index): (r.period, r.game_clock, r.shot_clock, r.entities, r.ball_x, r.ball_y)
           for r in bj.run_tracking_frames(spark, base).collect()}
    assert got == want


def test_stride_keeps_raw_positions(spark, odd_dir):
    want = {(g, p, i) for g, p, _, i, _, _ in _moments(odd_dir, stride=50)}
    got = {(r.game_id, r.event_pos, r.moment_index) for r in bj.run_stride_sample(spark, odd_dir).collect()}
    assert got == want
    assert all(i % 50 == 0 for _, _, i in got)


def test_frame_geometry_matches_python(spark, sf_small):
    want = {}
    for gid, pos, _, i, m, ents in _moments(sf_small):
        pl = [e for e in ents if not (e[0] == -1 or e[1] == -1)]
        if not pl:
            continue
        d = [math.hypot(e[2] - 47, e[3] - 25) for e in pl]
        mean = sum(d) / len(d)
        std = math.sqrt(sum((x - mean) ** 2 for x in d) / len(d))
        hoop = [min(math.hypot(e[2] - 5.25, e[3] - 25), math.hypot(e[2] - 88.75, e[3] - 25)) for e in pl]
        want[(gid, pos, i)] = (len(pl), round(mean, 6), round(std, 6), round(min(hoop), 6), sum(h < 10 for h in hoop),
                               int(m[3] is not None and m[3] <= 7))
    got = {(r.game_id, r.event_pos, r.moment_index): (r.players, round(r.mean_dist, 6), round(r.std_dist, 6),
                                                        round(r.min_hoop_dist, 6), r.near_hoop, r.low_clock)
           for r in bj.run_frame_geometry(spark, sf_small).collect()}
    assert got == want


def test_file_report_and_inventory(spark, odd_dir):
    docs = _docs(odd_dir)
    rep = {r.file_name: r for r in bj.run_tracking_file_report(spark, odd_dir).collect()}
    inv = {r.game_id: r for r in bj.run_tracking_inventory(spark, odd_dir).collect()}
    assert set(rep) == set(docs["file_name"])
    for _, row in docs.iterrows():
        doc = _parse(row["body"])
        r = rep[row["file_name"]]
        assert r.readable == (doc is not None)
        if doc is None:
            assert r.warning and r.game_id is None
            continue
        gid = _game_id(doc, row["file_name"])
        counts = [len(e.get("moments") or []) for e in doc.get("events") or []]
        assert (r.game_id, r.events, r.moments) == (gid, len(counts), sum(counts))
        assert (inv[gid].total_moments, inv[gid].min_moments, inv[gid].max_moments) == (
            sum(counts), min(counts) if counts else 0, max(counts) if counts else 0)


def test_unreadable_document_is_reported(spark):
    # Made-up documents for the test: one valid, one cut short, one without a game id.
    rows = [
        ("0000000001.json", '{"gameid":"0000000001","events":[{"eventId":"1","moments":[[1,0,700.0,null,null,[[-1,-1,5,25,1],[1,2,6,25,0]]]]}]}'),
        ("0000000002.json", '{"gameid":"0000000002","events":[{"eventId":"1","moments":[[1,0'),
        ("0000000003.json", '{"events":[]}'),
        ("0000000004.json", '{"events":[{"eventId":"1"},{"eventId":"1","moments":[[1,0,700.0,null,null,[]]]}]}\n'),
        ("0000000005.json", '{"gameid":"1"}{"gameid":"2"}'),
        ("0000000006.json", '{"gameid":"1"},{"gameid":"2"}'),
        ("0000000007.json", None),
    ]
    docs = spark.createDataFrame(rows, "file_name string, body string")
    from sportframe.sources import tracking as trk

    rep = {r.file_name: r for r in trk.file_report(trk.parse_documents(docs)).collect()}
    assert rep["0000000001.json"].readable and rep["0000000001.json"].moments == 1
    assert not rep["0000000002.json"].readable and rep["0000000002.json"].warning
    assert rep["0000000003.json"].game_id == "0000000003" and rep["0000000003.json"].id_from_name
    assert (rep["0000000004.json"].readable, rep["0000000004.json"].events, rep["0000000004.json"].moments) == (True, 2, 1)
    assert not any(rep[f"000000000{i}.json"].readable for i in (5, 6, 7))


def test_documents_are_parsed_once(spark, sf_tiny):
    from sportframe.plans import basketball_jobs

    plan = basketball_jobs.run_tracking_frames(spark, sf_tiny)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(ArrayType(StructType(StructField(gameid") + plan.count("from_json(StructField(gameid") <= 1


def _possessions_python(base, stride=1):
    frames = {}
    for gid, pos, eid, i, m, ents in _moments(base, stride=stride):
        pl = [e for e in ents if not (e[0] == -1 or e[1] == -1)]
        if not pl:
            continue
        balls = [e for e in ents if e[0] == -1 or e[1] == -1]
        b = balls[-1] if balls else None
        d = [math.hypot(e[2] - 47, e[3] - 25) for e in pl]
        hoop = [min(math.hypot(e[2] - 5.25, e[3] - 25), math.hypot(e[2] - 88.75, e[3] - 25)) for e in pl]
        ball_hoop = None if b is None else min(math.hypot(b[2] - 5.25, b[3] - 25), math.hypot(b[2] - 88.75, b[3] - 25))
        frames.setdefault((gid, pos), []).append(dict(
            players=len(pl), mean=sum(d) / len(d), xr=max(e[2] for e in pl) - min(e[2] for e in pl),
            min_hoop=min(hoop), near=sum(h < 10 for h in hoop), ball_hoop=ball_hoop,
            low=int(m[3] is not None and m[3] <= 7)))
    out = {}
    for k, fs in frames.items():
        bh = [f["ball_hoop"] for f in fs if f["ball_hoop"] is not None]
        out[k] = dict(duration=len(fs) - 1, players=sum(f["players"] for f in fs) / len(fs),
                      avg_distance=sum(f["mean"] for f in fs) / len(fs), spread_x=sum(f["xr"] for f in fs) / len(fs),
                      ball_hoop=min(bh) if bh else None, min_hoop=min(f["min_hoop"] for f in fs),
                      near=max(f["near"] for f in fs), low=max(f["low"] for f in fs))
    return out


def test_possession_summary_matches_python(spark, sf_small):
    want = _possessions_python(sf_small)
    got = {(r.game_id, r.event_pos): r for r in bj.run_possession_summary(spark, sf_small).collect()}
    assert set(got) == set(want)
    for k, w in want.items():
        r = got[k]
        assert r.possession_duration == w["duration"]
        assert r.players_count == pytest.approx(w["players"])
        assert r.avg_distance == pytest.approx(w["avg_distance"])
        assert r.spread_x == pytest.approx(w["spread_x"])
        assert (r.ball_hoop_dist is None) == (w["ball_hoop"] is None)
        if w["ball_hoop"] is not None:
            assert r.ball_hoop_dist == pytest.approx(w["ball_hoop"])
        assert r.min_player_hoop_dist == pytest.approx(w["min_hoop"])
        assert (r.players_near_hoop, r.low_shot_clock) == (w["near"], w["low"])


def test_tracking_possessions_rank_and_label_like_pandas(spark, sf_small):
    got = pd.DataFrame([r.asDict() for r in bj.run_tracking_possessions(spark, sf_small).collect()])
    cols = ["avg_distance", "std_distance", "spread_x", "spread_y"]
    assert got[cols].notna().all().all()
    pct = sum(got[c].rank(method="average") / len(got) for c in cols) / 4
    assert np.allclose(got["intensity"], pct, atol=1e-9)
    cut = got["intensity"].quantile(0.9, interpolation="linear")
    danger = ((got.ball_hoop_dist <= 8) & (got.min_player_hoop_dist <= 6)
              & ((got.low_shot_clock == 1) | (got.players_near_hoop >= 3) | (got.intensity >= cut))).astype(int)
    assert (got["possession_is_dangerous"] == danger).all()
