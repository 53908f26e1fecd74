"""Game flow, player workload and shot defence against plain readings of the same tables."""

import json
import math
import os
import re

import pandas as pd
import pytest

from sportframe.plans import basketball_jobs as bj


@pytest.fixture(params=["sf", "odd"])
def base(request, sf_tiny, odd_dir):
    return sf_tiny if request.param == "sf" else odd_dir


def _read(base, name):
    return pd.read_parquet(os.path.join(base, f"{name}.parquet"))


def _flow(scores):
    last, leader, out, run = (0, 0), 0, dict.fromkeys(("changes", "ties", "home", "visitor", "home_run", "visitor_run"), 0), [0, 0]
    for v, h in scores:
        dv, dh, lead = v - last[0], h - last[1], (h > v) - (h < v)
        out["changes"] += bool(lead and leader and lead != leader)
        out["ties"] += lead == 0 and last[0] != last[1]
        leader = lead or leader
        out["home"], out["visitor"] = max(out["home"], h - v), max(out["visitor"], v - h)
        if dv < 0 or dh < 0 or (dv and dh):
            run = [0, 0]
        else:
            run = [0 if dh else run[0] + dv, 0 if dv else run[1] + dh]
        out["visitor_run"], out["home_run"] = max(out["visitor_run"], run[0]), max(out["home_run"], run[1])
        last = (v, h)
    return (last[1], last[0], *out.values())


def test_game_flow(spark, base):
    plays, want = _read(base, "plays"), {}
    for game, rows in plays.groupby("GAME_ID"):
        scores = set()
        for period, event, score in rows[["PERIOD", "EVENTNUM", "SCORE"]].itertuples(index=False):
            found = re.fullmatch(r"(\d+)-(\d+)", score.replace(" ", "")) if isinstance(score, str) else None
            if found:
                scores.add((period, event, int(found[1]), int(found[2])))
        want[f"{game:010d}"] = _flow([s[2:] for s in sorted(scores)])
    got = {r[0]: tuple(r[1:]) for r in bj.run_game_flow(spark, base).collect()}
    assert got == want


def test_game_flow_of_corrected_scores(spark):
    # Made up: a tie, a change of lead, a correction downwards and a step in which both score.
    scores = ["2 - 0", "2 - 2", "2 - 5", None, "2 - 4", "2 - 6", "4 - 8", "x", "4 - 9", "11 - 9"]
    rows = [(1, 1, i, s) for i, s in enumerate(scores)] * 2 + [(2, 1, 1, None)]
    plays = spark.createDataFrame(rows, "GAME_ID bigint, PERIOD bigint, EVENTNUM bigint, SCORE string")
    got = {r[0]: tuple(r[1:]) for r in bj.bb.game_flow(plays).collect()}
    assert got == {"0000000001": (9, 11, 2, 1, 5, 2, 5, 7), "0000000002": (0,) * 8}


def _moments(base):
    for name, body in _read(base, "tracking_docs")[["file_name", "body"]].itertuples(index=False):
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        game = doc["gameid"] if doc.get("gameid") is not None else name.removesuffix(".json")
        for pos, event in enumerate(doc.get("events") or []):
            for i, m in enumerate(event.get("moments") or []):
                if len(m) >= 6:
                    yield name, game, pos, event["eventId"], i, m, [e for e in m[5] or [] if len(e) >= 4]


def test_player_workload(spark, base):
    first = {}
    for name, game, _, _, _, m, found in _moments(base):
        for e in found:
            if -1 not in e[:2] and m[1] is not None:
                first.setdefault((name, game, e[0], e[1]), {}).setdefault(m[1], (m[0], e[2], e[3]))
    want = {}
    for player, places in first.items():
        times, distance, seconds = sorted(places), 0.0, 0.0
        for a, b in zip(times, times[1:]):
            if b - a <= 1000 and places[a][0] == places[b][0]:
                distance += math.dist(places[a][1:], places[b][1:])
                seconds += (b - a) / 1000
        want[player] = (len(times), pytest.approx(distance), pytest.approx(seconds), pytest.approx(distance / seconds) if seconds else None)
    got = {tuple(r[:4]): tuple(r[4:]) for r in bj.run_player_workload(spark, base).collect()}
    assert got == want


def test_shot_defence(spark, base):
    events, games = {}, set()
    for name, game, pos, event, i, m, found in _moments(base):
        games.add(int(game))
        events.setdefault((int(game), int(event)), []).append((m[2], name, pos, i, m[0], found))
    want = []
    columns = ["GAME_ID", "GAME_EVENT_ID", "PLAYER_ID", "PERIOD", "SHOT_TYPE", "SHOT_MADE_FLAG", "MINUTES_REMAINING", "SECONDS_REMAINING"]
    shots = _read(base, "shots").drop_duplicates()
    for game, event, player, period, kind, made, minutes, seconds in shots[columns].itertuples(index=False):
        if game not in games:
            continue
        best, clock = (None, None), 60 * minutes + seconds
        for at, _, _, _, p, found in sorted(events.get((game, event), []), key=lambda x: x[:4]):
            own = [e for e in found if e[1] == player]
            others = [e for e in found if own and e[0] != own[0][0] and -1 not in e[:2]]
            if p == period and clock <= at <= clock + 1 and others:
                best = (at, round(min(math.dist(e[2:4], own[0][2:4]) for e in others), 6))
                break
        want.append((f"{game:010d}", event, None if pd.isna(player) else int(player), period, kind, made, *best))
    got = [(*r[:7], None if r[7] is None else round(r[7], 6)) for r in bj.run_shot_defence(spark, base).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert any(r[7] is not None for r in got)
