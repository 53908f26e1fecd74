"""Streaming state: late and repeated rows, and restarts that resume without double counts."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from sportframe.plans.streaming_jobs import run_live_half_time_forecast
from sportframe.sources.tables import MATCH_EVENTS_SCHEMA
from sportframe.streaming import live
from tests.helpers import assert_same_rows, duck
from sportframe.plans import oracles


def _slices(spark, base, n):
    ev = spark.read.parquet(os.path.join(base, "match_events.parquet")).select(
        "*", F.col("_metadata.row_index").alias("_i"))
    total = ev.count()
    folder = tempfile.mkdtemp(prefix="sf-stream-")
    parts = []
    for k in range(n):
        part = ev.where((F.col("_i") * n / total).cast("int") == k).drop("_i")
        path = os.path.join(folder, f"slice-{k:03d}")
        part.coalesce(1).write.parquet(path)
        parts.append(path)
    return folder, parts


def test_restart_resumes_without_double_counting(spark, odd_dir):
    _, parts = _slices(spark, odd_dir, 4)
    incoming = tempfile.mkdtemp(prefix="sf-incoming-")
    root = tempfile.mkdtemp(prefix="sf-live-")

    def arrive(k):
        src = [f for f in os.listdir(parts[k]) if f.endswith(".parquet")][0]
        os.link(os.path.join(parts[k], src), os.path.join(incoming, f"part-{k:03d}.parquet"))

    def run():
        stream = live.event_stream(spark, incoming, MATCH_EVENTS_SCHEMA)
        live.run_to_end(live.minute_counts(stream), f"{root}/sink", f"{root}/checkpoint")

    arrive(0)
    arrive(1)
    run()
    run()  # a rerun with nothing new changes nothing
    arrive(2)
    arrive(3)
    run()
    got = live.current_state(spark, f"{root}/sink", ["id_odsp", "minute"]).select(
        "id_odsp", F.col("minute").cast("int"), F.col("events").cast("bigint"),
        F.col("home_goals").cast("bigint"), F.col("away_goals").cast("bigint"))
    assert_same_rows(got, duck(odd_dir), oracles.get("live_minute_counts"))


def _arriving(spark, folder, rows):
    """Add rows to a table that is read as a stream."""
    spark.createDataFrame(rows, MATCH_EVENTS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def _event(match, time, side=1, kind=1, goal=0, text="made up"):
    row = dict.fromkeys(MATCH_EVENTS_SCHEMA.names) | {"id_odsp": match, "id_event": f"{match}{time}{side}{kind}{text}", "time": time}
    return tuple((row | {"side": side, "event_type": kind, "is_goal": goal, "text": text}).values())


def test_half_time_forecast_follows_first_half_events_only(spark, tmp_path):
    rng = random.Random(4)
    past = []  # made-up matches: a side with early corners scores late
    for i in range(200):
        early = rng.random() < 0.5
        past += [_event(f"old{i}", rng.randrange(1, 15) if early else rng.randrange(31, 46), kind=2), _event(f"old{i}", 70, goal=int(early == (rng.random() < 0.9)))]
    events, root = f"{tmp_path}/match_events.parquet", f"{tmp_path}/run"
    _arriving(spark, events, past)
    spark.createDataFrame([(f"old{i}", "a", "b") for i in range(200)], "id_odsp string, ht string, at string").selectExpr(
        "*", "date'2020-01-01' as date", "1L as fthg", "1L as ftag").write.parquet(f"{tmp_path}/match_info.parquet")

    def forecast():
        found = run_live_half_time_forecast(spark, str(tmp_path), root).where("id_odsp like 'new%'").collect()
        assert len({(r.id_odsp, r.target) for r in found}) == len(found) and all(0 <= r.prob <= 1 for r in found)
        return {r.id_odsp: r.prob for r in found if r.target == "home_goal_2h"}

    corners = [_event("new1", 5, kind=2), _event("new2", 40, kind=2), _event("new3", 5, kind=2)]
    _arriving(spark, events, [*corners, _event("new1", 46), _event("new2", 90), _event("new4", 50, side=None)])
    first = forecast()
    assert first.keys() == {"new1", "new2", "new4"} and first["new1"] > 0.6 > 0.4 > first["new2"]
    # Repeats and second-half events change nothing; a match that passes half time appears.
    _arriving(spark, events, [corners[0], corners[0], _event("new1", 60, goal=1), _event("new2", None, kind=2), _event("new3", 47)])
    second = forecast()
    assert {k: second[k] for k in first} == first and second["new3"] == first["new1"]
    # A late first-half event makes the match like the other one.
    _arriving(spark, events, [_event("new4", 5, kind=2)])
    assert forecast() == second | {"new4": first["new1"]}


def test_a_later_copy_of_a_play_brings_its_score(spark):
    rows = [(1, 5, 1, None), (1, 5, 1, "2 - 4"), (1, 4, 1, "2 - 2"), (2, 1, 1, None)]
    plays = spark.createDataFrame(rows, "GAME_ID long, EVENTNUM long, PERIOD long, SCORE string")
    got = sorted(tuple(r)[1:] for r in live.finish_game_scores(live.game_scores(plays)).collect())
    assert got == [(0, 0, 0, 1), (2, 4, 2, 2)]


def test_state_tells_rows_apart_by_all_columns(spark):
    rows = [("m", "a", None, 1), ("m", None, "a", 1), ("m", "a", None, 1), ("n", "a", None, 1), ("m", "a", None, None)]
    df = spark.createDataFrame(rows, "k string, x string, y string, z int")
    assert live.first_copies(df, "k", "z").count() == 4


def test_a_backlog_of_many_files_is_one_batch(spark, tmp_path):
    for i in range(5):
        _arriving(spark, f"{tmp_path}/match_events.parquet", [_event("m", i + 1)])
    stream = live.event_stream(spark, f"{tmp_path}/match_events.parquet", MATCH_EVENTS_SCHEMA)
    live.run_to_end(live.minute_counts(stream), f"{tmp_path}/sink", f"{tmp_path}/checkpoint")
    assert len(os.listdir(f"{tmp_path}/sink")) == 1
    assert live.current_state(spark, f"{tmp_path}/sink", ["id_odsp", "minute"]).count() == 5


@pytest.mark.parametrize(("query", "entries"), [(live.match_score, 2), (live.minute_counts, 3)])
def test_state_does_not_grow_with_the_events_of_a_key(spark, tmp_path, query, entries):
    """Twenty different made-up events and their repeats, in two matches and three minutes."""
    events = [_event("m", 1 + i % 2, goal=i % 2, text=f"made up {i}") for i in range(19)] + [_event("n", 1)]
    _arriving(spark, f"{tmp_path}/match_events.parquet", events * 2)
    stream = live.event_stream(spark, f"{tmp_path}/match_events.parquet", MATCH_EVENTS_SCHEMA)
    q = query(stream).writeStream.outputMode("update").format("noop").option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start()
    q.awaitTermination()
    assert max(sum(o["numRowsTotal"] for o in p["stateOperators"]) for p in q.recentProgress) == entries
    assert sum(r.home_goals for r in query(spark.read.parquet(f"{tmp_path}/match_events.parquet")).collect()) == 9
