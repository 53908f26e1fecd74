"""The tracking dataset against a plain reading of documents, plays and shots."""

import json
import math
import os

import pandas as pd
import pytest
from sportframe.plans.basketball_jobs import run_matched_tracking_dataset


def _number(text):
    return int(text) if text is not None and text.strip().lstrip("+-").isdigit() else None


def test_repeats_and_clashing_files(spark, tmp_path):
    moment = [1, 0, 700.0, 5.0, None, [[-1, -1, 10, 25, 3], [1, 2, 12, 25, 0], [1, 3, 20, 30, 0]]]
    event = {"eventId": "7", "moments": [moment, [1, 2], [1, 0, 690.0, None, None, [[-1, -1, 1, 1, 1]]]]}
    doc = json.dumps({"gameid": "0021500001", "events": [event, event, {"eventId": "8", "moments": []}]})
    docs = [("a.json", doc), ("b.json", doc), ("c.json", doc[:-9]), ("0021500002.json", json.dumps({"events": [event]}))]
    spark.createDataFrame(docs, "file_name string, body string").write.parquet(f"{tmp_path}/tracking_docs.parquet")
    plays = [(21500001, 7, 1, 1), (21500001, 7, 1, 1), (21500001, 7, 6, 1), (21500001, 8, 5, 1)]
    spark.createDataFrame(plays, "GAME_ID long, EVENTNUM long, EVENTMSGTYPE long, PERIOD long").write.parquet(f"{tmp_path}/plays.parquet")
    shots = [(21500001, 7, "3PT Field Goal", 1)] * 2 + [(21500002, 7, "2PT Field Goal", 0)]
    spark.createDataFrame(shots, "GAME_ID long, GAME_EVENT_ID long, SHOT_TYPE string, SHOT_MADE_FLAG long").write.parquet(f"{tmp_path}/shots.parquet")
    got = {(r.file_name, r.event_pos): r for r in run_matched_tracking_dataset(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert sorted(got) == [("0021500002.json", 0), ("a.json", 0), ("a.json", 1), ("b.json", 0), ("b.json", 1)]
    row, other = got["a.json", 1], got["0021500002.json", 0]
    assert (row.moments, row.has_play, row.shot_made, row.foul, row.turnover, row.points, row.intensity) == (1, 1, 1, 1, 0, 3, 0.6)
    assert (other.game_id, other.has_play, other.has_shot_chart, other.points) == ("0021500002", 0, 1, 0)
