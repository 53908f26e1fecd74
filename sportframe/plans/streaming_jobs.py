"""Streaming jobs: live minute counts, match scores, game scores and half-time forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportframe.operators import half_time
from sportframe.session import new_folder
from sportframe.sources import stage
from sportframe.sources.tables import MATCH_EVENTS_SCHEMA, PLAYS_SCHEMA, read_table, table_path
from sportframe.streaming import live


def run_live_minute_counts(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_folder(spark, "live_minute_counts")
    stream = live.event_stream(spark, table_path(base_dir, "match_events"), MATCH_EVENTS_SCHEMA)
    live.run_to_end(live.minute_counts(stream), f"{root}/sink", f"{root}/checkpoint")
    s = live.current_state(spark, f"{root}/sink", ["id_odsp", "minute"])
    return s.select("id_odsp", F.col("minute").cast("int"), F.col("events").cast("bigint"),
                    F.col("home_goals").cast("bigint"), F.col("away_goals").cast("bigint"))


def run_live_match_score(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_folder(spark, "live_match_score")
    stream = live.event_stream(spark, table_path(base_dir, "match_events"), MATCH_EVENTS_SCHEMA)
    live.run_to_end(live.match_score(stream), f"{root}/sink", f"{root}/checkpoint")
    s = live.current_state(spark, f"{root}/sink", ["id_odsp"])
    return s.select("id_odsp", F.col("home_goals").cast("bigint"), F.col("away_goals").cast("bigint"),
                    F.col("last_goal_minute").cast("bigint"))


def run_live_play_scores(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    root = root or new_folder(spark, "live_play_scores")
    stream = live.event_stream(spark, table_path(base_dir, "plays"), PLAYS_SCHEMA)
    live.run_to_end(live.game_scores(stream), f"{root}/sink", f"{root}/checkpoint")
    return live.finish_game_scores(live.current_state(spark, f"{root}/sink", ["GAME_ID"]))


def run_live_half_time_forecast(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Forecasts of second-half goals from the event stream, by a model stored before it starts.

    With a ``root`` of an earlier run, its stored model is used again and the stream goes on
    where it stopped.
    """
    root = root or new_folder(spark, "live_half_time_forecast")
    if stage.latest_version(spark, f"{root}/model") is None:
        known = read_table(spark, base_dir, "match_info").select("id_odsp")
        stage.write_version(half_time.fit(read_table(spark, base_dir, "match_events").join(known, "id_odsp", "left_semi")), f"{root}/model")
    stream = live.event_stream(spark, table_path(base_dir, "match_events"), MATCH_EVENTS_SCHEMA)
    live.run_to_end(live.half_time_forecast(stream, stage.read_latest(spark, f"{root}/model")), f"{root}/sink", f"{root}/checkpoint")
    found = live.current_state(spark, f"{root}/sink", ["id_odsp"]).where("past_half = 1")
    targets = F.explode(F.array(*[F.struct(F.lit(t).alias("target"), F.col(t).alias("prob")) for t in half_time.TARGETS]))
    return found.select("id_odsp", targets.alias("_t")).select("id_odsp", "_t.*")
