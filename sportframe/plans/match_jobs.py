"""Football match-level jobs: enrichment, team records, form, strength and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportframe.operators import football, matches as mops, splits, teams
from sportframe.session import cut_lineage
from sportframe.sources.tables import read_table

KEY = "id_odsp"


def _events(spark, base_dir):
    return read_table(spark, base_dir, "match_events")


def _matches(spark, base_dir):
    return read_table(spark, base_dir, "match_info")


def run_enrich_events(spark: SparkSession, base_dir: str) -> DataFrame:
    out = mops.enrich_events(_events(spark, base_dir), _matches(spark, base_dir))
    return out.select("id_event", KEY, "date", "league", "season", "ht", "at", "fthg", "ftag",
                      "final_score")


def run_match_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return mops.match_summary(_matches(spark, base_dir), _events(spark, base_dir))


def run_goal_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return mops.goal_reconciliation(_events(spark, base_dir), _matches(spark, base_dir))


def run_team_results(spark: SparkSession, base_dir: str) -> DataFrame:
    return teams.team_results(_matches(spark, base_dir))


def team_rows_with_second_half(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = teams.team_results(_matches(spark, base_dir))
    sh = teams.second_half_goals(football.clean_events(_events(spark, base_dir)))
    j = rows.join(sh, [KEY, "is_home"], "left")
    return j.withColumn("second_half_goals", F.coalesce("second_half_goals", F.lit(0)).cast("bigint"))


def run_team_form(spark: SparkSession, base_dir: str) -> DataFrame:
    return teams.team_form(team_rows_with_second_half(spark, base_dir))


def run_attach_team_form(spark: SparkSession, base_dir: str) -> DataFrame:
    return teams.form_differences(run_team_form(spark, base_dir))


def match_first_half_text_goals(spark: SparkSession, base_dir: str) -> DataFrame:
    goals = football.first_half_goals_from_text(_events(spark, base_dir))
    return _matches(spark, base_dir).select(KEY, "ht", "at").join(goals, KEY)


def run_team_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    return teams.team_strength(match_first_half_text_goals(spark, base_dir))


def run_apply_team_strength(spark: SparkSession, base_dir: str) -> DataFrame:
    # The fitted table (one row per team) is read for its size, the global means and both
    # lookups; write it once so the fit over the events runs once.
    strength = cut_lineage(run_team_strength(spark, base_dir), "team_strength")
    return teams.apply_team_strength(_matches(spark, base_dir), strength)


def run_temporal_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """7000 train, 1000 validation and 1000 test matches; raises when there are fewer."""
    return splits.temporal_split(splits.matches_with_events(_matches(spark, base_dir), _events(spark, base_dir)))


def model_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Chronological split for model jobs: seven ninths train, then a ninth each."""
    eligible = splits.matches_with_events(_matches(spark, base_dir), _events(spark, base_dir))
    n = eligible.count()
    return splits.temporal_split(eligible, *splits.shared_sizes(n), total=n)


def run_grouped_split(spark: SparkSession, base_dir: str, seed: int = 42) -> DataFrame:
    return splits.grouped_split(_events(spark, base_dir), seed=seed)


def run_split_membership(spark: SparkSession, base_dir: str) -> DataFrame:
    return splits.split_membership(run_temporal_split(spark, base_dir), _events(spark, base_dir))


def run_class_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    split = run_temporal_split(spark, base_dir).where(F.col("split") == "train").select(KEY)
    labels = football.next_half_labels(_events(spark, base_dir)).join(split, KEY, "left_semi")
    return splits.class_weights(labels)
