"""Data-quality jobs over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sportframe.operators import football, quality
from sportframe.sources.tables import read_table


def _events(spark, base_dir, **kw):
    return read_table(spark, base_dir, "match_events", **kw)


def run_column_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.column_profile(_events(spark, base_dir))


def run_approx_column_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.approx_column_percentiles(_events(spark, base_dir))


def run_null_report(spark: SparkSession, base_dir: str) -> DataFrame:
    names = ["match_events", "match_info", "plays", "shots"]
    return quality.null_report({n: read_table(spark, base_dir, n) for n in names})


def run_dataset_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    names = ["match_events", "match_info", "plays", "shots", "match_scores"]
    return quality.dataset_overview({n: read_table(spark, base_dir, n) for n in names})


def run_join_key_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.join_key_checks(_events(spark, base_dir), read_table(spark, base_dir, "match_info"))


def run_join_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.join_summary(_events(spark, base_dir), read_table(spark, base_dir, "match_info"))


def run_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.duplicate_report(_events(spark, base_dir))


def run_order_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.order_consistency(_events(spark, base_dir, file_order=True))


def run_range_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.range_violations(_events(spark, base_dir))


def run_binary_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.binary_validation(_events(spark, base_dir), ["is_goal", "fast_break", "is_own_goal"])


def run_date_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.date_diagnostics(read_table(spark, base_dir, "match_info", file_order=True))


def run_group_size_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.group_size_stats(_events(spark, base_dir))


def run_time_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.time_histogram(_events(spark, base_dir))


def run_side_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.side_totals(_events(spark, base_dir))


def run_goal_semantics(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.goal_semantics(_events(spark, base_dir))


def run_label_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    from pyspark.sql import functions as F

    ev = _events(spark, base_dir)
    labels = football.next_half_labels(ev)
    grid = labels.select("id_odsp", F.explode(F.sequence(F.lit(1), F.lit(45))).alias("minute"),
                         "home_scores_next_half", "away_scores_next_half")
    clean = football.clean_events(ev)
    late = (F.col("is_goal") == 1) & (F.col("time") > 45)
    goals = clean.groupBy("id_odsp").agg(
        F.count(F.when(late & (F.col("side") == 1), 1)).alias("second_half_home_goals"),
        F.count(F.when(late & (F.col("side") == 2), 1)).alias("second_half_away_goals"),
    )
    return quality.label_validation(grid, goals)


RAW_TABLES = ["match_info", "match_events", "match_scores", "fit_history", "plays", "shots", "tracking_docs"]


def run_file_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files and total MiB of every raw table, read from file metadata only."""
    from sportframe.sources.tables import file_inventory

    return file_inventory(spark, base_dir, RAW_TABLES)


def run_leakage_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team form uses only strictly earlier matches; counts kept; no null form value."""
    from sportframe.operators import feature_checks, teams
    from sportframe.plans import match_jobs

    rows = match_jobs.team_rows_with_second_half(spark, base_dir)
    return feature_checks.leakage_validation(rows, teams.team_form(rows))


ROLLED_FLAGS = ["home_pressure_minute", "away_pressure_minute", "early_first_half", "mid_first_half",
                "late_first_half", "home_leading", "away_leading", "draw_state", "home_dominating_last_5min",
                "away_dominating_last_5min", "home_strong_pressure_last_5min", "away_strong_pressure_last_5min"]


def run_feature_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls, infinities, binary flags, row counts and causality of the first-half features."""
    from sportframe.operators import feature_checks, minute_table as mt
    from sportframe.plans import feature_jobs

    minute = feature_jobs.run_first_half_minute_table(spark, base_dir)
    feats = feature_jobs.first_half_feature_table(spark, base_dir)
    rolling = {f"{s}_{b}_last_{n}min": (f"{s}_{b}", n) for b in mt.ROLLING_BASE for n in mt.WIDTHS
               for s in ("home", "away")}
    flags = [c for c in ROLLED_FLAGS if c in feats.columns]
    return feature_checks.feature_validation(minute, feats, mt.feature_columns(feats), flags, rolling)


# Flag pairs that code the same shot outcome from two source columns.
REDUNDANT_PAIRS = [("shot_blocked", "is_blocked"), ("shot_hit_bar", "is_hit_bar")]


def run_redundant_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Equal rate, identity and correlation of flag pairs that may code the same thing."""
    from sportframe.operators import feature_checks
    from sportframe.plans import feature_jobs

    return feature_checks.redundant_features(feature_jobs.run_event_code_flags(spark, base_dir), REDUNDANT_PAIRS)


def run_flag_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match-level correlation and positive rate of each context flag per next-half target."""
    from sportframe.operators import feature_checks, minute_table as mt
    from sportframe.plans import feature_jobs, football_jobs

    flags = feature_jobs.context_flag_table(spark, base_dir)
    labels = football_jobs.run_next_half_labels(spark, base_dir)
    per_match = flags.join(labels, "id_odsp")
    targets = ["home_scores_next_half", "away_scores_next_half"]
    return feature_checks.flag_correlations(per_match, mt.CONTEXT_FLAGS, targets)


def run_ordered_preview(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """First rows of the event log in match and order sequence, for inspection."""
    return quality.ordered_preview(_events(spark, base_dir), ["id_odsp", "sort_order"], n)
