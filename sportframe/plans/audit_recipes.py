"""Audit recipes: stage comparisons and the full data audit written as report tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportframe.operators import basketball as bb
from sportframe.operators import minute_table as mt
from sportframe.operators import quality, stage_checks
from sportframe.plans import audit_jobs, feature_jobs
from sportframe.session import new_folder
from sportframe.sources.tables import read_table


def run_minute_table_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    minute = feature_jobs.run_first_half_minute_table(spark, base_dir)
    counts = list(mt.side_count_measures())
    return stage_checks.minute_table_checks(minute, counts, mt.LABELS)


def run_stage_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw events against the first-half minute table; skipped are event flags that no side is counted by."""
    before = read_table(spark, base_dir, "match_events")
    after = feature_jobs.run_first_half_minute_table(spark, base_dir)
    flags = [c.removeprefix("is_") for c in mt.event_code_flags(before).columns if c not in before.columns]
    return stage_checks.stage_diff(before, after, skipped=[f"{s}_{c}" for s in ("home", "away") for c in flags if f"{s}_{c}" not in after.columns])


def run_profile_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw events against the coded-flag event stage."""
    before = read_table(spark, base_dir, "match_events")
    return stage_checks.profile_diff(before, mt.event_code_flags(before))


def audit_reports(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    events = read_table(spark, base_dir, "match_events")
    matches = read_table(spark, base_dir, "match_info")
    plays, shots = read_table(spark, base_dir, "plays"), read_table(spark, base_dir, "shots")
    merged, _ = bb.merge_plays_shots(plays, shots)
    minute = feature_jobs.run_first_half_minute_table(spark, base_dir)
    return {
        "events_profile": quality.column_profile(events),
        "matches_profile": quality.column_profile(matches),
        "plays_profile": quality.column_profile(plays),
        "shots_profile": quality.column_profile(shots),
        "minute_profile": quality.column_profile(minute, approximate=True),
        "null_report": audit_jobs.run_null_report(spark, base_dir),
        "dataset_overview": audit_jobs.run_dataset_overview(spark, base_dir),
        "join_key_checks": quality.join_key_checks(events, matches),
        "join_summary": quality.join_summary(events, matches),
        "duplicate_report": quality.duplicate_report(events),
        "order_consistency": audit_jobs.run_order_consistency(spark, base_dir),
        "range_violations": quality.range_violations(events),
        "binary_validation": audit_jobs.run_binary_validation(spark, base_dir),
        "date_diagnostics": audit_jobs.run_date_diagnostics(spark, base_dir),
        "group_size_stats": quality.group_size_stats(events),
        "time_histogram": quality.time_histogram(events),
        "side_totals": quality.side_totals(events),
        "goal_semantics": quality.goal_semantics(events),
        "label_validation": audit_jobs.run_label_validation(spark, base_dir),
        "minute_table_checks": stage_checks.minute_table_checks(minute, list(mt.side_count_measures()), mt.LABELS),
        "join_coverage": bb.join_coverage(merged),
        "tracking_files": _tracking_report(spark, base_dir),
    }


def _tracking_report(spark, base_dir):
    from sportframe.sources import tracking as trk

    return trk.file_report(trk.parse_documents(read_table(spark, base_dir, "tracking_docs")))


def run_data_audit(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every report as its own table below a fresh folder; return the index."""
    out_dir = out_dir or new_folder(spark, "data_audit")
    rows = []
    for name, df in audit_reports(spark, base_dir).items():
        path = f"{out_dir}/{name}"
        df.write.mode("errorifexists").parquet(path)
        rows.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(rows, "report string, path string, rows bigint").select(
        "report", F.col("rows"), "path")
