"""Catalog of jobs by name, for the command line and for tests."""

from __future__ import annotations

from sportframe.plans import audit_jobs as aj
from sportframe.plans import audit_recipes as ar
from sportframe.plans import basketball_jobs as bj
from sportframe.plans import dataset_jobs as dj
from sportframe.plans import evaluation_jobs as ej
from sportframe.plans import feature_jobs as xj
from sportframe.plans import football_jobs as fj
from sportframe.plans import match_jobs as mj
from sportframe.plans import stage_jobs as sj
from sportframe.plans import streaming_jobs as tj

JOBS = {
    "dense_minute_grid": fj.run_dense_minute_grid,
    "next_half_labels": fj.run_next_half_labels,
    "running_score": fj.run_running_score,
    "attack_activity": fj.run_attack_activity,
    "pressure_spells": fj.run_pressure_spells,
    "card_pressure": fj.run_card_pressure,
    "minutes_since_attempt": fj.run_minutes_since_attempt,
    "first_half_totals": fj.run_first_half_totals,
    "time_encodings": fj.run_time_encodings,
    "label_distribution": fj.run_label_distribution,
    "enrich_events": mj.run_enrich_events,
    "match_summary": mj.run_match_summary,
    "team_results": mj.run_team_results,
    "team_form": mj.run_team_form,
    "attach_team_form": mj.run_attach_team_form,
    "team_strength": mj.run_team_strength,
    "apply_team_strength": mj.run_apply_team_strength,
    "temporal_split": mj.run_temporal_split,
    "grouped_split": mj.run_grouped_split,
    "split_membership": mj.run_split_membership,
    "class_weights": mj.run_class_weights,
    "column_profile": aj.run_column_profile,
    "approx_column_percentiles": aj.run_approx_column_percentiles,
    "null_report": aj.run_null_report,
    "dataset_overview": aj.run_dataset_overview,
    "join_key_checks": aj.run_join_key_checks,
    "join_summary": aj.run_join_summary,
    "duplicate_report": aj.run_duplicate_report,
    "order_consistency": aj.run_order_consistency,
    "range_violations": aj.run_range_violations,
    "binary_validation": aj.run_binary_validation,
    "date_diagnostics": aj.run_date_diagnostics,
    "group_size_stats": aj.run_group_size_stats,
    "time_histogram": aj.run_time_histogram,
    "side_totals": aj.run_side_totals,
    "goal_semantics": aj.run_goal_semantics,
    "label_validation": aj.run_label_validation,
    "binary_metrics": ej.run_binary_metrics,
    "ranking_auc": ej.run_ranking_auc,
    "top_decile_lift": ej.run_top_decile_lift,
    "confusion_matrix": ej.run_confusion_matrix,
    "threshold_curve": ej.run_threshold_curve,
    "best_threshold": ej.run_best_threshold,
    "constrained_threshold": ej.run_constrained_threshold,
    "threshold_modes": ej.run_threshold_modes,
    "reliability_bins": ej.run_reliability_bins,
    "roc_pr_points": ej.run_roc_pr_points,
    "prediction_outcomes": ej.run_prediction_outcomes,
    "top_errors": ej.run_top_errors,
    "outcome_pivot": ej.run_outcome_pivot,
    "metric_deltas": ej.run_metric_deltas,
    "model_leaderboard": ej.run_model_leaderboard,
    "segment_metrics": ej.run_segment_metrics,
    "platt_calibration": ej.run_platt_calibration,
    "isotonic_calibration": ej.run_isotonic_calibration,
    "overfitting_report": ej.run_overfitting_report,
    "basketball_merge": bj.run_basketball_merge,
    "play_labels": bj.run_play_labels,
    "play_side_labels": bj.run_play_side_labels,
    "forward_fill_score": bj.run_forward_fill_score,
    "join_coverage": bj.run_join_coverage,
    "plays_for_games": bj.run_plays_for_games,
    "tracking_file_report": bj.run_tracking_file_report,
    "tracking_inventory": bj.run_tracking_inventory,
    "tracking_frames": bj.run_tracking_frames,
    "stride_sample": bj.run_stride_sample,
    "frame_geometry": bj.run_frame_geometry,
    "event_movement": bj.run_event_movement,
    "possession_summary": bj.run_possession_summary,
    "rank_intensity": bj.run_rank_intensity,
    "tracking_possessions": bj.run_tracking_possessions,
    "dangerous_possession": bj.run_dangerous_possession,
    "event_code_flags": xj.run_event_code_flags,
    "normalize_events": xj.run_normalize_events,
    "first_half_minute_table": xj.run_first_half_minute_table,
    "first_half_features": xj.run_first_half_features,
    "context_flags": xj.run_context_flags,
    "load_match_events": sj.run_load_match_events,
    "event_upsert": sj.run_event_upsert,
    "shot_quality": dj.run_shot_quality,
    "feature_scaling": dj.run_feature_scaling,
    "sequence_dataset": dj.run_sequence_dataset,
    "sequence_diagnostics": dj.run_sequence_diagnostics,
    "sequence_store": dj.run_sequence_store,
    "next_half_forecast": dj.run_next_half_forecast,
    "feature_importance": dj.run_feature_importance,
    "target_correlations": dj.run_target_correlations,
    "feature_ablation": dj.run_feature_ablation,
    "score_sequences": dj.run_score_sequences,
    "fitted_state_store": dj.run_fitted_state_store,
    "checkpoint_snapshot": bj.run_checkpoint_snapshot,
    "play_sequences": bj.run_play_sequences,
    "margin_baseline": bj.run_margin_baseline,
    "late_game_forecast": bj.run_late_game_forecast,
    "live_minute_counts": tj.run_live_minute_counts,
    "live_match_score": tj.run_live_match_score,
    "live_play_scores": tj.run_live_play_scores,
    "live_half_time_forecast": tj.run_live_half_time_forecast,
    "minute_table_checks": ar.run_minute_table_checks,
    "stage_diff": ar.run_stage_diff,
    "profile_diff": ar.run_profile_diff,
    "data_audit": ar.run_data_audit,
    "full_match_features": dj.run_full_match_features,
    "momentum_and_rates": dj.run_momentum_and_rates,
    "error_analysis": ej.run_error_analysis,
    "file_inventory": aj.run_file_inventory,
    "leakage_validation": aj.run_leakage_validation,
    "feature_validation": aj.run_feature_validation,
    "redundant_features": aj.run_redundant_features,
    "flag_correlations": aj.run_flag_correlations,
    "sliding_sequences": dj.run_sliding_sequences,
    "ordered_preview": aj.run_ordered_preview,
    "regression_feature_report": bj.run_regression_feature_report,
    "load_play_files": sj.run_load_play_files,
    "matched_tracking_dataset": bj.run_matched_tracking_dataset,
    "feature_correlation_matrix": fj.run_feature_correlation_matrix,
    "experiment_comparison": ej.run_experiment_comparison,
    "goal_reconciliation": mj.run_goal_reconciliation,
    "calibration_report": ej.run_calibration_report,
    "game_flow": bj.run_game_flow,
    "player_workload": bj.run_player_workload,
    "shot_defence": bj.run_shot_defence,
    "event_quarantine": sj.run_event_quarantine,
    "feature_drift": fj.run_feature_drift,
    "window_length_comparison": dj.run_window_length_comparison,
}
