"""Evaluation jobs over stored predictions (``match_scores``) and loss histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportframe.operators import calibration, evaluation as ev, football
from sportframe.session import new_folder
from sportframe.sources import stage
from sportframe.sources.tables import read_table


def _scores(spark, base_dir):
    return read_table(spark, base_dir, "match_scores")


def run_binary_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.binary_metrics(_scores(spark, base_dir))


def run_ranking_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.ranking_auc(_scores(spark, base_dir))


def run_top_decile_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.top_decile_lift(_scores(spark, base_dir))


def run_confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.confusion_matrix(_scores(spark, base_dir))


def run_threshold_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.threshold_curve(_scores(spark, base_dir))


def run_best_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.best_threshold(ev.threshold_curve(_scores(spark, base_dir)))


def run_constrained_threshold(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.constrained_threshold(ev.threshold_curve(_scores(spark, base_dir)))


def run_threshold_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    curve = ev.threshold_curve(_scores(spark, base_dir))
    return ev.threshold_modes(curve, ev.best_threshold(curve), ev.constrained_threshold(curve))


def run_reliability_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.reliability_bins(_scores(spark, base_dir))


def run_roc_pr_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.roc_pr_points(_scores(spark, base_dir))


def run_prediction_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.prediction_outcomes(_scores(spark, base_dir))


def run_top_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.top_errors(ev.prediction_outcomes(_scores(spark, base_dir)))


def run_outcome_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.outcome_pivot(ev.prediction_outcomes(_scores(spark, base_dir)))


def run_metric_deltas(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _scores(spark, base_dir)
    test = s.where(F.col("split") == "test")
    return ev.metric_deltas(ev.binary_metrics(test), ev.ranking_auc(test))


def run_model_leaderboard(spark: SparkSession, base_dir: str) -> DataFrame:
    test = _scores(spark, base_dir).where(F.col("split") == "test")
    return ev.model_leaderboard(ev.ranking_auc(test, groups=["model", "target"]))


def half_time_state(events: DataFrame) -> DataFrame:
    """Per match with events: half-time goals per side and the game-state segment."""
    clean = football.clean_events(events)
    goal = (F.col("is_goal") == 1) & F.col("time").between(1, 45)
    g = clean.groupBy("id_odsp").agg(
        F.count(F.when(goal & (F.col("side") == 1), 1)).alias("ht_home_goals"),
        F.count(F.when(goal & (F.col("side") == 2), 1)).alias("ht_away_goals"),
    )
    seg = (
        F.when(F.col("ht_home_goals") > F.col("ht_away_goals"), "home_leading")
        .when(F.col("ht_home_goals") < F.col("ht_away_goals"), "away_leading")
        .otherwise("draw")
    )
    return g.withColumn("segment", seg)


def run_segment_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    out = ev.prediction_outcomes(_scores(spark, base_dir)).where(F.col("split") == "test")
    state = half_time_state(read_table(spark, base_dir, "match_events"))
    return ev.segment_metrics(out, state, default="draw")


def run_platt_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _scores(spark, base_dir)
    fitted = calibration.fit_platt(s.where(F.col("split") == "validation"))
    return calibration.apply_platt(s.where(F.col("split") == "test"), fitted)


def run_isotonic_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    s = _scores(spark, base_dir)
    fitted = calibration.fit_isotonic(s.where(F.col("split") == "validation"))
    return calibration.apply_isotonic(s.where(F.col("split") == "test"), fitted)


def run_calibration_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whether calibration on validation matches beats the raw probabilities on test matches.

    New versions below ``out_dir`` hold the fitted calibrators (``platt``, ``isotonic``), the test
    predictions of all methods, their reliability bins and each calibrated metric minus the raw one.
    """
    scores = _scores(spark, base_dir)
    validation = scores.where(F.col("split") == "validation")
    out_dir = out_dir or new_folder(spark, "calibration_report")
    save = lambda df, name: spark.read.parquet(stage.write_version(df, f"{out_dir}/{name}"))
    platt, isotonic = save(calibration.fit_platt(validation), "platt"), save(calibration.fit_isotonic(validation), "isotonic")
    predictions = save(ev.calibration_methods(scores, platt, isotonic), "predictions")
    save(ev.reliability_bins(predictions, groups=["model", "target", "method"]), "reliability")
    report = save(ev.calibration_report(predictions), "report")
    save(ev.calibration_gain(report), "gain")
    return report


def run_experiment_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    runs, history = read_table(spark, base_dir, "model_runs"), read_table(spark, base_dir, "fit_history")
    return ev.experiment_comparison(_scores(spark, base_dir), runs, history)


def run_overfitting_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return ev.overfitting_report(read_table(spark, base_dir, "fit_history"))


def half_time_context(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per match: half-time goals, pressure difference, 10-match strength and activity.

    Activity adds up the event proxy of all first-half minutes, the measure the forecast sees.
    """
    from sportframe.operators import minute_table
    from sportframe.plans import feature_jobs, match_jobs

    events = read_table(spark, base_dir, "match_events")
    totals = football.first_half_totals(events).select("id_odsp", F.col("pressure_minutes_diff").alias("P"),
                                                       F.col("home_goals").alias("hg"), F.col("away_goals").alias("ag"))
    minutes = minute_table.in_match_features(feature_jobs.run_first_half_minute_table(spark, base_dir).drop(*minute_table.METADATA), ["total_events_proxy"])
    activity = minutes.groupBy("id_odsp").agg(F.sum("total_events_proxy").alias("activity"))
    form = match_jobs.run_attach_team_form(spark, base_dir).select("id_odsp", F.col("goals_for_diff_10").alias("S"))
    return totals.join(activity, "id_odsp", "left").join(form, "id_odsp", "left").fillna(0, subset=["activity"])


def _band(col, m, pos, neg, mid):
    return F.when(F.col(col) > m, pos).when(F.col(col) < -m, neg).otherwise(mid)


def intensity_band(activity, edges):
    """Third of the matches by activity; all are medium where two of the four edges coincide."""
    if None in edges or len(set(edges)) < len(edges):
        return F.lit("medium_event_intensity")
    return (F.when(activity <= edges[1], "low_event_intensity")
            .when(activity <= edges[2], "medium_event_intensity").otherwise("high_event_intensity"))


def run_error_analysis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test predictions joined to half-time context: metrics in five segment families, then the worst cases.

    Worst cases are the surest false positives and negatives of each model and target: rows of
    the family ``worst_cases`` with the kind of error as segment, and their match, probability and rank.
    """
    from sportframe.operators.ranks import exact_quantiles

    out = ev.prediction_outcomes(_scores(spark, base_dir)).where(F.col("split") == "test")
    ctx = half_time_context(spark, base_dir).join(out.select("id_odsp").distinct(), "id_odsp")
    cuts = ctx.agg(F.percentile(F.abs("P"), 0.5).alias("mp"), F.percentile(F.abs("S"), 0.5).alias("ms"),
                   F.min("activity").alias("least"), F.max("activity").alias("most")).first()
    q = {r["q"]: r["value"] for r in exact_quantiles(ctx.withColumn("_g", F.lit(1)), ["_g"], "activity",
                                                          [1 / 3, 2 / 3], name="q").collect()}
    activity = intensity_band(F.col("activity"), (cuts["least"], q.get(1 / 3), q.get(2 / 3), cuts["most"]))
    total = F.col("hg") + F.col("ag")
    seg = ctx.select(
        "id_odsp",
        F.when(F.col("hg") > F.col("ag"), "home_leading").when(F.col("hg") < F.col("ag"), "away_leading")
        .otherwise("draw").alias("half_time_lead"),
        F.when(total == 0, "0-0").when(total == 1, "low_scoring_1_goal").otherwise("goal_already_happened_2plus")
        .alias("half_time_goals"),
        _band("P", F.lit(cuts["mp"] or 0.0), "high_home_pressure", "high_away_pressure", "balanced_pressure")
        .alias("pressure"),
        F.when(F.col("S").isNull(), "unknown").otherwise(
            _band("S", F.lit(cuts["ms"] or 0.0), "home_stronger", "away_stronger", "balanced_teams")).alias("strength"),
        activity.alias("activity"),
    )
    parts = []
    for family in ("half_time_lead", "half_time_goals", "pressure", "strength", "activity"):
        m = ev.segment_metrics(out, seg.select("id_odsp", F.col(family).alias("segment")), default="unknown")
        parts.append(m.select("model", "target", F.lit(family).alias("family"), *[c for c in m.columns
                                                                                  if c not in ("model", "target")]))
    res = parts[0]
    for p in parts[1:]:
        res = res.unionByName(p)
    worst = ev.top_errors(out).withColumnRenamed("outcome", "segment").withColumn("family", F.lit("worst_cases"))
    return res.unionByName(worst, allowMissingColumns=True)
