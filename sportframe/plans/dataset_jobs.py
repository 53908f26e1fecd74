"""Training-set and model jobs of the next-half forecast (football)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportframe.functions.exprs import row_sum
from sportframe.operators import calibration, ensembles, evaluation, feature_checks, minute_table as mt, models, quality
from sportframe.plans import feature_jobs, match_jobs
from sportframe.session import cut_lineage, new_folder
from sportframe.sources import fitted, stage
from sportframe.sources.tables import read_table

KEY = "id_odsp"
TARGETS = models.TARGETS
TARGET_NAMES = {"home_scores_next_half": "home_goal_2h", "away_scores_next_half": "away_goal_2h"}
STEPS = 45


class InvalidLabelsError(ValueError):
    """Next-half labels are missing, not binary or not constant within a match."""


def feature_stage(spark: SparkSession, base_dir: str, with_context: bool = False) -> DataFrame:
    """The first-half feature table with its split, written once to shared storage.

    Downstream fits, scalers and sequence packing read the written table instead of
    recomputing the event aggregation for every consumer.
    """
    split = match_jobs.model_split(spark, base_dir).select(KEY, "split")
    feat = feature_jobs.run_first_half_features(spark, base_dir, with_context=with_context, about=split)
    out = new_folder(spark, "first_half_features")
    feat.withColumn("split", F.coalesce("split", F.lit("none"))).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def run_shot_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    return models.shot_quality(read_table(spark, base_dir, "match_events"))


def run_feature_scaling(spark: SparkSession, base_dir: str, kind: str = "zscore") -> DataFrame:
    """Fit a z-score (or min-max) scaler on train rows and apply it to every split."""
    table = feature_stage(spark, base_dir)
    feats = mt.feature_columns(table)
    train = table.where(F.col("split") == "train")
    params = models.fit_standard_scaler(train, feats) if kind == "zscore" else models.fit_minmax_scaler(train, feats)
    return models.apply_scaler(table.select(KEY, "split", *feats), params)


def validate_labels(table: DataFrame) -> None:
    grid = table.select(KEY, *TARGETS, "second_half_home_goals", "second_half_away_goals")
    goals = grid.groupBy(KEY).agg(F.max("second_half_home_goals").alias("second_half_home_goals"),
                                  F.max("second_half_away_goals").alias("second_half_away_goals"))
    report = quality.label_validation(grid.drop("second_half_home_goals", "second_half_away_goals"), goals).collect()
    bad = [r["target"] for r in report if not (r["exists"] and r["binary"] and r["constant_per_match"]
                                               and r["matches_goal_rule"])]
    if bad:
        raise InvalidLabelsError(f"invalid labels: {', '.join(bad)}")


def scaled_sequences(table: DataFrame):
    """Train-scaled 45-step sequences of a feature table, with the scaler by feature."""
    feats = mt.feature_columns(table)
    used = table.where(F.col("split").isin("train", "validation", "test"))
    params = models.fit_standard_scaler(used.where(F.col("split") == "train"), feats)
    scaled = models.apply_scaler(used.select(KEY, "split", F.col("time").alias("_t"), *feats, *TARGETS), params)
    return models.pack_sequences(scaled, feats, STEPS, order="_t"), params


def build_sequences(spark: SparkSession, base_dir: str):
    """Validated, split and train-scaled 45-step sequences; returns (sequences, scaler by feature)."""
    table = feature_stage(spark, base_dir)
    validate_labels(table)
    return scaled_sequences(table)


def run_sequence_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    seqs, _ = build_sequences(spark, base_dir)
    return seqs


def run_sequence_diagnostics(spark: SparkSession, base_dir: str) -> DataFrame:
    table = feature_stage(spark, base_dir)
    feats = mt.feature_columns(table)
    leaked = feature_checks.leaking_features(table, feats, TARGETS)
    seqs = models.pack_sequences(table.select(KEY, "split", F.col("time").alias("_t"), *feats, *TARGETS), feats,
                                 STEPS, order="_t")
    nulls = table.groupBy("split").agg(F.sum(row_sum([F.col(c).isNull().cast("int") for c in feats])).alias("null_cells"))
    d = seqs.groupBy("split").agg(
        F.count("*").alias("matches"), F.min("steps").alias("min_steps"), F.max("steps").alias("max_steps"),
        F.avg("steps").alias("mean_steps"), F.bool_and(F.col("steps") == STEPS).alias("all_45"),
        F.max("max_time").alias("max_time"))
    return d.join(nulls, "split").select(
        "split", "matches", "min_steps", "max_steps", "mean_steps", "all_45",
        F.concat_ws(" x ", F.col("matches").cast("string"), F.lit(str(STEPS)), F.lit(str(len(feats)))).alias("shape"),
        "null_cells", "max_time", F.lit(",".join(leaked)).alias("leaked_columns"))


def run_sequence_store(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Write sequences partitioned by split plus the feature-name table, then reload."""
    seqs, params = build_sequences(spark, base_dir)
    root = root or new_folder(spark, "sequence_store")
    seqs.write.mode("errorifexists").options(**models.SEQUENCE_FILES).partitionBy("split").parquet(f"{root}/sequences")
    spark.createDataFrame(list(enumerate(params)), "position int, feature string") \
        .write.mode("errorifexists").parquet(f"{root}/features")
    return spark.read.parquet(f"{root}/sequences")


def train_forecast(sequences: DataFrame, columns=None, regs=(0.01, 0.1, 1.0)):
    """One logistic model per target on sequence summaries, chosen on validation log loss.

    Returns the summarised rows and the chosen model of each label.
    """
    data = cut_lineage(models.sequence_features(sequences, columns), "forecast_features")
    chosen = {}
    for label in TARGETS:
        best = None
        for reg in regs:
            m = models.fit_forecast(data.where(F.col("split") == "train"), label, reg)
            val = models.score(m, data.where(F.col("split") == "validation"), label, TARGET_NAMES[label])
            ll = evaluation.binary_metrics(val.withColumn("model", F.lit("m")), groups=["model"]).first()
            loss = ll["log_loss"] if ll else float("inf")
            if best is None or loss < best[0]:
                best = (loss, m)
        chosen[label] = best[1]
    return data, chosen


def forecast_scores(data: DataFrame, chosen: dict, model_name: str) -> DataFrame:
    parts = [models.score(m, data, label, TARGET_NAMES[label]) for label, m in chosen.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("model", F.lit(model_name))


def fit_next_half(spark: SparkSession, base_dir: str, root: str) -> DataFrame:
    """Train the forecast, store all that later jobs need of it at ``root`` and return its scores.

    Stored are the scaler, the feature names in order, a model per label, the calibrator and
    the sequences.
    """
    built, params = build_sequences(spark, base_dir)
    sequences = spark.read.parquet(stage.write_version(built, f"{root}/sequences", **models.SEQUENCE_FILES))
    data, chosen = train_forecast(sequences)
    scores = cut_lineage(forecast_scores(data, chosen, "recurrent_logistic"), "forecast_scores")
    calibrator = calibration.fit_isotonic(scores.where(F.col("split") == "validation"))
    features = spark.createDataFrame(list(enumerate(params)), "position int, feature string")
    tables = {"scaler": models.scaler_table(spark, params, "zscore"), "features": features, "calibrator": calibrator}
    fitted.save_state(spark, root, tables, chosen)
    return scores


def run_next_half_forecast(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Train and store the forecast, calibrate it on validation and report raw and calibrated metrics."""
    root = root or new_folder(spark, "next_half_forecast")
    scores = fit_next_half(spark, base_dir, root)
    test = scores.where(F.col("split") == "test")
    cal = calibration.apply_isotonic(test, fitted.load_state(spark, root)["calibrator"])
    cal = cal.join(test.select("model", "target", KEY, "label"), ["model", "target", KEY]).select(
        F.concat(F.col("model"), F.lit("_isotonic")).alias("model"), F.lit("test").alias("split"), "target", KEY,
        "label", F.col("calibrated").alias("prob"))
    both = scores.select("model", "split", "target", KEY, "label", "prob").unionByName(cal)
    return evaluation.binary_metrics(both).join(evaluation.ranking_auc(both), ["model", "split", "target"], "left")


def run_feature_importance(spark: SparkSession, base_dir: str, trees: int = 160, depth: int = 12) -> DataFrame:
    table = feature_stage(spark, base_dir)
    feats = mt.feature_columns(table)
    train = table.where(F.col("split") == "train")
    corr = models.target_correlations(train, feats, top=0)
    rows = []
    for label in TARGETS:
        for f, imp in models.forest_importance(train, feats, label, trees, depth):
            rows.append((label, f, imp))
    imp = spark.createDataFrame(rows, "target string, feature string, importance double")
    j = imp.join(corr.select("target", "feature", "r"), ["target", "feature"], "left")
    from pyspark.sql import Window

    w = Window.partitionBy("target").orderBy(F.col("importance").desc(), F.abs("r").desc_nulls_last(), "feature")
    return j.select("target", "feature", "importance", F.col("r").alias("correlation"),
                    F.row_number().over(w).cast("int").alias("rank"))


def run_target_correlations(spark: SparkSession, base_dir: str, top: int = 30) -> DataFrame:
    """The features that go most with each target, by rank, and how these features go with each other.

    Rows without a rank are the pairwise matrix: ``target`` names the other feature.
    """
    table = feature_stage(spark, base_dir)
    best = cut_lineage(models.target_correlations(table, mt.feature_columns(table), top=top), "target_correlations")
    chosen = [r["feature"] for r in best.select("feature").distinct().collect()]
    pairs = models.correlation_matrix(table, chosen)
    return best.unionByName(pairs.select(F.col("feature_b").alias("target"), F.col("feature_a").alias("feature"), "r", F.lit(None).cast("int").alias("rank")))


def feature_ranking(table: DataFrame, feats) -> list[str]:
    """Features by the mean absolute correlation with both targets over training rows."""
    corr = models.target_correlations(table.where(F.col("split") == "train"), feats, top=0)
    agg = corr.groupBy("feature").agg(F.avg(F.coalesce(F.abs("r"), F.lit(0.0))).alias("s"))
    return [r["feature"] for r in agg.orderBy(F.col("s").desc(), "feature").collect()]


def run_feature_ablation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Retrain on all, top 100 / 75 / 50 / 25 features and top 50 with context flags."""
    table = feature_stage(spark, base_dir, with_context=True)
    all_feats = mt.feature_columns(table)
    ctx = [c for c in all_feats if c in mt.CONTEXT_FLAGS]
    base = [c for c in all_feats if c not in ctx]
    ranked = feature_ranking(table, base)
    subsets = {"all_features": base, "top_100": ranked[:100], "top_75": ranked[:75], "top_50": ranked[:50],
               "top_25": ranked[:25], "top_50_context": ranked[:50] + ctx}
    built, params = scaled_sequences(table)
    sequences, place = cut_lineage(built, "sequences", **models.SEQUENCE_FILES), {c: i for i, c in enumerate(params)}
    results = []
    for name, feats in subsets.items():
        metrics = _test_metrics(sequences, name, [place[c] for c in feats])
        results.append(metrics.withColumn("features", F.lit(len(feats))))
    return reduce(DataFrame.unionByName, results)


def _test_metrics(sequences: DataFrame, name: str, columns=None) -> DataFrame:
    """Train the forecast on the sequences and return its test metrics under ``name``."""
    data, chosen = train_forecast(sequences, columns, regs=(0.1,))
    scores = forecast_scores(data, chosen, name).where(F.col("split") == "test")
    return evaluation.binary_metrics(scores).join(evaluation.ranking_auc(scores), ["model", "split", "target"])


def compare_windows(sequences: DataFrame, windows: Sequence[int] = (10, 20, 30, 40)) -> DataFrame:
    """Test metrics of the forecast when it sees only the first minutes of each match.

    Each window trains a model of its own on the same matches, so the metrics tell how early
    in a match a forecast is worth making.
    """
    seen = {n: sequences.withColumn("sequence", F.slice("sequence", 1, n)) for n in windows}
    return reduce(DataFrame.unionByName, [_test_metrics(s, f"first_{n}").withColumn("minutes", F.lit(n)) for n, s in seen.items()])


def run_window_length_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Compare forecasts made after 10, 20, 30 and 40 minutes."""
    return compare_windows(cut_lineage(build_sequences(spark, base_dir)[0], "sequences", **models.SEQUENCE_FILES))


def run_score_sequences(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Score the stored test sequences at ``root`` with the models stored beside them.

    Nothing is trained if ``root`` names a store; without one, a forecast is trained and stored first.
    """
    if root is None:
        root = new_folder(spark, "next_half_forecast")
        fit_next_half(spark, base_dir, root)
    state = fitted.load_state(spark, root)
    test = models.sequence_features(stage.read_latest(spark, f"{root}/sequences").where(F.col("split") == "test"))
    parts = [models.score(state[label], test, label, TARGET_NAMES[label]) for label in TARGETS]
    return parts[0].unionByName(parts[1]).select(KEY, "target", "prob")


def run_fitted_state_store(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Fit on validation rows, store, load again and apply to test rows.

    Stored are calibrators and thresholds of each model, and an ensemble for each target: the
    models it takes (those that rank validation rows better than chance), their scaler and weights.
    """
    scores = read_table(spark, base_dir, "match_scores")
    val = scores.where(F.col("split") == "validation")
    root = root or new_folder(spark, "fitted_state")
    tables = {
        "platt": calibration.fit_platt(val), "isotonic": calibration.fit_isotonic(val),
        "thresholds": evaluation.best_threshold(evaluation.threshold_curve(scores)),
    }
    ensemble, ensemble_tables = ensembles.fit_ensembles(val)
    fitted.save_state(spark, root, tables | ensemble_tables, ensemble)
    state = fitted.load_state(spark, root)
    th = state["thresholds"].select("model", "target", F.col("threshold").alias("tuned_threshold"))
    test = scores.where(F.col("split") == "test")
    pair = ["model", "target", KEY]
    p = calibration.apply_platt(test, state["platt"]).withColumnRenamed("calibrated", "platt")
    i = calibration.apply_isotonic(test, state["isotonic"]).select(*pair, F.col("calibrated").alias("isotonic"))
    found = p.join(i, pair).join(th, ["model", "target"], "left")
    return found.join(ensembles.apply_ensembles(test, state), ["target", KEY], "left")


def full_match_table(spark: SparkSession, base_dir: str) -> DataFrame:
    from sportframe.operators import full_match

    return full_match.minute_level(models.with_shot_quality(read_table(spark, base_dir, "match_events")))


def run_full_match_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 90-minute feature table; its first half (time <= 45) is the model input."""
    return full_match_table(spark, base_dir)


def run_momentum_and_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    from sportframe.operators import full_match

    t = full_match_table(spark, base_dir)
    return t.select("match_id", "time", *full_match.MOMENTUM_AND_RATES)


def run_sliding_sequences(spark: SparkSession, base_dir: str, steps: int = 10, features=None) -> DataFrame:
    """Every full window of ``steps`` first-half minutes per match from the 90-minute table.

    Each window is labelled with the next-half targets of its match (the labels of its last
    row). By default the features are the momentum and rate measures of the one-shot flow.
    """
    from sportframe.operators import full_match

    t = full_match_table(spark, base_dir).where(F.col("time") <= 45)
    feats = list(features) if features is not None else full_match.MOMENTUM_AND_RATES
    return feature_checks.sliding_sequences(t, "match_id", "time", feats,
                                            ["home_scores_next_half", "away_scores_next_half"], steps)
