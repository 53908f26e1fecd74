"""Evaluation of stored probabilities: metrics, curves, thresholds, calibration tables.

All operators take the long prediction table (model, split, target, id_odsp, label,
prob) and work per group of (model, split, target), so one query covers every model,
split and target. Rows with a null probability are left out. Metrics that need a global
order inside a group (ROC-AUC, average precision, curve points, exact quantiles) use
bucketed running totals over distinct probabilities, never a window over a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sportframe.functions.exprs import flag
from sportframe.operators import calibration
from sportframe.operators.ranks import exact_quantiles, running_totals

GROUP = ["model", "split", "target"]
FIXED_THRESHOLDS = {"home_goal_2h": 0.47, "away_goal_2h": 0.49}
MIN_PRECISION = {"home_goal_2h": 0.60, "away_goal_2h": 0.55}
DEFAULT_MIN_PRECISION = 0.55
GRID = (10, 90)  # thresholds 0.10 .. 0.90 in hundredths
LOG_LOSS_EPS = 1e-15


def scored(scores: DataFrame) -> DataFrame:
    return scores.where(F.col("prob").isNotNull())


def safe_div(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def counts_at(threshold: Column) -> list[Column]:
    """Aggregates of TP, FP, TN, FN for predictions prob >= threshold."""
    pred = F.col("prob") >= threshold
    pos = F.col("label") == 1
    return [
        F.count(F.when(pred & pos, 1)).alias("tp"),
        F.count(F.when(pred & ~pos, 1)).alias("fp"),
        F.count(F.when(~pred & ~pos, 1)).alias("tn"),
        F.count(F.when(~pred & pos, 1)).alias("fn"),
    ]


def rates(tp="tp", fp="fp", tn="tn", fn="fn") -> dict[str, Column]:
    tp, fp, tn, fn = (F.col(c) for c in (tp, fp, tn, fn))
    precision = safe_div(tp, tp + fp)
    recall = safe_div(tp, tp + fn)
    # 2TP / (2TP + FP + FN) is F1 as one division, so equal F1 values compare equal.
    f1 = safe_div(2 * tp, 2 * tp + fp + fn)
    return {
        "accuracy": safe_div(tp + tn, tp + fp + tn + fn),
        "precision": precision,
        "recall": recall,
        "f1": f1,
    }


def binary_metrics(scores: DataFrame, threshold: float = 0.5, groups=GROUP) -> DataFrame:
    s = scored(scores)
    p = F.least(F.greatest(F.col("prob"), F.lit(LOG_LOSS_EPS)), F.lit(1 - LOG_LOSS_EPS))
    y = F.col("label").cast("double")
    err = y - F.col("prob")
    a = s.groupBy(*groups).agg(
        F.count("*").alias("rows"),
        F.count(F.when(F.col("label") == 1, 1)).alias("positives"),
        *counts_at(F.lit(threshold)),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err * err).alias("mse"),
    )
    r = rates()
    tpr = F.try_divide(F.col("tp").cast("double"), F.col("tp") + F.col("fn"))
    tnr = F.try_divide(F.col("tn").cast("double"), F.col("tn") + F.col("fp"))
    balanced = F.when(tpr.isNull(), tnr).when(tnr.isNull(), tpr).otherwise((tpr + tnr) / 2)
    return a.select(
        *groups,
        F.col("rows").cast("bigint"),
        F.col("positives").cast("bigint"),
        r["accuracy"].alias("accuracy"),
        balanced.alias("balanced_accuracy"),
        r["precision"].alias("precision"),
        r["recall"].alias("recall"),
        r["f1"].alias("f1"),
        "log_loss",
        "mae",
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.col("mse").alias("brier"),
    )


def confusion_matrix(scores: DataFrame, threshold: float = 0.5, groups=GROUP) -> DataFrame:
    a = scored(scores).groupBy(*groups).agg(*counts_at(F.lit(threshold)))
    cells = F.array(
        F.struct(F.lit(0).alias("actual"), F.lit(0).alias("predicted"), F.col("tn").alias("count")),
        F.struct(F.lit(0).alias("actual"), F.lit(1).alias("predicted"), F.col("fp").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(0).alias("predicted"), F.col("fn").alias("count")),
        F.struct(F.lit(1).alias("actual"), F.lit(1).alias("predicted"), F.col("tp").alias("count")),
    )
    return a.select(*groups, F.inline(cells)).select(
        *groups, F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("count").cast("bigint")
    )


def distinct_score_counts(scores: DataFrame, groups=GROUP) -> DataFrame:
    return scored(scores).groupBy(*groups, "prob").agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("pos"),
        F.count(F.when(F.col("label") != 1, 1)).alias("neg"),
    )


def score_curve(scores: DataFrame, groups=GROUP) -> DataFrame:
    """Running true and false positives at each distinct probability, highest first."""
    counts = distinct_score_counts(scores, groups)
    running = running_totals(counts, groups, "prob", ["pos", "neg"], descending=True)
    return running.withColumnsRenamed({"total_pos": "P", "total_neg": "N"})


def ranking_auc(scores: DataFrame, groups=GROUP) -> DataFrame:
    """ROC-AUC (ties count one half) and average precision per group."""
    c = score_curve(scores, groups)
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    tp0, fp0 = F.col("prev_pos"), F.col("prev_neg")
    a = c.groupBy(*groups).agg(
        F.first("P").alias("P"),
        F.first("N").alias("N"),
        F.sum((fp - fp0) * (tp + tp0) / 2.0).alias("_area"),
        F.sum((tp - tp0) * tp / (tp + fp)).alias("_ap"),
    )
    both = (F.col("P") > 0) & (F.col("N") > 0)
    return a.select(
        *groups,
        F.when(both, F.col("_area") / (F.col("P") * F.col("N"))).alias("roc_auc"),
        F.when(both, F.col("_ap") / F.col("P")).alias("average_precision"),
    )


def roc_pr_points(scores: DataFrame, groups=GROUP) -> DataFrame:
    c = score_curve(scores, groups)
    tp, fp = F.col("cum_pos").cast("double"), F.col("cum_neg").cast("double")
    tpr = F.try_divide(tp, F.col("P"))
    return c.select(
        *groups,
        F.col("prob").alias("threshold"),
        tpr.alias("tpr"),
        F.try_divide(fp, F.col("N")).alias("fpr"),
        F.try_divide(tp, tp + fp).alias("precision"),
        tpr.alias("recall"),
    )


def grid_index(prob: Column) -> Column:
    """Largest k in 10..90 with k/100 <= prob (exact double comparison), else 9."""
    c = F.floor(prob * 100).cast("int")
    k = (
        F.when((c + 1) / F.lit(100.0) <= prob, c + 1)
        .when(c / F.lit(100.0) <= prob, c)
        .otherwise(c - 1)
    )
    return F.when(k < GRID[0], F.lit(GRID[0] - 1)).when(k > GRID[1], F.lit(GRID[1])).otherwise(k)


def threshold_curve(scores: DataFrame, groups=GROUP) -> DataFrame:
    """Counts and rates at thresholds 0.10 .. 0.90 for every group.

    Scores are bucketed by the grid once; each threshold then sums the buckets at or
    above it (a running sum over at most 82 rows per group).
    """
    s = scored(scores)
    per_k = s.groupBy(*groups, grid_index(F.col("prob")).alias("k")).agg(
        F.count(F.when(F.col("label") == 1, 1)).alias("pos"),
        F.count(F.when(F.col("label") != 1, 1)).alias("neg"),
    )
    totals = per_k.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    grid = totals.select(*groups, "P", "N", F.explode(F.sequence(F.lit(GRID[0]), F.lit(GRID[1]))).alias("k"))
    j = grid.join(per_k, [*groups, "k"], "left")
    above = Window.partitionBy(*groups).orderBy(F.col("k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    cum = j.select(
        *groups, "k", "P", "N",
        F.sum(F.coalesce("pos", F.lit(0))).over(above).alias("tp"),
        F.sum(F.coalesce("neg", F.lit(0))).over(above).alias("fp"),
    ).withColumn("fn", F.col("P") - F.col("tp")).withColumn("tn", F.col("N") - F.col("fp"))
    r = rates()
    return cum.select(
        *groups,
        (F.col("k") / F.lit(100.0)).alias("threshold"),
        (F.col("tp") + F.col("fp")).cast("bigint").alias("predicted_positive"),
        r["precision"].alias("precision"),
        r["recall"].alias("recall"),
        r["f1"].alias("f1"),
        r["accuracy"].alias("accuracy"),
    )


def best_threshold(curve: DataFrame, split: str = "validation") -> DataFrame:
    """Threshold with the highest F1 per (model, target); the lowest wins ties."""
    v = curve.where(F.col("split") == split)
    pick = F.max_by(
        F.struct("threshold", "f1", "precision", "recall"),
        F.struct(F.col("f1"), -F.col("threshold")),
    )
    return v.groupBy("model", "target").agg(pick.alias("b")).select("model", "target", "b.*")


def min_precision(target: Column) -> Column:
    expr = F.lit(DEFAULT_MIN_PRECISION)
    for t, m in MIN_PRECISION.items():
        expr = F.when(target == t, F.lit(m)).otherwise(expr)
    return expr


def constrained_threshold(curve: DataFrame, split: str = "validation") -> DataFrame:
    """Best-F1 threshold among those meeting the target's minimum precision."""
    v = curve.where(F.col("split") == split)
    ok = F.col("precision") >= min_precision(F.col("target"))
    pick = F.max_by(
        F.struct("threshold", "f1", "precision", "recall", ok.alias("constraint_satisfied")),
        F.struct(ok, F.col("f1"), -F.col("threshold")),
    )
    return v.groupBy("model", "target").agg(pick.alias("b")).select("model", "target", "b.*")


def fixed_threshold(target: Column) -> Column:
    expr = F.lit(None).cast("double")
    for t, th in FIXED_THRESHOLDS.items():
        expr = F.when(target == t, F.lit(th)).otherwise(expr)
    return expr


def threshold_modes(curve: DataFrame, best: DataFrame, constrained: DataFrame) -> DataFrame:
    """Metrics of every group under default, tuned, constrained and fixed thresholds.

    All four thresholds lie on the 0.01 grid, so each is a lookup in the curve.
    """
    groups = curve.select("model", "split", "target").distinct()
    modes = (
        groups.select("model", "split", "target", F.lit("default").alias("mode"), F.lit(0.5).alias("threshold"))
        .unionByName(groups.join(best.select("model", "target", "threshold"), ["model", "target"])
                     .select("model", "split", "target", F.lit("tuned").alias("mode"), "threshold"))
        .unionByName(groups.join(constrained.select("model", "target", "threshold"), ["model", "target"])
                     .select("model", "split", "target", F.lit("constrained").alias("mode"), "threshold"))
        .unionByName(groups.select("model", "split", "target", F.lit("fixed").alias("mode"),
                                   fixed_threshold(F.col("target")).alias("threshold"))
                     .where(F.col("threshold").isNotNull()))
    )
    k = F.round(F.col("threshold") * 100).cast("int")
    c = curve.select("model", "split", "target", F.round(F.col("threshold") * 100).cast("int").alias("_k"),
                     "accuracy", "precision", "recall", "f1")
    return modes.withColumn("_k", k).join(c, ["model", "split", "target", "_k"]).select(
        "model", "split", "target", "mode", "threshold", "accuracy", "precision", "recall", "f1"
    )


def prediction_outcomes(scores: DataFrame) -> DataFrame:
    th = fixed_threshold(F.col("target"))
    s = scored(scores).withColumn("threshold", th).where(F.col("threshold").isNotNull())
    pred = flag(F.col("prob") >= F.col("threshold"))
    s = s.withColumn("predicted", pred)
    outcome = (
        F.when((F.col("label") == 1) & (F.col("predicted") == 1), "TP")
        .when((F.col("label") == 0) & (F.col("predicted") == 0), "TN")
        .when((F.col("label") == 0) & (F.col("predicted") == 1), "FP")
        .when((F.col("label") == 1) & (F.col("predicted") == 0), "FN")
    )
    return s.select("model", "split", "target", "id_odsp", "label", "prob", "threshold", "predicted",
                    outcome.alias("outcome"))


def outcome_pivot(outcomes: DataFrame) -> DataFrame:
    o = F.col("outcome")
    return outcomes.groupBy("model", "split", "target").agg(
        *[F.count(F.when(o == name.upper(), 1)).cast("bigint").alias(name) for name in ("tp", "tn", "fp", "fn")]
    )


def top_errors(outcomes: DataFrame, k: int = 20, split: str = "test") -> DataFrame:
    """The k most confident false positives and k least confident false negatives.

    ``row_number() <= k`` lets Spark keep only k rows per group before the shuffle.
    """
    t = outcomes.where((F.col("split") == split) & F.col("outcome").isin("FP", "FN"))
    order = F.when(F.col("outcome") == "FP", -F.col("prob")).otherwise(F.col("prob"))
    w = Window.partitionBy("model", "target", "outcome").orderBy(order, F.col("id_odsp"))
    ranked = t.select("model", "target", "outcome", F.row_number().over(w).alias("rank"), "id_odsp", "prob", "label")
    return ranked.where(F.col("rank") <= k).select(
        "model", "target", "outcome", F.col("rank").cast("int"), "id_odsp", "prob", "label"
    )


def top_decile_lift(scores: DataFrame, groups=GROUP) -> DataFrame:
    s = scored(scores)
    cut = exact_quantiles(s, groups, "prob", [0.9]).select(*groups, F.col("value").alias("cutoff"))
    j = s.join(cut, list(groups))
    top = F.col("prob") >= F.col("cutoff")
    a = j.groupBy(*groups).agg(
        F.first("cutoff").alias("cutoff"),
        F.count(F.when(top, 1)).cast("bigint").alias("top_rows"),
        F.avg(F.when(top, F.col("label").cast("double"))).alias("top_rate"),
        F.avg(F.col("label").cast("double")).alias("base_rate"),
    )
    return a.select(*groups, "cutoff", "top_rows", "top_rate", "base_rate",
                    F.try_divide(F.col("top_rate"), F.when(F.col("base_rate") != 0, F.col("base_rate"))).alias("lift"))


def reliability_bins(scores: DataFrame, bins: int = 10, groups=GROUP) -> DataFrame:
    """Mean probability, event rate and size in quantile bins of the probability."""
    s = scored(scores)
    qs = [i / bins for i in range(bins + 1)]
    q = exact_quantiles(s, groups, "prob", qs)
    edges = q.groupBy(*groups).agg(F.array_sort(F.collect_set("value")).alias("_edges"))
    j = s.join(edges, list(groups)).where(F.size("_edges") >= 2)
    p = F.col("prob")
    j = j.withColumn("_b", F.greatest(F.size(F.filter("_edges", lambda e: e < p)), F.lit(1)))
    a = j.groupBy(*groups, "_b").agg(
        F.first(F.element_at("_edges", F.col("_b"))).alias("low"),
        F.first(F.element_at("_edges", F.col("_b") + 1)).alias("high"),
        F.avg("prob").alias("mean_prob"),
        F.avg(F.col("label").cast("double")).alias("event_rate"),
        F.count("*").cast("bigint").alias("size"),
    )
    w = Window.partitionBy(*groups).orderBy("_b")
    return a.select(*groups, F.dense_rank().over(w).cast("int").alias("bin"), "low", "high", "mean_prob",
                    "event_rate", "size")


def metric_deltas(binary: DataFrame, ranking: DataFrame, baseline: str = "seq_all_features",
                  split: str = "test") -> DataFrame:
    metrics = ["accuracy", "precision", "recall", "f1", "log_loss", "brier", "roc_auc", "average_precision"]
    m = binary.where(F.col("split") == split).join(ranking, GROUP, "full")
    pairs = ", ".join(f"'{c}', cast({c} as double)" for c in metrics)
    long = m.select("model", "target", F.expr(f"stack({len(metrics)}, {pairs}) as (metric, value)"))
    base = long.where(F.col("model") == baseline).select("target", "metric", F.col("value").alias("baseline_value"))
    other = long.where(F.col("model") != baseline)
    j = other.join(base, ["target", "metric"], "left")
    return j.select("model", "target", "metric", "value", "baseline_value",
                    (F.col("value") - F.col("baseline_value")).alias("delta"))


def segment_metrics(outcomes: DataFrame, segments: DataFrame, segment_col: str = "segment",
                    default: str | None = None) -> DataFrame:
    """Counts and rates per (model, target, segment) of tagged predictions."""
    j = outcomes.join(segments.select("id_odsp", segment_col), "id_odsp", "left")
    if default is not None:
        j = j.withColumn(segment_col, F.coalesce(F.col(segment_col), F.lit(default)))
    o = F.col("outcome")
    a = j.groupBy("model", "target", F.col(segment_col).alias("segment")).agg(
        F.count("*").cast("bigint").alias("rows"),
        *[F.count(F.when(o == n.upper(), 1)).cast("bigint").alias(n) for n in ("tp", "tn", "fp", "fn")],
    )
    r = rates()
    return a.select("model", "target", "segment", "rows", r["accuracy"].alias("accuracy"),
                    r["precision"].alias("precision"), r["recall"].alias("recall"), r["f1"].alias("f1"),
                    "tp", "tn", "fp", "fn")


def model_leaderboard(ranking: DataFrame) -> DataFrame:
    w = Window.partitionBy("target").orderBy(
        F.col("average_precision").desc_nulls_last(), F.col("roc_auc").desc_nulls_last(), F.col("model").asc()
    )
    return ranking.select("target", "model", F.row_number().over(w).cast("int").alias("rank"),
                          "average_precision", "roc_auc")


def overfitting_report(history: DataFrame) -> DataFrame:
    a = history.groupBy("run").agg(
        F.count("*").cast("bigint").alias("epochs"),
        F.min_by(F.struct("epoch", "val_loss"), F.struct("val_loss", "epoch")).alias("_best"),
        F.max_by(F.struct("loss", "val_loss"), F.col("epoch")).alias("_last"),
    )
    return a.select(
        "run", "epochs", F.col("_best.epoch").cast("int").alias("best_epoch"),
        F.col("_best.val_loss").alias("best_val_loss"),
        F.col("_last.loss").alias("final_loss"), F.col("_last.val_loss").alias("final_val_loss"),
        (F.col("_last.val_loss") - F.col("_last.loss")).alias("final_gap"),
    )


def experiment_comparison(scores: DataFrame, runs: DataFrame, history: DataFrame, baseline: str = "seq_all_features") -> DataFrame:
    """Test metrics of each model beside the loss summary of the run it was trained in.

    The baseline is what the others are compared with, so its run is named but not summarised.
    Models without a registered run, and runs without a stored history, keep their metrics.
    """
    groups = ["model", "target"]
    test = scored(scores).where(F.col("split") == "test")
    metrics = binary_metrics(test, groups=groups).join(ranking_auc(test, groups), groups)
    losses = overfitting_report(history).select(
        F.col("run").alias("_run"), "best_epoch", F.col("final_loss").alias("final_train_loss"), "final_val_loss", F.col("final_gap").alias("overfitting_gap")
    )
    found = metrics.join(runs.select("model", "run", "feature_count"), "model", "left")
    found = found.join(losses, (F.col("run") == F.col("_run")) & (F.col("model") != baseline), "left")
    return found.select(
        "model", "run", "feature_count", "target", "accuracy", "precision", "recall", "f1", "roc_auc", F.col("average_precision").alias("pr_auc"),
        "mae", "mse", "best_epoch", "final_train_loss", "final_val_loss", "overfitting_gap",
    )


CALIBRATED = ["brier", "log_loss", "roc_auc", "pr_auc", "accuracy", "precision", "recall", "f1"]


def calibration_methods(scores: DataFrame, platt: DataFrame, isotonic: DataFrame) -> DataFrame:
    """Test predictions in long form, one row for each method: raw, platt and isotonic."""
    key = ["model", "target", "id_odsp"]
    test = scored(scores).where((F.col("split") == "test") & F.col("target").isin(*FIXED_THRESHOLDS))
    by_hand = [calibration.apply_platt(test, platt).withColumn("method", F.lit("platt")), calibration.apply_isotonic(test, isotonic).withColumn("method", F.lit("isotonic"))]
    both = by_hand[0].unionByName(by_hand[1]).select(*key, "method", F.col("calibrated").alias("prob"))
    both = both.join(test.select(*key, "label"), key)
    return test.select(*key, F.lit("raw").alias("method"), "prob", "label").unionByName(both)


def calibration_report(predictions: DataFrame) -> DataFrame:
    """Metrics of each (model, target, method) at the fixed threshold of its target.

    For ranking, values closer than the ninth decimal are ties, since calibrated values that
    should be equal may differ in their last bits.
    """
    groups = ["model", "target", "method"]
    cut = F.lit(None).cast("double")
    for target, threshold in FIXED_THRESHOLDS.items():
        cut = F.when(F.col("target") == target, F.lit(threshold)).otherwise(cut)
    metrics = binary_metrics(predictions, cut, groups)
    ranking = ranking_auc(predictions.withColumn("prob", F.round("prob", 9)), groups).withColumnRenamed("average_precision", "pr_auc")
    return metrics.join(ranking, groups).select(*groups, "rows", *CALIBRATED)


def calibration_gain(report: DataFrame) -> DataFrame:
    """Each calibrated metric minus the raw one; a fall is a gain for brier and log_loss."""
    raw = report.where(F.col("method") == "raw").select("model", "target", *[F.col(c).alias(f"_{c}") for c in CALIBRATED])
    return report.where(F.col("method") != "raw").join(raw, ["model", "target"]).select(
        "model", "target", "method", *[(F.col(c) - F.col(f"_{c}")).alias(c) for c in CALIBRATED]
    )
