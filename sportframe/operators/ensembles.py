"""One forecast per match and target from those of several models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportframe.operators import evaluation, models

KEY = ["target", "id_odsp"]


def _wide(scores: DataFrame, names: list[str], scaler: dict) -> DataFrame:
    """A scaled column for each model; a missing forecast counts as the model's mean."""
    columns = [F.max(F.when(F.col("model") == n, F.col("prob"))).alias(f"m{i}") for i, n in enumerate(names)]
    wide = scores.groupBy(*KEY).agg(F.max("label").cast("double").alias("label"), *columns)
    scaled = [F.coalesce((F.col(f"m{i}") - scaler[n][0]) / scaler[n][1], F.lit(0.0)) for i, n in enumerate(names)]
    from pyspark.ml.functions import array_to_vector

    return wide.select(*KEY, "label", array_to_vector(F.array(*scaled)).alias("features"))


def fit_ensembles(validation: DataFrame) -> tuple[dict, dict[str, DataFrame]]:
    """(logistic model of each target, tables ``ensemble_models`` and ``ensemble_scaler``).

    A target takes the models whose ROC-AUC on validation rows is above one half. Targets
    without such a model have no ensemble.
    """
    from pyspark.ml.classification import LogisticRegression

    spark = validation.sparkSession
    good = evaluation.ranking_auc(validation, ["target", "model"]).where("roc_auc > 0.5").select("target", "model")
    stats = validation.join(good, ["target", "model"]).groupBy("target", "model").agg(F.avg("prob").alias("centre"), F.stddev_pop("prob").alias("scale"))
    chosen: dict[str, dict] = {}
    for r in stats.orderBy("target", "model").collect():  # a row for each model and target
        chosen.setdefault(r["target"], {})[r["model"]] = (r["centre"], r["scale"] or 1.0)
    fitted = {}
    for target, scaler in chosen.items():
        rows = _wide(validation.where(F.col("target") == target), list(scaler), scaler)
        fitted[f"ensemble_{target}"] = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01).fit(rows)
    names = [(t, i, n) for t, scaler in chosen.items() for i, n in enumerate(scaler)]
    parts = [models.scaler_table(spark, scaler, "zscore").withColumn("target", F.lit(t)) for t, scaler in chosen.items()]
    empty = models.scaler_table(spark, {}, "zscore").withColumn("target", F.lit(""))
    for part in parts:
        empty = empty.unionByName(part)
    return fitted, {"ensemble_models": spark.createDataFrame(names, "target string, position int, model string"), "ensemble_scaler": empty}


def apply_ensembles(scores: DataFrame, state: dict) -> DataFrame:
    """``target, id_odsp, ensemble`` by the stored models."""
    from pyspark.ml.functions import vector_to_array

    names: dict[str, list[str]] = {}
    for r in state["ensemble_models"].orderBy("target", "position").collect():
        names.setdefault(r["target"], []).append(r["model"])
    out = scores.select(*KEY, F.lit(None).cast("double").alias("ensemble")).limit(0)
    for target, chosen in names.items():
        scaler = models.scaler_from_table(state["ensemble_scaler"].where(F.col("target") == target))
        scored = state[f"ensemble_{target}"].transform(_wide(scores.where(F.col("target") == target), chosen, scaler))
        out = out.unionByName(scored.select(*KEY, F.get(vector_to_array("probability"), 1).alias("ensemble")))
    return out
