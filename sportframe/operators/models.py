"""Training sets and MLlib models: scalers, sequences, shot quality and forecasts.

Everything learned from data has a fit step that returns a small parameter table or an
MLlib model and an apply step, so test rows never reach a fit. Scalers are written as
Column expressions (MLlib's scalers use the sample deviation and map constants to 0.5).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "id_odsp"
TARGETS = ("home_scores_next_half", "away_scores_next_half")


def _batch_moments(x: np.ndarray, y: np.ndarray, both: np.ndarray) -> np.ndarray:
    """Count, means, squared deviations and their product for each column of ``x`` with ``y``.

    Values are taken from the first one that counts, so a constant column deviates by exactly 0.
    """
    n, first = both.sum(0), both.argmax(0)
    x0, y0 = x[first, np.arange(x.shape[1])], y[first]
    dx, dy = np.where(both, x - x0, 0.0), np.where(both, y[:, None] - y0, 0.0)
    mx, my = dx.sum(0) / np.maximum(n, 1), dy.sum(0) / np.maximum(n, 1)
    dx, dy = np.where(both, dx - mx, 0.0), np.where(both, dy - my, 0.0)
    return np.stack([n, x0 + mx, y0 + my, (dx * dx).sum(0), (dy * dy).sum(0), (dx * dy).sum(0)])


MOMENTS = ("n", "mx", "my", "xx", "yy", "xy")


def moments(df: DataFrame, features: Sequence[str], targets: Sequence[str] = ()) -> DataFrame:
    """Per feature and target, over rows that have both: ``n``, means, and sums of squared deviations.

    Without targets there is one row per feature, with a null target. A plain aggregate of some
    hundred columns spends most of its time on its buffers; here each batch of rows is summed as a
    matrix, and Spark merges the sums.
    """
    features, targets = list(features), list(targets)

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            valid = np.stack([c.is_valid().to_numpy(zero_copy_only=False) for c in batch.columns], axis=1)
            values = np.where(valid, np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns], axis=1), 0.0)
            x, own = values[:, : len(features)], valid[:, : len(features)]
            for i, target in enumerate(targets or [None]):
                at = len(features) + i
                y = values[:, at] if targets else np.zeros(len(x))
                found = _batch_moments(x, y, own & valid[:, at : at + 1] if targets else own)
                names = [pa.array(features), pa.array([target] * len(features), pa.string())]
                yield pa.RecordBatch.from_arrays([*names, *map(pa.array, found)], ["feature", "target", *MOMENTS])

    rows = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate([*features, *targets])])
    parts = rows.mapInArrow(summed, "feature string, target string, " + ", ".join(f"{m} double" for m in MOMENTS)).where("n > 0")
    w = Window.partitionBy("feature", "target")
    parts = parts.select("*", F.min("mx").over(w).alias("x0"), F.min("my").over(w).alias("y0"), F.sum("n").over(w).alias("all"))
    parts = parts.select("*", *[(F.col(f"{v}0") + F.sum(F.col("n") * (F.col(f"m{v}") - F.col(f"{v}0"))).over(w) / F.col("all")).alias(v) for v in "xy"])
    off = {v: F.col(f"m{v}") - F.col(v) for v in "xy"}
    return parts.groupBy("feature", "target").agg(
        F.sum("n").alias("n"), F.first("x").alias("mx"), F.first("y").alias("my"),
        *[F.sum(F.col(a + b) + F.col("n") * off[a] * off[b]).alias(a + b) for a, b in ("xx", "yy", "xy")])


def fit_standard_scaler(train: DataFrame, features: Sequence[str]) -> dict:
    """Mean and population std per feature (a zero std divides by 1)."""
    found = {r["feature"]: (r["mx"], r["s"] or 1.0) for r in moments(train, features).select("feature", "mx", F.sqrt(F.col("xx") / F.col("n")).alias("s")).collect()}
    return {c: found.get(c, (0.0, 1.0)) for c in features}


def fit_minmax_scaler(train: DataFrame, features: Sequence[str]) -> dict:
    """Min and range per feature (a zero range divides by 1); unclipped when applied."""
    aggs = []
    for c in features:
        aggs += [F.min(c).alias(f"lo_{c}"), F.max(c).alias(f"hi_{c}")]
    r = train.agg(*aggs).first().asDict()
    out = {}
    for c in features:
        lo, hi = r[f"lo_{c}"], r[f"hi_{c}"]
        lo = float(lo) if lo is not None else 0.0
        rng = float(hi) - lo if hi is not None else 0.0
        out[c] = (lo, rng if rng else 1.0)
    return out


def apply_scaler(df: DataFrame, params: dict) -> DataFrame:
    """(x - centre) / scale for every fitted column; other columns pass through."""
    return df.select(*[
        ((F.col(c).cast("double") - F.lit(params[c][0])) / F.lit(params[c][1])).alias(c) if c in params else F.col(c)
        for c in df.columns
    ])


def scaler_table(spark, params: dict, kind: str) -> DataFrame:
    return spark.createDataFrame([(kind, c, float(a), float(b)) for c, (a, b) in params.items()],
                                 "kind string, feature string, centre double, scale double")


def scaler_from_table(table: DataFrame) -> dict:
    return {r["feature"]: (r["centre"], r["scale"]) for r in table.collect()}


def pack_sequences(df: DataFrame, features: Sequence[str], steps: int = 45, order: str = "time",
                   labels: Sequence[str] = TARGETS) -> DataFrame:
    """One row per match: the ordered (steps x features) sequence as array<array<float>>.

    Each match contributes at most ``steps`` rows, so the collect per match is bounded.
    """
    vec = F.array(*[F.col(c).cast("float") for c in features])
    per = df.groupBy(KEY).agg(
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("t"), vec.alias("v")))).alias("_s"),
        F.count("*").cast("int").alias("steps"), F.max(order).alias("max_time"),
        *[F.first(c).alias(c) for c in labels],
        *([F.first("split").alias("split")] if "split" in df.columns else []),
    )
    return per.select(
        KEY, *(["split"] if "split" in df.columns else []),
        F.transform("_s", lambda x: x["v"]).alias("sequence"),
        "steps", "max_time",
        *labels,
    )


UNITS = 64
#: Sequences that are read at a time: one of 45 steps has some ten thousand values.
SEQUENCE_ROWS = 128
#: Options for writing sequences. Readers hold up to thousands of rows, but never more than a row group.
SEQUENCE_FILES = {"parquet.block.row.count.limit": str(SEQUENCE_ROWS)}


def sequence_states(steps: np.ndarray, seed: int = 17) -> np.ndarray:
    """What a fixed random recurrent layer holds after (rows x steps x features) sequences, and on average.

    The layer forgets slowly, so its last state depends on what came early or late and on what
    came before what. Only the model that reads the states is trained.
    """
    rng = np.random.default_rng(seed)
    size = steps.shape[2]
    into = rng.normal(0, 1 / np.sqrt(size), (size, UNITS))
    between, _ = np.linalg.qr(rng.normal(size=(UNITS, UNITS)))
    state, total = np.zeros((len(steps), UNITS)), np.zeros((len(steps), UNITS))
    for t in range(steps.shape[1]):
        state = np.tanh(steps[:, t] @ into + 0.95 * state @ between)
        total += state
    return np.concatenate([state, total / max(1, steps.shape[1])], axis=1)


def sequence_features(sequences: DataFrame, columns: Sequence[int] | None = None, last_k: int = 10) -> DataFrame:
    """Add ``features``: last step, means of all and of the last steps, and recurrent states.

    ``columns`` picks features of a step by position; the default takes all. Tasks take the
    sequences step by step, since a batch of whole ones would hold thousands of matches. Each has
    one step at least.
    """
    from pyspark.ml.functions import array_to_vector

    keep = [c for c in sequences.columns if c not in ("sequence", "features")]
    ddl = ", ".join([*(f"{c} {sequences.schema[c].dataType.simpleString()}" for c in keep), "features array<double>"])

    def summary(rows: pa.Table) -> pa.RecordBatch:
        first = np.flatnonzero(rows["_at"].to_numpy() == 0)
        length = np.diff(np.append(first, rows.num_rows))
        values = rows["_step"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
        found: list = [None] * len(first)
        for size in np.unique(length):
            at = np.flatnonzero(length == size)
            steps = values[first[at, None] + np.arange(size)].astype(np.float64)
            steps = steps if columns is None else steps[:, :, list(columns)]
            parts = [steps[:, -1], steps.mean(1), steps[:, -last_k:].mean(1), sequence_states(steps)]
            for i, row in zip(at, np.concatenate(parts, axis=1), strict=True):
                found[i] = row
        own = rows.select(keep).take(pa.array(first)).combine_chunks()
        return own.append_column("features", pa.array(found, pa.list_(pa.float64()))).to_batches()[0]

    def summaries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last sequence may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held else rows
            last = np.flatnonzero(held["_at"].to_numpy() == 0)[-1:].sum()
            if last:
                yield summary(held.slice(0, last))
                held = held.slice(last)
        if held:
            yield summary(held)

    steps = sequences.select(*keep, F.posexplode("sequence").alias("_at", "_step"))
    return steps.mapInArrow(summaries, ddl).withColumn("features", array_to_vector("features"))


def fit_forecast(train: DataFrame, label: str, reg: float = 0.01, weight: str | None = None):
    from pyspark.ml.classification import LogisticRegression

    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=0.0,
                            maxIter=25, tol=1e-4, probabilityCol=f"_p_{label}", rawPredictionCol=f"_r_{label}",
                            predictionCol=f"_y_{label}")
    if weight:
        lr.setWeightCol(weight)
    return lr.fit(train.withColumn(label, F.col(label).cast("double")))


def score(model, df: DataFrame, label: str, target_name: str) -> DataFrame:
    from pyspark.ml.functions import vector_to_array

    out = model.transform(df)
    return out.select(KEY, *(["split"] if "split" in df.columns else []), F.lit(target_name).alias("target"),
                      F.col(label).cast("int").alias("label"),
                      F.get(vector_to_array(F.col(f"_p_{label}")), 1).alias("prob"))


SHOT_ATTRIBUTES = ("location", "bodypart", "assist_method", "situation", "fast_break", "shot_place", "shot_outcome")


def shot_quality(events: DataFrame) -> DataFrame:
    """(id_event, id_odsp, xg) of every event row; see ``with_shot_quality``."""
    return with_shot_quality(events.select("id_event", KEY, "event_type", "text", *SHOT_ATTRIBUTES)).select("id_event", KEY, "xg")


def with_shot_quality(events: DataFrame) -> DataFrame:
    """Add ``xg``, the expected-goal score by a class-balanced logistic model on attempts.

    Every row keeps its own score, also where event ids repeat with other attributes.

    Attributes are one-hot encoded with null as its own category. The objective matches
    sum(w * log loss) + ||beta||^2 / 2 with balanced weights w = n / (2 * class count):
    MLlib averages the weighted loss (weights sum to n), so regParam = 1 / n. Non-attempts
    score 0.0; with no attempts or one goal class every score is 0.0.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    from sportframe.functions.exprs import goal_from_text

    x = events.withColumn("_goal", goal_from_text())
    cats = [F.coalesce(F.col(c).cast("string"), F.lit("null")).alias(f"_c_{c}") for c in SHOT_ATTRIBUTES]
    x = x.select("*", *cats)
    attempts = x.where(F.col("event_type") == 1)
    stats = attempts.agg(F.count("*").alias("n"), F.sum("_goal").alias("pos")).first()
    n, pos = stats["n"], stats["pos"] or 0
    if n == 0 or pos == 0 or pos == n:
        return events.withColumn("xg", F.lit(0.0))
    w = F.when(F.col("_goal") == 1, F.lit(n / (2.0 * pos))).otherwise(F.lit(n / (2.0 * (n - pos))))
    train = attempts.withColumn("_w", w).withColumn("_y", F.col("_goal").cast("double"))
    stages = [StringIndexer(inputCol=f"_c_{c}", outputCol=f"_i_{c}", handleInvalid="keep") for c in SHOT_ATTRIBUTES]
    stages.append(OneHotEncoder(inputCols=[f"_i_{c}" for c in SHOT_ATTRIBUTES],
                                outputCols=[f"_o_{c}" for c in SHOT_ATTRIBUTES], dropLast=False))
    stages.append(VectorAssembler(inputCols=[f"_o_{c}" for c in SHOT_ATTRIBUTES], outputCol="_f"))
    stages.append(LogisticRegression(featuresCol="_f", labelCol="_y", weightCol="_w", regParam=1.0 / n,
                                     elasticNetParam=0.0, standardization=False, maxIter=500, tol=1e-10))
    model = Pipeline(stages=stages).fit(train)
    scored = model.transform(attempts).select(*events.columns, F.get(vector_to_array("probability"), 1).alias("xg"))
    others = events.where(~(F.col("event_type") == 1) | F.col("event_type").isNull()).withColumn("xg", F.lit(0.0))
    return scored.unionByName(others)


def target_correlations(df: DataFrame, features: Sequence[str], targets: Sequence[str] = TARGETS,
                        top: int = 30) -> DataFrame:
    """Pearson r of every feature with every target in long form; constants give null.

    All pairs are summed in one pass over the rows; ranks are within target by |r|, ties broken by
    feature name.
    """
    spark = df.sparkSession
    pairs = spark.createDataFrame([(t, f) for t in targets for f in features], "target string, feature string")
    r = F.try_divide("xy", F.sqrt("xx") * F.sqrt("yy"))
    out = pairs.join(moments(df, features, targets).select("target", "feature", r.alias("r")), ["target", "feature"], "left")
    w = Window.partitionBy("target").orderBy(F.abs("r").desc_nulls_last(), F.col("feature"))
    ranked = out.select("target", "feature", "r", F.row_number().over(w).cast("int").alias("rank"))
    return ranked.where(F.col("rank") <= top) if top else ranked


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson r of each pair of different columns as (feature_a, feature_b, r), a before b.

    All cross products are summed in one pass over the rows, as a matrix in each task, so the
    result is bounded by the number of columns. Nulls count as zero, and a pair with a constant
    column has a null r.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    cols = sorted(columns)
    table = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols])
    spread = table.agg(*[(F.max(c) > F.min(c)).alias(c) for c in cols]).first()
    varied = [c for c in cols if spread[c]]
    r = {}
    if len(varied) > 1:
        vectors = VectorAssembler(inputCols=varied, outputCol="_v").transform(table).select("_v")
        matrix = Correlation.corr(vectors, "_v").first()[0].toArray()
        r = {(a, b): float(matrix[i, j]) for i, a in enumerate(varied) for j, b in enumerate(varied)}
    pairs = [(a, b, r.get((a, b))) for i, a in enumerate(cols) for b in cols[i + 1 :]]
    return df.sparkSession.createDataFrame(pairs, "feature_a string, feature_b string, r double")


def forest_importance(train: DataFrame, features: Sequence[str], label: str, trees: int = 160, depth: int = 12,
                      seed: int = 42) -> list[tuple[str, float]]:
    """Balanced random-forest importances (class weights n / (2 * class count))."""
    from pyspark.ml.classification import RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    counts = {r[label]: r["c"] for r in train.groupBy(label).agg(F.count("*").alias("c")).collect()}
    n = sum(counts.values())
    w = F.lit(1.0)
    for k, c in counts.items():
        w = F.when(F.col(label) == k, F.lit(n / (len(counts) * c))).otherwise(w)
    data = VectorAssembler(inputCols=list(features), outputCol="_f", handleInvalid="keep").transform(
        train.withColumn("_w", w).withColumn("_y", F.col(label).cast("double")))
    rf = RandomForestClassifier(featuresCol="_f", labelCol="_y", weightCol="_w", numTrees=trees, maxDepth=depth,
                                seed=seed)
    model = rf.fit(data)
    imp = model.featureImportances.toArray()
    return list(zip(features, [float(v) for v in imp]))


def regression_feature_report(rows: DataFrame, features: Sequence[str], target: str, trees: int = 120,
                              depth: int = 8, seed: int = 42) -> DataFrame:
    """Per feature: regression-forest importance, Pearson r, missing rate and distinct values.

    The missing rate is measured on all rows, before incomplete rows are dropped; the
    correlation, distinct count and forest use complete rows (every feature and the target
    present). Every row is used: nothing is sampled. Features are unpivoted so each
    statistic is one grouped aggregate over (feature, value).
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor

    from sportframe.functions.exprs import safe_corr

    feats = list(features)
    pairs = ", ".join(f"'{c}', cast(`{c}` as double)" for c in feats)
    stack = F.expr(f"stack({len(feats)}, {pairs}) as (feature, value)")
    missing = rows.select(stack).groupBy("feature").agg(
        (1.0 - F.count("value") / F.count("*")).alias("missing_rate"))
    complete = rows.select(*feats, F.col(target).cast("double").alias("_y")).dropna()
    stats = complete.select("_y", stack).groupBy("feature").agg(
        safe_corr("value", "_y").alias("correlation"),
        F.countDistinct("value").alias("distinct_values"),
        F.count("*").alias("complete_rows"),
    )
    n = complete.count()
    if n >= 2:
        data = VectorAssembler(inputCols=feats, outputCol="_f").transform(complete)
        model = RandomForestRegressor(featuresCol="_f", labelCol="_y", numTrees=trees, maxDepth=depth,
                                      featureSubsetStrategy="all", seed=seed).fit(data)
        imp = [float(v) for v in model.featureImportances.toArray()]
    else:
        imp = [None] * len(feats)
    importance = rows.sparkSession.createDataFrame(list(zip(feats, imp)), "feature string, importance double")
    return importance.join(missing, "feature", "left").join(stats, "feature", "left").select(
        "feature", "importance", "correlation", "missing_rate",
        F.coalesce("distinct_values", F.lit(0)).cast("bigint").alias("distinct_values"),
        F.coalesce("complete_rows", F.lit(0)).cast("bigint").alias("complete_rows"),
    )
