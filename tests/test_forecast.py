"""The next-half forecast: order of minutes, stored state and scoring without training."""

import glob
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sportframe.operators import evaluation, models
from sportframe.plans import dataset_jobs as dj
from sportframe.sources import fitted

HOME = "home_scores_next_half"


def _ordered(n, seed):
    """Made-up sequences of 45 steps: the label says which of two equal signals came first."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        steps = [[0.0, 0.0, rng.gauss(0, 0.1)] for _ in range(45)]
        a, b = sorted(rng.sample(range(5, 30), 2))
        first = rng.random() < 0.5
        steps[a][0 if first else 1] = steps[b][1 if first else 0] = 3.0
        rows.append((f"m{i}", ("train", "train", "validation", "test")[i % 4], steps, int(first), i % 2))
    return rows


def test_a_signal_that_lies_only_in_the_order_is_found(spark):
    schema = "id_odsp string, split string, sequence array<array<float>>, home_scores_next_half int, away_scores_next_half int"
    data, chosen = dj.train_forecast(spark.createDataFrame(_ordered(1600, 3), schema).repartition(4))
    scores = dj.forecast_scores(data, chosen, "m").where("split = 'test' and target = 'home_goal_2h'")
    assert evaluation.ranking_auc(scores, ["target"]).first().roc_auc > 0.9
    without = models.sequence_features(spark.createDataFrame(_ordered(40, 3), schema), columns=[2]).first()
    assert without.features.size == 3 + 2 * models.UNITS


def test_scoring_uses_the_store_and_trains_nothing(spark, sf_tiny, tmp_path, monkeypatch):
    root = f"{tmp_path}/store"
    metrics = dj.run_next_half_forecast(spark, sf_tiny, root).collect()
    assert {(r.model, r.split) for r in metrics} >= {("recurrent_logistic", "train"), ("recurrent_logistic", "test"), ("recurrent_logistic_isotonic", "test")}
    state = fitted.load_state(spark, root)
    scaler = models.scaler_from_table(state["scaler"])
    assert {r.feature for r in state["features"].collect()} == set(scaler) and len(scaler) == 238
    for name in ("fit_forecast", "fit_standard_scaler"):
        monkeypatch.setattr(models, name, None)
    got = dj.run_score_sequences(spark, "no raw tables needed", root).collect()
    assert got and all(0 <= r.prob <= 1 for r in got)
    tests = dj.stage.read_latest(spark, f"{root}/sequences").where("split = 'test'").count()
    assert len({(r.id_odsp, r.target) for r in got}) == len(got) == 2 * tests


def test_a_stopped_save_leaves_the_last_version(spark, tmp_path):
    root = f"{tmp_path}/state"
    with pytest.raises(fitted.NothingStoredError):
        fitted.load_state(spark, root)
    fitted.save_state(spark, root, {"t": spark.range(3)}, {})

    class Broken:
        def write(self):
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        fitted.save_state(spark, root, {"t": spark.range(9)}, {"m": Broken()})
    assert fitted.load_state(spark, root)["t"].count() == 3


def test_the_ensemble_ranks_better_than_its_models_do_on_average(spark, sf_small):
    got = dj.run_fitted_state_store(spark, sf_small)
    labels = spark.read.parquet(f"{sf_small}/match_scores.parquet").where("split = 'test'").select("model", "target", "id_odsp", "label")
    scored = got.join(labels, ["model", "target", "id_odsp"])
    raw = {tuple(r)[:2]: r.roc_auc for r in evaluation.ranking_auc(scored, ["target", "model"]).collect()}
    one = scored.groupBy("target", "id_odsp").agg(F.max("ensemble").alias("prob"), F.max("label").alias("label"))
    for r in evaluation.ranking_auc(one, ["target"]).collect():
        own = [v for (t, _), v in raw.items() if t == r.target and v is not None]
        assert r.roc_auc >= sum(own) / len(own)


def test_stored_sequences_are_read_a_few_at_a_time(spark, tmp_path):
    """Readers hold a whole row group, and a match has thousands of values."""
    rows = spark.range(1000).selectExpr("id", "array_repeat(array_repeat(float(id), 3), 45) as sequence").coalesce(1)
    path = dj.stage.write_version(rows, f"{tmp_path}/sequences", **models.SEQUENCE_FILES)
    groups = [pq.ParquetFile(f).metadata for f in glob.glob(f"{path}/*.parquet")]
    assert max(g.row_group(i).num_rows for g in groups for i in range(g.num_row_groups)) <= models.SEQUENCE_ROWS
    assert spark.read.parquet(path).where("sequence[44][2] = id").count() == 1000


def test_scaler_and_correlations_skip_nulls_and_know_constants(spark):
    rng = random.Random(5)
    rows = [(1e6 + rng.random(), None if i % 7 == 0 else i * 0.3, 0.1, None, i % 2, None if i % 5 == 0 else i) for i in range(500)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, y int, z int").repartition(7)
    got = models.fit_standard_scaler(df, ["a", "b", "c", "d"])
    for i, name in enumerate("ab"):
        values = [r[i] for r in rows if r[i] is not None]
        assert got[name] == (pytest.approx(np.mean(values)), pytest.approx(np.std(values)))
    assert got["c"] == (0.1, 1.0) and got["d"] == (0.0, 1.0)
    r = {(x.feature, x.target): x.r for x in models.target_correlations(df, ["a", "b", "c", "d"], ["y", "z"], top=0).collect()}
    assert r.pop(("c", "y")) is r.pop(("c", "z")) is r.pop(("d", "y")) is r.pop(("d", "z")) is None
    for (f, t), value in r.items():
        pairs = np.array([(x["abcd".index(f)], x[4 + "yz".index(t)]) for x in rows if None not in (x["abcd".index(f)], x[4 + "yz".index(t)])])
        assert value == pytest.approx(np.corrcoef(pairs.T)[0, 1], abs=1e-9)


def test_tasks_take_sequences_step_by_step(spark):
    """Made-up sequences of 45 or 20 steps; a task gets 100 steps at a time, so most sequences are cut."""
    rng = np.random.default_rng(4)
    rows = [(f"m{i}", rng.normal(size=(20 if i % 3 else 45, 4)).astype(np.float32).tolist()) for i in range(40)]
    sequences = spark.createDataFrame(rows, "id_odsp string, sequence array<array<float>>").coalesce(1)
    found = models.sequence_features(sequences)
    assert "Generate posexplode" in found._jdf.queryExecution().executedPlan().toString()
    most = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "100")
    try:
        got = {r.id_odsp: r.features.toArray() for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", most)
    assert len(got) == len(rows)
    for name, steps in rows:
        x = np.array(steps)
        want = np.concatenate([x[-1], x.mean(0), x[-10:].mean(0), models.sequence_states(x[None])[0]])
        assert np.allclose(got[name], want)
