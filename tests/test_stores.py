"""Stored sequences and fitted state reload exactly; scalers use train-only statistics."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sportframe.operators import minute_table as mt
from sportframe.plans import dataset_jobs as dj
from sportframe.plans import evaluation_jobs as ej


def _rows(df, key):
    return {tuple(r[k] for k in key): r for r in df.collect()}


def test_sequence_store_round_trip(spark, sf_tiny):
    stored = _rows(dj.run_sequence_store(spark, sf_tiny), ["id_odsp", "split"])
    built = _rows(dj.run_sequence_dataset(spark, sf_tiny), ["id_odsp", "split"])
    assert stored.keys() == built.keys()
    for k, r in built.items():
        assert stored[k].asDict() == r.asDict()


def test_fitted_state_round_trip(spark, sf_small):
    got = _rows(dj.run_fitted_state_store(spark, sf_small), ["model", "target", "id_odsp"])
    platt = _rows(ej.run_platt_calibration(spark, sf_small), ["model", "target", "id_odsp"])
    iso = _rows(ej.run_isotonic_calibration(spark, sf_small), ["model", "target", "id_odsp"])
    best = {(r.model, r.target): r.threshold for r in ej.run_best_threshold(spark, sf_small).collect()}
    assert got.keys() == platt.keys() == iso.keys()
    for k, r in got.items():
        assert r.platt == pytest.approx(platt[k].calibrated, abs=1e-12)
        assert r.isotonic == pytest.approx(iso[k].calibrated, abs=1e-12)
        assert r.tuned_threshold == pytest.approx(best[(k[0], k[1])])


def test_feature_scaling_uses_train_statistics(spark, sf_tiny):
    raw = dj.feature_stage(spark, sf_tiny)
    feats = mt.feature_columns(raw)
    pdf = raw.select("id_odsp", "split", *[F.col(c).cast("double") for c in feats]).toPandas()
    scaled = dj.run_feature_scaling(spark, sf_tiny).toPandas()
    train = pdf[pdf.split == "train"]
    assert len(scaled) == len(pdf)
    # Scaling is increasing per column, so sorted values of both sides line up row for row.
    for c in feats:
        mean, std = train[c].mean(), train[c].std(ddof=0)
        scale = std if std > 0 else 1.0
        want = np.sort(((pdf[c] - mean) / scale).to_numpy())
        got = np.sort(scaled[c].to_numpy(dtype="float64"))
        assert np.allclose(got, want, atol=1e-9), c
