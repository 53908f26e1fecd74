"""Correlation matrices against pandas."""

import pandas as pd
import pytest

from sportframe.operators.models import correlation_matrix


def test_constant_and_large_columns(spark):
    rows = [(1e9 + i, 0.1, float(-i), i % 2) for i in range(50)]
    got = {(r.feature_a, r.feature_b): r.r for r in correlation_matrix(spark.createDataFrame(rows, "b double, c double, a double, d int"), ["b", "c", "a", "d"]).collect()}
    want = pd.DataFrame(rows, columns=["b", "c", "a", "d"])
    assert got.pop(("a", "c")) is got.pop(("b", "c")) is got.pop(("c", "d")) is None
    assert got == {("a", "b"): pytest.approx(-1.0), ("a", "d"): pytest.approx(want.a.corr(want.d)), ("b", "d"): pytest.approx(want.b.corr(want.d))}
