"""Joining events to matches, and the bands of the error analysis, on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sportframe.operators import matches as m
from sportframe.plans.evaluation_jobs import intensity_band, run_error_analysis, run_top_errors

MATCH = "id_odsp string, date date, league string, season bigint, ht string, at string, fthg bigint, ftag bigint"


def _match(key, home=2, away=1):
    return (key, dt.date(2014, 5, 1), "X1", 2014, "A", "B", home, away)


def test_join_keeps_rows_and_counts_matches(spark):
    events = spark.createDataFrame([("a", "a1"), ("a", "a1"), ("b", "b1"), (None, "n1")], "id_odsp string, id_event string")
    out = m.enrich_events(events, spark.createDataFrame([_match("a"), _match("c", None)], MATCH))
    assert m.report_join(events, out) == (4, 2)
    assert sorted((r.id_event, r.final_score) for r in out.collect() if r.final_score) == [("a1", "2-1")] * 2


def test_join_fails_on_repeated_matches(spark):
    events = spark.createDataFrame([("a", "a1")], "id_odsp string, id_event string")
    twice = spark.createDataFrame([_match("a"), _match("a")], MATCH)
    with pytest.raises(m.DuplicateKeyError):
        m.enrich_events(events, twice)
    with pytest.raises(m.RowCountChangedError):
        m.report_join(events, m.enrich_events(events, twice, check=False))


def test_intensity_is_medium_where_edges_coincide(spark):
    rows = spark.createDataFrame([(1,), (5,), (9,)], "x int")

    def bands(edges):
        return [r[0].split("_")[0] for r in rows.select(intensity_band(F.col("x"), edges)).collect()]

    assert bands((1, 3, 7, 9)) == ["low", "medium", "high"]
    for edges in ((1, 1, 7, 9), (1, 3, 9, 9), (1, 5, 5, 9), (None,) * 4):
        assert bands(edges) == ["medium"] * 3


def test_error_analysis_ends_with_the_worst_cases(spark, sf_tiny):
    rows = run_error_analysis(spark, sf_tiny).collect()
    worst = {(r.model, r.target, r.segment, r["rank"], r.id_odsp) for r in rows if r.family == "worst_cases"}
    assert worst == {(r.model, r.target, r.outcome, r["rank"], r.id_odsp) for r in run_top_errors(spark, sf_tiny).collect()}
    assert len({r.family for r in rows}) == 6
