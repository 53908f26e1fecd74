"""The fixed-size match split on a table that is large enough, and its refusal of others."""

import datetime as dt

import pytest

from sportframe.operators.splits import TooFewMatchesError
from sportframe.plans import oracles
from sportframe.plans.catalog import JOBS
from tests.helpers import assert_same_rows, duck

NAMES = ["temporal_split", "split_membership", "class_weights"]


@pytest.fixture(scope="module")
def many_matches(spark, sf_tiny, tmp_path_factory):
    """9,100 matches made up for the test, with one or two events each and some without a date."""
    base = str(tmp_path_factory.mktemp("matches"))
    matches = spark.read.parquet(f"{sf_tiny}/match_info.parquet")
    events = spark.read.parquet(f"{sf_tiny}/match_events.parquet")
    day = dt.date(2012, 1, 1)
    info = [(f"m{i * 7919 % 9100:05d}", None if i % 500 == 0 else day + dt.timedelta(days=i // 6)) for i in range(9100)]
    rows = [(f"m{i % 9100:05d}", i, 30 + i % 50, 1 + i % 2, int(i % 7 == 0)) for i in range(12_000)]
    spark.createDataFrame(info, "id_odsp string, date date").unionByName(
        matches.where("false"), allowMissingColumns=True
    ).select(matches.columns).coalesce(1).write.parquet(f"{base}/i")
    spark.createDataFrame(rows, "id_odsp string, sort_order long, time long, side int, is_goal int").unionByName(
        events.where("false"), allowMissingColumns=True
    ).select(events.columns).coalesce(1).write.parquet(f"{base}/e")
    import glob
    import shutil

    for part, name in (("i", "match_info"), ("e", "match_events")):
        shutil.copy(glob.glob(f"{base}/{part}/*.parquet")[0], f"{base}/{name}.parquet")
    return base


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, many_matches, name):
    assert_same_rows(JOBS[name](spark, many_matches), duck(many_matches), oracles.get(name))


@pytest.mark.parametrize("name", NAMES)
def test_too_few_matches_fail(spark, sf_tiny, name):
    with pytest.raises(TooFewMatchesError):
        JOBS[name](spark, sf_tiny)
