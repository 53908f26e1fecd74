"""Every job that has reference SQL returns exactly the rows that SQL returns."""

import pytest

from sportframe.plans import oracles
from sportframe.plans.catalog import JOBS
from tests.helpers import assert_same_rows, duck

FIXED_SPLIT = {"temporal_split", "split_membership", "class_weights"}  # need more matches: see test_splits.py
NAMES = sorted(n for n in oracles.available() if n in JOBS and n not in FIXED_SPLIT)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf_small, name):
    con = duck(sf_small)
    assert_same_rows(JOBS[name](spark, sf_small), con, oracles.get(name))


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    con = duck(odd_dir)
    assert_same_rows(JOBS[name](spark, odd_dir), con, oracles.get(name))
