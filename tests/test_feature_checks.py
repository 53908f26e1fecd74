"""Feature checks and sliding sequences against brute force on small built rows."""

import datetime as dt
import math
import os

import pandas as pd
import pytest


def _team_rows(spark):
    d = dt.date
    rows = [
        # (match, is_home, team, date, gf, ga, points, clean_sheet, scored, second_half_goals)
        ("m1", 1, "A", d(2015, 1, 1), 2, 0, 3, 1, 1, 1),
        ("m1", 0, "B", d(2015, 1, 1), 0, 2, 0, 0, 0, 0),
        ("m2", 1, "A", d(2015, 1, 1), 1, 1, 1, 0, 1, 0),  # same day as m1: no shared history
        ("m2", 0, "C", d(2015, 1, 1), 1, 1, 1, 0, 1, 1),
        ("m3", 1, "B", d(2015, 1, 8), 0, 3, 0, 0, 0, 0),
        ("m3", 0, "A", d(2015, 1, 8), 3, 0, 3, 1, 1, 2),
        ("m4", 1, "C", None, 1, 0, 3, 1, 1, 0),  # no date: left out of the form
        ("m4", 0, "A", None, 0, 1, 0, 0, 0, 0),
    ]
    return spark.createDataFrame(
        rows, "id_odsp string, is_home int, team string, date date, goals_for bigint, goals_against bigint, "
              "points int, clean_sheet int, scored int, second_half_goals bigint")


def _minutes(spark):
    rows = []
    for m, n in (("a", 12), ("b", 4)):
        for t in range(1, n + 1):
            rows.append((m, t, (t * 7 + len(m)) % 3))
    return spark.createDataFrame(rows, "id_odsp string, time int, x int")


def test_file_inventory_matches_listing(spark):
    from sportframe.sources.tables import file_inventory

    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    base = os.path.join(root, "sf0.01")
    names = ["match_info", "plays", "no_such_table"]
    got = {r.table: (r.files, r.bytes, r.total_mib) for r in file_inventory(spark, base, names).collect()}
    for n in names[:2]:
        path = os.path.join(base, f"{n}.parquet")
        if os.path.isdir(path):
            sizes = [os.path.getsize(os.path.join(d, f)) for d, _, fs in os.walk(path) for f in fs if f.endswith(".parquet")]
        else:
            sizes = [os.path.getsize(path)]
        assert got[n] == (len(sizes), sum(sizes), round(sum(sizes) / 2**20, 2))
    assert got["no_such_table"] == (0, 0, 0.0)
