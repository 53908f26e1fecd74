"""Stage tables: required columns, fresh folders, atomic versions and idempotent upserts."""

import os
import tempfile

import pytest

from sportframe.plans import stage_jobs
from sportframe.sources.tables import MissingColumnsError


def test_missing_required_column_fails_before_reading(spark, sf_tiny):
    base = tempfile.mkdtemp(prefix="sf-missing-")
    ev = spark.read.parquet(os.path.join(sf_tiny, "match_events.parquet")).drop("is_goal")
    ev.write.parquet(os.path.join(base, "match_events.parquet"))
    spark.read.parquet(os.path.join(sf_tiny, "match_info.parquet")).write.parquet(os.path.join(base, "match_info.parquet"))
    with pytest.raises(MissingColumnsError):
        stage_jobs.run_load_match_events(spark, base)
