"""Feature-table jobs of the staged first-half flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportframe.operators import minute_table as mt
from sportframe.plans import match_jobs
from sportframe.session import cut_lineage
from sportframe.sources.tables import read_table

KEY = "id_odsp"


def _events(spark, base_dir, **kw):
    return read_table(spark, base_dir, "match_events", **kw)


def run_event_code_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.event_code_flags(_events(spark, base_dir))


def run_normalize_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.normalize_events(_events(spark, base_dir, file_order=True))


def run_first_half_minute_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return mt.first_half_minute_table(_events(spark, base_dir), read_table(spark, base_dir, "match_info"))


def first_half_feature_table(spark: SparkSession, base_dir: str, about: DataFrame | None = None, names: list[str] | None = None) -> DataFrame:
    """The 238-feature table with the columns of ``about``, a table by match."""
    form = match_jobs.run_team_form(spark, base_dir)
    return mt.first_half_features(_events(spark, base_dir), read_table(spark, base_dir, "match_info"), form, about, names)


def run_first_half_features(spark: SparkSession, base_dir: str, with_context: bool = True, about: DataFrame | None = None) -> DataFrame:
    """The 238-feature table, plus the 10 context flags (248) when ``with_context``.

    The columns of ``about``, a table by match, come last.
    """
    if with_context:
        flags = context_flag_table(spark, base_dir)
        about = flags if about is None else flags.join(about, KEY, "full")
    return first_half_feature_table(spark, base_dir, about)


def context_flag_table(spark: SparkSession, base_dir: str) -> DataFrame:
    feat = first_half_feature_table(spark, base_dir, names=mt.HALF_TOTALS)
    # One row per match, read by the cut-off fit and by the flags: write it once.
    ctx = cut_lineage(mt.match_context(feat), "match_context")
    train = match_jobs.model_split(spark, base_dir).where(F.col("split") == "train").select(KEY)
    cut = mt.fit_context_cutoffs(ctx, train)
    return mt.context_flags(ctx, cut)


def run_context_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return context_flag_table(spark, base_dir)
