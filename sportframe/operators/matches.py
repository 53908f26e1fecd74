"""Match-level operators joining the event log to the match table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "id_odsp"
LOG = logging.getLogger(__name__)


class DuplicateKeyError(ValueError):
    """The dimension table holds a key more than once."""


class RowCountChangedError(ValueError):
    """A many-to-one join changed the number of rows."""


def assert_unique_key(df: DataFrame, key: str = KEY, what: str = "match_info") -> None:
    """Fail when ``key`` repeats; a one-row probe, so it stops at the first repeat."""
    dup = df.groupBy(key).agg(F.count("*").alias("_n")).where(F.col("_n") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"{what} holds {key} {dup[0][key]!r} more than once")


def final_score(home="fthg", away="ftag"):
    return F.when(
        F.col(home).isNotNull() & F.col(away).isNotNull(),
        F.concat_ws("-", F.col(home).cast("string"), F.col(away).cast("string")),
    )


def enrich_events(events: DataFrame, matches: DataFrame, check: bool = True) -> DataFrame:
    """Many-to-one left join of every event row to its match, with a final-score string.

    With ``check`` the match table's key must be unique and the join must keep the event
    row count; how many rows found their match is logged.
    """
    if check:
        assert_unique_key(matches)
    m = matches.select(KEY, "date", "league", "season", "ht", "at", "fthg", "ftag",
                       final_score().alias("final_score"), F.lit(True).alias("_matched"))
    joined = events.join(m, KEY, "left")
    if check:
        report_join(events, joined)
    return joined


def report_join(events: DataFrame, joined: DataFrame) -> tuple[int, int]:
    """Log and return (rows, rows with a match) of ``joined``; fail if there are not as many as events."""
    before = events.count()
    rows, matched = joined.agg(F.count("*"), F.count("_matched")).first()
    if rows != before:
        raise RowCountChangedError(f"{before} event rows became {rows} when joined to their matches")
    LOG.info("%d of %d event rows have a match (%.1f %%)", matched, rows, 100 * matched / max(rows, 1))
    return rows, matched


def match_summary(matches: DataFrame, events: DataFrame) -> DataFrame:
    """One row per match with its metadata and event row counts."""
    per = events.groupBy(KEY).agg(
        F.count("*").alias("event_rows"), F.count_distinct("id_event").alias("distinct_events")
    )
    j = matches.join(per, KEY, "left")
    return j.select(
        KEY, "date", "league", "season", "ht", "at", "fthg", "ftag",
        F.coalesce("event_rows", F.lit(0)).cast("bigint").alias("event_rows"),
        F.coalesce("distinct_events", F.lit(0)).cast("bigint").alias("distinct_events"),
    )


def goal_reconciliation(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Goals of each match by the event log beside its full-time result, and whether they agree.

    Labels come from the events and team form from the results, so a match where they differ
    teaches a model two different stories. Repeated event rows count once.
    """
    goal = lambda side: F.count(F.when(F.col("side") == side, 1))
    goals = events.where("is_goal = 1 and side in (1, 2)").dropDuplicates()  # whole rows move for the few goals only
    goals = goals.groupBy("id_odsp").agg(goal(1).alias("event_home_goals"), goal(2).alias("event_away_goals"))
    logged = events.groupBy("id_odsp").agg(F.lit(True).alias("_logged")).join(goals, "id_odsp", "left")
    results = matches.select("id_odsp", F.lit(True).alias("_known"), F.col("fthg").alias("result_home_goals"), F.col("ftag").alias("result_away_goals"))
    home, away = F.col("result_home_goals"), F.col("result_away_goals")
    status = (
        F.when(F.col("_known").isNull(), "unknown_match")
        .when(F.col("_logged").isNull(), "no_events")
        .when(home.isNull() | away.isNull(), "no_result")
        .when((home == F.col("event_home_goals")) & (away == F.col("event_away_goals")), "agree")
        .otherwise("differ")
    )
    both = logged.join(results, "id_odsp", "full").fillna(0, ["event_home_goals", "event_away_goals"])
    return both.select("id_odsp", "event_home_goals", "event_away_goals", "result_home_goals", "result_away_goals", status.alias("status"))
