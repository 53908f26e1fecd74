"""Football minute-level operators over the event log.

All operators take the raw event log (``match_events`` columns) and treat exact repeated
rows once. Sides are 1 (home) and 2 (away); rows of other or null sides add to no side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sportframe.functions.codebooks import BOX_ZONE_CODES
from sportframe.functions.exprs import clip, flag, goal_from_text
from sportframe.operators.timeline import (
    distinct_rows_by_key,
    minute_grid,
    running_max,
    running_sum,
    trailing_sums,
)

KEY = "id_odsp"
SIDES = (("home", 1), ("away", 2))
ROLLING_WIDTHS = (3, 5, 10)


def clean_events(events: DataFrame) -> DataFrame:
    """Events with exact repeats removed and a non-null match key, partitioned by match."""
    return distinct_rows_by_key(events.where(F.col(KEY).isNotNull()), KEY)


def on_side(side: int, predicate: Column) -> Column:
    return flag((F.col("side") == side) & predicate)


def is_attempt() -> Column:
    return F.col("event_type") == 1


def is_key_pass() -> Column:
    return F.col("event_type2") == 12


def is_corner() -> Column:
    return F.col("event_type") == 2


def in_box() -> Column:
    return F.col("location").isin(BOX_ZONE_CODES)


def is_attacking_half() -> Column:
    return F.col("location") == 1


def is_goal() -> Column:
    return F.col("is_goal") == 1


def pressure_event() -> Column:
    """An attempt, shot on target, key pass, corner or an event in the box."""
    return (
        is_attempt()
        | (F.col("shot_outcome") == 1)
        | is_key_pass()
        | is_corner()
        | in_box()
    )


def dense_minute_grid(events: DataFrame, first: int = 1, last: int = 45) -> DataFrame:
    """Every match x minute first..last with event counts per side, zeros filled."""
    ev = clean_events(events)
    return minute_grid(
        ev,
        KEY,
        F.col("time"),
        {
            "events": F.lit(1),
            "home_events": flag(F.col("side") == 1),
            "away_events": flag(F.col("side") == 2),
        },
        first,
        last,
    )


def next_half_labels(events: DataFrame, half: int = 45) -> DataFrame:
    """Goals per side after minute ``half`` and whether each side scores then."""
    ev = clean_events(events)
    late = F.col("time") > half
    out = ev.groupBy(KEY).agg(
        *[
            F.sum(on_side(s, late & is_goal())).cast("bigint").alias(f"second_half_{n}_goals")
            for n, s in SIDES
        ]
    )
    return out.select(
        KEY,
        "second_half_home_goals",
        "second_half_away_goals",
        flag(F.col("second_half_home_goals") > 0).alias("home_scores_next_half"),
        flag(F.col("second_half_away_goals") > 0).alias("away_scores_next_half"),
    )


def _side_minutes(events: DataFrame, measures: dict[str, Column], first=1, last=45) -> DataFrame:
    ev = clean_events(events)
    return minute_grid(ev, KEY, F.col("time"), measures, first, last)


def running_score(events: DataFrame) -> DataFrame:
    """Running first-half score per match and minute with game-state flags."""
    grid = _side_minutes(
        events, {f"{n}_goal": on_side(s, is_goal()) for n, s in SIDES}
    )
    scored = grid.select(
        KEY,
        "minute",
        running_sum(KEY, "minute", "home_goal").cast("bigint").alias("home_score"),
        running_sum(KEY, "minute", "away_goal").cast("bigint").alias("away_score"),
    )
    diff = F.col("home_score") - F.col("away_score")
    return scored.select(
        KEY,
        "minute",
        "home_score",
        "away_score",
        diff.alias("score_diff"),
        flag(diff > 0).alias("home_leading"),
        flag(diff < 0).alias("away_leading"),
        flag(diff == 0).alias("draw"),
    )


def activity(side: int) -> Column:
    """Attack activity of one event: attempt + key pass + corner + box + attacking half."""
    parts = [is_attempt(), is_key_pass(), is_corner(), in_box(), is_attacking_half()]
    total = None
    for p in parts:
        term = on_side(side, p)
        total = term if total is None else total + term
    return total


def attack_activity(events: DataFrame) -> DataFrame:
    grid = _side_minutes(events, {f"{n}_activity": activity(s) for n, s in SIDES})
    rolled = grid.select(
        KEY,
        "minute",
        "home_activity",
        "away_activity",
        (F.col("home_activity") + F.col("away_activity")).alias("total_activity"),
        (F.col("home_activity") - F.col("away_activity")).alias("activity_diff"),
        *trailing_sums(grid, KEY, "minute", ["home_activity", "away_activity"], ROLLING_WIDTHS),
    )
    order = ["home_activity_3", "away_activity_3", "home_activity_5", "away_activity_5",
             "home_activity_10", "away_activity_10"]
    return rolled.select(KEY, "minute", "home_activity", "away_activity", "total_activity",
                         "activity_diff", *order)


def pressure_minutes(events: DataFrame) -> DataFrame:
    """Per match and minute 1..45: 1 when a side has at least one pressure event."""
    grid = _side_minutes(events, {f"{n}_pressure_events": on_side(s, pressure_event())
                                  for n, s in SIDES})
    return grid.select(
        KEY,
        "minute",
        flag(F.col("home_pressure_events") > 0).alias("home_pressure_minute"),
        flag(F.col("away_pressure_events") > 0).alias("away_pressure_minute"),
    )


def pressure_spells(events: DataFrame) -> DataFrame:
    pm = pressure_minutes(events)
    rolled = pm.select(
        KEY,
        "minute",
        *trailing_sums(
            pm,
            KEY,
            "minute",
            ["home_pressure_minute", "away_pressure_minute"],
            ROLLING_WIDTHS,
            name=lambda c, n: f"{c.split('_')[0]}_pressure_{n}",
        ),
    )
    diff5 = F.col("home_pressure_5") - F.col("away_pressure_5")
    return rolled.select(
        KEY,
        "minute",
        "home_pressure_3",
        "away_pressure_3",
        "home_pressure_5",
        "away_pressure_5",
        "home_pressure_10",
        "away_pressure_10",
        diff5.alias("pressure_diff_5"),
        flag(diff5 > 0).alias("home_dominating"),
        flag(diff5 < 0).alias("away_dominating"),
        flag(F.col("home_pressure_5") >= 3).alias("home_strong"),
        flag(F.col("away_pressure_5") >= 3).alias("away_strong"),
    )


def card_pressure(events: DataFrame) -> DataFrame:
    measures = {}
    for n, s in SIDES:
        measures[f"{n}_y"] = on_side(s, F.col("event_type") == 4)
        measures[f"{n}_r"] = on_side(s, F.col("event_type") == 6)
    grid = _side_minutes(events, measures)
    run = grid.select(
        KEY,
        "minute",
        *[running_sum(KEY, "minute", f"{n}_y").cast("bigint").alias(f"{n}_yellow") for n, _ in SIDES],
        *[running_sum(KEY, "minute", f"{n}_r").cast("bigint").alias(f"{n}_red") for n, _ in SIDES],
    )
    hp = F.col("home_yellow") + 2 * F.col("home_red")
    ap = F.col("away_yellow") + 2 * F.col("away_red")
    return run.select(
        KEY,
        "minute",
        "home_yellow",
        "away_yellow",
        "home_red",
        "away_red",
        hp.alias("home_card_pressure"),
        ap.alias("away_card_pressure"),
        (F.col("home_yellow") - F.col("away_yellow")).alias("yellow_diff"),
        (F.col("home_red") - F.col("away_red")).alias("red_diff"),
        (hp - ap).alias("card_pressure_diff"),
    )


def minutes_since_attempt(events: DataFrame, last: int = 90) -> DataFrame:
    """Minutes since each side's latest attempt and key pass on a 1..90 grid."""
    ev = clean_events(events)
    minute = clip("time", 1, last)  # a match whose times are all null still has its grid
    measures = {}
    for n, s in SIDES:
        measures[f"{n}_att"] = on_side(s, is_attempt())
        measures[f"{n}_kp"] = on_side(s, is_key_pass())
    grid = minute_grid(ev, KEY, minute, measures, 1, last)
    cols = []
    for n, _ in SIDES:
        for src, label in (("att", "attempt"), ("kp", "key_pass")):
            latest = running_max(KEY, "minute", F.when(F.col(f"{n}_{src}") > 0, F.col("minute")))
            cols.append(
                (F.col("minute") - F.coalesce(latest, F.lit(0)))
                .cast("bigint")
                .alias(f"{n}_minutes_since_{label}")
            )
    out = grid.select(KEY, "minute", *cols)
    return out.select(
        KEY,
        "minute",
        "home_minutes_since_attempt",
        "away_minutes_since_attempt",
        "home_minutes_since_key_pass",
        "away_minutes_since_key_pass",
    )


def first_half_totals(events: DataFrame) -> DataFrame:
    """Per match: first-half attempts, pressure minutes and goals per side."""
    measures = {}
    for n, s in SIDES:
        measures[f"{n}_attempts"] = on_side(s, is_attempt())
        measures[f"{n}_goals"] = on_side(s, is_goal())
        measures[f"{n}_pressure_events"] = on_side(s, pressure_event())
    grid = _side_minutes(events, measures)
    tot = grid.groupBy(KEY).agg(
        F.sum("home_attempts").cast("bigint").alias("home_attempts"),
        F.sum("away_attempts").cast("bigint").alias("away_attempts"),
        F.sum(flag(F.col("home_pressure_events") > 0)).cast("bigint").alias("home_pressure_minutes"),
        F.sum(flag(F.col("away_pressure_events") > 0)).cast("bigint").alias("away_pressure_minutes"),
        F.sum("home_goals").cast("bigint").alias("home_goals"),
        F.sum("away_goals").cast("bigint").alias("away_goals"),
    )
    return tot.select(
        KEY,
        "home_attempts",
        "away_attempts",
        "home_pressure_minutes",
        "away_pressure_minutes",
        "home_goals",
        "away_goals",
        (F.col("home_attempts") - F.col("away_attempts")).alias("attempts_diff"),
        (F.col("home_pressure_minutes") - F.col("away_pressure_minutes")).alias("pressure_minutes_diff"),
        (F.col("home_goals") - F.col("away_goals")).alias("goals_diff"),
    )


def time_encodings(events: DataFrame, last: int = 45) -> DataFrame:
    """Cyclic and phase encodings of each first-half grid minute of every match."""
    from sportframe.functions.exprs import time_encodings as enc

    matches = events.select(KEY).where(F.col(KEY).isNotNull()).distinct()
    grid = matches.select(KEY, F.explode(F.sequence(F.lit(1), F.lit(last))).alias("m"))
    grid = grid.select(KEY, F.col("m").cast("int").alias("minute"))
    return grid.select(KEY, "minute", *enc("minute"))


def first_half_goals_from_text(events: DataFrame, last: int = 45) -> DataFrame:
    """First-half goals per match and side read from commentary (attempt + goal phrase)."""
    ev = clean_events(events)
    in_half = F.col("time").between(1, last)
    g = goal_from_text()
    return ev.groupBy(KEY).agg(
        F.sum(F.when((F.col("side") == 1) & in_half, g).otherwise(0)).cast("bigint").alias("home_goals"),
        F.sum(F.when((F.col("side") == 2) & in_half, g).otherwise(0)).cast("bigint").alias("away_goals"),
    )


def label_distribution(labels: DataFrame, grid_minutes: int = 45) -> DataFrame:
    """Matches and minute rows per (target, label value) of next-half labels."""
    long = labels.select(
        KEY,
        F.expr(
            "stack(2, 'home_scores_next_half', home_scores_next_half, "
            "'away_scores_next_half', away_scores_next_half) as (target, value)"
        ),
    )
    counts = long.groupBy("target", "value").agg(F.count("*").alias("matches"))
    total = F.sum("matches").over(Window.partitionBy("target"))
    return counts.select(
        "target",
        F.col("value").cast("int").alias("value"),
        "matches",
        (F.col("matches") * grid_minutes).cast("bigint").alias("minute_rows"),
        (F.col("matches") / total).alias("share"),
    )
