"""The one-shot 90-minute flow: per-minute counts, expected goals, momentum and rates.

Minutes are clipped into 1..90, goals are read from commentary and shot quality comes
from the expected-goal model. All windows run per match over the dense 90-minute grid.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sportframe.functions.exprs import flag, goal_from_text
from sportframe.operators.timeline import minute_grid, tasks_for_wide_rows

KEY = "match_id"
SIDE_MEASURES = ["event", "goal", "attempt", "corner", "foul", "key_pass", "offside"]
# Measures of a minute that are summed over the last five and ten minutes.
ROLLING = ["home_event", "away_event", "home_attempt", "away_attempt", "home_corner", "away_corner", "home_key_pass", "away_key_pass",
           "home_offside", "away_offside", "home_xg", "away_xg", "is_yellow", "is_red", "is_fast_break", "event_activity",
           "events_per_minute", "sort_order_velocity"]
MOMENTUM = ["event_activity", "home_xg", "away_xg", "home_key_pass", "away_key_pass", "home_corner", "away_corner",
            "events_per_minute"]
EPS = 1e-6


def minute_level(events: DataFrame, half: int = 45) -> DataFrame:
    """Events with their ``xg`` to the 90-minute feature table."""
    ev = events.where(F.col("time").isNotNull()).select(
        F.col("id_odsp").alias(KEY), "id_event", "side", "event_team",
        F.least(F.greatest(F.col("time"), F.lit(1)), F.lit(90)).alias("t"), "sort_order",
        goal_from_text().alias("goal"), flag(F.col("event_type") == 1).alias("attempt"),
        flag(F.col("event_type") == 2).alias("corner"), flag(F.col("event_type") == 3).alias("foul"),
        flag(F.col("event_type") == 4).alias("yellow"), flag(F.col("event_type") == 6).alias("red"),
        flag(F.col("event_type") == 9).alias("offside"), flag(F.col("event_type2") == 12).alias("key_pass"),
        F.coalesce(F.col("fast_break"), F.lit(0)).alias("fast"), F.coalesce(F.col("xg"), F.lit(0.0)).alias("xg"),
        F.lit(1).alias("event"),
    )
    tasks = tasks_for_wide_rows(events)
    ev = ev.repartition(tasks, KEY)
    measures = {}
    for name in SIDE_MEASURES:
        for s, code in (("home", 1), ("away", 2)):
            measures[f"{s}_{name}"] = F.when(F.col("side") == code, F.col(name)).otherwise(0)
    measures.update({"is_yellow": F.col("yellow"), "is_red": F.col("red"), "is_fast_break": F.col("fast"),
                     "event_rows": F.when(F.col("id_event").isNotNull(), 1).otherwise(0)})
    grid = minute_grid(ev, KEY, F.col("t"), measures, 1, 90, minute_name="time")
    xg_min = ev.groupBy(KEY, "t").agg(
        F.sum(F.when(F.col("side") == 1, F.col("xg")).otherwise(0.0)).alias("home_xg"),
        F.sum(F.when(F.col("side") == 2, F.col("xg")).otherwise(0.0)).alias("away_xg"),
        F.max("sort_order").alias("sort_order_max"), F.min("sort_order").alias("sort_order_min"),
    ).withColumnRenamed("t", "time")
    teams = ev.groupBy(KEY).agg(
        F.min_by(F.when(F.col("side") == 1, F.col("event_team")), F.when((F.col("side") == 1) & F.col("event_team").isNotNull(),
                 F.struct("t", "sort_order"))).alias("home_team"),
        F.min_by(F.when(F.col("side") == 2, F.col("event_team")), F.when((F.col("side") == 2) & F.col("event_team").isNotNull(),
                 F.struct("t", "sort_order"))).alias("away_team"),
    )
    # The join by minute deals the rows anew; the windows that make them wide need whole matches.
    m = grid.join(xg_min, [KEY, "time"], "left").repartition(tasks, KEY).join(teams, KEY, "left").fillna(
        0, subset=["home_xg", "away_xg", "sort_order_max", "sort_order_min"])
    m = m.withColumn("home_team", F.coalesce("home_team", F.lit("UnknownHome"))) \
         .withColumn("away_team", F.coalesce("away_team", F.lit("UnknownAway")))
    m = m.withColumns({
        "event_activity": F.col("home_event") + F.col("away_event"),
        "events_per_minute": F.col("event_rows"),
        "sort_order_velocity": F.greatest(F.col("sort_order_max") - F.col("sort_order_min"), F.lit(0)),
    })
    w = Window.partitionBy(KEY).orderBy("time")
    cum = w.rowsBetween(Window.unboundedPreceding, 0)
    t = F.col("time")
    lvl1 = [
        F.sum("home_goal").over(cum).alias("home_score"), F.sum("away_goal").over(cum).alias("away_score"),
        (F.lit(90) - t).alias("minutes_remaining"),
        (F.col("home_xg") - F.col("away_xg")).alias("xg_diff"),
        F.sin(F.lit(2 * math.pi) * t / 90.0).alias("time_sin"), F.cos(F.lit(2 * math.pi) * t / 90.0).alias("time_cos"),
    ]
    for s in ("home", "away"):
        for c in ("xg", "attempt", "key_pass", "corner"):
            lvl1.append(F.sum(f"{s}_{c}").over(cum).alias(f"{s}_cum_{c}"))
        for c, label in (("attempt", "attempt"), ("key_pass", "key_pass")):
            last = F.max(F.when(F.col(f"{s}_{c}") > 0, t)).over(cum)
            lvl1.append((t - F.coalesce(last, F.lit(0))).alias(f"{s}_minutes_since_{label}"))
    for c in ROLLING:
        for n in (5, 10):
            lvl1.append(F.sum(c).over(w.rowsBetween(1 - n, 0)).alias(f"{c}_roll_{n}"))
    for c in MOMENTUM:
        prev = F.coalesce(F.sum(c).over(w.rowsBetween(-9, -5)), F.lit(0))
        lvl1.append((F.sum(c).over(w.rowsBetween(-4, 0)) - prev).alias(f"{c}_momentum"))
    x = m.select("*", *lvl1)
    sd = F.col("home_score") - F.col("away_score")
    per_min = F.greatest(t, F.lit(1))
    lvl2 = [sd.alias("score_diff"), flag(sd == 0).alias("is_draw"), flag(sd > 0).alias("home_leading"),
            flag(sd < 0).alias("away_leading"), F.abs(sd).alias("abs_score_diff")]
    for s in ("home", "away"):
        lvl2 += [(F.col(f"{s}_cum_xg") / per_min).alias(f"{s}_xg_per_minute"),
                 (F.col(f"{s}_cum_attempt") / per_min).alias(f"{s}_attempts_per_minute")]
        for n in (5, 10):
            lvl2.append((1.5 * F.col(f"{s}_attempt_roll_{n}") + 1.2 * F.col(f"{s}_key_pass_roll_{n}")
                         + 0.8 * F.col(f"{s}_corner_roll_{n}") + 2.0 * F.col(f"{s}_xg_roll_{n}"))
                        .alias(f"{s}_pressure_index_{n}"))
        lvl2 += [(F.col(f"{s}_xg_roll_10") / (F.col(f"{s}_attempt_roll_10") + EPS)).alias(f"{s}_xg_per_attempt_10"),
                 (F.col(f"{s}_key_pass_roll_10") / (F.col(f"{s}_attempt_roll_10") + EPS)).alias(f"{s}_key_pass_per_attempt_10")]
    tot_att = F.col("home_attempt_roll_10") + F.col("away_attempt_roll_10")
    tot_xg = F.col("home_xg_roll_10") + F.col("away_xg_roll_10")
    ev5 = F.col("home_event_roll_5") + F.col("away_event_roll_5")
    lvl2 += [(F.col("home_attempt_roll_10") / (tot_att + EPS)).alias("home_attempt_share_10"),
             (F.col("away_attempt_roll_10") / (tot_att + EPS)).alias("away_attempt_share_10"),
             (F.col("home_xg_roll_10") / (tot_xg + EPS)).alias("home_xg_share_10"),
             (F.col("away_xg_roll_10") / (tot_xg + EPS)).alias("away_xg_share_10"),
             (F.col("home_xg_roll_10") - F.col("away_xg_roll_10")).alias("xg_diff_10"),
             (F.col("home_event_roll_5") / (ev5 + EPS)).alias("home_event_share_5"),
             (1 - F.col("home_event_roll_5") / (ev5 + EPS)).alias("away_event_share_5")]
    y = x.select("*", *lvl2)
    lvl3 = [(F.col("home_xg_per_minute") - F.col("away_xg_per_minute")).alias("xg_rate_diff"),
            (F.col("home_attempts_per_minute") - F.col("away_attempts_per_minute")).alias("attempt_rate_diff"),
            (F.col("home_pressure_index_5") - F.col("away_pressure_index_5")).alias("pressure_index_diff_5"),
            (F.col("home_pressure_index_10") - F.col("away_pressure_index_10")).alias("pressure_index_diff_10"),
            ((F.col("home_pressure_index_5") - F.col("away_pressure_index_5")) * F.col("score_diff"))
            .alias("pressure_diff_x_score_diff")]
    z = y.select("*", *lvl3)
    late = F.col("time") > half
    labels = z.groupBy(KEY).agg(F.sum(F.when(late, F.col("home_goal"))).alias("_hg"),
                                F.sum(F.when(late, F.col("away_goal"))).alias("_ag"))
    z = z.join(labels, KEY, "left").withColumn("home_scores_next_half", flag(F.col("_hg") > 0)) \
         .withColumn("away_scores_next_half", flag(F.col("_ag") > 0)).drop("_hg", "_ag")
    return z


MOMENTUM_AND_RATES = ([f"{c}_momentum" for c in MOMENTUM]
                      + [f"{s}_{k}" for s in ("home", "away") for k in ("cum_xg", "cum_attempt", "cum_key_pass",
                                                                         "cum_corner", "xg_per_minute",
                                                                         "attempts_per_minute")]
                      + ["xg_rate_diff", "attempt_rate_diff"])
