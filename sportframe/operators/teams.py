"""Team-level operators: per-team match records, point-in-time form and static strength.

Team keys are skewed (one club can play in a large share of all matches), so nothing here
windows over a whole team. Point-in-time form ranks each team's matches with per-day
counts (bounded by the calendar), then fetches the previous N matches through an
equi-join on (team, rank), which spreads a busy team's rows over all partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sportframe.functions.exprs import flag
from sportframe.operators.frames import bounded_broadcast

KEY = "id_odsp"
FORM_WIDTHS = (5, 10)


def team_results(matches: DataFrame) -> DataFrame:
    """Two rows per match: home (ht) and away (at) with goals, points and flags."""
    fthg = F.coalesce(F.col("fthg"), F.lit(0)).cast("bigint")
    ftag = F.coalesce(F.col("ftag"), F.lit(0)).cast("bigint")
    sides = F.array(
        F.struct(F.lit(1).alias("is_home"), F.col("ht").alias("team"), fthg.alias("goals_for"),
                 ftag.alias("goals_against")),
        F.struct(F.lit(0).alias("is_home"), F.col("at").alias("team"), ftag.alias("goals_for"),
                 fthg.alias("goals_against")),
    )
    rows = matches.select(KEY, "date", F.inline(sides))
    gf, ga = F.col("goals_for"), F.col("goals_against")
    return rows.select(
        KEY,
        F.col("is_home").cast("int").alias("is_home"),
        "team",
        "date",
        gf.alias("goals_for"),
        ga.alias("goals_against"),
        F.when(gf > ga, 3).when(gf == ga, 1).otherwise(0).cast("int").alias("points"),
        flag(ga == 0).alias("clean_sheet"),
        flag(gf > 0).alias("scored"),
    )


def second_half_goals(clean_events: DataFrame, half: int = 45) -> DataFrame:
    """Per (match, is_home): goals flagged is_goal = 1 after minute ``half``."""
    late = (F.col("is_goal") == 1) & (F.col("time") > half)
    return clean_events.where(late & F.col("side").isin(1, 2)).groupBy(
        KEY, F.when(F.col("side") == 1, 1).otherwise(0).alias("is_home")
    ).agg(F.count("*").cast("bigint").alias("second_half_goals"))


FORM_MEASURES = {
    "avg_goals_for": ("goals_for", "avg"),
    "avg_goals_against": ("goals_against", "avg"),
    "avg_second_half_goals": ("second_half_goals", "avg"),
    "points": ("points", "sum"),
    "clean_sheet_rate": ("clean_sheet", "avg"),
    "scored_rate": ("scored", "avg"),
}


def team_form(team_rows: DataFrame, widths=FORM_WIDTHS) -> DataFrame:
    """Form of each team row from that team's last N matches on strictly earlier dates.

    ``team_rows`` holds id_odsp, is_home, team, date, goals_for, goals_against, points,
    clean_sheet, scored and second_half_goals. Rows with a null date are left out.
    Matches on one date never see each other: all rows of a (team, date) share the
    history that ends before that date.
    """
    rows = team_rows.where(F.col("date").isNotNull())
    daily = rows.groupBy("team", "date").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("team").orderBy("date").rowsBetween(Window.unboundedPreceding, -1)
    daily = daily.select(
        "team", "date", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint").alias("_start")
    )
    within = Window.partitionBy("team", "date").orderBy(KEY, "is_home")
    ranked = rows.join(daily, ["team", "date"]).select(
        "team",
        (F.col("_start") + F.row_number().over(within)).alias("_rank"),
        F.col("date").alias("_hdate"),
        *[F.col(src).cast("double").alias(src) for src, _ in set(FORM_MEASURES.values())],
    )
    longest = max(widths)
    wanted = daily.where(F.col("_start") > 0).select(
        "team",
        "date",
        "_start",
        F.explode(
            F.sequence(F.greatest(F.col("_start") - (longest - 1), F.lit(1)), F.col("_start"))
        ).alias("_rank"),
    )
    hist = wanted.join(ranked, ["team", "_rank"])
    back = F.col("_start") - F.col("_rank")
    aggs = []
    for n in widths:
        inside = back < n
        for name, (src, how) in FORM_MEASURES.items():
            v = F.when(inside, F.col(src))
            aggs.append((F.avg(v) if how == "avg" else F.sum(v)).alias(f"{name}_{n}"))
    aggs.append(F.max("_hdate").alias("last_history_date"))
    form = hist.groupBy("team", "date").agg(*aggs)
    out = rows.join(daily, ["team", "date"]).join(form, ["team", "date"], "left")
    cols = [KEY, "is_home", "team"]
    for n in widths:
        cols += [
            F.coalesce(F.col(f"{name}_{n}"), F.lit(0.0)).cast("double").alias(f"{name}_{n}")
            for name in FORM_MEASURES
        ]
    cols += [F.col("_start").alias("history_matches"), "last_history_date"]
    return out.select(*cols)


def form_differences(form: DataFrame, widths=FORM_WIDTHS) -> DataFrame:
    """Per match: home team row minus away team row for goals, points and second half."""
    names = {
        "goals_for_diff": "avg_goals_for",
        "goals_against_diff": "avg_goals_against",
        "points_diff": "points",
        "second_half_goals_diff": "avg_second_half_goals",
    }
    aggs = []
    for n in widths:
        for out, src in names.items():
            c = F.col(f"{src}_{n}")
            aggs.append(
                (F.max(F.when(F.col("is_home") == 1, c)) - F.max(F.when(F.col("is_home") == 0, c)))
                .alias(f"{out}_{n}")
            )
    return form.groupBy(KEY).agg(*aggs)


def team_strength(match_goals: DataFrame) -> DataFrame:
    """Mean goals for and against per team, plus a row with team null over all rows.

    ``match_goals`` has id_odsp, ht, at, home_goals, away_goals (goals of the period the
    strength describes).
    """
    rows = match_goals.select(
        F.inline(
            F.array(
                F.struct(F.col("ht").alias("team"), F.col("home_goals").alias("gf"),
                         F.col("away_goals").alias("ga")),
                F.struct(F.col("at").alias("team"), F.col("away_goals").alias("gf"),
                         F.col("home_goals").alias("ga")),
            )
        )
    )
    per_team = rows.groupBy("team").agg(
        F.avg("gf").alias("attack"), F.avg("ga").alias("defence"), F.count("*").alias("matches")
    )
    overall = rows.agg(
        F.avg("gf").alias("attack"), F.avg("ga").alias("defence"), F.count("*").alias("matches")
    ).select(F.lit(None).cast("string").alias("team"), "attack", "defence", "matches")
    return per_team.unionByName(overall)


def apply_team_strength(matches: DataFrame, strength: DataFrame) -> DataFrame:
    """Attach both teams' strength to each match; unseen teams get the global row.

    The global means are two fitted numbers, read back as parameters.
    """
    # One row per team, joined on the club name, a skewed key (one club can play a large
    # share of all matches): broadcast it when its size is proven small.
    teams = bounded_broadcast(strength.where(F.col("team").isNotNull()))
    overall = strength.where(F.col("team").isNull()).select("attack", "defence").first()
    g_att = F.lit(overall["attack"] if overall else None).cast("double")
    g_def = F.lit(overall["defence"] if overall else None).cast("double")
    home = teams.select(F.col("team").alias("ht"), F.col("attack").alias("_ha"),
                        F.col("defence").alias("_hd"))
    away = teams.select(F.col("team").alias("at"), F.col("attack").alias("_aa"),
                        F.col("defence").alias("_ad"))
    j = matches.select(KEY, "ht", "at").join(home, "ht", "left").join(away, "at", "left")
    ha = F.coalesce(F.col("_ha"), g_att)
    hd = F.coalesce(F.col("_hd"), g_def)
    aa = F.coalesce(F.col("_aa"), g_att)
    ad = F.coalesce(F.col("_ad"), g_def)
    return j.select(
        KEY,
        ha.alias("home_attack"),
        hd.alias("home_defence"),
        aa.alias("away_attack"),
        ad.alias("away_defence"),
        (ha - aa).alias("attack_diff"),
        (ad - hd).alias("defence_diff"),
    )
