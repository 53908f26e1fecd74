"""The staged first-half flow: coded events -> minute table -> model features.

``first_half_minute_table`` yields 83 columns per (match, minute 1..45);
``first_half_features`` extends it to 238 model features (248 with context flags).
Everything after the single shuffle of events by match runs inside that partitioning;
team form shuffles only the match table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sportframe.functions.codebooks import CODE_BOOKS, side_name, side_split_flags
from sportframe.functions.exprs import flag, row_sum
from sportframe.operators.football import KEY, SIDES
from sportframe.operators.timeline import dealt_for_wide_rows, minute_grid, running_sum

METADATA = ["date", "league", "season", "country", "ht", "at", "fthg", "ftag", "odd_h", "odd_d", "odd_a",
            "final_score"]
LABELS = ["second_half_home_goals", "second_half_away_goals", "home_scores_next_half", "away_scores_next_half"]
RUNNING = ["home_score_first_half_so_far", "away_score_first_half_so_far", "score_diff_first_half_so_far"]
CODED_SOURCES = list(CODE_BOOKS)
ROLLING_BASE = ["attempt", "on_target", "key_pass", "corner", "box_zone", "attacking_half", "foul", "yellow_card"]
CURRENT_DIFFS = ["attempt", "on_target", "key_pass", "corner", "box_zone", "attacking_half", "foul", "yellow_card",
                 "red_card"]
ROLLING_DIFFS = ["attempt", "on_target", "key_pass", "corner", "box_zone", "attacking_half", "foul"]
WIDTHS = (3, 5, 10)
ATTACK_PARTS = ["attempt", "key_pass", "corner", "box_zone", "attacking_half"]
PRESSURE_PARTS = ["attempt", "on_target", "key_pass", "corner", "box_zone"]


def event_code_flags(events: DataFrame) -> DataFrame:
    """Named 0/1 flags from every code book; sources dropped, then exact repeats removed.

    A null or unknown code gives 0. ``has_player2`` marks a second player; a null player
    becomes 'unknown_player'. Repeats are removed after the coded columns are gone, so
    rows that differed only in codes mapping to the same flags collapse.
    """
    flags = []
    for source, book in CODE_BOOKS.items():
        for name, codes, _ in book:
            flags.append(flag(F.col(source).isin(codes)).alias(name))
    keep = [c for c in events.columns if c not in CODED_SOURCES + ["player", "player2", "player_in", "player_out"]]
    out = events.select(
        *keep,
        F.coalesce(F.col("player"), F.lit("unknown_player")).alias("player"),
        flag(F.col("player2").isNotNull()).alias("has_player2"),
        *flags,
    )
    return out.repartition(KEY).dropDuplicates()


def side_count_measures() -> dict:
    """The 62 per-side counts: 30 coded flags and the goal flag, home and away."""
    measures = {}
    for source, name, codes in side_split_flags():
        base = side_name(name)
        for n, s in SIDES:
            measures[f"{n}_{base}"] = flag((F.col("side") == s) & F.col(source).isin(codes))
    for n, s in SIDES:
        measures[f"{n}_goal"] = flag((F.col("side") == s) & (F.col("is_goal") == 1))
    return measures


def match_metadata(matches: DataFrame) -> DataFrame:
    fs = F.when(F.col("fthg").isNotNull() & F.col("ftag").isNotNull(),
                F.concat_ws("-", F.col("fthg").cast("string"), F.col("ftag").cast("string")))
    return matches.select(KEY, *[c for c in METADATA if c != "final_score"], fs.alias("final_score"))


def first_half_minute_table(events: DataFrame, matches: DataFrame, half: int = 45, about: DataFrame | None = None) -> DataFrame:
    """83 columns per (match, minute 1..45): side counts, metadata, labels, running score.

    Every minute also gets the columns of ``about``, a table with a row for each match.
    """
    ev = dealt_for_wide_rows(events.where(F.col(KEY).isNotNull()), KEY).dropDuplicates()
    measures = side_count_measures()
    late_goal = (F.col("time") > half) & (F.col("is_goal") == 1)
    goals = {LABELS[0]: flag(late_goal & (F.col("side") == 1)), LABELS[1]: flag(late_goal & (F.col("side") == 2))}
    info = match_metadata(matches) if about is None else match_metadata(matches).join(about, KEY, "full")
    t = minute_grid(ev, KEY, F.col("time"), measures, 1, half, "time", totals=goals, about=info)
    t = t.select("*", flag(F.col(LABELS[0]) > 0).alias(LABELS[2]), flag(F.col(LABELS[1]) > 0).alias(LABELS[3]))
    hs = running_sum(KEY, "time", "home_goal").cast("bigint")
    as_ = running_sum(KEY, "time", "away_goal").cast("bigint")
    t = t.select("*", hs.alias(RUNNING[0]), as_.alias(RUNNING[1]))
    t = t.withColumn(RUNNING[2], F.col(RUNNING[0]) - F.col(RUNNING[1]))
    counts = list(measures)
    more = [c for c in about.columns if c != KEY] if about is not None else []
    return t.select(KEY, "time", *counts, *METADATA, *LABELS, *RUNNING, *more)


SIDE_NAMES = ("home", "away")
HALF_TOTALS = [f"{s}_first_half_{total}" for s in SIDE_NAMES for total in ("attempts", "pressure", "score")] + ["first_half_pressure_diff"]


def _match_features(of: Callable[[str], np.ndarray], counts: Sequence[str], at: np.ndarray) -> dict[str, np.ndarray]:
    """In-match features by name, for rows of whole matches in order of time.

    ``of`` gives a column of the minute table, ``counts`` names its side counts, and ``at`` is each
    row's place within its match, from 0.
    """
    row = np.arange(len(at))
    first, last = row - at, np.append(np.flatnonzero(at == 0)[1:], len(at))[np.cumsum(at == 0) - 1] - 1
    c: dict[str, np.ndarray] = {}

    def is_(x: np.ndarray) -> np.ndarray:
        return x.astype(np.int32)

    def so_far(x: np.ndarray) -> np.ndarray:
        total = np.cumsum(x, dtype=np.int64)
        return total - (total - x)[first]

    def recent(total: np.ndarray, n: int) -> np.ndarray:
        return total - np.where(at >= n, total[np.maximum(row - n, 0)], 0)

    def diff(name: str) -> np.ndarray:
        home, away = (c[f"{s}_{name}"] if f"{s}_{name}" in c else of(f"{s}_{name}") for s in SIDE_NAMES)
        return home - away

    total = {f"{s}_{b}": so_far(of(f"{s}_{b}")) for b in [*ROLLING_BASE, "red_card"] for s in SIDE_NAMES}
    rolled = {f"{s}_{b}_last_{n}min": recent(total[f"{s}_{b}"], n) for b in ROLLING_BASE for n in WIDTHS for s in SIDE_NAMES}
    own = {f"{s}_attack_events": sum(of(f"{s}_{p}") for p in ATTACK_PARTS) for s in SIDE_NAMES}
    own["total_attack_events"] = own["home_attack_events"] + own["away_attack_events"]
    own |= {f"{s}_pressure_minute": is_(sum(of(f"{s}_{p}") for p in PRESSURE_PARTS) > 0) for s in SIDE_NAMES}
    total |= {name: so_far(x) for name, x in own.items()}
    attack = {}
    for n in WIDTHS:
        attack |= {f"{s}_attack_intensity_last_{n}min": recent(total[f"{s}_attack_events"], n) for s in (*SIDE_NAMES, "total")}
        attack |= {f"{s}_pressure_last_{n}min": recent(total[f"{s}_pressure_minute"], n) for s in SIDE_NAMES}

    # The event proxy sums the 62 side counts, 2 running scores, 48 rolling sums and 2 attack totals.
    proxy = sum(of(name) for name in [*counts, *RUNNING[:2]]) + sum(rolled.values()) + own["total_attack_events"]

    c |= rolled
    c |= {f"{b}_diff": diff(b) for b in CURRENT_DIFFS} | own
    for s in SIDE_NAMES:
        c |= {f"{s}_{card}_cards_so_far": total[f"{s}_{card}_card"] for card in ("red", "yellow")}
    t, lead = of("time"), of(RUNNING[2])
    c |= {"minute_norm": t / 45.0, "early_first_half": is_(t <= 15), "mid_first_half": is_((t >= 16) & (t <= 30)),
          "late_first_half": is_((t >= 31) & (t <= 45)),
          "home_leading": is_(lead > 0), "away_leading": is_(lead < 0), "draw_state": is_(lead == 0), "total_events_proxy": proxy}
    c |= {f"{b}_diff_last_{n}min": diff(f"{b}_last_{n}min") for b in ROLLING_DIFFS for n in WIDTHS}
    c |= attack | {"attack_intensity_diff": diff("attack_events")}
    c |= {f"{s}_card_pressure": total[f"{s}_yellow_card"] + 2 * total[f"{s}_red_card"] for s in SIDE_NAMES}
    c |= {f"{card}_card_diff_so_far": diff(f"{card}_cards_so_far") for card in ("red", "yellow")}
    c |= {f"total_events_last_{n}min": recent(so_far(proxy), n) for n in WIDTHS}
    for n in WIDTHS:
        c |= {f"{name}_diff_last_{n}min": diff(f"{name}_last_{n}min") for name in ("attack_intensity", "pressure")}
    lead = diff("pressure_last_5min")
    c |= {"home_dominating_last_5min": is_(lead > 0), "away_dominating_last_5min": is_(lead < 0)}
    c |= {f"{s}_strong_pressure_last_5min": is_(c[f"{s}_pressure_last_5min"] >= 3) for s in SIDE_NAMES}
    c["card_pressure_diff"] = diff("card_pressure")
    for s in SIDE_NAMES:
        c |= {f"{s}_first_half_attempts": total[f"{s}_attempt"][last], f"{s}_first_half_pressure": total[f"{s}_pressure_minute"][last],
              f"{s}_first_half_score": so_far(of(f"{s}_goal"))[last]}
    return c | {f"first_half_{one}_diff": diff(f"first_half_{many}") for one, many in (("attempt", "attempts"), ("pressure", "pressure"), ("score", "score"))}


def in_match_features(minute: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Add the 129 in-match features and 9 totals of the first half, or those in ``names``.

    Hundreds of window columns cost Spark far more than the sums themselves, so one window brings
    each match together in order and tasks sum up whole matches as arrays. Tables by match are best
    joined before: Spark would shuffle the wide rows again to join them here.
    """
    counts = list(side_count_measures())
    sample = _match_features(lambda _: np.zeros(1, np.int64), counts, np.zeros(1, np.int64))
    names = list(sample if names is None else names)
    kinds = {"int32": "int", "int64": "bigint", "float64": "double"}
    new = [F.lit(None).cast(kinds[str(sample[n].dtype)]).alias(n) for n in names]

    def whole(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        def of(name: str) -> np.ndarray:
            return pc.fill_null(rows[name], 0).to_numpy().astype(np.int64, copy=False)

        found = _match_features(of, counts, of("_at") - 1)
        out = rows.drop_columns(["_at"])
        for n in names:
            out = out.append_column(n, pa.array(found[n]))
        yield from out.combine_chunks().to_batches()

    def features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last match may go on in the next batch
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, rows]) if held else rows
            cut = int(np.flatnonzero(held["_at"].to_numpy() == 1)[-1:].sum())
            if cut:
                yield from whole(held.slice(0, cut))
                held = held.slice(cut)
        if held:
            yield from whole(held)

    place = F.row_number().over(Window.partitionBy(KEY).orderBy("time"))
    return minute.withColumn("_at", place).mapInArrow(features, minute.select("*", *new).schema)


FORM_NAMES = {
    "avg_goals_for": "avg_goals_scored",
    "avg_goals_against": "avg_goals_conceded",
    "points": "points",
    "clean_sheet_rate": "clean_sheet_rate",
    "scored_rate": "scored_rate",
    "avg_second_half_goals": "avg_second_half_goals",
}


def match_form_features(form: DataFrame) -> DataFrame:
    """Per match: both teams' form (12 + history count + latest date each) and 8 differences."""
    aggs = []
    def pick(c, is_home):
        return F.max(F.when(F.col("is_home") == is_home, F.col(c)))

    for side, is_home in (("home", 1), ("away", 0)):
        for src, name in FORM_NAMES.items():
            for n in (5, 10):
                aggs.append(pick(f"{src}_{n}", is_home).alias(f"{side}_team_{name}_last_{n}"))
        aggs.append(pick("history_matches", is_home).alias(f"{side}_history_matches_available"))
        aggs.append(pick("last_history_date", is_home).alias(f"{side}_max_history_date"))
    x = form.groupBy(KEY).agg(*aggs)
    diffs = []
    for n in (5, 10):
        for out, src in (("team_attack_strength_diff", "avg_goals_scored"),
                         ("team_defense_strength_diff", "avg_goals_conceded"),
                         ("team_form_diff", "points"),
                         ("team_second_half_scoring_diff", "avg_second_half_goals")):
            diffs.append((F.col(f"home_team_{src}_last_{n}") - F.col(f"away_team_{src}_last_{n}")).alias(f"{out}_last_{n}"))
    return x.select("*", *diffs)


def first_half_features(events: DataFrame, matches: DataFrame, form: DataFrame, about: DataFrame | None = None,
                        names: Sequence[str] | None = None) -> DataFrame:
    """Minute table + in-match features + first-half totals + team form (238 features).

    The columns of ``about``, a table by match, come last. ``names`` picks in-match features and totals.
    """
    mf = match_form_features(form)
    numeric_form = [c for c in mf.columns if c != KEY and not c.endswith("_max_history_date")]
    minute = first_half_minute_table(events, matches, about=mf if about is None else mf.join(about, KEY, "full"))
    by_match = minute.columns[minute.columns.index(RUNNING[-1]) + 1 :]
    out = in_match_features(minute, names)
    return out.select(*[c for c in out.columns if c not in by_match], *by_match).fillna(0, subset=numeric_form)


NON_FEATURES = set(LABELS) | {"season", "fthg", "ftag", "final_score", "date", "league", "country", "ht", "at"}


def feature_columns(df: DataFrame) -> list[str]:
    """Model features: numeric columns other than labels, metadata and odds (time included)."""
    from sportframe.operators.quality import numeric_columns

    return [c for c in numeric_columns(df) if c not in NON_FEATURES and not c.startswith("odd_") and c != KEY]


CONTEXT_FLAGS = ["is_0_0_at_half", "low_first_half_tempo", "high_first_half_tempo", "strong_home_low_pressure",
                 "strong_away_low_pressure", "home_stronger_but_not_dominating", "away_stronger_but_not_dominating",
                 "balanced_strength_match", "strong_home_and_pressure", "strong_away_and_pressure"]


def match_context(features: DataFrame) -> DataFrame:
    """Per match: half-time goals, tempo, pressure difference and 10-match strength and form."""
    return features.groupBy(KEY).agg(
        F.max_by(F.struct(F.col("home_score_first_half_so_far").alias("hg"),
                          F.col("away_score_first_half_so_far").alias("ag")), F.col("time")).alias("_last"),
        F.first(F.col("home_first_half_attempts") + F.col("away_first_half_attempts")
                + F.col("home_first_half_pressure") + F.col("away_first_half_pressure")).alias("activity"),
        F.first("first_half_pressure_diff").alias("P"),
        F.first("team_attack_strength_diff_last_10").alias("S"),
        F.first("team_form_diff_last_10").alias("F"),
    ).select(KEY, F.col("_last.hg").alias("ht_home_goals"), F.col("_last.ag").alias("ht_away_goals"),
             "activity", "P", "S", "F")


def fit_context_cutoffs(context: DataFrame, train_ids: DataFrame) -> dict:
    """Cut-offs from training matches only: activity p25 / p75, median |form difference|."""
    t = context.join(train_ids, KEY, "left_semi")
    r = t.agg(F.percentile("activity", [0.25, 0.75]).alias("a"), F.percentile(F.abs("F"), 0.5).alias("m")).first()
    a = r["a"] or [None, None]
    return {"activity_p25": a[0], "activity_p75": a[1], "abs_form_median": r["m"]}


def context_flags(context: DataFrame, cutoffs: dict) -> DataFrame:
    S, P, Fm = F.col("S"), F.col("P"), F.col("F")
    flags = {
        "is_0_0_at_half": (F.col("ht_home_goals") == 0) & (F.col("ht_away_goals") == 0),
        "low_first_half_tempo": F.col("activity") <= F.lit(cutoffs["activity_p25"]),
        "high_first_half_tempo": F.col("activity") >= F.lit(cutoffs["activity_p75"]),
        "strong_home_low_pressure": (S > 0) & (P <= 0),
        "strong_away_low_pressure": (S < 0) & (P >= 0),
        "home_stronger_but_not_dominating": (Fm > 0) & (P <= 0),
        "away_stronger_but_not_dominating": (Fm < 0) & (P >= 0),
        "balanced_strength_match": F.abs(Fm) <= F.lit(cutoffs["abs_form_median"]),
        "strong_home_and_pressure": (S > 0) & (P > 0),
        "strong_away_and_pressure": (S < 0) & (P < 0),
    }
    return context.select(KEY, *[flag(v).alias(k) for k, v in flags.items()])


def normalize_events(events_in_file_order: DataFrame, last: int = 90) -> DataFrame:
    """One-shot flow normalisation: clipped minutes, filled text and order, goal from text."""
    from sportframe.functions.exprs import goal_from_text
    from sportframe.sources.tables import FILE_PATH, ROW_INDEX

    w = Window.partitionBy(KEY).orderBy(FILE_PATH, ROW_INDEX)
    x = events_in_file_order.select("*", F.row_number().over(w).alias("_pos"))
    x = x.where(F.col("time").isNotNull())
    return x.select(
        F.col(KEY).alias("match_id"),
        "id_event",
        F.least(F.greatest(F.col("time"), F.lit(1)), F.lit(last)).cast("bigint").alias("time"),
        F.coalesce(F.col("sort_order"), F.col("_pos")).cast("bigint").alias("sort_order"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
        flag(F.col("event_type") == 1).alias("is_attempt"),
        goal_from_text().alias("is_goal_text"),
        flag(F.col("event_type2") == 12).alias("is_key_pass"),
    )
