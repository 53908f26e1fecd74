"""Player-tracking documents: one JSON document per game, parsed inside Spark.

A document holds game -> events -> moments -> entities, where moments are positional,
mixed-type arrays ``[period, epoch ms, game clock, shot clock, unused, entities]``. Only
the needed fields are declared; moment slots are read as text and the entity slot is
parsed on demand, so a document is parsed once per task and never reaches the driver.
Unreadable documents (truncated or not one JSON object) are kept with a warning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STRUCT = (
    "gameid:string, home:struct<teamid:bigint>, visitor:struct<teamid:bigint>, "
    "events:array<struct<eventId:string, moments:array<array<string>>>>"
)


def parse_documents(docs: DataFrame) -> DataFrame:
    """(file_name, readable, game_id, id_from_name, doc) for every tracking document."""
    # As the only element of an array, a body with anything after its object does not parse.
    parsed = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<struct<{STRUCT}>>")
    # Filters on the result are not pushed below the generator, which keeps the parse single.
    once = docs.select("file_name", F.explode_outer(F.array(parsed)).alias("docs"))
    x = once.select("file_name", F.when(F.size("docs") == 1, F.get("docs", F.lit(0))).alias("doc"))
    readable = F.col("doc").isNotNull()
    from_name = F.col("doc.gameid").isNull()
    stem = F.regexp_replace("file_name", r"\.json$", "")
    return x.select(
        "file_name",
        readable.alias("readable"),
        F.when(readable, F.coalesce(F.col("doc.gameid"), stem)).alias("game_id"),
        F.when(readable, from_name).alias("id_from_name"),
        "doc",
    )


def file_report(parsed: DataFrame) -> DataFrame:
    ev = F.col("doc.events")
    moments = F.aggregate(F.transform(ev, lambda e: F.greatest(F.coalesce(F.size(e["moments"]), F.lit(0)), F.lit(0)).cast("bigint")), F.lit(0).cast("bigint"),
                          lambda a, b: a + b)
    return parsed.select(
        "file_name",
        "readable",
        "game_id",
        "id_from_name",
        F.when(F.col("readable"), F.coalesce(F.size(ev), F.lit(0)).cast("bigint")).alias("events"),
        F.when(F.col("readable"), F.coalesce(moments, F.lit(0).cast("bigint"))).alias("moments"),
        F.when(~F.col("readable"), F.lit("not one readable JSON object (truncated or malformed)")).alias("warning"),
    )


def inventory(parsed: DataFrame) -> DataFrame:
    """Per readable document: event and moment counts, team ids and the first event."""
    ev = F.coalesce(F.col("doc.events"), F.array())
    counts = F.transform(ev, lambda e: F.greatest(F.coalesce(F.size(e["moments"]), F.lit(0)), F.lit(0)).cast("bigint"))
    has = F.size(ev) > 0
    return parsed.where("readable").select(
        "game_id",
        F.size(ev).cast("bigint").alias("events"),
        F.aggregate(counts, F.lit(0).cast("bigint"), lambda a, b: a + b).alias("total_moments"),
        F.when(has, F.array_min(counts)).otherwise(0).cast("bigint").alias("min_moments"),
        F.when(has, F.array_max(counts)).otherwise(0).cast("bigint").alias("max_moments"),
        F.col("doc.home.teamid").cast("bigint").alias("home_team_id"),
        F.col("doc.visitor.teamid").cast("bigint").alias("visitor_team_id"),
        F.when(has, F.element_at(ev, 1)["eventId"]).alias("first_event_id"),
        F.when(has, F.element_at(counts, 1)).cast("bigint").alias("first_event_moments"),
    )


def raw_moments(parsed: DataFrame, stride: int = 1, keys: tuple[str, ...] = ("game_id",)) -> DataFrame:
    """One row per raw moment (every ``stride``-th by raw position) of readable documents.

    ``keys`` names what tells documents apart, here and below; a game may have several. The stride is applied to the moment array before it is exploded, so thinned moments
    are never materialised.
    """
    events = parsed.where("readable").select(
        *keys, F.posexplode(F.col("doc.events")).alias("event_pos", "ev")
    )
    indexed = F.transform(F.col("ev.moments"), lambda m, i: F.struct(i.alias("i"), m.alias("m")))
    if stride > 1:
        indexed = F.filter(indexed, lambda x: x["i"] % stride == 0)
    x = events.select(
        *keys, F.col("event_pos").cast("int"), F.col("ev.eventId").alias("event_id"),
        F.size("ev.moments").alias("raw_moments"), F.explode(indexed).alias("x"),
    )
    return x.select(*keys, "event_pos", "event_id", "raw_moments",
                    F.col("x.i").cast("int").alias("moment_index"), F.col("x.m").alias("m"))


def _slot(i):
    return F.get(F.col("m"), i)


def valid_moments(moments: DataFrame, keys: tuple[str, ...] = ("game_id",)) -> DataFrame:
    """Moments with all six slots, with clocks and parsed entities (4+ values each)."""
    x = moments.where(F.size("m") >= 6)
    ents = F.from_json(_slot(5), "array<array<double>>")
    ents = F.filter(ents, lambda e: F.size(e) >= 4)
    return x.select(
        *keys, "event_pos", "event_id", "raw_moments", "moment_index",
        _slot(0).try_cast("double").cast("int").alias("period"),
        _slot(1).try_cast("double").alias("instant"),
        _slot(2).try_cast("double").alias("game_clock"),
        _slot(3).try_cast("double").alias("shot_clock"),
        F.coalesce(ents, F.array().cast("array<array<double>>")).alias("ents"),
    )


def is_ball(e):
    return (F.get(e, 0) == -1) | (F.get(e, 1) == -1)


def frames(valid: DataFrame) -> DataFrame:
    balls = F.filter("ents", is_ball)
    ball = F.try_element_at(balls, F.lit(-1))
    has_ball = F.size(balls) > 0
    return valid.select(
        "game_id", "event_pos", "event_id", "moment_index", "period", "game_clock", "shot_clock",
        F.size("ents").cast("int").alias("entities"),
        F.when(has_ball, F.get(ball, 2)).alias("ball_x"),
        F.when(has_ball, F.get(ball, 3)).alias("ball_y"),
    )


CENTRE = (47.0, 25.0)
HOOPS = ((5.25, 25.0), (88.75, 25.0))


def _dist(x, y, px, py):
    return F.sqrt((x - F.lit(px)) ** 2 + (y - F.lit(py)) ** 2)


def _hoop_dist(x, y):
    return F.least(*[_dist(x, y, hx, hy) for hx, hy in HOOPS])


def geometry(valid: DataFrame, keys: tuple[str, ...] = ("game_id",)) -> DataFrame:
    """Per moment with players: spacing, spreads, hoop proximity and the shot clock flag."""
    players = F.filter("ents", lambda e: ~is_ball(e))
    x = valid.select(
        *keys, "event_pos", "event_id", "raw_moments", "moment_index", "period", "game_clock",
        "shot_clock", players.alias("pl"), F.try_element_at(F.filter("ents", is_ball), F.lit(-1)).alias("ball"),
    ).where(F.size("pl") > 0)
    n = F.size("pl").cast("double")
    d = F.transform("pl", lambda e: _dist(F.get(e, 2), F.get(e, 3), *CENTRE))
    mean = F.aggregate(d, F.lit(0.0), lambda a, v: a + v) / n
    y = x.select("*", d.alias("_d"), mean.alias("mean_dist"))
    var = F.aggregate("_d", F.lit(0.0), lambda a, v: a + (v - F.col("mean_dist")) ** 2) / n
    hoop = F.transform("pl", lambda e: _hoop_dist(F.get(e, 2), F.get(e, 3)))
    xs = F.transform("pl", lambda e: F.get(e, 2))
    ys = F.transform("pl", lambda e: F.get(e, 3))
    bx, by = F.get(F.col("ball"), 2), F.get(F.col("ball"), 3)
    return y.select(
        *keys, "event_pos", "event_id", "raw_moments", "moment_index", "period", "game_clock", "shot_clock",
        F.size("pl").cast("int").alias("players"),
        "mean_dist",
        F.sqrt(var).alias("std_dist"),
        (F.array_max(xs) - F.array_min(xs)).alias("x_range"),
        (F.array_max(ys) - F.array_min(ys)).alias("y_range"),
        F.array_min(hoop).alias("min_hoop_dist"),
        F.size(F.filter(hoop, lambda v: v < 10)).cast("int").alias("near_hoop"),
        F.when(F.col("ball").isNotNull(), _hoop_dist(bx, by)).alias("ball_hoop_dist"),
        F.when(F.col("ball").isNotNull(), bx).alias("ball_x"),
        F.when(F.col("ball").isNotNull(), by).alias("ball_y"),
        F.when(F.col("shot_clock") <= 7, 1).otherwise(0).cast("int").alias("low_clock"),
    )
