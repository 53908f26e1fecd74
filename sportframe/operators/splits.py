"""Train / validation / test splits that keep every match whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportframe.operators.ranks import global_rank, hash_bucket

KEY = "id_odsp"


class TooFewMatchesError(ValueError):
    """Fewer matches than the requested split sizes."""


def shared_sizes(n_matches: int, shares=(7, 1, 1)) -> tuple[int, int, int]:
    """Split sizes as shares of the matches, the same at every size."""
    return tuple(n_matches * s // sum(shares) for s in shares)


def temporal_split(
    matches: DataFrame, n_train: int = 7000, n_val: int = 1000, n_test: int = 1000,
    total: int | None = None,
) -> DataFrame:
    """Chronological split by (date, id_odsp), null dates last.

    The first ``n_train`` matches are train, the next ``n_val`` validation, the last
    ``n_test`` test and anything between unused. Raises when there are fewer matches than
    the three sizes together.
    """
    base = matches.select(KEY, "date")
    if total is None:
        total = base.count()
    need = n_train + n_val + n_test
    if total < need:
        raise TooFewMatchesError(f"{total} matches, the split needs at least {need}")
    ranked = global_rank(base, F.col("date"), [F.col(KEY)])
    r = F.col("rank")
    split = (
        F.when(r <= n_train, "train")
        .when(r <= n_train + n_val, "validation")
        .when(r > total - n_test, "test")
        .otherwise("unused")
    )
    return ranked.select(KEY, "date", "rank", split.alias("split"))


def matches_with_events(matches: DataFrame, events: DataFrame) -> DataFrame:
    keys = events.select(KEY).where(F.col(KEY).isNotNull())
    return matches.join(keys, KEY, "left_semi")


def grouped_split(
    ids: DataFrame, seed: int = 42, test_share: float = 0.2, val_share: float = 0.1, key: str = KEY
) -> DataFrame:
    """Seeded random split of distinct ids by their rank in a seeded hash order.

    Cutting the hash order by counts gives shares exact up to rounding; the same seed and
    input always give the same assignment.
    """
    distinct = ids.select(key).where(F.col(key).isNotNull()).distinct()
    h = F.xxhash64(F.lit(seed), F.col(key))
    with_h = distinct.withColumn("_h", h)
    # xxhash64 is signed; flip the sign bit so unsigned bucket order matches signed order.
    ordered = F.col("_h").bitwiseXOR(F.lit(-(2**63)))
    ranked = global_rank(with_h, hash_bucket(ordered), [F.col("_h"), F.col(key)])
    n = distinct.count()
    n_test = int(round(n * test_share))
    n_val = int(round(n * val_share))
    n_train = n - n_test - n_val
    r = F.col("rank")
    split = F.when(r <= n_train, "train").when(r <= n_train + n_val, "validation").otherwise("test")
    return ranked.select(key, split.alias("split"))


SPLIT_NAMES = ("train", "validation", "test", "unused", "none")


def split_membership(split: DataFrame, events: DataFrame) -> DataFrame:
    """Matches and event rows per split, with 'none' for events of matches in no split.

    Every split name appears, with zeros when empty.
    """
    per_match = events.groupBy(KEY).agg(F.count("*").alias("_rows"))
    j = per_match.join(split.select(KEY, "split"), KEY, "full")
    s = F.coalesce(F.col("split"), F.lit("none"))
    counts = j.groupBy(s.alias("split")).agg(
        F.count(F.col(KEY)).cast("bigint").alias("matches"),
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("event_rows"),
    )
    names = events.sparkSession.createDataFrame([(n,) for n in SPLIT_NAMES], "split string")
    out = names.join(counts, "split", "left")
    return out.select(
        "split",
        F.coalesce("matches", F.lit(0)).cast("bigint").alias("matches"),
        F.coalesce("event_rows", F.lit(0)).cast("bigint").alias("event_rows"),
    )


def class_weights(labels: DataFrame, targets=("home_scores_next_half", "away_scores_next_half")) -> DataFrame:
    """Balanced class weights n / (k * count) per target, 1.0 with a single class."""
    stack = ", ".join(f"'{t}', {t}" for t in targets)
    long = labels.select(F.expr(f"stack({len(targets)}, {stack}) as (target, label)"))
    counts = long.groupBy("target", "label").agg(F.count("*").alias("count"))
    from pyspark.sql import Window

    w = Window.partitionBy("target")
    n = F.sum("count").over(w)
    k = F.count("*").over(w)
    weight = F.when(k == 1, F.lit(1.0)).otherwise(n / (k * F.col("count")))
    return counts.select(
        "target", F.col("label").cast("int").alias("label"), F.col("count").cast("bigint"),
        weight.cast("double").alias("weight")
    )
