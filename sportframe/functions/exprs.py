"""Reusable Column expressions. All run inside whole-stage codegen; none is a UDF."""

from __future__ import annotations

import math
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def flag(predicate: Column) -> Column:
    """1 when the predicate is true, else 0 (null counts as false)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def in_codes(c, codes: Iterable[int]) -> Column:
    """Null-safe membership: a null value is in no code set."""
    return flag(col(c).isin(list(codes)))


def clip(c, low, high) -> Column:
    """Clip to [low, high] while keeping null as null (``least``/``greatest`` skip nulls)."""
    x = col(c)
    return F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.greatest(x, F.lit(low)), F.lit(high)))


def starts_with_any(c, prefixes: Iterable[str]) -> Column:
    """Case-sensitive, untrimmed prefix test; null text gives false."""
    x = col(c)
    return reduce(lambda a, b: a | b, [x.startswith(p) for p in prefixes]) & x.isNotNull()


def row_sum(columns: Iterable) -> Column:
    """Null-safe sum of many columns, added as a balanced tree to keep plans shallow."""
    terms = [F.coalesce(col(c), F.lit(0)) for c in columns]
    if not terms:
        return F.lit(0)
    while len(terms) > 1:
        nxt = [terms[i] + terms[i + 1] for i in range(0, len(terms) - 1, 2)]
        if len(terms) % 2:
            nxt.append(terms[-1])
        terms = nxt
    return terms[0]


def safe_ratio(num, den) -> Column:
    """num / den, 0.0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(col(num).cast("double"), col(den).cast("double")), F.lit(0.0))


def safe_corr(x, y) -> Column:
    """Pearson correlation that yields null (not an error) for a constant column.

    Under ANSI mode ``corr`` raises on zero variance; this aggregate divides with
    ``try_divide`` over rows where both values are present.
    """
    both = col(x).isNotNull() & col(y).isNotNull()
    xx = F.when(both, col(x).cast("double"))
    yy = F.when(both, col(y).cast("double"))
    return F.try_divide(F.covar_pop(xx, yy), F.stddev_pop(xx) * F.stddev_pop(yy))


# Goal phrases at the start of a commentary line (case-sensitive, untrimmed).
GOAL_TEXT_PREFIXES = ("Goal!", "Own Goal")


def goal_from_text(event_type="event_type", text="text") -> Column:
    """Goal as read from commentary: an attempt whose text starts with a goal phrase."""
    return flag((col(event_type) == 1) & starts_with_any(text, GOAL_TEXT_PREFIXES))


def time_encodings(minute, horizon: int = 90, half: int = 45) -> list[Column]:
    """Cyclic and phase encodings of a match minute."""
    t = col(minute).cast("double")
    return [
        F.sin(F.lit(2 * math.pi) * t / F.lit(float(horizon))).alias("time_sin"),
        F.cos(F.lit(2 * math.pi) * t / F.lit(float(horizon))).alias("time_cos"),
        (F.lit(horizon) - col(minute)).cast("int").alias("minutes_left"),
        (t / F.lit(float(half))).alias("minute_norm"),
        flag(col(minute) <= 15).alias("early_phase"),
        flag(col(minute).between(16, 30)).alias("mid_phase"),
        flag(col(minute).between(31, 45)).alias("late_phase"),
    ]


def game_key(game_id) -> Column:
    """Game id as a zero-padded 10-digit string (longer ids are kept whole)."""
    return F.format_string("%010d", col(game_id).cast("bigint"))


def parse_score(score) -> tuple[Column, Column]:
    """Parse 'visitor - home' into (visitor, home) doubles.

    Spaces are removed and the text split on '-'. Null, not exactly two parts, or a part
    that is not a whole number give nulls.
    """
    parts = F.split(F.regexp_replace(col(score), " ", ""), "-")
    ok = col(score).isNotNull() & (F.size(parts) == 2)
    whole = r"^[0-9]+$"

    def part(i):
        p = F.get(parts, i)
        return F.when(ok & p.rlike(whole), p.cast("double"))

    v, h = part(0), part(1)
    valid = v.isNotNull() & h.isNotNull()
    return F.when(valid, v), F.when(valid, h)
