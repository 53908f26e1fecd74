"""Positions of pattern matches in texts, as native column expressions.

A span is ``start, rank, end, kind``: code points, end exclusive, ``rank`` the place of the
kind in its list, so that spans sort by start and then by kind.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string>"
MATCH = "struct<start:int,end:int,hit:string,part:string>"


def scan(items: Column, begin: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """The results of ``step(last result, item)`` for all items in turn, each of type ``kind``.

    An array is copied whenever it grows. So results gather in stretches of the square root
    of their number, and the stretches in a second array: a million items copy a few thousand
    references each, not a million.
    """

    def within(state: Column, x: Column) -> Column:
        now = step(state["last"], x)
        return F.struct(now.alias("last"), F.array_append(state["out"], now).alias("out"))

    def over(every: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(every))).cast("int")

        def stretch(state: Column, at: Column) -> Column:
            empty = F.struct(state["last"].alias("last"), F.expr(f"cast(array() as array<{kind}>)").alias("out"))
            return F.aggregate(
                F.slice(every, at * width + 1, width), empty, within, lambda s: F.struct(s["last"].alias("last"), F.array_append(state["out"], s["out"]).alias("out"))
            )

        none = F.struct(begin.cast(kind).alias("last"), F.expr(f"cast(array() as array<array<{kind}>>)").alias("out"))
        return F.aggregate(F.sequence(F.lit(0), width - 1), none, stretch, lambda s: F.flatten(s["out"]))

    # the array around the items lets them be computed once, not once per stretch
    return F.transform(F.array(items), lambda x: F.when(F.size(x) > 0, over(x)).otherwise(F.expr(f"cast(array() as array<{kind}>)")))[0]


def matches(text: Column, pattern: str, group: int = 0, where: Column | None = None) -> Column:
    """Leftmost non-overlapping matches: array of ``start, end, hit, part`` (a group's text).

    What lies between the matches and the matches themselves add up to the positions. Only
    texts for which ``where`` holds (by default, that match at all) are taken apart.
    """
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else hits
    zero, none = F.lit(0), F.lit(None).cast("string")

    def add(last: Column, x: Column) -> Column:
        start = last["end"] + F.length(x["gap"])
        return F.struct(start.alias("start"), (start + F.length(x["hit"])).alias("end"), x["hit"].alias("hit"), x["part"].alias("part"))

    zipped = F.arrays_zip(gaps.alias("gap"), hits.alias("hit"), parts.alias("part"))
    begin = F.struct(zero.alias("start"), zero.alias("end"), none.alias("hit"), none.alias("part"))
    found = F.filter(scan(zipped, begin, add, MATCH), lambda m: m["hit"].isNotNull())  # the text's end is a gap without a match
    return F.when(text.rlike(pattern) if where is None else where, found).otherwise(F.expr(f"cast(array() as array<{MATCH}>)"))


def kept(found: Column, kind: str, rank: int, sound: Callable[[Column], Column] | None = None) -> Column:
    """Spans of the matches for which ``sound`` holds."""
    if sound is not None:
        found = F.filter(found, sound)
    return F.transform(
        found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"))
    ).cast(f"array<{SPAN}>")


def counted(spans: str, kind: str) -> Column:
    """Number of spans of one kind, as ``n_kind``."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def with_found(rows: DataFrame, found: DataFrame, key: str, into: str) -> DataFrame:
    """Add to the spans in ``into`` those that ``found`` (key, span) has for the row's ``key``.

    Found spans are of other kinds than those in ``into``.
    Rows without a key stay where they are: a join would send all of them to one task.
    """
    more = found.groupBy(F.col("key").alias("_found_key")).agg(F.collect_set("span").alias("_more"))
    joined = rows.where(F.col(key).isNotNull()).join(more, F.col(key) == F.col("_found_key"), "left")
    joined = joined.withColumn(into, F.concat(into, F.coalesce("_more", F.expr(f"cast(array() as array<{SPAN}>)"))))
    return rows.where(F.col(key).isNull()).unionByName(joined.drop("_found_key", "_more"))
