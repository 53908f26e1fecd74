"""Small DataFrame utilities shared by operators."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def side_by_side(*single_rows: DataFrame) -> DataFrame:
    """Put the columns of several one-row aggregates into one row, without a join.

    Each input becomes one struct column; the inputs are unioned and a global aggregate
    keeps the one non-null value of every struct.
    """
    names = [f"_s{i}" for i in range(len(single_rows))]
    parts = []
    for i, df in enumerate(single_rows):
        cols = []
        for j, other in enumerate(single_rows):
            struct = F.struct(*[F.col(f"`{c}`") for c in other.columns])
            cols.append((struct if i == j else F.lit(None).cast(other.select(struct.alias("x")).schema["x"].dataType))
                        .alias(names[j]))
        parts.append(df.select(*cols))
    unioned = reduce(lambda a, b: a.unionByName(b), parts)
    row = unioned.agg(*[F.first(n, ignorenulls=True).alias(n) for n in names])
    return row.select(*[f"{n}.*" for n in names])


def union_all(frames) -> DataFrame:
    frames = list(frames)
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


# Largest row count of a lookup table that is copied to every task by a broadcast join.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, row_limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for a broadcast join only when its row count is measured under the limit.

    Above the limit the join stays a shuffle join, where adaptive execution splits skewed
    keys of the other side; nothing of unproven size is copied to every task.
    """
    return F.broadcast(df) if df.count() <= row_limit else df
