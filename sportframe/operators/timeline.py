"""Per-entity timelines: dense minute grids, trailing and running windows.

Every operator here partitions by the entity key (a match or a game). Raw rows are first
shuffled once by that key; de-duplication, per-minute aggregation, grid expansion and the
windows then all reuse that one hash partitioning, so the whole chain runs with a single
exchange. Per-minute rows are bounded by the grid length (45 or 90 per match), so the
windows cannot skew however many events a match holds.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_rows_by_key(df: DataFrame, key: str) -> DataFrame:
    """Drop exact repeated rows, shuffling by ``key`` so later per-key steps reuse it.

    Hash partitioning on ``key`` satisfies the clustering that a full-row distinct needs
    (a subset of its grouping columns), so no second exchange is planned.
    """
    return df.repartition(key).dropDuplicates()


#: Narrow rows that one task takes where they become the wide rows of a minute table.
ROWS_OF_A_TASK = 50_000


def tasks_for_wide_rows(df: DataFrame) -> int:
    """Partitions that stay small when the rows of ``df`` become wide ones.

    Spark would size them by the narrow rows that it shuffles, so a few tasks would hold all the
    wide ones. There are never fewer than a join asks for, which would shuffle the wide rows again.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(least, df.count() // ROWS_OF_A_TASK + 1)


def dealt_for_wide_rows(df: DataFrame, key: str) -> DataFrame:
    """``df`` shuffled by ``key`` into ``tasks_for_wide_rows``."""
    return df.repartition(tasks_for_wide_rows(df), key)


def minute_grid(
    rows: DataFrame,
    key: str,
    minute: Column,
    measures: Mapping[str, Column],
    first: int,
    last: int,
    minute_name: str = "minute",
    totals: Mapping[str, Column] | None = None,
    about: DataFrame | None = None,
) -> DataFrame:
    """Sum ``measures`` per (key, minute) and expand every key to minutes first..last.

    Every minute also gets the sums of ``totals`` over all rows of its key, and the columns of
    ``about``, a table by key that is joined while there is still one row for each key.

    Rows whose minute is null or outside the range still make their key appear, with
    zeros. Measures are summed as bigint. The per-minute sums are gathered into one small
    map per key (at most last - first + 1 entries) and looked up for every grid minute,
    which avoids a join and keeps the key partitioning.
    """
    names, totals = list(measures), totals or {}
    in_range = minute.isNotNull() & minute.between(first, last)
    per_minute = rows.groupBy(
        F.col(key).alias(key), F.when(in_range, minute).cast("int").alias("_m")
    ).agg(*[F.sum(expr).cast("bigint").alias(n) for n, expr in {**measures, **totals}.items()])
    per_key = per_minute.groupBy(key).agg(
        F.map_from_entries(
            F.collect_list(
                F.when(F.col("_m").isNotNull(), F.struct(F.col("_m"), F.struct(*names)))
            )
        ).alias("_by_minute"),
        *[F.sum(n).cast("bigint").alias(n) for n in totals],
    )
    carried = [*totals, *(c for c in (about.columns if about is not None else []) if c != key)]
    grid = (per_key if about is None else per_key.join(about, key, "left")).select(
        key,
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias(minute_name),
        "_by_minute",
        *carried,
    )
    cell = F.element_at(F.col("_by_minute"), F.col(minute_name))
    return grid.select(
        key,
        F.col(minute_name).cast("int").alias(minute_name),
        *[F.coalesce(cell[n], F.lit(0)).cast("bigint").alias(n) for n in names],
        *carried,
    )


def trailing_sums(
    df: DataFrame,
    key: str,
    order: str,
    columns: Sequence[str],
    widths: Sequence[int],
    name=lambda c, n: f"{c}_{n}",
) -> list[Column]:
    """Trailing sums over the current and previous n-1 rows (partial at the start)."""
    base = Window.partitionBy(key).orderBy(order)
    out = []
    for n in widths:
        w = base.rowsBetween(1 - n, 0)
        out += [F.sum(F.col(c)).over(w).cast("bigint").alias(name(c, n)) for c in columns]
    return out


def running_sum(key: str, order: str, column: str) -> Column:
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return F.sum(F.col(column)).over(w)


def running_max(key: str, order: str, expr: Column) -> Column:
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return F.max(expr).over(w)
