"""Global ranks and prefix sums without a single-partition window.

A global order is split into ordered buckets whose count is bounded (calendar days,
hash ranges or fixed score ranges). Per-bucket sizes form a small table whose running
total gives each bucket's offset; that table is bounded by the number of buckets, so
broadcasting it is safe. Rows are then ranked inside their bucket only, in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sportframe.session import cut_lineage


def global_rank(
    df: DataFrame,
    bucket: Column,
    order: Sequence[Column],
    name: str = "rank",
    groups: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based rank over (bucket, *order), optionally restarting per ``groups``.

    ``bucket`` must be consistent with the order (every row of a lower bucket sorts
    first) and take a bounded number of values per group.
    """
    g = list(groups)
    with_b = df.withColumn("_bucket", bucket)
    sizes = with_b.groupBy(*g, "_bucket").agg(F.count("*").alias("_size"))
    before = Window.partitionBy(*g).orderBy(F.col("_bucket").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.select(
        *g, "_bucket", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    inside = Window.partitionBy(*g, "_bucket").orderBy(*order)
    # Null-safe equality so a null bucket (sorted last) joins its offset.
    cond = [with_b[c] == offsets[c] for c in g] + [with_b["_bucket"].eqNullSafe(offsets["_bucket"])]
    joined = with_b.join(F.broadcast(offsets), cond).select(
        with_b["*"], offsets["_offset"]
    )
    return joined.withColumn(name, (F.col("_offset") + F.row_number().over(inside)).cast("bigint")).drop(
        "_bucket", "_offset"
    )


def hash_bucket(value: Column, bits: int = 10) -> Column:
    """Bucket of a 64-bit hash by its top bits: ordered, uniform, 2**bits values."""
    return F.shiftrightunsigned(value, 64 - bits)


def running_totals(
    df: DataFrame, groups: Sequence[str], value: str, weights: Sequence[str], descending: bool = False
) -> DataFrame:
    """Add running sums ``cum_<w>``, those before the row ``prev_<w>`` and the group's ``total_<w>`` of each weight.

    ``df`` holds one row per (groups, value) with the weights already summed. Its rows are dealt
    to tasks by ranges of (groups, value), so a large group is cut into ranges like any other
    rows. Each range is summed on its own; the totals of the ranges before it, one row per group
    and range, give its start.
    """
    g = list(groups)
    order = F.col(value).desc() if descending else F.col(value).asc()
    # Written once, as rows and totals must see the same ranges.
    dealt = cut_lineage(df.repartitionByRange(*g, order).withColumn("_range", F.spark_partition_id()), "ranges")
    inside = Window.partitionBy(*g, "_range").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(*g).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = dealt.groupBy(*g, "_range").agg(*[F.sum(w).alias(f"_s_{w}") for w in weights])
    starts = sums.select(
        *g, "_range", *[F.coalesce(F.sum(f"_s_{w}").over(before), F.lit(0)).alias(f"_lo_{w}") for w in weights],
        *[F.sum(f"_s_{w}").over(Window.partitionBy(*g)).alias(f"total_{w}") for w in weights],
    )
    running = dealt.select("*", *[F.sum(w).over(inside).alias(f"_in_{w}") for w in weights]).join(starts, [*g, "_range"])
    total = {w: F.col(f"_lo_{w}") + F.col(f"_in_{w}") for w in weights}
    return running.select(
        *df.columns, *[t.alias(f"cum_{w}") for w, t in total.items()], *[(t - F.col(w)).alias(f"prev_{w}") for w, t in total.items()],
        *[f"total_{w}" for w in weights],
    )


def exact_quantiles(df: DataFrame, groups: Sequence[str], value: str, qs: Sequence[float], name: str = "q") -> DataFrame:
    """Quantiles per group interpolating linearly between order statistics.

    Returns (groups, q, value); groups without a non-null value are absent. Values are counted
    first, and running counts tell which values stand at the wanted ranks, so no group is sorted
    or held in one task.
    """
    g = list(groups)
    counts = df.where(F.col(value).isNotNull()).groupBy(*g, value).agg(F.count("*").alias("_c"))
    running = running_totals(counts, g, value, ["_c"])
    wanted = F.transform(
        F.array(*[F.lit(float(q)) for q in qs]),
        lambda q: F.struct(q.alias("q"), ((F.col("total__c") - 1) * q).alias("h")),
    )
    here = lambda rank: (rank >= F.col("prev__c")) & (rank < F.col("cum__c"))  # ranks from 0
    hits = running.select(
        *g, value, "prev__c", "cum__c", F.explode(F.filter(wanted, lambda w: here(F.floor(w["h"])) | here(F.ceil(w["h"])))).alias("_w")
    )
    h, v = F.col("_w.h"), F.col(value).cast("double")
    found = hits.groupBy(*g, F.col("_w.q").alias(name), h.alias("_h")).agg(
        F.max(F.when(here(F.floor(h)), v)).alias("_low"), F.max(F.when(here(F.ceil(h)), v)).alias("_high")
    )
    between = F.col("_low") + (F.col("_high") - F.col("_low")) * (F.col("_h") - F.floor("_h"))
    return found.select(*g, name, between.alias("value"))
