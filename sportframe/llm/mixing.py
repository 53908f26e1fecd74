"""Mixing sources to target weights by Efraimidis-Spirakis sampling without a global sort.

A source whose target exceeds its size is taken whole as often as it fits; the rest comes
from the documents with the smallest exponential keys. Keys are dealt to ranges of equal
probability, so a source's rows are only put in order within the one range where its budget
ends; all other ranges are taken or left as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sportframe.operators.frames import bounded_broadcast
from sportframe.session import cut_lineage

RANGE_ROWS = 20_000  # rows of a range, on average, if one source holds everything


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most_epochs: int) -> DataFrame:
    """``source, source_size, target`` for each source of ``sizes`` (source, source_size).

    Sources in code point order, null last, have the weights in turn. They share the total
    by weight; a source stops at ``most_epochs`` times its size and the others share the rest.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    cap = F.col("source_size") * F.lit(most_epochs)
    # Sources reach their cap in order of cap / weight: those before the first that doesn't are capped.
    filled = Window.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = filled.rowsBetween(Window.unboundedPreceding, -1), filled.rowsBetween(0, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum(cap).over(before), F.lit(0))) / F.sum("weight").over(after)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int") + 1))
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") < cap, F.col("level"))).over(Window.partitionBy()))
        .select("source", "source_size", F.least(cap.cast("double"), F.coalesce(F.col("level") * F.col("weight"), cap.cast("double"))).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (5, 2, 1),
    most_epochs: int = 3,
    quality: DataFrame | None = None,
    seed: int = 17,
    keep: list[str] | None = None,
) -> DataFrame:
    """``keep`` (default: all columns) of every row with ``size, source_size, target, taken``.

    ``docs`` has ``doc_id, text, source``. ``taken`` is the number of words the mix takes from
    the row, repeats counted: whole epochs first, then a last, partial one in which documents
    come by exponential keys that favour a higher weight in ``quality`` (``doc_id, worth``, one
    row an id; no row, null, 0 or less count as 1). The document at which the budget ends gives only the words that fit, so
    each source's sum is its target, rounded down. Keys depend on doc_id and ``seed`` alone:
    reruns agree. Null texts have size 0 and null is a source of its own; repeated rows and ids
    are rows of their own, in an order that doesn't matter to the result. Columns that have
    the four names already are replaced.
    """
    new = ["size", "source_size", "target", "taken"]
    keep = [c for c in keep or docs.columns if c not in new]
    chance = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.withColumn("size", word_count("text")).select(*keep, *sorted({"doc_id", "source"} - set(keep)), "size")
    rate = F.lit(1.0)
    if quality is not None:
        # Copied to the tasks if its measured size allows, so that the texts need no shuffle.
        worth = bounded_broadcast(cut_lineage(quality.select(F.col("doc_id").alias("_id"), F.col("worth").alias("_worth")), "mix"))
        rows = rows.join(worth, F.col("doc_id") == F.col("_id"), "left")
        rate = F.coalesce(F.when(F.col("_worth") > 0, F.col("_worth")), F.lit(1.0))
    # 1 - exp(-key) for an exponential key of this rate has the order of the keys.
    rows = cut_lineage(rows.withColumn("_draw", 1 - F.pow(chance, 1 / rate)).drop("_id", "_worth"), "mix")
    ranges = rows.count() // RANGE_ROWS + 64
    rows = rows.withColumn("range", F.floor(F.col("_draw") * ranges))
    sums = rows.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    sizes = cut_lineage(sums.groupBy("source").agg(F.sum("range_size").alias("source_size")), "mix")
    budget = source_targets(sizes, weights, most_epochs).withColumns(
        {
            "epochs": F.when(F.col("source_size") > 0, F.floor(F.floor("target") / F.col("source_size"))).otherwise(0),
            "rest": F.floor("target") - F.when(F.col("source_size") > 0, F.floor(F.floor("target") / F.col("source_size"))).otherwise(0) * F.col("source_size"),
        }
    )
    so_far = Window.partitionBy("source").orderBy("range")
    ends = (
        sums.withColumn("before", F.sum("range_size").over(so_far) - F.col("range_size"))
        .join(budget.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .where("before <= rest and before + range_size > rest")
        .select("of", F.col("range").alias("last_range"), "before")
    )
    plan = budget.withColumnRenamed("source", "of").join(ends.withColumnRenamed("of", "at"), F.col("of").eqNullSafe(F.col("at")), "left").drop("at")
    plan = cut_lineage(plan, "mix")  # one row a source
    marked = rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).drop("of")
    split = (F.col("range") == F.col("last_range")) & F.col("last_range").isNotNull()
    inside = Window.partitionBy("source").orderBy("_draw", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("rest") - F.col("before") - F.coalesce(F.sum("size").over(inside), F.lit(0))
    cut = marked.where(split).withColumn("part", F.greatest(F.lit(0), F.least("size", left)))
    whole = marked.where(~split).withColumn("part", F.when((F.col("range") < F.col("last_range")), F.col("size")).otherwise(0))
    taken = (F.col("epochs") * F.col("size") + F.col("part")).cast("bigint").alias("taken")
    return whole.unionByName(cut).select(*keep, "size", "source_size", "target", taken)
