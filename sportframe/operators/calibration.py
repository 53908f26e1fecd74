"""Probability calibration fitted on validation rows and applied to test rows.

Platt scaling fits sigmoid(a * prob + b) for every (model, target) at once: each Newton
step is one grouped aggregate over the validation rows, and only the 2 x 2 systems per
group (parameters) come back to the driver. Isotonic calibration uses MLlib's
distributed pool-adjacent-violators fit per (model, target).
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sportframe.session import cut_lineage

PAIR = ["model", "target"]


def _sigmoid(z):
    return 1.0 / (1.0 + F.exp(-z))


def fit_platt(validation: DataFrame, l2: float = 1.0, max_iter: int = 50, tol: float = 1e-12) -> DataFrame:
    """(model, target, a, b, two_classes) minimising log loss + l2 * a**2 / 2 per pair."""
    v = validation.where(F.col("prob").isNotNull()).select(*PAIR, "prob", F.col("label").cast("double").alias("y"))
    classes = v.groupBy(*PAIR).agg((F.countDistinct("y") > 1).alias("two_classes")).collect()
    params = {(r["model"], r["target"]): [0.0, 0.0] for r in classes if r["two_classes"]}
    spark = validation.sparkSession
    if params:
        v = cut_lineage(v)
        for _ in range(max_iter):
            p = spark.createDataFrame([(m, t, a, b) for (m, t), (a, b) in params.items()],
                                      "model string, target string, a double, b double")
            s = _sigmoid(F.col("a") * F.col("prob") + F.col("b"))
            w = s * (1 - s)
            agg = v.join(F.broadcast(p), PAIR).groupBy(*PAIR).agg(
                F.sum((s - F.col("y")) * F.col("prob")).alias("ga"),
                F.sum(s - F.col("y")).alias("gb"),
                F.sum(w * F.col("prob") * F.col("prob")).alias("haa"),
                F.sum(w * F.col("prob")).alias("hab"),
                F.sum(w).alias("hbb"),
            ).collect()
            largest = 0.0
            for r in agg:
                key = (r["model"], r["target"])
                a, b = params[key]
                ga = r["ga"] + l2 * a
                gb = r["gb"]
                haa, hab, hbb = r["haa"] + l2, r["hab"], r["hbb"]
                det = haa * hbb - hab * hab
                if det <= 0 or not math.isfinite(det):
                    continue
                da = (hbb * ga - hab * gb) / det
                db = (haa * gb - hab * ga) / det
                params[key] = [a - da, b - db]
                largest = max(largest, abs(da), abs(db))
            if largest < tol:
                break
    rows = []
    for r in classes:
        key = (r["model"], r["target"])
        a, b = params.get(key, (None, None))
        rows.append((key[0], key[1], a, b, bool(r["two_classes"])))
    return spark.createDataFrame(rows, "model string, target string, a double, b double, two_classes boolean")


def apply_platt(test: DataFrame, fitted: DataFrame) -> DataFrame:
    t = test.where(F.col("prob").isNotNull())
    j = t.join(F.broadcast(fitted), PAIR, "left")
    cal = F.when(F.col("two_classes"), _sigmoid(F.col("a") * F.col("prob") + F.col("b"))).otherwise(F.col("prob"))
    return j.select(*PAIR, "id_odsp", "prob", cal.alias("calibrated"))


POOLS = "model string, target string, first double, last double, positives bigint, rows bigint"


def _pooled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pool adjacent violators: merge neighbours, sorted by pair and first, while their means fall.

    Means are compared as fractions of whole numbers, so no rounding decides. The points of a
    monotone fit to 0/1 labels form a convex line through whole numbers, so of n rows no more
    than about n to the power 2/3 pools are left.
    """
    pools: list[list] = []
    for batch in batches:
        for pool in zip(*(batch.column(c).to_pylist() for c in ("model", "target", "first", "last", "positives", "rows")), strict=True):
            if pools and pools[-1][:2] != list(pool[:2]):
                yield _as_batch(pools)
                pools = []
            pools.append(list(pool))
            while len(pools) > 1 and pools[-2][4] * pools[-1][5] >= pools[-1][4] * pools[-2][5]:
                _, _, _, last, positives, rows = pools.pop()
                pools[-1][3:] = [last, pools[-1][4] + positives, pools[-1][5] + rows]
    if pools:
        yield _as_batch(pools)


def _as_batch(pools: list[list]) -> pa.RecordBatch:
    types = [pa.string(), pa.string(), pa.float64(), pa.float64(), pa.int64(), pa.int64()]
    columns = [pa.array(c, t) for c, t in zip(zip(*pools, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, ["model", "target", "first", "last", "positives", "rows"])


def fit_isotonic(validation: DataFrame) -> DataFrame:
    """(model, target, above, below, last, value, next_value) of a monotone fit per pair.

    Equal probabilities are pooled first. Ranges of them are pooled on their own and their few
    pools once more together, which gives the fit of all rows. A row holds for probabilities
    from ``above`` to before ``below``: ``value`` up to ``last``, then a line to ``next_value``.
    Pairs with one label class have no rows.
    """
    prob = F.col("prob").cast("double")
    counts = validation.where(F.col("prob").isNotNull()).groupBy(*PAIR, prob.alias("first")).agg(
        F.max(prob).alias("last"), F.count(F.when(F.col("label") == 1, 1)).alias("positives"), F.count("*").alias("rows")
    )
    ranges = counts.repartitionByRange(*PAIR, "first").sortWithinPartitions(*PAIR, "first").mapInArrow(_pooled, POOLS)
    pools = cut_lineage(ranges.repartition(*PAIR).sortWithinPartitions(*PAIR, "first").mapInArrow(_pooled, POOLS), "isotonic")
    order = Window.partitionBy(*PAIR).orderBy("first")
    value = F.col("positives") / F.col("rows")
    infinite = F.lit(float("inf"))
    fitted = pools.select(
        *PAIR,
        F.when(F.lag("first").over(order).isNull(), -infinite).otherwise(F.col("first")).alias("above"),
        F.coalesce(F.lead("first").over(order), infinite).alias("below"),
        "last",
        value.alias("value"),
        F.coalesce(F.lead(value).over(order), value).alias("next_value"),
    )
    one_class = pools.groupBy(*PAIR).agg(F.sum("positives").alias("p"), F.sum("rows").alias("n")).where("p = 0 or p = n")
    return fitted.join(one_class, PAIR, "left_anti")


CELLS = 256


def apply_isotonic(test: DataFrame, fitted: DataFrame) -> DataFrame:
    """Linear interpolation between fitted points, constant outside, clipped to 0..1.

    Rows meet their part of the fit by an equal cell of the probability, so neither side is
    copied to all tasks or searched as a whole. Without a fit the probability stays.
    """
    cell = lambda x: F.floor(F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)) * CELLS)
    parts = fitted.withColumn("_cell", F.explode(F.sequence(cell(F.col("above")), cell(F.col("below")))))
    t = test.where(F.col("prob").isNotNull()).select(*PAIR, "id_odsp", F.col("prob").cast("double").alias("prob")).withColumn("_cell", cell(F.col("prob")))
    x = F.col("prob")
    found = t.join(parts, [*[t[c] == parts[c] for c in [*PAIR, "_cell"]], x >= parts["above"], x < parts["below"]], "left")
    share = (x - F.col("last")) / (F.col("below") - F.col("last"))
    y = F.when(x <= F.col("last"), F.col("value")).when(F.col("below") == float("inf"), F.col("value")).otherwise(
        F.col("value") + (F.col("next_value") - F.col("value")) * share
    )
    cal = F.least(F.greatest(F.coalesce(y, x), F.lit(0.0)), F.lit(1.0))
    return found.select(*[t[c] for c in PAIR], "id_odsp", "prob", cal.alias("calibrated"))
