"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sportframe.session import cut_lineage


def components(edges: DataFrame) -> DataFrame:
    """Return ``node, root``: the smallest node of its component for each node but roots.

    ``edges`` has two columns ``a`` and ``b`` of one orderable type; repeats, loops and
    either direction are fine. Each round points larger neighbours, then smaller ones, at the
    smallest known node, so the number of rounds grows with the logarithm of the longest
    chain. Every round is written to the shared folder and no node list reaches the driver.
    """
    state, pairs = None, cut_lineage(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    while True:
        both = pairs.union(pairs.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").where("b <> m").select("b", "m").union(low).toDF("a", "b").distinct()
        pairs = cut_lineage(small, "components")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return pairs.toDF("node", "root")
        state = now
