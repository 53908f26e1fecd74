"""Session helpers: shared storage locations and fresh output folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints and stage tables.

    It is read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder).
    Jobs write stage tables, streaming checkpoints and cut lineage only below it, so
    every executor sees the same files and lost executors can be replaced.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs"
        )
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never used path below the shared root for one run of one job."""
    return f"{shared_root(spark)}/sportframe/{purpose}/{uuid.uuid4().hex}"


def cut_lineage(df, purpose: str = "lineage", **options: str):
    """Write ``df`` as a Parquet table below the shared root and read it back.

    Later passes (parameter fits, ranks, cut-offs) read the written table instead of
    re-running the plan, and a lost executor re-reads files instead of recomputing the
    lineage. The write is one job, and readers prune the columns they do not use.
    ``options`` are those of the Parquet writer.
    """
    spark = df.sparkSession
    path = new_folder(spark, purpose)
    df.write.options(**options).parquet(path)
    table = spark.read.parquet(path)
    table.written_to = path
    return table


def drop_written(df) -> None:
    """Remove a table that ``cut_lineage`` wrote in this run, once nothing will read it again."""
    context = df.sparkSession.sparkContext
    folder = context._jvm.org.apache.hadoop.fs.Path(df.written_to)
    folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
