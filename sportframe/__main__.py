"""Run one job by name and write its result as Parquet.

    python -m sportframe JOB BASE_DIR OUTPUT_DIR

BASE_DIR holds the raw tables (one Parquet folder or file per table). The session's
``spark.checkpoint.dir`` must name a shared folder; jobs write stage tables and cut long
lineage only below it.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sportframe.plans.catalog import JOBS


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sportframe", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS), help="job name")
    parser.add_argument("base_dir", help="folder of the raw Parquet tables")
    parser.add_argument("output_dir", help="where the result is written as Parquet")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"sportframe-{args.job}").getOrCreate()
    JOBS[args.job](spark, args.base_dir).write.mode("overwrite").parquet(args.output_dir)


if __name__ == "__main__":
    main()
