"""Checks that compare a table before and after a processing stage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, IntegerType, LongType, StringType

from sportframe.operators.frames import side_by_side
from sportframe.operators.quality import column_profile


def _null_cells(df: DataFrame):
    return sum((F.count("*") - F.count(F.col(f"`{c}`")) for c in df.columns), F.lit(0))


def stage_diff(before: DataFrame, after: DataFrame, skipped: list[str] | None = None) -> DataFrame:
    """Rows, columns and null cells in and out of a stage; columns created, dropped, kept.

    Returns (item, value, details) rows. Kept columns whose type changed are 'updated'.
    """
    b_types = {f.name: f.dataType.simpleString() for f in before.schema.fields}
    a_types = {f.name: f.dataType.simpleString() for f in after.schema.fields}
    created = [c for c in a_types if c not in b_types]
    dropped = [c for c in b_types if c not in a_types]
    updated = [c for c in a_types if c in b_types and a_types[c] != b_types[c]]
    kept = [c for c in a_types if c in b_types and a_types[c] == b_types[c]]
    stats = side_by_side(
        before.agg(F.count("*").alias("rows_in"), _null_cells(before).alias("null_cells_in")),
        after.agg(F.count("*").alias("rows_out"), _null_cells(after).alias("null_cells_out")),
    )
    lists = {"created": created, "dropped": dropped, "updated": updated, "kept": kept, "skipped": skipped or []}
    rows = [(f"columns_{k}", float(len(v)), ",".join(v)) for k, v in lists.items()]
    rows += [("columns_in", float(len(b_types)), None), ("columns_out", float(len(a_types)), None)]
    spark = before.sparkSession
    fixed = spark.createDataFrame(rows, "item string, value double, details string")
    counted = stats.select(F.expr(
        "stack(4, 'rows_in', cast(rows_in as double), 'rows_out', cast(rows_out as double), "
        "'null_cells_in', cast(null_cells_in as double), 'null_cells_out', cast(null_cells_out as double)) "
        "as (item, value)"), F.lit(None).cast("string").alias("details"))
    return counted.unionByName(fixed)


def profile_diff(before: DataFrame, after: DataFrame) -> DataFrame:
    """Column profiles before and after a stage, joined: status, type, missing rate, distinct."""
    b = column_profile(before).select("column", F.col("type").alias("type_before"),
                                      F.col("missing_rate").alias("missing_rate_before"),
                                      F.col("distinct").alias("distinct_before"))
    a = column_profile(after).select("column", F.col("type").alias("type_after"),
                                     F.col("missing_rate").alias("missing_rate_after"),
                                     F.col("distinct").alias("distinct_after"))
    j = b.join(a, "column", "full")
    status = (F.when(F.col("type_before").isNull(), "created").when(F.col("type_after").isNull(), "dropped")
              .otherwise("kept"))
    return j.select("column", status.alias("status"), "type_before", "type_after", "missing_rate_before",
                    "missing_rate_after", "distinct_before", "distinct_after")


INTEGRAL = (IntegerType, LongType)


def minute_table_checks(minute: DataFrame, counts: list[str], labels: list[str], key: str = "id_odsp",
                        grid: int = 45) -> DataFrame:
    """Type contract, feature counts by type, rows per match and null cells of a minute table."""
    spark = minute.sparkSession
    fields = {f.name: f.dataType for f in minute.schema.fields}
    bad_types = [c for c in counts + labels if c in fields and not isinstance(fields[c], INTEGRAL)]
    missing = [c for c in counts + labels if c not in fields]
    by_type = {}
    for f in minute.schema.fields:
        k = ("integer" if isinstance(f.dataType, INTEGRAL) else "double" if isinstance(f.dataType, (DoubleType, FloatType))
             else "string" if isinstance(f.dataType, StringType) else "date" if isinstance(f.dataType, DateType)
             else f.dataType.simpleString())
        by_type.setdefault(k, 0)
        by_type[k] += 1
    per = minute.groupBy(key).agg(F.count("*").alias("n"))
    stats = side_by_side(
        per.agg(F.count("*").alias("matches"), F.min("n").alias("min_rows"), F.max("n").alias("max_rows"),
                F.sum("n").alias("rows"), F.count(F.when(F.col("n") != grid, 1)).alias("matches_off_grid")),
        minute.agg(_null_cells(minute).alias("null_cells")),
    )
    checks = stats.select(F.expr(
        f"stack(7, 'matches', cast(matches as double), cast(null as boolean), "
        f"'rows', cast(rows as double), rows = matches * {grid}, "
        f"'expected_rows', cast(matches * {grid} as double), cast(null as boolean), "
        f"'min_rows_per_match', cast(min_rows as double), min_rows = {grid}, "
        f"'max_rows_per_match', cast(max_rows as double), max_rows = {grid}, "
        f"'matches_off_grid', cast(matches_off_grid as double), matches_off_grid = 0, "
        f"'null_cells', cast(null_cells as double), cast(null as boolean)) as (check, value, passed)"),
        F.lit(None).cast("string").alias("details"))
    fixed = [("integer_type_contract", float(len(bad_types)), not bad_types and not missing,
              ",".join(bad_types + missing) or None)]
    fixed += [(f"columns_{k}", float(v), None, None) for k, v in sorted(by_type.items())]
    return checks.unionByName(spark.createDataFrame(fixed, "check string, value double, passed boolean, details string"))
