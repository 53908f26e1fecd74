"""Data-quality operators: profiles, key checks, duplicates, ranges and order checks.

Profiles are computed in long form (one row per (column, value) after an unpivot) so
each column's statistics are one grouped aggregate with map-side partial aggregation,
instead of hundreds of distinct aggregates over the full width of every row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    ByteType,
    StringType,
)

from sportframe.functions.exprs import flag, goal_from_text
from sportframe.operators.frames import side_by_side
from sportframe.operators.ranks import exact_quantiles
from sportframe.sources.tables import FILE_PATH, ROW_INDEX

NUMERIC = (IntegerType, LongType, ShortType, ByteType, DoubleType, FloatType, DecimalType)
PROFILE_PERCENTILES = (0.01, 0.05, 0.5, 0.95, 0.99)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC) and not isinstance(f.dataType, BooleanType)]


def text_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _unpivot(df: DataFrame, columns: Sequence[str], cast: str) -> DataFrame:
    pairs = ", ".join(f"'{c}', cast(`{c}` as {cast})" for c in columns)
    return df.select(F.expr(f"stack({len(columns)}, {pairs}) as (column, value)"))


def column_profile(df: DataFrame, approximate: bool = False, accuracy: int = 10000) -> DataFrame:
    """One row per column: type, nulls, distinct and numeric statistics.

    Exact mode interpolates percentiles linearly between order statistics. ``approximate``
    switches to ``percentile_approx`` and ``approx_count_distinct`` for very wide or
    high-cardinality inputs.
    """
    types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    num = numeric_columns(df)
    other = [c for c in df.columns if c not in num]
    spark = df.sparkSession
    ps = list(PROFILE_PERCENTILES)
    parts = []
    if num:
        long = _unpivot(df, num, "double")
        v = F.col("value")
        dist = F.approx_count_distinct(v) if approximate else F.count_distinct(v)
        aggs = [
            F.count("*").alias("rows"),
            F.count(v).alias("non_null"),
            dist.alias("distinct"),
            F.count(F.when(v == 0, 1)).alias("zeros"),
            F.avg(v).alias("mean"),
            F.stddev_samp(v).alias("std"),
            F.min(v).alias("min"),
            F.max(v).alias("max"),
        ]
        if approximate:
            stats = long.groupBy("column").agg(*aggs, F.percentile_approx(v, ps, accuracy).alias("_p"))
        else:
            q = exact_quantiles(long, ["column"], "value", ps)
            wide = q.groupBy("column").agg(
                *[F.max(F.when(F.col("q") == p, F.col("value"))).alias(f"_q{i}") for i, p in enumerate(ps)]
            ).select("column", F.array(*[F.col(f"_q{i}") for i in range(len(ps))]).alias("_p"))
            stats = long.groupBy("column").agg(*aggs).join(wide, "column", "left")
        parts.append(
            stats.select(
                "column", "rows", "non_null", "distinct", "zeros",
                (F.col("zeros") / F.col("rows")).alias("zero_rate"),
                "mean", "std", "min",
                *[F.col("_p")[i].cast("double").alias(f"p{int(round(p * 100))}") for i, p in enumerate(ps)],
                "max",
            )
        )
    if other:
        long = _unpivot(df, other, "string")
        v = F.col("value")
        dist = F.approx_count_distinct(v) if approximate else F.count_distinct(v)
        stats = long.groupBy("column").agg(
            F.count("*").alias("rows"), F.count(v).alias("non_null"), dist.alias("distinct")
        )
        nulls = {n: F.lit(None).cast("double") for n in
                 ["zero_rate", "mean", "std", "min", "p1", "p5", "p50", "p95", "p99", "max"]}
        parts.append(
            stats.select(
                "column", "rows", "non_null", "distinct", F.lit(None).cast("bigint").alias("zeros"),
                *[c.alias(n) for n, c in nulls.items()],
            )
        )
    out = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    type_map = spark.createDataFrame(list(types.items()), "column string, type string")
    out = out.join(F.broadcast(type_map), "column")
    return out.select(
        "column",
        "type",
        F.col("non_null").cast("bigint"),
        (F.col("rows") - F.col("non_null")).cast("bigint").alias("missing"),
        ((F.col("rows") - F.col("non_null")) / F.col("rows")).alias("missing_rate"),
        F.col("distinct").cast("bigint"),
        F.col("zeros").cast("bigint"),
        "zero_rate", "mean", "std", "min", "p1", "p5", "p50", "p95", "p99", "max",
    )


def approx_column_percentiles(df: DataFrame, ps=PROFILE_PERCENTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of every numeric column; rank error at most 1/accuracy.

    Values returned are actual column values.
    """
    num = numeric_columns(df)
    long = _unpivot(df, num, "double").where(F.col("value").isNotNull())
    q = long.groupBy("column").agg(F.percentile_approx("value", list(ps), accuracy).alias("_q"))
    arr = F.arrays_zip(F.array(*[F.lit(float(p)) for p in ps]).alias("p"), F.col("_q").alias("value"))
    return q.select("column", F.inline(arr)).select(
        "column", F.col("p").cast("double"), F.col("value").cast("double")
    )


def _null_and_distinct(df: DataFrame) -> DataFrame:
    """(column, rows, nulls, distinct) for every column, one unpivot per type family."""
    by_type: dict[str, list[str]] = {}
    for f in df.schema.fields:
        by_type.setdefault(f.dataType.simpleString(), []).append(f.name)
    parts = []
    for typ, cols in by_type.items():
        long = _unpivot(df, cols, typ)
        parts.append(
            long.groupBy("column").agg(
                F.count("*").alias("rows"),
                (F.count("*") - F.count("value")).alias("nulls"),
                F.count_distinct("value").alias("distinct"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def null_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per (table, column) with nulls: null count, null fraction and distinct values."""
    parts = []
    for name, df in tables.items():
        s = _null_and_distinct(df).where(F.col("nulls") > 0)
        parts.append(
            s.select(
                F.lit(name).alias("table"),
                "column",
                F.col("nulls").cast("bigint"),
                (F.col("nulls") / F.col("rows")).alias("null_percent"),
                F.col("distinct").cast("bigint"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dataset_overview(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows, columns by type family and missing cells, in one pass each."""
    parts = []
    for name, df in tables.items():
        ncols = len(df.columns)
        n_num = len(numeric_columns(df))
        n_txt = len(text_columns(df))
        missing = sum((F.count("*") - F.count(F.col(f"`{c}`")) for c in df.columns), F.lit(0))
        agg = df.agg(F.count("*").alias("rows"), missing.alias("missing_cells"))
        parts.append(
            agg.select(
                F.lit(name).alias("table"),
                F.col("rows").cast("bigint"),
                F.lit(ncols).cast("bigint").alias("columns"),
                F.lit(n_num).cast("bigint").alias("numeric_columns"),
                F.lit(n_txt).cast("bigint").alias("text_columns"),
                F.col("missing_cells").cast("bigint"),
                F.try_divide(F.col("missing_cells").cast("double"),
                             F.col("rows") * F.lit(ncols)).alias("missing_rate"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def join_key_checks(events: DataFrame, matches: DataFrame, key: str = "id_odsp") -> DataFrame:
    """Nine key checks of a many-to-one join from events to matches."""
    ev = events.groupBy(key).agg(F.count("*").alias("_n"))
    mt = matches.groupBy(key).agg(F.count("*").alias("_m"))
    j = ev.join(mt, ev[key].eqNullSafe(mt[key]), "full").select(
        F.coalesce(ev[key], mt[key]).alias(key), "_n", "_m"
    )
    k = F.col(key)
    a = j.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("event_rows"),
        F.coalesce(F.sum("_m"), F.lit(0)).alias("match_rows"),
        F.count(F.when(k.isNotNull() & F.col("_n").isNotNull(), 1)).alias("event_keys_distinct"),
        F.count(F.when(k.isNotNull() & F.col("_m").isNotNull(), 1)).alias("match_keys_distinct"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("_n"))), F.lit(0)).alias("event_keys_null"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("_m"))), F.lit(0)).alias("match_keys_null"),
        F.count(F.when(k.isNotNull() & (F.col("_m") > 1), 1)).alias("match_keys_duplicated"),
        F.count(F.when(k.isNotNull() & F.col("_n").isNotNull() & F.col("_m").isNull(), 1)).alias(
            "event_keys_without_match"),
        F.count(F.when(k.isNotNull() & F.col("_m").isNotNull() & F.col("_n").isNull(), 1)).alias(
            "match_keys_without_events"),
    )
    checks = ["event_rows", "match_rows", "event_keys_distinct", "match_keys_distinct",
              "event_keys_null", "match_keys_null", "match_keys_duplicated",
              "event_keys_without_match", "match_keys_without_events"]
    gated = {"event_keys_null", "match_keys_null", "match_keys_duplicated"}
    rows = ", ".join(f"'{c}', cast({c} as bigint)" for c in checks)
    long = a.select(F.expr(f"stack({len(checks)}, {rows}) as (check, value)"))
    passed = F.when(F.col("check").isin(list(gated)), F.col("value") == 0).otherwise(
        F.lit(None).cast("boolean"))
    return long.select("check", "value", passed.alias("passed"))


def join_summary(events: DataFrame, matches: DataFrame, key: str = "id_odsp") -> DataFrame:
    """Sizes of the left join of events to matches and the share of matched events."""
    ev = events.groupBy(key).agg(F.count("*").alias("_n"))
    mt = matches.groupBy(key).agg(F.count("*").alias("_m"))
    j = ev.join(mt, ev[key].eqNullSafe(mt[key]), "full").select(
        F.coalesce(ev[key], mt[key]).alias(key), "_n", "_m"
    )
    hit = F.col(key).isNotNull() & F.col("_n").isNotNull() & F.col("_m").isNotNull()
    a = j.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("event_rows"),
        F.coalesce(F.sum("_m"), F.lit(0)).cast("bigint").alias("match_rows"),
        F.coalesce(F.sum(F.when(hit, F.col("_n") * F.col("_m")).otherwise(F.col("_n"))), F.lit(0))
        .cast("bigint").alias("merged_rows"),
        F.coalesce(F.sum(F.when(hit, F.col("_n"))), F.lit(0)).cast("bigint").alias("matched_rows"),
        F.count(F.when(hit, 1)).cast("bigint").alias("merged_matches"),
    )
    return a.select(
        "event_rows", "match_rows", "merged_rows", "matched_rows",
        F.try_divide(F.col("matched_rows").cast("double"), F.col("event_rows")).alias("match_rate"),
        "merged_matches",
    )


def duplicate_report(events: DataFrame, id_col: str = "id_event") -> DataFrame:
    """Surplus full rows before and after de-duplication, and repeated event ids."""
    total = events.agg(F.count("*").alias("rows_before"))
    distinct_rows = events.distinct().agg(F.count("*").alias("rows_after"))
    ids = events.groupBy(id_col).agg(F.count("*").alias("_n")).agg(
        F.count("*").alias("_ids"),
        F.count(F.when(F.col("_n") > 1, 1)).alias("ids_repeated"),
        F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias("rows_with_repeated_ids"),
    )
    j = side_by_side(total, distinct_rows, ids)
    return j.select(
        F.col("rows_before").cast("bigint"),
        (F.col("rows_before") - F.col("rows_after")).cast("bigint").alias("surplus_rows_before"),
        F.col("rows_after").cast("bigint"),
        F.lit(0).cast("bigint").alias("surplus_rows_after"),
        (F.col("rows_before") - F.col("_ids")).cast("bigint").alias("surplus_ids"),
        F.col("ids_repeated").cast("bigint"),
        F.col("rows_with_repeated_ids").cast("bigint"),
    )


def order_consistency(events: DataFrame, key: str = "id_odsp") -> DataFrame:
    """Per match in file order: falling or repeated order values and falling minutes.

    ``events`` must carry the file-order columns of ``read_table(file_order=True)``.
    """
    w = Window.partitionBy(key).orderBy(FILE_PATH, ROW_INDEX)
    prev = w.rowsBetween(Window.unboundedPreceding, -1)
    prev_order = F.last("sort_order", ignorenulls=True).over(prev)
    prev_time = F.last("time", ignorenulls=True).over(prev)
    same = F.count("*").over(Window.partitionBy(key, "sort_order"))
    marked = events.select(
        key,
        flag(F.col("sort_order").isNotNull() & (F.col("sort_order") < prev_order)).alias("_dec"),
        flag(F.col("sort_order").isNotNull() & (same > 1)).alias("_rep"),
        flag(F.col("time").isNotNull() & (F.col("time") < prev_time - 5)).alias("_drop"),
    )
    return marked.groupBy(key).agg(
        F.count("*").cast("bigint").alias("rows"),
        F.sum("_dec").cast("bigint").alias("decreasing_order"),
        F.sum("_rep").cast("bigint").alias("repeated_order"),
        F.sum("_drop").cast("bigint").alias("time_drops"),
    )


def range_rules() -> dict[str, Column]:
    """Tests for impossible values by name. Null fails membership rules and passes range rules."""
    def not_in(c, values):
        return F.col(c).isNull() | ~F.col(c).isin(values)

    return {
        "time_out_of_range": F.col("time").isNotNull() & ~F.col("time").between(0, 130),
        "side_invalid": not_in("side", [1, 2]),
        "goal_negative": F.col("is_goal").isNotNull() & (F.col("is_goal") < 0),
        "order_not_positive": F.col("sort_order").isNotNull() & (F.col("sort_order") <= 0),
        "goal_not_binary": not_in("is_goal", [0, 1]),
        "fast_break_not_binary": not_in("fast_break", [0, 1]),
    }


def range_violations(events: DataFrame) -> DataFrame:
    """Counts of impossible values in the event log by rule."""
    rules = range_rules()
    a = events.agg(F.count("*").alias("_rows"), *[F.count(F.when(r, 1)).alias(n) for n, r in rules.items()])
    pairs = ", ".join(f"'{n}', cast({n} as bigint)" for n in rules)
    long = a.select("_rows", F.expr(f"stack({len(rules)}, {pairs}) as (rule, violations)"))
    return long.select("rule", "violations",
                       F.try_divide(F.col("violations").cast("double"), F.col("_rows")).alias("rate"))


def broken_rules(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Distinct event rows with ``rules``, the names of those each breaks, and its ``copies``.

    The rules are those of ``range_rules`` and ``unknown_match``, for events of no known match.
    ``rules`` is empty for clean rows.
    """
    rows = events.groupBy(*events.columns).agg(F.count("*").alias("copies"))
    known = matches.select("id_odsp", F.lit(True).alias("_known")).distinct()
    rules = range_rules() | {"unknown_match": F.col("_known").isNull()}
    names = F.concat_ws(",", *[F.when(broken, name) for name, broken in rules.items()])
    return rows.join(known, "id_odsp", "left").select(*events.columns, names.alias("rules"), "copies")


def quarantine_report(marked: DataFrame) -> DataFrame:
    """Rows read, repeats among them, clean rows and distinct rows that break each rule, as (measure, rows)."""
    totals = marked.agg(F.sum("copies").alias("rows_read"), F.sum(F.col("copies") - 1).alias("repeats"), F.count(F.when(F.col("rules") == "", 1)).alias("clean_rows"))
    totals = totals.select(F.expr("stack(3, 'rows_read', rows_read, 'repeats', repeats, 'clean_rows', clean_rows) as (measure, rows)"))
    counted = marked.where("rules <> ''").select(F.explode(F.split("rules", ",")).alias("measure")).groupBy("measure").agg(F.count("*").alias("rows"))
    names = marked.sparkSession.createDataFrame([(name,) for name in (*range_rules(), "unknown_match")], "measure string")
    return totals.union(names.join(counted, "measure", "left")).fillna(0, ["rows"])


def binary_validation(events: DataFrame, flags: Sequence[str], key: str = "id_odsp") -> DataFrame:
    """Per 0/1 flag: present, binary, distinct values, nulls, positive rows and matches."""
    spark = events.sparkSession
    present = [f for f in flags if f in events.columns]
    absent = [f for f in flags if f not in events.columns]
    parts = []
    if present:
        pairs = ", ".join(f"'{c}', cast(`{c}` as bigint)" for c in present)
        long = events.select(key, F.expr(f"stack({len(present)}, {pairs}) as (flag, value)"))
        v = F.col("value")
        a = long.groupBy("flag").agg(
            F.coalesce(F.bool_and(F.when(v.isNotNull(), v.isin(0, 1))), F.lit(True)).alias("is_binary"),
            F.array_sort(F.collect_set(v)).alias("values"),
            (F.count("*") - F.count(v)).cast("bigint").alias("nulls"),
            F.count(F.when(v == 1, 1)).cast("bigint").alias("positive_rows"),
            F.count_distinct(F.when(v == 1, F.col(key))).cast("bigint").alias("positive_matches"),
        )
        parts.append(a.select("flag", F.lit(True).alias("exists"), "is_binary", "values", "nulls",
                              "positive_rows", "positive_matches"))
    if absent:
        parts.append(spark.createDataFrame(
            [(f, False, None, None, None, None, None) for f in absent],
            "flag string, exists boolean, is_binary boolean, values array<bigint>, nulls bigint, "
            "positive_rows bigint, positive_matches bigint",
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_order_monotone(df: DataFrame, column: str, block_rows: int = 1 << 20) -> DataFrame:
    """One row with ``ok``: non-null values never fall in file order.

    Rows are cut into blocks of consecutive file rows. Each block is checked on its own in
    parallel and reports its first and last non-null value; the small block table then
    checks the boundaries in (file, block) order.
    """
    blk = (F.col(ROW_INDEX) / F.lit(block_rows)).cast("bigint")
    rows = df.select(F.col(FILE_PATH), blk.alias("_blk"), F.col(ROW_INDEX), F.col(column).alias("_v")) \
        .where(F.col("_v").isNotNull())
    w = Window.partitionBy(FILE_PATH, "_blk").orderBy(ROW_INDEX)
    inside = rows.select(FILE_PATH, "_blk", ROW_INDEX, "_v",
                         (F.col("_v") < F.lag("_v").over(w)).alias("_fall"))
    blocks = inside.groupBy(FILE_PATH, "_blk").agg(
        F.min_by("_v", ROW_INDEX).alias("_first"),
        F.max_by("_v", ROW_INDEX).alias("_last"),
        F.coalesce(F.bool_or("_fall"), F.lit(False)).alias("_fall"),
    )
    bw = Window.orderBy(FILE_PATH, "_blk")
    edges = blocks.select(
        "_fall", (F.col("_first") < F.lag("_last").over(bw)).alias("_edge_fall")
    )
    return edges.agg(
        (~F.coalesce(F.bool_or(F.col("_fall") | F.coalesce(F.col("_edge_fall"), F.lit(False))),
                     F.lit(False))).alias("ok")
    )


def date_diagnostics(matches: DataFrame) -> DataFrame:
    """Null, earliest, latest and distinct dates, and whether rows are in date order."""
    stats = matches.agg(
        F.count("*").cast("bigint").alias("rows"),
        (F.count("*") - F.count("date")).cast("bigint").alias("null_dates"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count_distinct("date").cast("bigint").alias("distinct_dates"),
    )
    mono = file_order_monotone(matches, "date").select(F.col("ok").alias("is_chronological"))
    return side_by_side(stats, mono)


def group_size_stats(df: DataFrame, key: str = "id_odsp") -> DataFrame:
    """Distribution of rows per key (a null key is its own group)."""
    sizes = df.groupBy(key).agg(F.count("*").cast("double").alias("n"))
    ps = list(PROFILE_PERCENTILES)
    a = sizes.agg(
        F.count("*").cast("bigint").alias("groups"),
        F.avg("n").alias("mean"),
        F.stddev_samp("n").alias("std"),
        F.min("n").alias("min"),
        F.percentile("n", ps).alias("_p"),
        F.max("n").alias("max"),
    )
    return a.select("groups", "mean", "std", "min",
                    *[F.col("_p")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(ps)],
                    "max")


HISTOGRAM_EDGES = (-1, 0, 15, 30, 45, 60, 75, 90, 105, 130)


def time_histogram(events: DataFrame, edges=HISTOGRAM_EDGES) -> DataFrame:
    """Right-closed minute buckets; empty buckets kept, other minutes in a null bucket."""
    spark = events.sparkSession
    t = F.col("time")
    b = None
    for i in range(len(edges) - 1):
        cond = (t > edges[i]) & (t <= edges[i + 1])
        b = F.when(cond, F.lit(i)) if b is None else b.when(cond, F.lit(i))
    counts = events.groupBy(b.alias("_i")).agg(F.count("*").alias("rows"))
    buckets = spark.createDataFrame(
        [(i, f"({edges[i]}, {edges[i + 1]}]", edges[i], edges[i + 1]) for i in range(len(edges) - 1)],
        "_i int, bucket string, low int, high int",
    )
    total = F.sum("rows").over(Window.partitionBy())
    j = buckets.join(counts, buckets["_i"].eqNullSafe(counts["_i"]), "full").select(
        "bucket", "low", "high", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")
    )
    return j.select("bucket", "low", "high", "rows", (F.col("rows") / total).alias("share"))


def side_totals(events: DataFrame) -> DataFrame:
    a = events.groupBy("side").agg(
        F.count("*").cast("bigint").alias("events"),
        F.count(F.when(F.col("is_goal") == 1, 1)).cast("bigint").alias("goals"),
    )
    return a.select("side", "events", "goals",
                    (F.col("events") / F.sum("events").over(Window.partitionBy())).alias("share"))


def goal_semantics(events: DataFrame, key: str = "id_odsp") -> DataFrame:
    """The goal flag column against goals read from commentary."""
    by_flag = flag(F.col("is_goal") == 1)
    by_text = goal_from_text()
    x = events.select(key, by_flag.alias("a"), by_text.alias("b"))
    a = x.agg(
        F.sum("a").alias("ta"), F.count(F.when(F.col("a") != 0, 1)).alias("na"),
        F.count_distinct(F.when(F.col("a") == 1, F.col(key))).alias("ma"),
        F.sum("b").alias("tb"), F.count(F.when(F.col("b") != 0, 1)).alias("nb"),
        F.count_distinct(F.when(F.col("b") == 1, F.col(key))).alias("mb"),
        F.count(F.when(F.col("a") == F.col("b"), 1)).alias("agree"),
    )
    return a.select(F.expr(
        "stack(2, 'is_goal', cast(ta as bigint), cast(na as bigint), cast(ma as bigint), cast(agree as bigint), "
        "'goal_text', cast(tb as bigint), cast(nb as bigint), cast(mb as bigint), cast(agree as bigint)) "
        "as (definition, total, nonzero_rows, matches, agree_rows)"
    ))


def label_validation(minute_labels: DataFrame, goals: DataFrame, key: str = "id_odsp",
                     targets=(("home_scores_next_half", "second_half_home_goals"),
                              ("away_scores_next_half", "second_half_away_goals"))) -> DataFrame:
    """Check labels attached to minute rows: binary, constant per match, equal to goals > 0.

    ``goals`` holds the independently counted second-half goals per match.
    """
    spark = minute_labels.sparkSession
    rows = []
    cols = set(minute_labels.columns)
    j = minute_labels.join(goals.select(key, *[g for _, g in targets]), key, "left")
    parts = []
    for label, goal in targets:
        if label not in cols:
            rows.append((label, False, None, None, None, None))
            continue
        v = F.col(label)
        per_match = j.groupBy(key).agg(
            F.bool_and(F.coalesce(v.isin(0, 1), F.lit(False))).alias("_bin"),
            (F.count_distinct(v) + F.max(flag(v.isNull())) <= 1).alias("_const"),
            F.bool_and(F.coalesce(v == flag(F.coalesce(F.col(goal), F.lit(0)) > 0), F.lit(False))).alias("_rule"),
            F.max(flag(v == 1)).alias("_pos"),
        )
        parts.append(per_match.agg(
            F.lit(label).alias("target"), F.lit(True).alias("exists"),
            F.coalesce(F.bool_and("_bin"), F.lit(True)).alias("binary"),
            F.coalesce(F.bool_and("_const"), F.lit(True)).alias("constant_per_match"),
            F.coalesce(F.bool_and("_rule"), F.lit(True)).alias("matches_goal_rule"),
            F.coalesce(F.sum("_pos"), F.lit(0)).cast("bigint").alias("positive_matches"),
        ))
    if rows:
        parts.append(spark.createDataFrame(rows, "target string, exists boolean, binary boolean, "
                                                 "constant_per_match boolean, matches_goal_rule boolean, "
                                                 "positive_matches bigint"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ordered_preview(df: DataFrame, keys, n: int = 20) -> DataFrame:
    """The first ``n`` rows in a stable order: ``keys``, then every other column, nulls last.

    Ordering on every column makes the rows independent of file order and partitioning.
    ``orderBy`` followed by ``limit`` plans as a top-k: each task keeps its best ``n``
    rows and one task merges those, so the table is never fully sorted or shuffled.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    return df.orderBy(*[F.col(c).asc_nulls_last() for c in [*keys, *rest]]).limit(n)
