"""Live state from event streams with exactly-once results after restarts.

Each query reads a table as a file stream, tells exact repeats by digests kept in streaming
state, keeps running aggregates in the state store and emits updated keys per micro-batch. A
``foreachBatch`` sink writes every batch to its own folder named by batch id, so a batch
replayed after a failure overwrites itself instead of adding rows; the current state is
the latest emitted row per key. Restarting from the checkpoint resumes without double
counting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sportframe.functions.exprs import game_key, parse_score
from sportframe.operators import half_time


def _batch_writer(sink: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{sink}/batch={batch_id:09d}")

    return write


def run_to_end(stream: DataFrame, sink: str, checkpoint: str) -> None:
    """Process everything available now and stop; a later call resumes from the checkpoint."""
    q = stream.writeStream.outputMode("update").foreachBatch(_batch_writer(sink)) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def current_state(spark: SparkSession, sink: str, keys: list[str]) -> DataFrame:
    """The latest emitted row per key across all batch folders."""
    rows = spark.read.parquet(sink)
    cols = [c for c in rows.columns if c not in keys + ["_batch", "batch"]]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("_batch")).alias("_r"))
    return best.select(*keys, "_r.*")


def event_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream over a table folder, or over a single-file table in its parent folder.

    A batch takes all files that have arrived unless ``files_per_batch`` bounds them. Every batch
    passes over all state partitions, so small batches make a long backlog slow.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    folder, _, name = path.rstrip("/").rpartition("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path")
    single = [r["path"] for r in files.limit(2).collect()]
    if len(single) == 1 and single[0].endswith(f"/{name}"):
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def digested(rows: DataFrame, *columns: str) -> DataFrame:
    """The named columns of each row with ``_digest``, 128 bits for the whole row, so no long text stays in state.

    A hash passes over nulls, so it also takes which columns are null.
    """
    parts = [p for c in rows.columns for p in (F.col(c), F.col(c).isNull())]
    return rows.select(*columns, F.struct(*[F.xxhash64(F.lit(i), *parts).alias(f"h{i}") for i in (1, 2)]).alias("_digest"))


def first_copies(rows: DataFrame, key: str, *columns: str) -> DataFrame:
    """The named columns of each different row once, however late its repeats arrive."""
    return digested(rows, key, *columns).dropDuplicates([key, "_digest"]).drop("_digest")


def scoring_side() -> Column:
    """The side that scored, null if the event is no goal of either side."""
    return F.when((F.col("is_goal") == 1) & F.col("side").isin(1, 2), F.col("side"))


def goals_of(rows: str, side: int) -> Column:
    return F.size(F.filter(rows, lambda r: r["goal"] == side)).cast("bigint")


def minute_counts(events: DataFrame, last: int = 90) -> DataFrame:
    """Per (match, minute clipped to 1..last): events and goals per side, repeats once.

    State has one entry per match and minute: the digests of its different events. Repeats fall
    in the same minute, so no state for each event is needed.
    """
    d = digested(events.where(F.col("time").isNotNull()), "id_odsp", "time", "side", "is_goal")
    minute = F.least(F.greatest(F.col("time"), F.lit(1)), F.lit(last)).cast("int")
    found = F.collect_set(F.struct("_digest", scoring_side().alias("goal"))).alias("_rows")
    return d.groupBy("id_odsp", minute.alias("minute")).agg(found).select(
        "id_odsp", "minute", F.size("_rows").cast("bigint").alias("events"),
        goals_of("_rows", 1).alias("home_goals"), goals_of("_rows", 2).alias("away_goals"))


def match_score(events: DataFrame) -> DataFrame:
    """Per match: goals per side so far and the minute of the latest goal, repeats once.

    State has one entry per match: its different goals.
    """
    d = digested(events, "id_odsp", "time", "side", "is_goal")
    goal = F.when(scoring_side().isNotNull(), F.struct("_digest", scoring_side().alias("goal"), "time"))
    return d.groupBy("id_odsp").agg(F.collect_set(goal).alias("_goals")).select(
        "id_odsp", goals_of("_goals", 1).alias("home_goals"), goals_of("_goals", 2).alias("away_goals"),
        F.array_max(F.transform("_goals", lambda g: g["time"])).alias("last_goal_minute"))


def game_scores(plays: DataFrame) -> DataFrame:
    """Per game: the latest parseable score by (period, event) and the number of different plays.

    Neither changes with repeats, so none are removed, and a later copy of a play may bring its
    score. State holds the event numbers of a game, of which there are some hundreds.
    """
    v, h = parse_score("SCORE")
    x = plays.select("GAME_ID", "EVENTNUM", F.when(v.isNotNull(), F.struct("PERIOD", "EVENTNUM", v.alias("v"), h.alias("h"))).alias("_s"))
    x = x.groupBy("GAME_ID").agg(F.size(F.collect_set("EVENTNUM")).cast("bigint").alias("plays"), F.max("_s").alias("_s"))
    return x.select("GAME_ID", "plays", F.col("_s.v").alias("v"), F.col("_s.h").alias("h"))


def finish_game_scores(state: DataFrame) -> DataFrame:
    vs = F.coalesce(F.col("v"), F.lit(0.0)).cast("bigint")
    hs = F.coalesce(F.col("h"), F.lit(0.0)).cast("bigint")
    return state.select(game_key("GAME_ID").alias("game_id"), vs.alias("visitor_score"), hs.alias("home_score"),
                        (hs - vs).alias("home_margin"), F.col("plays").cast("bigint"))


def half_time_forecast(events: DataFrame, model: DataFrame) -> DataFrame:
    """Per match and target, the chance of a second-half goal; only matches past half time count.

    ``events`` may be a stream. Every feature is a sum over different first-half events, so a
    late event updates the forecast, and neither order nor repeats change it.
    """
    rows = first_copies(events, "id_odsp", *half_time.COLUMNS)
    past = F.max(F.when(F.col("time") > half_time.HALF, 1).otherwise(0)).alias("past_half")
    totals = rows.groupBy("id_odsp").agg(past, *half_time.feature_sums())
    return totals.select("id_odsp", "past_half", *[p.alias(t) for t, p in half_time.probabilities(model).items()])
