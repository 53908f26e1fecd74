"""Jobs that write stage tables: the clean event stage and the keyed event upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sportframe.operators import quality
from sportframe.session import cut_lineage, drop_written, new_folder
from sportframe.sources import play_files, stage
from sportframe.sources.tables import FILE_PATH, ROW_INDEX, read_table

STAGE_COLUMNS = ["id_odsp", "id_event", "sort_order", "time", "side", "event_type", "event_type2", "is_goal",
                 "text", "player"]
QUARANTINE_COLUMNS = ["id_event", "id_odsp", "sort_order", "time", "side", "is_goal", "fast_break", "rules", "copies"]
PLAY_COLUMNS = ["source_file", "game_id", "EVENTNUM", "EVENTMSGTYPE", "PERIOD", *play_files.TEXTS]
UPSERT_COLUMNS = ["id_event", "id_odsp", "sort_order", "time", "side", "event_type", "is_goal", "text"]


def clean_event_stage(events: DataFrame) -> DataFrame:
    """Exact repeats removed, then null text -> '' and null player -> 'unknown_player'."""
    d = events.dropDuplicates()
    return d.select(
        *[F.coalesce(F.col("text"), F.lit("")).alias("text") if c == "text"
          else F.coalesce(F.col("player"), F.lit("unknown_player")).alias("player") if c == "player"
          else F.col(c) for c in d.columns]
    )


def run_load_match_events(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read with declared schemas (required columns checked first), de-duplicate, write.

    The stage table and a one-row report (rows read, repeats removed, rows written) become the
    next version of the tables below ``out_dir``, by default a fresh folder. A rerun supersedes
    what an earlier or stopped run left. The stage table is returned as read back from storage.
    """
    events = read_table(spark, base_dir, "match_events")
    read_table(spark, base_dir, "match_info")  # the match table must carry its columns too
    out_dir = out_dir or new_folder(spark, "match_events_stage")
    written = spark.read.parquet(stage.write_version(clean_event_stage(events), f"{out_dir}/events"))
    n_in, n_out = events.count(), written.count()
    report = spark.createDataFrame([(n_in, n_in - n_out, n_out)],
                                   "rows_read bigint, repeats_removed bigint, rows_written bigint")
    stage.write_version(report, f"{out_dir}/report")
    return written.select(*STAGE_COLUMNS)


def run_event_quarantine(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the event log into clean rows and those that break a rule; return the latter.

    Each run writes new versions of ``clean``, ``quarantine`` and ``report`` below ``out_dir``.
    """
    events = read_table(spark, base_dir, "match_events")
    marked = cut_lineage(quality.broken_rules(events, read_table(spark, base_dir, "match_info")), "event_quarantine")
    out_dir = out_dir or new_folder(spark, "event_quarantine")
    stage.write_version(marked.where("rules = ''").select(*events.columns), f"{out_dir}/clean")
    aside = stage.write_version(marked.where("rules <> ''"), f"{out_dir}/quarantine")
    stage.write_version(quality.quarantine_report(marked), f"{out_dir}/report")
    drop_written(marked)
    return spark.read.parquet(aside).select(*QUARANTINE_COLUMNS)


def run_load_play_files(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse raw play-by-play files into one typed play table, read back from storage.

    Beside ``plays``, ``quarantine`` gets the records without usable keys, with their fields as
    they were and the reason, and ``report`` one row for each file. A file that can't be read is
    reported and adds no plays. Each run writes new versions of the three below ``out_dir``.
    """
    parsed = cut_lineage(play_files.parse_play_files(read_table(spark, base_dir, "play_files")), "play_files")
    records = play_files.typed_records(parsed)
    out_dir = out_dir or new_folder(spark, "play_files")
    plays = stage.write_version(records.where("reason is null").select(*PLAY_COLUMNS), f"{out_dir}/plays")
    aside = records.where("reason is not null").select("source_file", "position", "record", "reason")
    stage.write_version(aside, f"{out_dir}/quarantine")
    stage.write_version(play_files.read_report(parsed, records), f"{out_dir}/report")
    drop_written(parsed)
    return spark.read.parquet(plays)


def file_order_batches(events: DataFrame, batches: int) -> DataFrame:
    """Tag rows with a batch number: consecutive slices of the table in file order."""
    sizes = events.groupBy(FILE_PATH).agg(F.count("*").alias("_n"))
    from pyspark.sql import Window

    w = Window.orderBy(FILE_PATH).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(FILE_PATH, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"),
                           F.sum("_n").over(Window.partitionBy()).alias("_total"))
    x = events.join(F.broadcast(offsets), FILE_PATH)
    pos = F.col("_off") + F.col(ROW_INDEX)
    return x.select("*", pos.alias("_pos"), (pos * batches / F.col("_total")).cast("int").alias("_batch")).drop(
        "_off", "_total")


def run_event_upsert(spark: SparkSession, base_dir: str, batches: int = 4, root: str | None = None) -> DataFrame:
    """Apply the event log as consecutive batches to a table keyed by event id.

    Each batch is merged into the latest version and written as a new version; the final
    version holds, per id_event, the last row in file order.
    """
    events = read_table(spark, base_dir, "match_events", file_order=True)
    tagged = file_order_batches(events, batches).select(*UPSERT_COLUMNS, "_batch", "_pos")
    root = root or new_folder(spark, "event_upsert")
    for b in range(batches):
        stage.upsert(spark, root, tagged.where(F.col("_batch") == b), "id_event", ["_batch", "_pos"])
    return stage.read_latest(spark, root).select(*UPSERT_COLUMNS)
