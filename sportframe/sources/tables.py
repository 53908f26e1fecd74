"""Declared schemas of the raw tables and readers that check them before reading rows.

Raw tables are Parquet folders or files named after the table below one base folder.
Readers select only declared columns so the scan prunes everything else, and a missing
required column fails before any row is read (the footer schema is metadata only).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "int": IntegerType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": DateType(),
}


def flat_schema(ddl: str) -> StructType:
    """Build a flat StructType from 'name type, ...' without needing a session."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(StructField(name, _TYPES[typ], True))
    return StructType(fields)

MATCH_EVENTS_SCHEMA = flat_schema(
    "id_odsp string, id_event string, sort_order bigint, time bigint, text string, "
    "event_type int, event_type2 int, side int, event_team string, opponent string, "
    "player string, player2 string, player_in string, player_out string, shot_place int, "
    "shot_outcome int, is_goal int, location int, bodypart int, assist_method int, "
    "situation int, fast_break int"
)

MATCH_INFO_SCHEMA = flat_schema(
    "id_odsp string, link_odsp string, adv_stats boolean, date date, league string, "
    "season bigint, country string, ht string, at string, fthg bigint, ftag bigint, "
    "odd_h double, odd_d double, odd_a double, odd_over double, odd_under double, "
    "odd_bts double, odd_bts_n double"
)

MATCH_SCORES_SCHEMA = flat_schema(
    "model string, split string, target string, id_odsp string, label int, prob double"
)

FIT_HISTORY_SCHEMA = flat_schema("run string, epoch int, loss double, val_loss double")

PLAYS_SCHEMA = flat_schema(
    "GAME_ID bigint, EVENTNUM bigint, EVENTMSGTYPE bigint, EVENTMSGACTIONTYPE bigint, "
    "PERIOD bigint, WCTIMESTRING string, PCTIMESTRING string, HOMEDESCRIPTION string, "
    "NEUTRALDESCRIPTION string, VISITORDESCRIPTION string, SCORE string, SCOREMARGIN string, "
    "PLAYER1_ID bigint, PLAYER1_NAME string, PLAYER1_TEAM_ID bigint, "
    "PLAYER1_TEAM_ABBREVIATION string, PLAYER2_ID bigint, PLAYER2_NAME string, "
    "PLAYER2_TEAM_ID bigint, PLAYER2_TEAM_ABBREVIATION string"
)

SHOTS_SCHEMA = flat_schema(
    "GRID_TYPE string, GAME_ID bigint, GAME_EVENT_ID bigint, PLAYER_ID bigint, "
    "PLAYER_NAME string, TEAM_ID bigint, TEAM_NAME string, PERIOD bigint, "
    "MINUTES_REMAINING bigint, SECONDS_REMAINING bigint, EVENT_TYPE string, "
    "ACTION_TYPE string, SHOT_TYPE string, SHOT_ZONE_BASIC string, SHOT_ZONE_AREA string, "
    "SHOT_ZONE_RANGE string, SHOT_DISTANCE double, LOC_X double, LOC_Y double, "
    "SHOT_ATTEMPTED_FLAG bigint, SHOT_MADE_FLAG bigint, GAME_DATE string, HTM string, VTM string"
)

TRACKING_DOCS_SCHEMA = flat_schema("file_name string, body string")

PLAY_FILES_SCHEMA = flat_schema("file_name string, body string")

MODEL_RUNS_SCHEMA = flat_schema("model string, run string, feature_count int")

SCHEMAS = {
    "match_events": MATCH_EVENTS_SCHEMA,
    "match_info": MATCH_INFO_SCHEMA,
    "match_scores": MATCH_SCORES_SCHEMA,
    "fit_history": FIT_HISTORY_SCHEMA,
    "plays": PLAYS_SCHEMA,
    "shots": SHOTS_SCHEMA,
    "tracking_docs": TRACKING_DOCS_SCHEMA,
    "play_files": PLAY_FILES_SCHEMA,
    "model_runs": MODEL_RUNS_SCHEMA,
}

# Columns without which a job cannot run.
REQUIRED = {
    "match_events": ("id_odsp", "id_event", "sort_order", "time", "side", "event_type", "is_goal"),
    "match_info": ("id_odsp", "date", "ht", "at", "fthg", "ftag"),
    "match_scores": ("model", "split", "target", "id_odsp", "label", "prob"),
    "fit_history": ("run", "epoch", "loss", "val_loss"),
    "plays": ("GAME_ID", "EVENTNUM", "EVENTMSGTYPE", "PERIOD"),
    "shots": ("GAME_ID", "GAME_EVENT_ID"),
    "tracking_docs": ("file_name", "body"),
    "play_files": ("file_name", "body"),
    "model_runs": ("model", "run"),
}

FILE_PATH = "_file_path"
ROW_INDEX = "_row_index"


class MissingColumnsError(ValueError):
    """A table lacks columns a job requires."""


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def file_inventory(spark: SparkSession, base_dir: str, names: Iterable[str]) -> DataFrame:
    """Files and total size in MiB (2 decimals) per table, from file metadata only.

    The binary-file scan selects only ``path`` and ``length``, so file contents are never
    read. A table with no files is listed with zeros.
    """
    from pyspark.errors import AnalysisException

    names = list(names)
    scans = []
    for name in names:
        try:
            scan = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                    .option("pathGlobFilter", "*.parquet").load(table_path(base_dir, name)))
        except AnalysisException:
            continue
        scans.append(scan.select(F.lit(name).alias("table"), "length"))
    tables = spark.createDataFrame([(n,) for n in names], "table string")
    if scans:
        files = _union_scans(scans).groupBy("table").agg(F.count("*").alias("files"), F.sum("length").alias("bytes"))
    else:
        files = spark.createDataFrame([], "table string, files bigint, bytes bigint")
    return tables.join(files, "table", "left").select(
        "table",
        F.coalesce("files", F.lit(0)).cast("bigint").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
        F.round(F.coalesce("bytes", F.lit(0)) / (1024 * 1024), 2).alias("total_mib"),
    )


def _union_scans(scans: list[DataFrame]) -> DataFrame:
    out = scans[0]
    for scan in scans[1:]:
        out = out.unionByName(scan)
    return out


def require_columns(df_or_schema, columns: Iterable[str], what: str) -> None:
    schema = df_or_schema if isinstance(df_or_schema, StructType) else df_or_schema.schema
    present = set(schema.fieldNames())
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnsError(f"{what} lacks required columns: {', '.join(missing)}")


def read_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    columns: Iterable[str] | None = None,
    file_order: bool = False,
) -> DataFrame:
    """Read one raw table with its declared types.

    The footer schema is checked against the required columns first. Declared columns
    absent from the file are added as typed nulls. ``file_order`` adds the file path and
    the row's index inside its file, the only reliable notion of "file order" on a
    cluster (partition order is not file order).
    """
    path = table_path(base_dir, name)
    found = spark.read.parquet(path)
    require_columns(found.schema, REQUIRED.get(name, ()), name)
    declared = SCHEMAS.get(name)
    df = found
    if declared is not None:
        present = set(found.columns)
        cols = []
        for field in declared.fields:
            if field.name in present:
                cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            else:
                cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        if file_order:
            cols += [
                F.col("_metadata.file_path").alias(FILE_PATH),
                F.col("_metadata.row_index").alias(ROW_INDEX),
            ]
        df = found.select(*cols)
    elif file_order:
        df = found.select(
            "*",
            F.col("_metadata.file_path").alias(FILE_PATH),
            F.col("_metadata.row_index").alias(ROW_INDEX),
        )
    if columns is not None:
        keep = list(columns) + ([FILE_PATH, ROW_INDEX] if file_order else [])
        df = df.select(*keep)
    return df
