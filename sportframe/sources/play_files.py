"""Raw play-by-play files: one CSV text per game, with headers that vary from file to file.

A file is parsed as a whole, since a quoted field may hold line breaks; files are dealt over
tasks. Everything after the parse, such as finding columns by name, typing them and setting bad
records aside, is plain column work.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELD = re.compile(r'(?:"((?:[^"]++|"")*+)")?([^,\n]*)(,|\n|\Z)')
KEYS = ("GAME_ID", "EVENTNUM")
NUMBERS = ("GAME_ID", "EVENTNUM", "EVENTMSGTYPE", "PERIOD")
TEXTS = ("PCTIMESTRING", "HOMEDESCRIPTION", "VISITORDESCRIPTION", "SCORE", "PLAYER1_NAME")
PARSED = "file_name string, header array<string>, records array<array<string>>, warning string"


class UnreadableFile(ValueError):
    """The text can't be cut into records of the header's fields."""


def csv_records(body: str) -> Iterator[list[str | None]]:
    """Records of a CSV text; empty fields are None and empty lines are left out."""
    record: list[str | None] = []
    at = 0
    while at < len(body) or record:
        field = FIELD.match(body, at)
        quoted, rest, end = field.groups()
        if quoted is None and rest.startswith('"'):
            raise UnreadableFile("a quote never closes")
        if end == "\n":
            rest = rest.removesuffix("\r")
        record.append((quoted or "").replace('""', '"') + rest or None)
        at = field.end()
        if end != ",":
            if len(record) > 1 or quoted is not None or record[0]:
                yield record
            record = []
            if not end:
                return


def parse_file(body: str | None) -> tuple[list[str | None], list[list[str | None]], str | None]:
    """(header, records, warning) of one file; an unreadable one has a warning and no records."""
    header: list[str | None] = []
    records: list[list[str | None]] = []
    try:
        for record in csv_records(body or ""):
            if not header:
                header = record
                if missing := [k for k in KEYS if k not in header]:
                    raise UnreadableFile(f"the header lacks {' and '.join(missing)}")
            elif len(record) > len(header):
                raise UnreadableFile(f"record {len(records) + 1} has more fields than the header")
            else:
                records.append(record)
        if not header:
            raise UnreadableFile("the file is empty")
    except UnreadableFile as problem:
        return header, [], str(problem)
    return header, records, None


def parse_play_files(files: DataFrame) -> DataFrame:
    """``file_name, header, records, warning`` for each file (file_name, body)."""

    def parse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):  # one file at a time, as files may be long
                header, records, warning = parse_file(batch.column("body")[i].as_py())
                text = pa.list_(pa.string())
                columns = [batch.column("file_name").slice(i, 1), pa.array([header], text), pa.array([records], pa.list_(text)), pa.array([warning], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["file_name", "header", "records", "warning"])

    return files.select("file_name", "body").mapInArrow(parse, PARSED)


def _field(name: str) -> Column:
    """The record's field under a header name; null if the file lacks it or the record is short."""
    return F.get("record", F.array_position("header", F.lit(name)).cast("int") - 1)


def typed_records(parsed: DataFrame) -> DataFrame:
    """One row for each record with typed columns and ``reason``, null if nothing is wrong."""
    rows = parsed.select("file_name", "header", F.posexplode("records").alias("position", "record"))
    rows = rows.select("file_name", "position", "record", *(_field(c).alias(c) for c in (*NUMBERS, *TEXTS)))
    bad = F.concat_ws(", ", *(F.when(~F.coalesce(F.col(c).rlike("^[0-9]+$") & F.col(c).try_cast("bigint").isNotNull(), F.lit(False)), c) for c in NUMBERS))
    number = {c: F.col(c).try_cast("bigint").alias(c) for c in NUMBERS}
    digits = number["GAME_ID"].cast("string")
    return rows.select(
        F.col("file_name").alias("source_file"),
        F.when(F.length(digits) < 10, F.lpad(digits, 10, "0")).otherwise(digits).alias("game_id"),
        *(number[c] for c in NUMBERS[1:]),
        *TEXTS,
        "position",
        "record",
        F.when(bad != "", F.concat(F.lit("not a number: "), bad)).alias("reason"),
    )


def read_report(parsed: DataFrame, records: DataFrame) -> DataFrame:
    """Per file: whether it is readable, its columns, records read and set aside, and what is wrong."""
    aside = records.where("reason is not null").groupBy(F.col("source_file").alias("file_name")).agg(F.count("*").alias("quarantined"))
    files = parsed.select(
        "file_name", F.size("records").cast("bigint").alias("rows"), F.size("header").alias("columns"), F.col("warning").isNull().alias("readable"), "warning"
    )
    return files.join(aside, "file_name", "left").fillna(0, ["quarantined"])
