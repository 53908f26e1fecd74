"""Raw play files against Python's csv module and cases built by hand."""

import csv
import io
import os

import pandas as pd
import pytest

from sportframe.plans.stage_jobs import run_load_match_events, run_load_play_files
from sportframe.sources.play_files import UnreadableFile, csv_records, parse_file

HEAD = "GAME_ID,EVENTNUM,EVENTMSGTYPE,PERIOD,HOMEDESCRIPTION"


def test_records():
    text = 'a,"b, c","say ""hi""\r\nand\nbye"\r\n\r\n\n"",x"y,\r\n"",""\nlast'
    assert list(csv_records(text)) == [["a", "b, c", 'say "hi"\r\nand\nbye'], [None, 'x"y', None], [None, None], ["last"]]
    assert list(csv_records("")) == list(csv_records("\n\r\n")) == []
    assert list(csv_records("a,")) == [["a", None]]
    assert list(csv_records('"' + '""' * 100_000 + '"\n')) == [['"' * 100_000]]
    with pytest.raises(UnreadableFile):
        list(csv_records('a,"open\nb,c\n'))


@pytest.mark.parametrize(
    "body, warning",
    [
        (None, "empty"),
        ("\n\n", "empty"),
        ("<html>\n<p>Not found</p>", "lacks GAME_ID and EVENTNUM"),
        (f"{HEAD}\n1,2,3,4,5,6\n", "more fields"),
        (f'{HEAD}\n1,2,3,4,"cut sh', "never closes"),
    ],
)
def test_unreadable_files_have_a_warning_and_no_records(body, warning):
    _, records, found = parse_file(body)
    assert records == [] and warning in found


def _by_csv_module(base):
    """The plays by Python's own CSV reader, for files that it and the rules read alike."""
    out = []
    for name, body in pd.read_parquet(os.path.join(base, "play_files.parquet"))[["file_name", "body"]].values:
        rows = [r for r in csv.reader(io.StringIO(body, newline="")) if r]
        head = rows[0] if rows else []
        # An open quote swallows the rest of the file, so the text doesn't come back with an even number of quotes.
        if not {"GAME_ID", "EVENTNUM"} <= set(head) or any(len(r) > len(head) for r in rows) or body.count('"') % 2:
            continue
        for r in rows[1:]:
            cell = dict(zip(head, r, strict=False))
            if all((cell.get(k) or "x").isdecimal() for k in ("GAME_ID", "EVENTNUM", "EVENTMSGTYPE", "PERIOD")):
                out.append((name, f"{int(cell['GAME_ID']):010d}", int(cell["EVENTNUM"]), cell.get("HOMEDESCRIPTION") or None, cell.get("PLAYER1_NAME") or None))
    return out


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_given_files_match_the_csv_module(spark, sf_small, odd_dir, which):
    base = sf_small if which == "sf" else odd_dir
    got = [tuple(r) for r in run_load_play_files(spark, base).select("source_file", "game_id", "EVENTNUM", "HOMEDESCRIPTION", "PLAYER1_NAME").collect()]
    assert sorted(got, key=str) == sorted(_by_csv_module(base), key=str) and got
