"""Ordered text output read back exactly: CSV and tab-separated parts concatenate into
one valid file with one header, and JSON lines hold one object per row in order."""

from __future__ import annotations

import csv
import glob
import io
import json
import os
import tempfile

import pandas as pd
import pytest

from tablesmith import REGISTER_COLUMNS
from tablesmith.jobs.common import indexed_rows
from tablesmith.sources import text_out

# Made-up cells for the test: separators, quotes, line breaks, blanks and nulls.
ODD_CELLS = ["plain", "a,b", 'say "hi"', "two\nlines", "cr\rhere", "tab\there", "", None, " pad ", '"', ",", "é ü"]


def made_up_table(spark):
    rows = []
    for i in range(60):
        cells = [ODD_CELLS[(i * (k + 1) + k) % len(ODD_CELLS)] for k in range(len(REGISTER_COLUMNS))]
        rows.append((i, *cells))
    schema = "row_index long, " + ", ".join(f"{c} string" for c in REGISTER_COLUMNS)
    return spark.createDataFrame(rows, schema).repartition(4), rows


def read_parts(path: str) -> str:
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    return "".join(open(p, encoding="utf-8", newline="").read() for p in parts)


@pytest.mark.parametrize("sep", [",", "\t"])
def test_delimited_round_trip(spark, sep):
    df, rows = made_up_table(spark)
    out = tempfile.mkdtemp(prefix="text-out-")
    text_out.write_delimited(df, "row_index", f"{out}/t", REGISTER_COLUMNS, sep=sep)
    back = list(csv.reader(io.StringIO(read_parts(f"{out}/t")), delimiter=sep))
    assert back[0] == REGISTER_COLUMNS
    want = [[c if c is not None else "" for c in r[1:]] for r in sorted(rows)]
    assert back[1:] == want


def test_register_round_trip(spark, data_root):
    folder = os.path.join(data_root, "odd")
    out = tempfile.mkdtemp(prefix="text-out-")
    df = indexed_rows(spark, folder)
    text_out.write_delimited(df, "row_index", f"{out}/r", REGISTER_COLUMNS)
    back = list(csv.reader(io.StringIO(read_parts(f"{out}/r"))))
    pdf = pd.read_parquet(os.path.join(folder, "register_rows.parquet")).sort_values("line_id")
    want = [[("" if pd.isna(v) else v) for v in r] for r in pdf[REGISTER_COLUMNS].itertuples(index=False)]
    assert back[0] == REGISTER_COLUMNS
    assert back[1:] == want


def test_json_lines_in_order(spark):
    df, rows = made_up_table(spark)
    out = tempfile.mkdtemp(prefix="text-out-")
    text_out.write_json_lines(df, REGISTER_COLUMNS, "row_index", f"{out}/j")
    docs = [json.loads(x) for x in read_parts(f"{out}/j").splitlines() if x]
    assert [d["row_index"] for d in docs] == list(range(len(rows)))
    for d, r in zip(docs, sorted(rows)):
        assert d == {"row_index": r[0], **{c: v for c, v in zip(REGISTER_COLUMNS, r[1:]) if v is not None}}


def test_fields_from_maps_keep_their_places(spark):
    from tablesmith.sources.text_out import keyed_records

    cells = [{"b": "1"}, {"d": 'x,"y"', "a": "2"}, {}, {"a": "3", "b": "4", "c": "5", "d": "6", "other": "7"}]
    df = spark.createDataFrame([(i, "g", c) for i, c in enumerate(cells)], "row_index long, g string, cells map<string,string>")
    found = keyed_records(df, "row_index", ["g"], [("cells", ["a", "b", "c", "d"], "{key}")]).orderBy("record_no").collect()
    assert [r["record"] for r in found] == ["g,a,b,c,d", "g,,1,,", 'g,2,,,"x,""y"""', "g,,,,", "g,3,4,5,6"]


def test_wide_records_are_written_small_and_in_order(spark, tmp_path):
    from tablesmith.sources.text_out import write_keyed_records

    keys = [f"k{i}" for i in range(2000)]
    df = spark.range(500).selectExpr("499 - id AS row_index", "'g' AS g", "map(concat('k', id % 7), 'x') AS cells").repartition(3)
    write_keyed_records(df, f"{tmp_path}/wide", "row_index", ["g"], [("cells", keys, "{key}")])
    parts = sorted(p for p in (tmp_path / "wide").iterdir() if p.name.startswith("part-"))
    lines = [r["value"].split(",") for p in parts for r in spark.read.text(str(p)).collect()]
    assert lines[0] == ["g", *keys] and {len(line) for line in lines} == {2001}
    assert [line.index("x") for line in lines[1:]] == [(499 - i) % 7 + 1 for i in range(500)]
    assert sum(p.stat().st_size for p in parts) < 100_000  # over a million separators
