"""Streams over files that land in a folder: many small files are taken together, with the results of each file."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tablesmith import REGISTER_COLUMNS as COLS
from tablesmith.streaming import arrivals

#: Made-up files: name -> records; one holds a malformed record, and the last repeats the first.
FILES = {
    "a.csv": ["1,BAR Uno,Roma &amp;amp; Co,,x  y,,", "2,Due,Roma,,,,"],
    "b.csv": ["3,Tre,Pisa,,,,", "4,short"],
    "c.csv": ['5,"Quat\ntro",Roma,,,,'],
    "d.csv": ["1,BAR Uno,Roma &amp;amp; Co,,x  y,,", "2,Due,Roma,,,,"],
}


@pytest.fixture
def paths(spark, tmp_path) -> dict[str, str]:
    """Folders of one stream, with FILES landed one second after another."""
    os.makedirs(f"{tmp_path}/landing")
    for second, (name, records) in enumerate(FILES.items()):
        lines = "\n".join([",".join(COLS), *records]).split("\n")
        part = f"{tmp_path}/{name}"
        spark.createDataFrame([(name, i, line) for i, line in enumerate(lines)], arrivals.LINE_SCHEMA).coalesce(1).write.parquet(part)
        file = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        os.utime(f"{part}/{file}", (1_700_000_000 + second,) * 2)
        os.link(f"{part}/{file}", f"{tmp_path}/landing/{name}.parquet")
    return {name: f"{tmp_path}/{name}" for name in ("landing", "output", "quarantine", "checkpoint", "seen", "copies", "state")}


def batches(path: str) -> list[str]:
    return sorted(f for f in os.listdir(path) if f.startswith("batch=") and f != "batch=-1")


def test_counts_take_small_files_together(spark, paths):
    months = [(name, dt.date(2021, 1 + (name == "b.csv"), 1)) for name in FILES]
    files = spark.createDataFrame(months, "file_name string, period_start date")
    found = arrivals.period_counts(spark, paths["landing"], files, paths["state"], paths["checkpoint"])
    assert sorted(map(tuple, found.collect())) == [(dt.date(2021, 1, 1), 3, 5), (dt.date(2021, 2, 1), 1, 1)]
    assert batches(paths["state"]) == ["batch=0"]


def test_parsing_takes_small_files_together(spark, paths):
    found = arrivals.ingest(spark, *[paths[p] for p in ("landing", "output", "quarantine", "checkpoint")])
    assert sorted((r["file_name"], r["line_no"], r["Insegna"]) for r in found.collect()) == [
        ("a.csv", 1, "BAR Uno"), ("a.csv", 2, "Due"), ("b.csv", 1, "Tre"), ("c.csv", 1, "Quat\ntro"), ("d.csv", 1, "BAR Uno"), ("d.csv", 2, "Due"),
    ]
    bad = spark.read.parquet(paths["quarantine"]).select("file_name", "line_no", "reason", "raw").collect()
    assert list(map(tuple, bad)) == [("b.csv", 2, "fields", "4,short")]
    assert batches(paths["output"]) == ["batch=0"]


def test_cleaning_takes_small_files_together(spark, paths):
    folders = [paths[p] for p in ("landing", "output", "quarantine", "checkpoint")]
    found = arrivals.ingest(spark, *folders, clean=arrivals.clean_row_local).where("file_name = 'a.csv' AND line_no = 1").first()
    assert (found["Insegna"], found["Comune"], found["Frazione"]) == ("bar uno", "Roma & Co", "x y")
    assert batches(paths["output"]) == ["batch=0"]


def test_edits_take_small_files_together(spark, paths):
    rules = spark.createDataFrame([(1, "Comune", "Roma", False, "ROMA")], "rule_id long, column_name string, from_value string, from_blank boolean, to_value string")
    folders = [paths[p] for p in ("landing", "output", "quarantine", "checkpoint")]
    found = arrivals.ingest(spark, *folders, clean=arrivals.edit_handler_cleaner(rules)).where("Comune = 'ROMA'")
    assert sorted(r["file_name"] for r in found.collect()) == ["a.csv", "c.csv", "d.csv"]
    assert batches(paths["output"]) == ["batch=0"]


def test_copies_among_small_files_taken_together(spark, paths):
    folders = [paths[p] for p in ("landing", "output", "quarantine", "seen", "copies", "checkpoint")]
    found = arrivals.ingest_new_content(spark, *folders)
    assert sorted({r["file_name"] for r in found.collect()}) == ["a.csv", "b.csv", "c.csv"]
    copies = spark.read.parquet(paths["copies"]).select("file_name", "repeats").collect()
    assert list(map(tuple, copies)) == [("d.csv", "a.csv")]
    assert batches(paths["output"]) == ["batch=0"]
