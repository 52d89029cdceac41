"""Merging many deliveries, and skipping files that land twice, against plain passes over their records."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tablesmith import REGISTER_COLUMNS as COLS
from tablesmith.jobs import delivery_jobs, file_jobs
from tablesmith.streaming import arrivals

HEADER = "Nr,Insegna,Comune,Tipo,Frazione,Civico,Indirizzo"


def deliver(spark, folder: str, files: dict[str, tuple[str | None, int, list[str]]]) -> str:
    """A made-up delivery: name -> (month, day of landing, records)."""
    lines = [(name, i, line) for name, (_, _, records) in files.items() for i, line in enumerate([HEADER, *records])]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{folder}/register_lines.parquet")
    listed = [(n, dt.date.fromisoformat(m), dt.datetime(2024, 1, day)) for n, (m, day, _) in files.items() if m]
    schema = "file_name string, period_start date, modified_at timestamp"
    spark.createDataFrame(listed, schema).write.parquet(f"{folder}/register_files.parquet")
    return folder


def test_newest_month_wins_whole_entries(spark, tmp_path):
    folder = deliver(
        spark,
        str(tmp_path),
        {
            "b-new.csv": ("2023-06-01", 5, [",lead,,,,,", "1,new,A,Bar,,,", "2,two,A,Bar,,,", ",more,,,,,", ",last,,,,,"]),
            "c-late.csv": ("2022-01-01", 20, ["1,old,A,Bar,,,", ",old tail,,,,,", "3,three,,,,,"]),  # an old month that lands late
            "d-copy.csv": ("2023-06-01", 5, ["2,two,A,Bar,,,", ",more,,,,,", ",last,,,,,"]),  # the same entry once more
            "z-unlisted.csv": (None, 0, ["3,unlisted,,,,,", "4,only here,,,,,", "4,again,,,,,"]),
        },
    )
    found = delivery_jobs.merge_deliveries_into_register(spark, folder).orderBy("file_name", "line_no")
    assert found.columns == ["file_name", "line_no", *COLS]
    assert [(r["file_name"][0], r["line_no"], r["Insegna"]) for r in found.collect()] == [
        ("b", 2, "new"), ("c", 3, "three"), ("d", 1, "two"), ("d", 2, "more"), ("d", 3, "last"), ("z", 3, "again"),
    ]


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_merge_matches_a_plain_pass(spark, data_root, name):
    folder = f"{data_root}/{name}"
    months = {r["file_name"]: (r["period_start"], r["modified_at"]) for r in spark.read.parquet(f"{folder}/register_files.parquet").collect()}
    oldest = (dt.date.min, dt.datetime.min)
    entries: dict = {}
    newest: dict = {}
    entry = None
    for r in file_jobs.parse_register_csv(spark, folder).orderBy("row_index").collect():
        if r["Nr"] is not None or (entry and entry[0] != r["file_name"]):
            entry = (r["file_name"], r["line_no"]) if r["Nr"] is not None else None
        if entry:
            entries.setdefault(entry, []).append(tuple(r)[1:])
        if r["Nr"] is not None:
            newest[r["Nr"]] = max(newest.get(r["Nr"], (oldest, "", 0)), (months.get(r["file_name"], oldest), *entry))
    want = sorted((row for _, file, line in newest.values() for row in entries[file, line]), key=lambda row: row[:2])
    found = delivery_jobs.merge_deliveries_into_register(spark, folder).orderBy("file_name", "line_no").collect()
    assert want and [tuple(r) for r in found] == want


def test_history_of_entries(spark, tmp_path):
    folder = deliver(
        spark,
        str(tmp_path),
        {
            "a.csv": ("2023-01-01", 1, ["1,bar,A,,,,", ",annex,A,,,,", "2,shop,A,,,,"]),
            "b.csv": ("2023-02-01", 2, ["1,old,A,,,,", "1,bar,A,,,,", ",annex,A,,,,"]),  # says the same as the month before
            "c.csv": ("2023-04-01", 3, ["1,bar,A,,,,", ",,annex,A,,,"]),  # the same words in other columns
            "d.csv": ("2023-03-01", 9, [",annex,A,,,,", "1,bar,A,,,,", "2,shop,A,,,,"]),  # lands late, lacks the second row
            "e.csv": ("2023-05-01", 4, ["1,bar,A,,,,", ",annex,A,,,,"]),  # as at first
            "unlisted.csv": (None, 0, ["2,stall,A,,,,"]),
        },
    )
    found = delivery_jobs.register_history(spark, folder)
    assert found.columns == ["Nr", "valid_from", "valid_to", "row_no", *COLS[1:]]
    months = [(r["Nr"], r["valid_from"] and r["valid_from"].month, r["valid_to"] and r["valid_to"].month, r["row_no"], r["Insegna"]) for r in found.collect()]
    assert sorted(months, key=lambda r: (r[0], r[1] or 0, r[3])) == [
        ("1", 1, 3, 0, "bar"), ("1", 1, 3, 1, "annex"), ("1", 3, 4, 0, "bar"), ("1", 4, 5, 0, "bar"), ("1", 4, 5, 1, None),
        ("1", 5, None, 0, "bar"), ("1", 5, None, 1, "annex"), ("2", None, 1, 0, "stall"), ("2", 1, None, 0, "shop"),
    ]


@pytest.mark.parametrize("name", ["odd", "sf0.001"])
def test_history_matches_a_plain_pass(spark, data_root, name):
    folder = f"{data_root}/{name}"
    files = {r["file_name"]: (r["period_start"], r["modified_at"]) for r in spark.read.parquet(f"{folder}/register_files.parquet").collect()}
    entries: list[tuple] = []
    for r in file_jobs.parse_register_csv(spark, folder).orderBy("row_index").collect():
        if r["Nr"] is not None:
            entries.append((r["Nr"], r["file_name"], r["line_no"], []))
        if entries and entries[-1][1] == r["file_name"]:
            entries[-1][3].append(tuple(r[c] for c in COLS[1:]))
    counted: dict = {}
    for number, file, line, rows in entries:
        month, landed = files.get(file, (dt.date.min, dt.datetime.min))
        key = number, month
        counted[key] = max(counted.get(key, ((dt.datetime.min, "", -1), [])), ((landed, file, line), rows), key=lambda e: e[0])
    opened: list[list] = []
    for (number, month), (_, rows) in sorted(counted.items()):
        if opened and opened[-1][0] == number:
            if opened[-1][3] == rows:
                continue
            opened[-1][2] = month
        opened.append([number, month, None, rows])
    want = [
        (number, None if start == dt.date.min else start, end, i, *row) for number, start, end, rows in opened for i, row in enumerate(rows)
    ]
    found = delivery_jobs.register_history(spark, folder).collect()
    assert want and sorted(map(tuple, found), key=repr) == sorted(want, key=repr)


def test_copies_are_skipped_after_a_restart(spark, tmp_path):
    def land(name: str, time: int, records: list[str]) -> None:
        part = f"{tmp_path}/{name}"
        lines = [(name, i, line) for i, line in enumerate([HEADER, *records])]
        spark.createDataFrame(lines, arrivals.LINE_SCHEMA).coalesce(1).write.parquet(part)
        file = next(f for f in os.listdir(part) if f.endswith(".parquet"))
        os.makedirs(f"{tmp_path}/landing", exist_ok=True)
        os.utime(f"{part}/{file}", (time, time))
        os.link(f"{part}/{file}", f"{tmp_path}/landing/{name}.parquet")

    def run(files_per_batch: int) -> list[tuple]:
        paths = [f"{tmp_path}/{p}" for p in ("landing", "out", "quarantine", "seen", "copies", "checkpoint")]
        found = arrivals.ingest_new_content(spark, *paths, files_per_batch=files_per_batch)
        assert found.columns == ["file_name", "line_no", *COLS]
        return sorted((r["file_name"], r["line_no"]) for r in found.collect())

    start = 1_700_000_000
    land("b.csv", start, ["1,x,,,,,", "1,x,,,,,"])
    land("a.csv", start + 10, ["1,x,,,,,", "1,x,,,,,"])  # lands in the same batch, after the file that it repeats
    land("other.csv", start + 20, ["1,X,,,,,", "1,x,,,,,"])
    assert run(3) == [("b.csv", 1), ("b.csv", 2), ("other.csv", 1), ("other.csv", 2)]
    land("c.csv", start + 5000, ["1,x,,,,,", "1,x,,,,,"])
    land("swapped.csv", start + 5001, ["1,x,,,,,", "1,X,,,,,"])
    assert run(1) == [("b.csv", 1), ("b.csv", 2), ("other.csv", 1), ("other.csv", 2), ("swapped.csv", 1), ("swapped.csv", 2)]
    copies = spark.read.parquet(f"{tmp_path}/copies").select("file_name", "repeats").collect()
    assert sorted(map(tuple, copies)) == [("a.csv", "b.csv"), ("c.csv", "b.csv")]
