"""File jobs against a plain pass over the parsed records, on the small delivery of odd lines."""

from __future__ import annotations

import csv
import html
import io
import re

import pytest

from tablesmith import REGISTER_COLUMNS as COLS
from tablesmith.jobs import file_jobs, recipe_jobs


@pytest.fixture(scope="module")
def parsed(spark, data_root) -> list[dict]:
    return [r.asDict() for r in file_jobs.parse_register_csv(spark, f"{data_root}/odd").orderBy("row_index").collect()]


@pytest.fixture
def parsed_once(spark, parsed, monkeypatch) -> None:
    """Jobs start from the records parsed before; other tests run them from the lines."""
    schema = "row_index long, " + ", ".join(f"{c} string" for c in COLS)
    table = spark.createDataFrame([(r["row_index"], *[r[c] for c in COLS]) for r in parsed], schema)
    monkeypatch.setattr(file_jobs, "job_table", lambda *_: table)


def label(text: str | None, place: int) -> str | None:
    words = [w for w in (text or "").split(" ") if w]
    return f"{words[0]} First Word Is All That Matters: {place % 48} {'odd' if place % 2 else 'even'}" if words else text


def blank_down(rows: list[dict], same_file: bool = False) -> list[str | None]:
    above = [None, *rows[:-1]]
    return [
        None if a and a["Comune"] == r["Comune"] and not (same_file and a["file_name"] != r["file_name"]) else r["Comune"]
        for a, r in zip(above, rows, strict=True)
    ]


def sorted_records(rows: list[dict]) -> list[dict]:
    groups: list[list[dict]] = []
    for r in rows:
        if r["Nr"] is not None or not groups:
            groups.append([])
        groups[-1].append(r)

    def key(group: list[dict]) -> tuple:
        towns = [r["Comune"].lower() for r in group if r["Comune"]]
        return not towns, min(towns, default="")

    return [r for g in sorted(groups, key=key) for r in g]


#: What each job makes of one record, by column.
CELL_JOBS = {
    file_jobs.job_blank_out_insegna: lambda r: {**r, "Insegna": None},
    file_jobs.job_add_column_new: lambda r: {**{c: r[c] for c in COLS[:4]}, "new": r["Tipo"], **{c: r[c] for c in COLS[4:]}},
    file_jobs.job_move_tipo_column: lambda r: {**{c: r[c] for c in COLS if c != "Tipo"}, "Tipo": r["Tipo"]},
    file_jobs.job_remove_tipo_column: lambda r: {c: r[c] for c in COLS if c != "Tipo"},
    file_jobs.job_remove_insegna_column: lambda r: {c: r[c] for c in COLS if c != "Insegna"},
    file_jobs.job_reorder_columns: lambda r: r,
    file_jobs.job_lowercase_insegna: lambda r: {**r, "Insegna": r["Insegna"] and r["Insegna"].lower()},
    file_jobs.job_mass_edit_comune: lambda r: {**r, "Comune": "WALDORN" if r["Comune"] == "VALDORNA" else r["Comune"]},
}


@pytest.mark.parametrize("job", CELL_JOBS, ids=lambda job: job.__name__)
def test_cell_jobs(spark, data_root, parsed, parsed_once, job):
    found = job(spark, f"{data_root}/odd").orderBy("row_index")
    want = [CELL_JOBS[job]({c: r[c] for c in COLS}) for r in parsed]
    assert found.columns == ["row_index", *want[0]]
    assert [tuple(r)[1:] for r in found.collect()] == [tuple(w.values()) for w in want]


def test_repeated_towns_are_blanked(spark, data_root, parsed):
    folder = f"{data_root}/odd"
    found = file_jobs.job_blank_down_comune(spark, folder).orderBy("row_index").collect()
    assert [r["Comune"] for r in found] == blank_down(parsed)
    found = file_jobs.per_file_blank_down_comune(spark, folder).orderBy("file_name", "line_no").collect()
    assert [r["Comune"] for r in found] == blank_down(parsed, same_file=True)


def test_records_sort_by_town(spark, data_root, parsed, parsed_once):
    found = file_jobs.job_sort_records_by_comune(spark, f"{data_root}/odd").orderBy("row_index").collect()
    assert [r["source_index"] for r in found] == [r["row_index"] for r in sorted_records(parsed)]


def test_signs_are_cut_by_length(spark, data_root, parsed, parsed_once):
    found = file_jobs.job_split_insegna_lengths(spark, f"{data_root}/odd").orderBy("row_index").collect()
    want = [tuple((r["Insegna"] or "")[a:b] or None for a, b in ((0, 1), (1, 3), (3, 6))) for r in parsed]
    assert [(r["Insegna_1"], r["Insegna_2"], r["Insegna_3"]) for r in found] == want


def test_hamlet_and_number_fold_into_rows(spark, data_root, parsed, parsed_once):
    found = file_jobs.job_fold_frazione_rows(spark, f"{data_root}/odd").orderBy("row_index").collect()
    want = [(k, r[k]) for r in parsed for k in ("Frazione", "Civico") if r[k]]
    assert [(r["key"], r["value"]) for r in found if r["key"]] == want


def written_fields(job, spark, folder: str) -> list[list[str]]:
    """Header and fields of the CSV records that a job wrote."""
    found = job(spark, folder).orderBy("record_no").collect()
    assert [r["record_no"] for r in found] == list(range(len(found)))
    return [next(csv.reader(io.StringIO(r["record"], newline=""), strict=True)) if r["record"] else [""] for r in found]


def test_signs_are_labelled_and_types_split(spark, data_root, parsed, parsed_once):
    header, *found = written_fields(file_jobs.job_composite_transform, spark, f"{data_root}/odd")
    width = max(len(r["Tipo"].split("-")) for r in parsed if r["Tipo"])
    types = [f"Tipo {i + 1}" for i in range(width)]
    assert header == ["Nr", "Insegna", "Comune", *types, "Frazione", "Civico", "Indirizzo"]
    assert len(found) == len(parsed)
    for place, (fields, r) in enumerate(zip(found, parsed, strict=True)):
        pieces = (r["Tipo"] or "").split("-")
        town = r["Comune"] or ""
        while town != html.unescape(town):
            town = html.unescape(town)
        hamlet = re.sub(r"[ \t\n\r\f\v]+", " ", r["Frazione"] or "")
        want = [r["Nr"], label(r["Insegna"], place), town, *pieces, *[""] * (width - len(pieces)), hamlet, r["Civico"], r["Indirizzo"]]
        assert fields == [w or "" for w in want]


def test_seventy_signs_to_a_row(spark, data_root, parsed, parsed_once):
    header, *found = written_fields(file_jobs.job_spread_insegna_70, spark, f"{data_root}/odd")
    assert header == ["Nr", *[f"Insegna {i + 1}" for i in range(70)], *COLS[2:]]
    want = []
    for place, r in enumerate(parsed):
        signs = [b["Insegna"] for b in parsed[place : place + 70]] if place % 70 == 0 else []
        if signs or any(r[c] is not None for c in COLS if c != "Insegna"):
            want.append([v or "" for v in (r["Nr"], *signs, *[""] * (70 - len(signs)), *[r[c] for c in COLS[2:]])])
    assert found == want


def test_recipe_inside_each_file(spark, data_root, parsed):
    folder, want = f"{data_root}/odd", {}
    for name in {r["file_name"] for r in parsed}:
        for place, r in enumerate(sorted_records([r for r in parsed if r["file_name"] == name])):
            number = (r["Nr"] or "").strip(" ")
            digits = number.lstrip("+-") if len(number) - len(number.lstrip("+-")) < 2 else ""
            good = digits.isascii() and digits.isdigit() and -(2**63) <= int(number) < 2**63
            want[name, r["line_no"]] = (
                place,
                r["Nr"] if good or r["Nr"] is None else "ERRORE",
                label(r["Insegna"], place) if r["Comune"] == "VALDORNA" else r["Insegna"],
                None if None in (r["Indirizzo"], r["Civico"]) else f"{r['Indirizzo']} {r['Civico']}",
            )
    found = {(r["file_name"], r["line_no"]): tuple(r)[2:] for r in recipe_jobs.apply_recipe_within_files(spark, folder).collect()}
    assert found == want
    sorted_only = {(r["file_name"], r["line_no"]): r["position"] for r in file_jobs.per_file_sort_records_by_comune(spark, folder).collect()}
    assert sorted_only == {key: row[0] for key, row in want.items()}


def test_signs_are_labelled_inside_each_file(spark, data_root, parsed):
    seen: dict = {}
    want = {}
    for r in parsed:
        place = seen[r["file_name"]] = seen.get(r["file_name"], -1) + 1
        want[r["file_name"], r["line_no"]] = label(r["Insegna"], place)
    found = file_jobs.first_word_labels_per_file(spark, f"{data_root}/odd").collect()
    assert {(r["file_name"], r["line_no"]): r["Insegna"] for r in found} == want


def test_every_stored_recipe_reports_its_rows(spark, data_root):
    folder = f"{data_root}/odd"
    found = {r["recipe_id"]: r for r in recipe_jobs.run_every_stored_recipe(spark, folder).collect()}
    rows = spark.read.parquet(f"{folder}/register_rows.parquet").count()
    assert found and all(r["rows_in"] == rows and (r["rows_out"] is None) == (not r["ran"]) == (r["seconds"] is None) for r in found.values())
    assert found[6]["rows_out"] == rows and not found[7]["ran"]
