"""Recipes on columns that pivots make, on selected rows and inside groups."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tablesmith import REGISTER_COLUMNS as COLS
from tablesmith.jobs import attribute_jobs, file_jobs, recipe_jobs, table_jobs
from tablesmith.operators import reshape
from tablesmith.session import exact_names

PIVOT = {"op": "core/key-value-columnize", "keyColumnName": "k", "valueColumnName": "v"}
BY_BAR = {"criteria": [{"column": "BAR", "reverse": True}]}


def test_register_comes_back_from_its_cells(spark, data_root):
    folder = f"{data_root}/odd"
    sheet = table_jobs.register_to_long_form(spark, folder).selectExpr("line_id * 7 + column_no AS at", "column_name", "value")
    cells = [(r["column_name"], r["value"]) for r in sheet.orderBy("at").collect()]
    want: list[dict] = []
    for key, value in cells:
        if key == cells[0][0]:
            want.append({})
        want[-1][key] = value
    found = attribute_jobs.table_from_sheet(sheet, "column_name", "value", "at", COLS).orderBy("row_index").collect()
    assert [tuple(r) for r in found] == [(i, *[row.get(c) for c in COLS]) for i, row in enumerate(want)]


def test_lodging_rows_read_as_if_alone(spark, data_root):
    folder = f"{data_root}/odd"
    want, town, kind = {}, None, None
    for r in table_jobs.register_rows(spark, folder).orderBy("line_id").collect():
        want[r["line_id"]] = (r["Comune"], r["Tipo"])
        if any(word in (r["Tipo"] or "") for word in ("Albergo", "Affittacamere", "Agriturismo")):
            own = "VALDORNA" if (r["Comune"] or "").strip(" ").lower() == "valdorna" else r["Comune"]
            own = own or town or own
            want[r["line_id"]] = (own, None if r["Tipo"] == kind else r["Tipo"])
            town, kind = own or town, r["Tipo"]
    found = recipe_jobs.tidy_lodging_rows(spark, folder).collect()
    assert {r["line_id"]: (r["Comune"], r["Tipo"]) for r in found} == want and len(found) == len(want)


def test_signs_are_laid_out_by_town(spark, data_root):
    folder = f"{data_root}/odd"
    towns = defaultdict(list)
    for r in table_jobs.register_rows(spark, folder).collect():
        if r["Insegna"]:
            towns[r["Comune"]].append(r["Insegna"])
    want = set()
    for town, signs in towns.items():
        signs.sort(key=lambda s: (s.lower(), s))
        want |= {(town, i // 4, *(signs[i : i + 4] + [None] * 3)[:4]) for i in range(0, len(signs), 4)}
    found = [tuple(r) for r in recipe_jobs.print_signs_by_town(spark, folder).collect()]
    assert set(found) == want and len(found) == len(want)


def test_contact_list_takes_the_first_filled_spelling(spark, data_root):
    folder = f"{data_root}/sf0.001"
    want = []
    for r in attribute_jobs.fill_entity_then_columnize(spark, folder).collect():
        telefono, fax, email, orario = (
            next((r["cells"].get(k) for k in (n, n.capitalize(), f"{n} ") if r["cells"].get(k)), None) for n in recipe_jobs.CONTACTS
        )
        if telefono or fax or email:
            hours = (orario or "").split(";", 2)
            want.append((r["entity"], telefono, fax, email and email.lower(), *[(hours[i : i + 1] or [None])[0] or None for i in range(3)]))
    found = recipe_jobs.shop_contact_list(spark, folder)
    assert found.columns == ["entity", "telefono", "fax", "email", "orario_1", "orario_2", "orario_3"]
    assert want and sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_pivots_per_file_and_over_all_files(spark, data_root):
    folder = f"{data_root}/sf0.001"
    own: dict = {}
    whole: dict = {}
    for r in file_jobs.parse_register_csv(spark, folder).orderBy("row_index").collect():
        group = tuple(r[c] for c in file_jobs.BUSINESS)
        for pivots, key in ((own, (r["file_name"], group)), (whole, group)):
            cells, notes = pivots.setdefault(key, ({}, defaultdict(list)))
            if r["Tipo"]:
                cells[r["Tipo"]] = r["Nr"]
                if r["Civico"] is not None:
                    notes[r["Tipo"]].append(r["Civico"])

    def maps(pivot: tuple) -> tuple:
        return {k: v for k, v in pivot[0].items() if v is not None}, {k: ";".join(v) for k, v in pivot[1].items() if v}

    places: dict = defaultdict(int)
    want = {}
    for (file, group), pivot in own.items():
        want[file, places[file]] = (*group, *maps(pivot), maps(pivot) != maps(whole[group]))
        places[file] += 1
    found = {(r["file_name"], r["group_index"]): tuple(r)[2:] for r in file_jobs.columnize_tipo_nr_per_file(spark, folder).collect()}
    assert found == want and {row[-1] for row in want.values()} == {True, False}


def test_exact_names_hold_only_while_planning(spark):
    df = spark.createDataFrame([(1, 2)], "a int, b int").toDF("Bar", "BAR")
    with exact_names(spark):
        chosen = df.select("BAR")
    assert chosen.first()[0] == 2
