"""Review jobs against SQL and against a sequential reading of the register."""

from __future__ import annotations

import unicodedata
from collections import Counter

import duckdb
import pytest

from tablesmith import REGISTER_COLUMNS as COLS
from tablesmith.jobs import review_jobs, table_jobs
from tablesmith.operators import cells, compare, spelling
from test_table_jobs import decode


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (review_jobs.blank_rule_edits, review_jobs.BLANK_RULE_FILLS_SQL),
        (review_jobs.order_attributes_for_review, review_jobs.ATTRIBUTE_REVIEW_ORDER_SQL),
    ],
)
def test_jobs_match_their_sql(spark, data_root, job, sql):
    db = duckdb.connect()
    for name in ("register_rows", "edit_rules", "attribute_rows"):
        db.sql(f"CREATE VIEW {name} AS SELECT * FROM '{data_root}/odd/{name}.parquet'")
    found = job(spark, f"{data_root}/odd")
    want = db.sql(sql)
    assert found.columns == want.columns
    assert Counter(map(tuple, found.collect())) == Counter(want.fetchall())


def test_record_sort_is_stable(spark, data_root):
    folder = f"{data_root}/odd"
    found = {r["line_id"]: r for r in review_jobs.record_sort_stability_check(spark, folder).collect()}
    want = {r["line_id"]: r["row_index"] for r in table_jobs.sort_records_by_comune(spark, folder).collect()}
    assert {i: (r["first_position"], r["second_position"], r["differs"]) for i, r in found.items()} == {i: (p, p, False) for i, p in want.items()}


def test_businesses_match_a_sequential_union(spark, data_root):
    folder = f"{data_root}/odd"
    numbers = {r["line_id"]: r["Nr"] for r in table_jobs.nr_to_number_set_blank(spark, folder).collect()}
    records = {r["line_id"]: r["record_id"] for r in table_jobs.record_ids(spark, folder).collect()}
    parent = {i: i for i in records}

    def top(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    seen: dict = {}
    for r in table_jobs.normalize_text_columns(spark, folder).orderBy("line_id").collect():
        place = tuple(r[c].lower() if r[c] else None for c in ("Insegna", "Comune", "Indirizzo"))
        for key in (("record", records[r["line_id"]]), ("number", numbers[r["line_id"]]), ("place", None if None in place else place)):
            if key[1] is not None:
                a, b = sorted((top(r["line_id"]), top(seen.setdefault(key, r["line_id"]))))
                parent[b] = a
    sizes = Counter(map(top, parent))
    found = {r["line_id"]: (r["business_id"], r["business_rows"]) for r in review_jobs.link_duplicate_businesses(spark, folder).collect()}
    assert found == {i: (top(i), sizes[top(i)]) for i in parent}


def test_spellings_of_a_name_are_unified(spark, data_root):
    def key(text: str) -> str:
        plain = "".join(c for c in unicodedata.normalize("NFD", decode(text)[0].lower()) if not unicodedata.category(c).startswith("M"))
        words = "".join(c if unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd" else " " for c in plain).split()
        return " ".join(sorted(set(words)))

    register = spark.read.parquet(f"{data_root}/sf0.001/register_rows.parquet")
    names = spark.createDataFrame(  # made-up spellings
        [("Bar  Centrale",), ("centrale, BAR bar!",), ("Caff&amp;egrave; Due",), ("CAFFÈ due",), ("due caffe",), ("...",), ("",), (None,)],
        "Insegna string",
    ).selectExpr("Insegna", "Insegna AS Comune")
    register = register.select("Insegna", "Comune").unionByName(names)
    want = {}
    for column in ("Comune", "Insegna"):
        counts = Counter(r[0] for r in register.select(column).collect() if r[0] is not None)
        groups: dict = {}
        for value in counts:
            groups.setdefault(key(value), []).append(value)
        for words, values in groups.items():
            target = min(values, key=lambda v: (-counts[v], v))
            want |= {(column, v): (target, counts[v]) for v in values if words and v != target}
    edits = spelling.propose_spelling_edits(register, ["Comune", "Insegna"])
    assert {(r["column_name"], r["from_value"]): (r["to_value"], r["cells"]) for r in edits.collect()} == want
    edited = cells.edit_with_rules(register, spelling.as_edit_rules(edits), ["Comune", "Insegna"])
    assert spelling.propose_spelling_edits(edited, ["Comune", "Insegna"]).count() == 0


def test_change_log_turns_the_register_into_the_cleaned_one(spark, data_root):
    folder = f"{data_root}/odd"
    before = {r["line_id"]: r.asDict() for r in table_jobs.register_rows(spark, folder).collect()}
    after = {r["line_id"]: r for r in table_jobs.clean_register_standard(spark, folder).collect()}
    want = {
        (i, c): (row[c], after[i][c] or None) for i, row in before.items() for c in COLS if (row[c] or None) != (after[i][c] or None)
    }
    log = review_jobs.cleaning_change_log(spark, folder)
    found = log.collect()
    assert want and len(found) == len(want)
    assert {(r["line_id"], r["column_name"]): (r["old_value"], r["new_value"]) for r in found} == want
    applied = compare.apply_changes(table_jobs.register_rows(spark, folder), log, "line_id", COLS)
    assert {r["line_id"]: [r[c] for c in COLS] for r in applied.collect()} == {i: [r[c] or None for c in COLS] for i, r in after.items()}


def test_rows_that_one_table_lacks_count_as_changed(spark):
    old, new = (spark.createDataFrame(rows, "id long, a string") for rows in ([(1, "x"), (2, ""), (3, "z")], [(1, "x"), (2, None), (4, "n")]))
    found = compare.changed_cells(old, new, "id", ["a"]).orderBy("id").collect()
    assert [tuple(r) for r in found] == [(3, "a", "z", None), (4, "a", None, "n")]
