"""Register jobs against a plain pass over the rows, on the small table of odd cells."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from decimal import Decimal
from html.entities import name2codepoint

import pytest

from tablesmith import REGISTER_COLUMNS as COLS
from tablesmith.jobs import attribute_jobs, file_jobs, table_jobs

INTEGER = re.compile(r"[+-]?[0-9]+\Z")
DECIMAL = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\Z")


@pytest.fixture(scope="module")
def register(spark, data_root) -> list[dict]:
    return [r.asDict() for r in table_jobs.register_rows(spark, f"{data_root}/odd").orderBy("line_id").collect()]


def integer(text: str | None) -> int | None:
    text = (text or "").strip(" ")
    return int(text) if INTEGER.match(text) and -(2**63) <= int(text) < 2**63 else None


def tidy(text: str | None) -> str | None:
    return re.sub(r"[ \t\n\r\f\v]+", " ", text or "").strip(" ") or None


def decode(text: str | None) -> tuple[str | None, int]:
    def character(m: re.Match) -> str:
        name = m[1]
        if name[0] == "#":
            code = int(name[2:], 16) if name[1] in "xX" else int(name[1:])
            return chr(code) if 0 < code < 0x110000 else m[0]
        return chr(name2codepoint[name]) if name in name2codepoint else m[0]

    for passes in range(11):
        decoded = text and re.sub(r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z0-9]+);", character, text)
        if decoded == text:
            return text, passes
        text = decoded
    return text, 11


def cut(text: str | None, pattern: str, count: int) -> list[str | None]:
    pieces = re.split(pattern, text, maxsplit=count - 1) if text else []
    return [p or None for p in pieces] + [None] * (count - len(pieces))


def records(register: list[dict]) -> list[list[dict]]:
    found: list[list[dict]] = []
    for r in register:
        if r["Nr"] or not found:
            found.append([])
        found[-1].append(r)
    return found


def address(r: dict) -> str | None:
    street, number = (r["Indirizzo"] or "").strip(), (r["Civico"] or "").strip()
    return f"{street}, {number}" if street and number else street or None


def kept_number(text: str | None) -> str | None:
    return text if integer(text) is None else str(integer(text))


ROW_JOBS = {
    table_jobs.split_tipo_capped: lambda r: (r["Tipo"], *cut(r["Tipo"], "-", 3)),
    table_jobs.split_tipo_by_regex: lambda r: tuple(cut(r["Tipo"], " *-+ *(?:-+ *)*", 2)),
    table_jobs.nr_to_number_keep_original: lambda r: (kept_number(r["Nr"]),),
    table_jobs.transform_selected_rows: lambda r: (
        r["Comune"],
        r["Insegna"] and r["Insegna"].upper() if r["Comune"] in ("VALDORNA", "Valdorna") else r["Insegna"],
    ),
    table_jobs.user_expression_column: lambda r: (r["Indirizzo"], r["Civico"], address(r)),
    table_jobs.normalize_text_columns: lambda r: tuple(tidy(r[c]) for c in COLS),
    table_jobs.unescape_html_to_fixpoint: lambda r: (decode(r["Comune"])[0], decode(r["Insegna"])[0], decode(r["Comune"])[1]),
}


@pytest.mark.parametrize("job", ROW_JOBS, ids=lambda job: job.__name__)
def test_row_jobs(spark, data_root, register, job):
    found = {r["line_id"]: tuple(r)[1:] for r in job(spark, f"{data_root}/odd").collect()}
    assert found == {r["line_id"]: ROW_JOBS[job](r) for r in register}


def by_number(register: list[dict]) -> list[dict]:
    def key(r: dict) -> tuple:
        text = (r["Nr"] or "").strip(" ")
        if re.match(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\Z", text):
            return 0, -Decimal(text)
        return (1, 0) if r["Nr"] else (2, 0)

    return sorted(register, key=key)


def by_town_and_sign(register: list[dict]) -> list[dict]:
    signs = sorted(register, key=lambda r: r["Insegna"] or "", reverse=True)
    return sorted(signs, key=lambda r: (bool(r["Comune"]), (r["Comune"] or "").lower()))


def by_record_town(register: list[dict]) -> list[dict]:
    def key(record: list[dict]) -> tuple:
        towns = [r["Comune"].lower() for r in record if r["Comune"]]
        return not towns, min(towns, default="")

    return [r for record in sorted(records(register), key=key) for r in record]


@pytest.mark.parametrize(
    ("job", "want"),
    [
        (table_jobs.sort_rows_by_nr_desc, by_number),
        (table_jobs.sort_rows_multi_criteria, by_town_and_sign),
        (table_jobs.sort_records_by_comune, by_record_town),
    ],
)
def test_sorts(spark, data_root, register, job, want):
    found = {r["row_index"]: r["line_id"] for r in job(spark, f"{data_root}/odd").collect()}
    assert [found[i] for i in range(len(found))] == [r["line_id"] for r in want(register)]


def spread(register: list[dict]) -> list[tuple]:
    out = []
    for i, r in enumerate(register):
        cells = [b["Tipo"] for b in register[i : i + 4]] if i % 4 == 0 else []
        if i % 4 == 0 or any(r[c] is not None for c in COLS if c != "Tipo"):
            cells += [None] * (4 - len(cells))
            out.append((r["line_id"], r["Nr"], r["Insegna"], r["Comune"], *cells, r["Frazione"], r["Civico"], r["Indirizzo"]))
    return out


def fold(register: list[dict]) -> list[tuple]:
    pairs = [(r, k) for r in register for k in ("Civico", "Indirizzo")]
    return [(i, r["line_id"], *[r[c] for c in COLS[:5]], k, r[k]) for i, (r, k) in enumerate(pairs)]


def one_type_a_row(register: list[dict]) -> list[tuple]:
    out = []
    for r in register:
        for i, piece in enumerate([p for p in (r["Tipo"] or "").split("-") if p] or [None]):
            out.append((r["line_id"], i, *[piece if c == "Tipo" else r[c] if i == 0 else None for c in COLS]))
    return out


def merged_types(register: list[dict]) -> list[tuple]:
    out = []
    for record in records(register):
        types = "|".join(r["Tipo"] for r in record if r["Tipo"]) or None
        for i, r in enumerate(record):
            row = {**r, "Tipo": None if i else types}
            if any(row[c] for c in COLS):
                out.append((r["line_id"], *[row[c] for c in COLS]))
    return out


@pytest.mark.parametrize(
    ("job", "want"),
    [
        (table_jobs.spread_tipo_every_4, spread),
        (table_jobs.fold_address_rows_fill_down, fold),
        (table_jobs.split_tipo_to_rows, one_type_a_row),
        (table_jobs.merge_record_tipo, merged_types),
    ],
)
def test_reshaping(spark, data_root, register, job, want):
    assert Counter(map(tuple, job(spark, f"{data_root}/odd").collect())) == Counter(want(register))


def test_guessed_types(spark, data_root, register):
    found = {r["column_name"]: tuple(r)[1:] for r in table_jobs.guess_column_types(spark, f"{data_root}/odd").collect()}
    for c in COLS:
        filled = [r[c] for r in register if r[c]]
        whole = sum(integer(v) is not None and v == v.strip(" ") for v in filled)
        parts = sum(bool(DECIMAL.match(v)) and (integer(v) is not None or not INTEGER.match(v)) for v in filled)
        kind = "string" if not filled or parts < len(filled) else "long" if whole == len(filled) else "double"
        assert found[c] == (len(filled), whole, parts, kind)


def edited(spark, folder: str, rows: list[dict]) -> list[dict]:
    rules: dict = defaultdict(dict)
    for e in table_jobs.table(spark, folder, "edit_rules").orderBy("rule_id").collect():
        rules[e["column_name"]][None if e["from_blank"] else e["from_value"]] = e["to_value"]
    out = []
    for r in rows:
        new = dict(r)
        for c in COLS:
            key = None if not r[c] and None in rules[c] else r[c]
            if key in rules[c] and (key is not None or not r[c]):
                new[c] = rules[c][key]
        out.append(new)
    return out


def test_edits_from_rules(spark, data_root, register):
    folder = f"{data_root}/odd"
    found = {r["line_id"]: [r[c] for c in COLS] for r in table_jobs.mass_edit_from_rules(spark, folder).collect()}
    assert found == {r["line_id"]: [r[c] for c in COLS] for r in edited(spark, folder, register)}


def test_full_cleaning(spark, data_root, register):
    folder = f"{data_root}/odd"
    clean = [{"line_id": r["line_id"], **{c: tidy(r[c]) for c in COLS}} for r in register]
    starts = [r["Nr"] is not None for r in clean]
    for r in clean:
        r["Comune"] = r["Comune"] and decode(r["Comune"])[0].upper()
    groups: list[list[dict]] = []
    for start, r in zip(starts, edited(spark, folder, clean), strict=True):
        if start or not groups:
            groups.append([])
        groups[-1].append(r)
    towns = [min((r["Comune"] for r in g if r["Comune"] is not None), default=None) for g in groups]
    order = sorted(range(len(groups)), key=lambda i: (towns[i] is None, towns[i] or ""))
    want = [(r["line_id"], *[r[c] for c in COLS]) for i in order for r in groups[i]]
    found = table_jobs.clean_register_standard(spark, folder).orderBy("row_index").collect()
    assert [tuple(r)[1:] for r in found] == want


def test_pivot_of_numbers_by_type(spark, data_root):
    folder = f"{data_root}/odd"
    groups: dict = {}
    for r in file_jobs.parse_register_csv(spark, folder).orderBy("row_index").collect():
        cells, notes = groups.setdefault((r["Insegna"], r["Comune"], r["Frazione"], r["Indirizzo"]), ({}, defaultdict(list)))
        if r["Tipo"] is not None:
            cells[r["Tipo"]] = r["Nr"]
            if r["Civico"] is not None:
                notes[r["Tipo"]].append(r["Civico"])
    types = list(dict.fromkeys(k for cells, _ in groups.values() for k in cells))
    found = file_jobs.job_columnize_tipo_nr(spark, folder).orderBy("record_no").collect()
    assert len(found) == len(groups) + 1
    for r, (group, (cells, notes)) in zip(found[1:], groups.items(), strict=True):
        fields = [*group, *[cells.get(k) for k in sorted(types)], *[";".join(notes.get(k, [])) for k in sorted(types)]]
        quoted = [f'"{f.replace(chr(34), chr(34) * 2)}"' if re.search('[,"\r\n]', f or "") else f or "" for f in fields]
        assert Counter(r["record"]) == Counter(",".join(quoted))


def by_town(register: list[dict]) -> list[tuple]:
    """Records by their greatest town, last first and those without a town before all; repeated towns are blanked."""
    keyed = [(max((r["Comune"] for r in group if r["Comune"]), default=None), group) for group in records(register)]
    without = [group for town, group in keyed if town is None]
    named = sorted((k for k in keyed if k[0] is not None), key=lambda k: k[0], reverse=True)  # a stable sort, also in reverse
    rows = [r for group in [*without, *[group for _, group in named]] for r in group]
    towns = [r["Comune"] for r in rows]
    return [(i, r["line_id"], None if i and towns[i - 1] == towns[i] else towns[i]) for i, r in enumerate(rows)]


def two_types(r: dict) -> tuple:
    first, second = cut(r["Tipo"], "-", 2)
    return r["line_id"], r["Nr"], second, r["Insegna"], r["Comune"], r["Tipo"], first, r["Frazione"], r["Civico"], r["Indirizzo"]


@pytest.mark.parametrize(
    ("job", "want"),
    [
        (table_jobs.apply_recipe_municipality_names, lambda rows: [(r["line_id"], decode(r["Comune"])[0] or "SCONOSCIUTO") for r in rows]),
        (
            table_jobs.apply_recipe_drop_and_order,
            lambda rows: [(r["line_id"], *[r[c] for c in ("Comune", "Indirizzo", "Civico", "Insegna", "Tipo", "Nr")]) for r in rows],
        ),
        (table_jobs.apply_recipe_records_by_town, by_town),
        (table_jobs.apply_recipe_types_into_columns, lambda rows: [two_types(r) for r in rows]),
    ],
    ids=["municipality_names", "drop_and_order", "records_by_town", "types_into_columns"],
)
def test_stored_recipes(spark, data_root, register, job, want):
    assert Counter(map(tuple, job(spark, f"{data_root}/odd").collect())) == Counter(want(register))


def pivot(rows: list[dict], group: list[str], key: str, value: str, note: str) -> list[tuple]:
    groups: dict = {}
    for r in rows:
        cells, notes = groups.setdefault(tuple(r[c] for c in group), ({}, defaultdict(list)))
        if r[key]:
            cells[r[key]] = r[value]
            if r[note] is not None:
                notes[r[key]].append(r[note])
    return [
        (i, *named, {k: v for k, v in cells.items() if v is not None}, {k: ";".join(v) for k, v in notes.items()})
        for i, (named, (cells, notes)) in enumerate(groups.items())
    ]


def test_pivots_with_notes(spark, data_root, register):
    folder = f"{data_root}/odd"
    found = table_jobs.columnize_tipo_nr_table(spark, folder).orderBy("row_index").collect()
    assert [tuple(r) for r in found] == pivot(register, ["Insegna", "Comune", "Frazione", "Indirizzo"], "Tipo", "Nr", "Civico")
    sheet = [r.asDict() for r in spark.read.parquet(f"{folder}/attribute_rows.parquet").orderBy("line_id").collect()]
    found = attribute_jobs.columnize_attributes_with_notes(spark, folder).orderBy("row_index").collect()
    want = pivot(sheet, ["entity"], "attr_key", "attr_value", "attr_note")
    assert [tuple(r) for r in found] == want
    found = attribute_jobs.columnize_attributes(spark, folder).orderBy("row_index").collect()
    assert [tuple(r) for r in found] == [row[:-1] for row in want]


def test_estimates_stay_near_exact_counts(spark, data_root):
    folder = f"{data_root}/sf0.01"
    rows = table_jobs.register_rows(spark, folder).select(*COLS).collect()
    found = {r["column_name"]: r["approx_distinct"] for r in table_jobs.approx_distinct_per_column(spark, folder).collect()}
    exact = {c: len({r[c] for r in rows} - {None}) for c in COLS}
    assert found == pytest.approx(exact, rel=0.05)
    towns = Counter(r["Comune"] for r in rows if r["Comune"] is not None)
    top = {r["comune"]: (r["est_rows"], r["share"]) for r in table_jobs.approx_top_municipalities(spark, folder).collect()}
    assert {t for t, n in towns.items() if n >= 0.02 * len(rows)} <= set(top) <= {t for t, n in towns.items() if n >= 0.01 * len(rows)}
    for town, (n, share) in top.items():
        assert (n, share) == (pytest.approx(towns[town], rel=0.05), pytest.approx(n / len(rows)))
