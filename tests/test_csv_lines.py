"""CSV records from line tables, checked against a plain character-by-character parser.

The parser below reads each file's lines in order, joins lines while a quoted field is
open, and splits records into fields with the rules the library documents: a field that
starts with a quote runs to the next unpaired quote, a doubled quote is one quote, text
after the closing quote is kept, and empty fields are null.
"""

from __future__ import annotations

import collections
import os

import pandas as pd
import pytest

from tablesmith import REGISTER_COLUMNS
from tablesmith.sources import csv_lines

HEADER = ",".join(REGISTER_COLUMNS)


def split_record(text: str) -> tuple[list[str | None], bool]:
    """Field values of one record and whether it ends inside an unclosed quote."""
    fields: list[str | None] = []
    i, n = 0, len(text)
    while True:
        if i < n and text[i] == '"':
            j, buf, closed = i + 1, [], False
            while j < n:
                if text[j] == '"':
                    if j + 1 < n and text[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    closed = True
                    j += 1
                    break
                buf.append(text[j])
                j += 1
            if not closed:
                fields.append("".join(buf) or None)
                return fields, True
            k = j
            while k < n and text[k] != ",":
                k += 1
            fields.append(("".join(buf) + text[j:k]) or None)
            i = k
        else:
            k = i
            while k < n and text[k] != ",":
                k += 1
            fields.append(text[i:k] or None)
            i = k
        if i < n and text[i] == ",":
            i += 1
            continue
        return fields, False


def brute_force(lines: pd.DataFrame) -> tuple[list[tuple], list[tuple], dict[str, bool]]:
    """(accepted rows, malformed records, header verdict per file) from a pandas line table."""
    ok_rows, bad, heads = [], [], {}
    for name, part in lines.groupby("file_name"):
        part = part.sort_values("line_no")
        head = part[part.line_no == 0].line.tolist()
        text = head[0].removeprefix("﻿") if head else None
        names = [v or "" for v in split_record(text)[0]] if text is not None else []
        heads[name] = names == REGISTER_COLUMNS
        records, cur = [], None
        for no, line in zip(part.line_no, part.line):
            if no < 1:
                continue
            cur = (no, line) if cur is None else (cur[0], cur[1] + "\n" + line)
            if not split_record(cur[1])[1]:
                records.append((cur[0], cur[1], False))
                cur = None
        if cur is not None:
            records.append((cur[0], cur[1], True))
        for no, raw, open_quote in records:
            if raw in ("", HEADER):
                continue
            fields, _ = split_record(raw)
            good = not open_quote and len(fields) == len(REGISTER_COLUMNS)
            if not heads[name]:
                continue
            if good:
                ok_rows.append((name, int(no), *fields))
            else:
                bad.append((name, int(no), len(fields), "open quote" if open_quote else "fields", raw))
    return ok_rows, bad, heads


def spark_result(lines):
    rows = csv_lines.parse_records(lines).collect()
    bad = csv_lines.quarantine(lines).collect()
    heads = {r.file_name: r.accepted for r in csv_lines.header_checks(lines).collect()}
    return rows, [tuple(r) for r in bad], heads


def check(lines_pdf: pd.DataFrame, lines) -> None:
    want_ok, want_bad, want_heads = brute_force(lines_pdf)
    rows, bad, heads = spark_result(lines)
    # row_index numbers accepted records densely in (file_name, line_no) order
    ordered = sorted(rows, key=lambda r: r.row_index)
    assert [r.row_index for r in ordered] == list(range(len(ordered)))
    assert [(r.file_name, r.line_no) for r in ordered] == sorted((r.file_name, r.line_no) for r in ordered)
    got_ok = [(r.file_name, r.line_no, *[r[c] for c in REGISTER_COLUMNS]) for r in rows]
    assert collections.Counter(got_ok) == collections.Counter(want_ok)
    assert collections.Counter(bad) == collections.Counter(want_bad)
    assert heads == want_heads


@pytest.mark.parametrize("folder_name", ["odd", "sf0.001"])
def test_parse_matches_brute_force_on_tables(spark, data_root, folder_name):
    path = os.path.join(data_root, folder_name, "register_lines.parquet")
    lines = spark.read.parquet(path)
    check(pd.read_parquet(path), lines)


# Made-up delivery lines for the test: quoted line breaks, doubled quotes, text after a
# closing quote, a quote left open at the end of a file, blank and repeated header lines,
# a BOM on the header, and files whose headers are wrong.
MADE_UP = {
    "a.csv": [
        "﻿" + HEADER,
        '1,"Bar ""Roma""",PISA,bar,,3,Via A',
        '2,"two',
        'lines, with comma",PISA,,,,',
        "",
        HEADER,
        '3,"x"tail,LUCCA,,,,"Via ""B"""',
        "4,too,few",
        '5,"three',
        "",
        'lines",SIENA,t-u,f,1,Via C',
        '6,"open to the end,PISA,,,,',
        "and more",
    ],
    "b.csv": [
        "Nr,Comune,Insegna,Tipo,Frazione,Civico,Indirizzo",
        "1,2,3,4,5,6,7",
    ],
    "c.csv": [
        "Nr,Insegna,Comune",
        "1,2,3",
    ],
    "d.csv": [
        HEADER,
        ',,,,,,',
        'x,"a""b",c"d,e,,,"',
        '"",y,z,,,,',
    ],
}


def made_up_lines() -> pd.DataFrame:
    rows = [(f, i, line) for f, lines in MADE_UP.items() for i, line in enumerate(lines)]
    return pd.DataFrame(rows, columns=["file_name", "line_no", "line"])


def test_parse_matches_brute_force_on_edge_cases(spark):
    pdf = made_up_lines()
    lines = spark.createDataFrame(pdf, "file_name string, line_no long, line string").repartition(3)
    check(pdf, lines)


def test_edge_case_verdicts(spark):
    pdf = made_up_lines()
    lines = spark.createDataFrame(pdf, "file_name string, line_no long, line string")
    heads = {r.file_name: (r.accepted, r.problem, r.bom) for r in csv_lines.header_checks(lines).collect()}
    assert heads == {
        "a.csv": (True, None, True),
        "b.csv": (False, "order", False),
        "c.csv": (False, "missing", False),
        "d.csv": (True, None, False),
    }
    rows = {(r.file_name, r.line_no): r for r in csv_lines.parse_records(lines).collect()}
    assert rows[("a.csv", 1)].Insegna == 'Bar "Roma"'
    assert rows[("a.csv", 2)].Insegna == "two\nlines, with comma"
    assert rows[("a.csv", 6)].Insegna == "x" + "tail"
    assert rows[("a.csv", 6)].Indirizzo == 'Via "B"'
    assert rows[("a.csv", 8)].Insegna == "three\n\nlines"
    assert rows[("d.csv", 1)].Nr is None
    bad = {(r.file_name, r.line_no): r.reason for r in csv_lines.quarantine(lines).collect()}
    assert bad == {("a.csv", 7): "fields", ("a.csv", 11): "open quote", ("d.csv", 2): "open quote"}


def test_records_are_the_same_when_long_ones_are_too_many_to_broadcast(spark):
    lines = spark.createDataFrame(made_up_lines(), "file_name string, line_no long, line string")
    found = [collections.Counter(map(tuple, csv_lines.csv_records(lines, broadcast_rows=n).collect())) for n in (0, 1000)]
    assert found[0] == found[1] and found[0]


def test_text_of_one_line_records_is_not_shuffled(spark):
    lines = spark.createDataFrame([("a.csv", 0, HEADER), ("a.csv", 1, '1,"x",,,,,')], "file_name string, line_no long, line string")
    plan = csv_lines.parse_records(lines, numbered=False)._jdf.queryExecution().optimizedPlan().toString()
    single = plan.split("Aggregate")[0]
    assert "LeftAnti" in single and "strategy=broadcast" in single
