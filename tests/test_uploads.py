"""Files in any dialect read the same, and typing errors are found without comparing all pairs."""

from __future__ import annotations

import csv
import io
import random

from tablesmith import REGISTER_COLUMNS as COLS
from tablesmith.jobs import delivery_jobs
from tablesmith.operators import spelling
from tablesmith.sources.uploads import read_uploads

# Made-up records with every delimiter, quotes, line breaks and accents.
RECORDS = [
    ["1", "Caffè, due; tre|\tvier", "TOWN", "", "", "3", 'Via "Nuova"'],
    ["2", "two\r\nlines", "", "Bar", "", "", "x\ny"],
    ["", "end", "", "", "", "", "\r in"],
]


def written(delimiter: str, end: str, records: list[list[str]] = RECORDS, header: list[str] = COLS) -> str:
    out = io.StringIO(newline="")
    csv.writer(out, delimiter=delimiter, lineterminator=end).writerows([header, *records])
    return out.getvalue()


def test_dialects_read_the_same(spark):
    files = {}
    for d in ",;\t|":
        for end in ("\n", "\r\n"):
            for encoding in ("utf-8", "utf-8-sig", "latin-1", "utf-16"):
                files[f"{ord(d)}{len(end)}{encoding}"] = written(d, end).encode(encoding)
    bad = {
        "names": written(",", "\n", header=["No", *COLS[1:]]).encode(),
        "empty": b"",
        "odd": written(";", "\n", [["7"] * 7]).encode("utf-16") + b"\n",
    }
    extra = written("|", "\r\n", [["a", "b"], COLS, *RECORDS]).replace("|b\r\n", "|b\r\n\r\n") + 'x|"open\r\n'
    uploads = spark.createDataFrame([*files.items(), *bad.items(), ("extra", extra.encode())], "file_name string, content binary")
    records, malformed, report = read_uploads(uploads)
    found: dict = {}
    for r in records.orderBy("file_name", "record_no").collect():
        found.setdefault(r["file_name"], []).append(tuple(r)[1:])
    want = [(i, *[v or None for v in r]) for i, r in enumerate(RECORDS)]
    assert {name: found[name] for name in [*files, "extra"]} == dict.fromkeys([*files, "extra"], want)
    assert sorted((r["file_name"], r["raw"], r["reason"]) for r in malformed.collect() if r["file_name"] == "extra") == [
        ("extra", "a|b", "fields"), ("extra", 'x|"open\r\n', "open quote"),
    ]
    told = {r["file_name"]: (r["encoding"], r["delimiter"], r["records"]) for r in report.collect()}
    assert told["names"] == ("UTF-8", None, 0) and told["empty"] == ("UTF-8", None, 0)
    assert told["591latin-1"] == ("ISO-8859-1", ";", 3) and told["1242utf-16"] == ("UTF-16", "|", 3)


def near(a: str, b: str) -> bool:
    """Whether one insertion, deletion, replacement or swap of neighbours makes ``a`` into ``b``."""
    letters = set(b)
    return b in (
        {a[:i] + a[i + 1 :] for i in range(len(a))}
        | {a[:i] + c + a[i:] for i in range(len(a) + 1) for c in letters}
        | {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in letters}
        | {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    )


def test_typing_errors_match_a_comparison_of_all_pairs(spark):
    dice = random.Random(4)
    words = ["".join(dice.choices("abè\U0001f600", k=dice.randint(0, 6))) for _ in range(500)]
    known, typed = words[:200], words[150:] + [None]
    schema = "t string"
    edits = spelling.propose_typing_edits(
        spark.createDataFrame([(w,) for w in typed], schema), spark.createDataFrame([(w,) for w in known], schema), ["t"]
    )
    want = {}
    for word in {w for w in typed if w} - set(known):
        targets = [w for w in set(known) if w and near(word, w)]
        if targets:
            want[word] = (min(targets, key=lambda w: (-known.count(w), w)), typed.count(word))
    assert len(want) > 50 and {r["from_value"]: (r["to_value"], r["cells"]) for r in edits.collect()} == want


def test_uploads_are_mended_from_the_register(spark, data_root):
    edits = delivery_jobs.propose_typing_edits(spark, f"{data_root}/sf0.001").collect()
    assert edits and all(near(r["from_value"], r["to_value"]) for r in edits)
    assert not {(r["column_name"], r["to_value"]) for r in edits} & {(r["column_name"], r["from_value"]) for r in edits}
