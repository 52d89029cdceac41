"""Periodic runs against a comparison of every word with every later one."""

from __future__ import annotations

import random

from tablesmith.llm import periodic_runs


def plain_runs(words: list, least: int = 12) -> list[tuple[int, int, int]]:
    """Runs from their definition, period by period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i + period - start >= max(least, 2 * period):
                    found.setdefault((start, i + period), period)
                start = i + 1
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda r: (r[0], r[2]))


def texts() -> list[str]:
    """Made-up texts of few different words, of repeated stretches, and of both with changed words."""
    made, rng = [], random.Random(4)
    for i in range(400):
        words = [rng.choice("ab") if i % 2 else rng.choice("abcdefghijklmnop") for _ in range(rng.randrange(90))]
        if i % 4 < 2 and words:
            unit = words[: rng.randrange(1, len(words) + 1)]
            words = words[:7] + unit * rng.randrange(2, 9) + words
        if i % 8 < 2 and words:
            words[rng.randrange(len(words))] = "x"
        made.append(" ".join(words))
    return made + ["a " * 3000, "a b c " * 900 + "x " + "a b c " * 900]


def test_runs_equal_those_of_plain_comparison():
    for least in (2, 5, 12, 40):
        words = [t.encode().split() for t in texts()[:-2]]
        assert periodic_runs.runs_of_texts(words, least) == [plain_runs(w, least) for w in words]
    long = [t.encode().split() for t in texts()[-2:]]
    assert periodic_runs.runs_of_texts(long) == [[(0, 3000, 1)], [(0, 2700, 3), (2701, 2700, 3)]]


def test_documents_keep_the_first_period(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(periodic_runs, "BATCH_WORDS", 500)
    made = texts()
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    for row in periodic_runs.find_runs(docs).where("doc_id < 400").collect():
        words = made[row["doc_id"]].split()
        runs = plain_runs(words)
        repeated = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(r) for r in row["runs"]] == runs
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)
    odd = periodic_runs.find_runs(odd_docs, keep=["doc_id", "kept"]).collect()
    assert len(odd) == 8 and [(r["runs"], r["collapsed"]) for r in odd if r["doc_id"] in (2, 3, 4)] == [([], "")] * 3
    assert periodic_runs.find_runs(no_docs).count() == 0
