"""Removal of repeated text against a count of every window."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tablesmith.llm import repeated_text


def plain_removal(texts: list[bytes], width: int) -> list[tuple]:
    seen = Counter(t[i : i + width] for t in texts for i in range(len(t) - width + 1))
    results = []
    for t in texts:
        gone = [False] * len(t)
        for i in range(len(t) - width + 1):
            if seen[t[i : i + width]] > 1:
                gone[i : i + width] = [True] * width
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        results.append((len(t), sum(gone), runs, bytes(c for c, g in zip(t, gone, strict=True) if not g)))
    return results


def made_texts() -> list[str]:
    """Made-up texts with passages in common, cut at random, among them periodic ones and copies."""
    rng = random.Random(6)
    letters = lambda n, of="abcdefghij klmnopqrstuvwxyzé": "".join(rng.choices(of, k=n))
    passages = [letters(rng.randrange(10, 90)) for _ in range(12)] + ["ab" * 40, "a" * 70]
    made = []
    for _ in range(250):
        parts = []
        for _ in range(rng.randrange(5)):
            p = rng.choice(passages)
            parts += [letters(rng.randrange(30)), p[rng.randrange(6) :][: rng.randrange(8, 90)]]
        made.append("".join(parts) + letters(rng.randrange(9), "ab"))
    return made + made[:3] + ["", "ab" * 500, "\0" * 40, "\0" * 13]


@pytest.mark.parametrize("crowded", [1 << 20, 3])
def test_removal_equals_plain_counts(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeated_text, "BLOCK", 64)
    monkeypatch.setattr(repeated_text, "SHARD", 20)
    monkeypatch.setattr(repeated_text, "QUEUE_BYTES", 100)
    texts = made_texts()
    want = plain_removal([t.encode() for t in texts], 24)
    assert sum(removed > 0 for _, removed, _, _ in want) > 100 and sum(runs > 1 for _, _, runs, _ in want) > 10
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    found = repeated_text.remove_repeats(docs, width=24, gram=4, crowded=crowded).collect()
    found = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in found}
    assert [found[i] for i in range(len(texts))] == want


def test_odd_documents(spark, odd_docs, no_docs):
    found = repeated_text.remove_repeats(odd_docs, keep=["doc_id", "kept"]).toDF("doc_id", "own", "n_bytes", "n_removed", "n_spans", "rest").collect()
    rows = {r["doc_id"]: r for r in found}
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in odd_docs.select("doc_id", "text").collect()}
    assert len(found) == 8 and [rows[i]["n_bytes"] for i in (2, 3, 4)] == [0, 0, 4]
    assert all(r["n_bytes"] == len(texts[r["doc_id"]]) == r["n_removed"] + len(r["rest"]) for r in found)
    assert repeated_text.remove_repeats(no_docs).count() == 0
