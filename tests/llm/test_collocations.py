"""Collocations against counts of every phrase, and filters against the keys they were built from."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tablesmith.llm import collocations


def plain_collocations(docs: list[tuple], least: int, covered: int, top: int) -> list[tuple]:
    counts: dict = defaultdict(Counter)
    for text, lang in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        n, found = sum(c for p, c in f.items() if len(p) == 1), []
        for phrase, a in f.items():
            longer = [c for p, c in f.items() if len(p) == 3 and len(phrase) == 2 and c >= least and phrase in (p[:2], p[1:])]
            if len(phrase) < 2 or a < least or any(100 * c >= covered * a for c in longer):
                continue
            score, _, l, r = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]]) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("broadcast_words", [1 << 20, 0])
def test_collocations_equal_plain_counts(spark, no_docs, monkeypatch, broadcast_words):
    rng = random.Random(8)
    # Made-up words, some always beside each other.
    units = [f"w{i}" for i in range(25)] + ["New York", "é x", "kick the bucket", "kick the", "a, b", "b!\tc", "d.e"]
    rows = [(" ".join(rng.choices(units, k=rng.randrange(60))), rng.choice(["en", "de", None])) for _ in range(300)]
    rows += [(None, "en"), ("", None), (" \n\t ", "de"), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "text string, lang string, score string")
    monkeypatch.setattr(collocations, "HELD", 500)
    monkeypatch.setattr(collocations, "HELD_WORDS", 20)
    monkeypatch.setattr(collocations, "PARCEL", 300)
    for top in (2000, 7):
        found = collocations.collocations(docs, top=top, broadcast_words=broadcast_words)
        assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
        assert sorted(map(tuple, found.collect())) == plain_collocations(rows, 10, 50, top)
    assert collocations.collocations(no_docs, broadcast_words=broadcast_words).count() == 0


def test_words_are_looked_up_once_for_many_texts(spark):
    # Made-up texts.
    texts = spark.createDataFrame([("en", b"one two. two three " * 500)] * 40, "lang string, text binary").coalesce(1)
    vocabulary = spark.createDataFrame([("en", b"two", 0), ("en", b"one", 1), ("de", b"three", 2)], "lang string, word binary, id long")
    rows, read_ids = collocations.numbered_words(texts, vocabulary, 3, broadcast_words=0)
    batches = rows.toArrow().to_batches()
    assert [len(found) for batch in batches for found in batch.column("found")] == [2]
    assert np.concatenate(list(read_ids(batches))).tolist() == [0, *[2, 1, 0, 1, 0] * 500] * 40


@pytest.mark.parametrize("words", [3, 1000, 2_000_000, 50_000_000])
def test_filters_lose_nothing(words):
    rng = np.random.default_rng(words)
    for size in (2, 3):
        packing = collocations.Packing(words, size)
        ids = [rng.integers(1, words + 1, 5000) for _ in range(size)]
        tops, keys = packing.pack(ids)
        for top in np.unique(tops)[:20].tolist():
            own, counts = np.unique(keys[tops == top], return_counts=True)
            counts = counts * rng.integers(1, 100_000, len(own))
            read = [collocations.read_filter(*shelf, packing.bits, 2) for shelf in collocations.build_filter(own, counts, packing.bits, 2)]
            assert np.array_equal(np.concatenate([k for k, _ in read]), own) and np.array_equal(np.concatenate([c for _, c in read]), counts)
            want = set(zip(*[i[tops == top].tolist() for i in ids], strict=True))
            assert set(zip(*[i.tolist() for i in packing.unpack(top, own)], strict=True)) == want
