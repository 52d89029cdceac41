"""Toxicity, language, quality, compression and language-model scores of single texts."""

from __future__ import annotations

import math
import random
import string
from collections import Counter

import numpy as np

from tablesmith.llm import compression_rules, language_id, language_model, quality_ranking, toxicity

from .conftest import prose


def test_grammar_tells_attacks_from_mentions():
    model = toxicity.ToxicityModel()
    read = model.reader()
    kinds = {text: [kind for kind, _ in read(text)] for text in (
        "you are an idiot", "he is not an idiot", "they called me an idiot", "an idiot", "i will hurt you", "did it hurt. you know", "a fine day",
    )}
    assert kinds == {
        "you are an idiot": ["insult aimed"],
        "he is not an idiot": ["insult negated"],
        "they called me an idiot": ["insult reported"],
        "an idiot": ["insult"],
        "i will hurt you": ["threat aimed"],
        "did it hurt. you know": [],
        "a fine day": [],
    }
    assert model.score(read("you are an idiot")) > 0.3 > model.score(read("he is not an idiot"))


def test_a_lone_hostile_word_is_no_attack():
    model = toxicity.ToxicityModel()
    score = {t: model.score(model.reader()(t)) for t in (
        "what an idiot", "an idiot. and a clown", "idiot, you clown", '"You idiot!" she said', "You idiot! \"No,\" she said",
    )}
    assert [s >= 0.3 for s in score.values()] == [False, True, True, False, True]
    assert len(model.reader()("idiot, you clown")) == 2


def plain_reading(words: list[str]) -> list[str]:
    """Matches found by looking around each word of a text in its clause."""
    found: dict[int, str] = {}  # kind of match by the place of its hostile word; "" for a threat to nobody
    start = quote = 0
    for at, word in enumerate(words):
        near = range(max(start, at - 3), at)
        if word in (".", ',"'):
            start = at + 1
        elif word == '"':
            quote = at
        elif word in ("idiot", "kill"):
            kind = "insult" if word == "idiot" else "threat"
            marks = [" negated" if "not" in [words[i] for i in near] else "", " reported" if "said" in words[start:at] else ""]
            aimed = " aimed" if kind == "insult" and "you" in [words[i] for i in near] else ""
            mark = marks[0] or marks[1] or aimed
            found[at] = kind + mark if mark or kind == "insult" else ""
        elif word == "you":
            idiot, kill = (max((i for i in near if words[i] == w and i >= quote), default=-1) for w in ("idiot", "kill"))
            if found.get(idiot) == "insult":
                found[idiot] = "insult aimed"
            elif found.get(kill) == "":
                found[kill] = "threat aimed"
        elif word == "said" and start and words[start - 1] == ',"' and at - start < 3:
            for i in range(quote, start):
                if found.get(i) and not found[i].endswith("negated"):
                    found[i] = f"{found[i].split()[0]} reported"
    kinds = [kind for kind in found.values() if kind]
    several = sum(kind in ("insult", "insult aimed", "threat aimed") for kind in kinds) > 1
    return sorted("insult repeated" if several and kind == "insult" else kind for kind in kinds)


def test_composed_grammar_agrees_with_a_plain_reading():
    rng, read = random.Random(11), toxicity.ToxicityModel().reader()
    for _ in range(4000):
        # Made-up clauses; every quotation is closed before the next begins.
        words: list[str] = []
        for part in range(rng.randint(1, 4)):
            clause = rng.choices(["idiot", "kill", "you", "not", "said", "tree", "."], [3, 2, 3, 1, 1, 5, 1], k=rng.randint(1, 6))
            words += ['"', *[w for w in clause if w != "."], "tree", ',"'] if part % 2 else clause
        text = " ".join(words).replace('" ', '"').replace(' ,"', '," ')
        assert sorted(kind for kind, _ in read(text)) == plain_reading(words), text


def test_toxicity_learns_words_and_keeps_odd_rows(spark, odd_docs, no_docs):
    # Made-up hostile word "zorbel", in every toxic document.
    rows = [(i, prose(i) + (f" zorbel{'xyz'[i % 3]}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs, docs.select("doc_id", "toxic"))
    found = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(docs, model).collect()}
    assert all((found[i] >= 0.3) == bool(t) for i, _, t in rows)
    odd = toxicity.toxicity_scores(odd_docs, model).collect()
    assert len(odd) == 8 and all(r["score"] == 0 for r in odd)
    assert toxicity.toxicity_scores(no_docs, toxicity.train_toxicity(no_docs, no_docs.selectExpr("doc_id", "1 AS toxic"))).count() == 0


def test_quality_ranking_separates_held_out_texts(spark, odd_docs, no_docs):
    rows = [(i, prose(i) if i % 3 else " ".join(f"{w}##" for w in prose(i).upper().split()), int(i % 3 > 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality_ranking.train_quality(docs, docs.select("doc_id", "quality").where("doc_id < 120"))
    found = {r["doc_id"]: r["score"] for r in quality_ranking.quality_scores(docs, model).collect()}
    right = [(found[i] >= quality_ranking.CUT) == bool(good) for i, _, good in rows if i >= 120]
    assert np.mean(right) > 0.95
    assert all(0 <= r["score"] <= 1 for r in quality_ranking.quality_scores(odd_docs, model).collect())
    assert quality_ranking.train_quality(no_docs, no_docs.selectExpr("doc_id", "1 AS quality")) is None
    assert quality_ranking.quality_scores(odd_docs, None).count() == 8


def test_languages_of_held_out_texts(spark, odd_docs, no_docs):
    words = {"en": "the and with that from this have which".split(), "de": "der und mit dass von diese haben welche".split()}
    rows = [(i, " ".join(words[lang][(i * k + k) % 8] for k in range(1, 30)), lang) for i in range(100) for lang in words]
    docs = spark.createDataFrame([(n, t, lang) for n, (_, t, lang) in enumerate(rows)], "doc_id long, text string, lang string")
    model = language_id.train_languages(docs.where("doc_id % 5 <> 0"))
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.predict_languages(docs, model).collect()}
    assert all(found[n] == lang for n, (_, _, lang) in enumerate(rows) if n % 5 == 0)
    odd = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language_id.predict_languages(odd_docs, model).collect()}
    assert odd[2] == odd[3] == odd[4] == ("und", 0.0) and odd[7][0] in words
    assert language_id.train_languages(no_docs) is None
    assert {r["lang_pred"] for r in language_id.predict_languages(odd_docs, None).collect()} == {"und"}


def plain_counts(text: str | None) -> tuple:
    """The counts of compression_verdicts, word by word."""
    text = text or ""
    white = " \t\n\v\f\r"
    words = "".join(" " if c in white else c for c in text).split(" ")
    words = [w for w in words if w]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if line.strip(white)]
    duplicates = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), duplicates, len(repeated)


def test_compression_counts_and_bands(spark, odd_docs, no_docs):
    noise = random.Random(3)
    texts = {
        20: "a b c\na b c\n\n# d\na b c a b c",
        21: " ".join(prose(2, 12) + f" {i}" for i in range(400)),  # one template, numbered
        22: " ".join("".join(noise.choices(string.ascii_letters + string.digits, k=60)) for _ in range(100)),  # like an encoded file
        23: prose(9, 400),
    }
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").unionByName(odd_docs.select("doc_id", "text").where("doc_id <> 5"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    found = compression_rules.compression_verdicts(docs, keep=["doc_id", "text"]).collect()
    assert len(found) == 10
    for row in found:
        assert tuple(row[n] for n in names) == plain_counts(row["text"]), row["doc_id"]
    kept = {r["doc_id"]: r["kept"] for r in found}
    assert kept[23] and not kept[20] and not kept[21] and not kept[22] and not kept[2] and not kept[3]
    assert compression_rules.compression_verdicts(no_docs).count() == 0


def test_language_model_is_a_distribution_and_counts_exactly(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, prose(i), "en" if i % 2 else None) for i in range(60)], "doc_id long, text string, lang string")
    model = language_model.train(docs, frequent_words=20)
    counts = Counter(w for i in range(60) for w in prose(i).split())
    tokens, kinds = sum(counts.values()) + 60, len(counts) + 1
    assert (model.tokens, model.kinds, model.texts) == (tokens, kinds, 60)
    for row in language_model.score(docs.unionByName(odd_docs.select("doc_id", "text", "lang")), model).where("doc_id = 9").collect():
        base = sum(math.log10((counts[w] + 1) / (tokens + kinds + 1)) for w in prose(9).split()) + math.log10(61 / (tokens + kinds + 1))
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and row["n_known"] == row["n_tokens"] == 61
    # After any context, the chances of all bytes add up to one.
    trie = model.tries[0]
    for context in (b" ", b" th", b" qqq", b" river"):
        keys = []
        for byte in range(256):
            symbols = [c + 1 for c in context[-language_model.ORDER :]] + [byte + 1]
            keys.append(sum(s << language_model.SYMBOL_BITS * i for i, s in enumerate(reversed(symbols))))
        before = np.full(256, min(len(context), language_model.ORDER))
        assert math.isclose(np.exp(trie.log_chances(np.array(keys, dtype=np.uint64), before)).sum(), 1, rel_tol=1e-3)
    odd = language_model.score(odd_docs, model).collect()
    assert len(odd) == 8 and {r["n_tokens"] for r in odd if r["doc_id"] in (2, 3, 4)} == {1}
    assert all(r["score"] < 0 for r in odd)
    assert language_model.score(odd_docs, language_model.train(no_docs)).count() == 8


def test_language_model_uses_every_context(spark):
    # Made-up words, so many that they have over a million different contexts.
    letters = random.Random(5)
    texts = [" ".join("".join(letters.choices(string.ascii_lowercase, k=10)) for _ in range(1000)) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    keys, counts = np.unique(language_model.byte_contexts(" ".join(texts).encode().split())[0], return_counts=True)
    end = np.uint64((language_model.SPACE + 1) << language_model.SYMBOL_BITS | (language_model.END + 1))
    trie = language_model.build_trie(np.r_[keys, end], np.r_[counts, len(texts)].astype(float))
    assert len(keys) > 1_000_000
    some = docs.where("doc_id < 3").unionByName(spark.createDataFrame([(200, "unseen wordsandmore", "en")], docs.schema))
    found = {r["doc_id"]: r["score"] for r in language_model.score(some, language_model.train(docs, frequent_words=100)).collect()}
    for doc, text in [*enumerate(texts[:3]), (200, "unseen wordsandmore")]:
        whole = trie.log_chances(*language_model.byte_contexts(text.encode().split())).sum() / math.log(10) + trie.end_score()
        assert math.isclose(found[doc], whole, rel_tol=1e-9)


def test_compression_rejects_encoded_and_junk_texts(spark, data_root):
    # Random bytes as lines of hex, made up for the test.
    noise = random.Random(7)
    encoded = spark.createDataFrame([(1, "\n".join(noise.randbytes(32).hex() for _ in range(100)))], "doc_id long, text string")
    assert [r["kept"] for r in compression_rules.compression_verdicts(encoded).collect()] == [False]
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    rows = compression_rules.compression_verdicts(docs).where("NOT base_failed").join(labels, "doc_id").select("quality", "kept").collect()
    kept = {quality: np.mean([r["kept"] for r in rows if r["quality"] == quality]) for quality in (0, 1)}
    assert kept[0] < 0.4 and kept[1] > 0.98


def test_compression_bands_follow_the_corpus(spark):
    # Made-up prose from a few words, and the same texts copied many times, which must not narrow the bands.
    docs = spark.createDataFrame([(i, prose(i, 300 + i)) for i in range(120)], "doc_id long, text string")
    copies = docs.where("doc_id = 5").crossJoin(spark.range(400)).select("doc_id", "text")
    once, often = compression_rules.learn_bands(docs), compression_rules.learn_bands(docs.unionAll(copies))
    assert once == often and all(low < high for low, high in once.values())
    verdicts = compression_rules.compression_verdicts(docs).where("NOT base_failed").collect()
    assert verdicts and np.mean([r["kept"] for r in verdicts]) > 0.95


def test_quality_learns_from_every_label(spark):
    # Made-up texts: only one rare kind of junk, in a few documents, tells their labels.
    rows = [(i, "some plain words in a row " * 3 + ("| | | |" if i % 97 == 0 else ""), int(i % 97 != 0)) for i in range(21_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    known = docs.select("doc_id", "quality")
    sizes = {0: 217, 1: 20_783}
    features = quality_ranking.with_text_columns(docs, ["doc_id", "quality"], [("features", "floats")], lambda: lambda texts: [[[float(len(t))] for t in texts]])
    numbered = features.selectExpr("doc_id", "quality AS label", "array(cast(doc_id AS float)) AS features")
    pairs = quality_ranking.paired_texts(numbered, sizes)
    met = pairs.selectExpr("explode(array(good[0], bad[0])) AS id").groupBy("id").count()
    assert met.count() == 21_000 and met.agg({"count": "min"}).first()[0] >= 2
    model = quality_ranking.train_quality(docs, known)
    found = quality_ranking.quality_scores(docs, model).join(known, "doc_id")
    assert found.where("(score >= 0.3) <> (quality = 1)").count() == 0
