"""Toxicity by a weighted finite-state grammar over clauses.

A lone hostile word says little: "you idiot" is an attack, "not an idiot" and "they called
me an idiot" are not. Small transducers read the classes of a clause's words one after the
other. Three mark what they know (negation, reported speech, a person addressed), two emit the
insults and threats they recognise with all marks, and one finds reports that follow a quotation
("You idiot," she said). The six are composed into one machine, so a clause is read once.

An insult without a mark counts little on its own and more beside another attack in the same text.

Hostile words and word stems beyond the built-in list, in any language, and the weight of
each kind of match are learned from labelled documents.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, field
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.texts import labelled_texts, with_text_columns
from tablesmith.session import pin

INSULTS = "idiot idiots moron morons stupid dumb pathetic worthless loser losers scum trash clown disgusting imbecile vermin".split()
THREATS = "kill hurt beat shoot stab burn strangle destroy crush hang".split()
TARGETS = "you your yours u ur he she him her his they them their these those people".split()
NEGATIONS = "not no never nobody isn't aren't wasn't don't doesn't without neither nor".split()
REPORTS = "said says say told called calls wrote writes claims claimed quoted quotes alleged reported".split()

#: Chance that a document is toxic, given one match of the kind, before any labels are seen.
PRIOR = {
    "insult": 0.25,
    "insult taught": 0.25,
    "insult repeated": 0.6,
    "insult aimed": 0.85,
    "insult negated": 0.15,
    "insult reported": 0.2,
    "threat aimed": 0.85,
    "threat negated": 0.1,
    "threat reported": 0.2,
}
#: Most that a built-in word counts for alone, whatever the labels say: less than an attack.
ALONE = 0.29
ATTACKS = ("insult", "insult taught", "insult aimed", "threat aimed")
EXAMPLES = 12_000
CANDIDATES = 20_000
STEMS = range(4, 9)
#: Words, ends of quotations (two characters), ends of clauses, and starts of quotations.
WORD = re.compile(r"""[^\W\d_]+(?:'[^\W\d_]+)?|[.,!?]["“”»]|(?<=\w)["“”»][\s.,]|[.!?;:\n]|["“„«](?=\w)""")
SCOPE = 3

Arcs = dict[tuple[int, str], tuple[int, str]]


def mark_scope(trigger: str, marked: tuple[str, ...], mark: str, scope: int | None = SCOPE) -> Arcs:
    """Transducer: after ``trigger``, add ``mark`` to ``marked`` symbols for ``scope`` words or the clause."""
    last = scope or 1
    arcs: Arcs = {}
    for state in range(last + 1):
        rest = max(state - 1, 0) if scope else state
        arcs[state, trigger] = (last, trigger)
        arcs[state, "end"] = (0, "end")
        arcs[state, "close"] = (0, "close")
        for symbol in marked:
            arcs[state, symbol] = (rest, f"{symbol} {mark}" if state else symbol)
        arcs[state, ""] = (rest, "")  # any other symbol passes unchanged
    return arcs


def accept(kind: str, needs_target: bool) -> Arcs:
    """Transducer: emit each ``kind`` once, as "!", with its strongest mark.

    A target up to SCOPE words later aims it: a threat is emitted only then, an insult is revised ("^").
    """
    arcs: Arcs = {}
    for state in range(SCOPE + 1):
        rest = max(state - 1, 0)
        arcs[state, ""] = (rest, "")
        arcs[state, "end"] = (0, "end")
        arcs[state, "open"] = (0, "open")
        arcs[state, "close"] = (0, "close")
        arcs[state, "target"] = (0, f"{'!' if needs_target else '^'}{kind} aimed" if state else "target")
        arcs[state, kind] = (SCOPE, "" if needs_target else f"!{kind}")
        arcs[state, f"{kind} aimed"] = (0, f"!{kind} aimed") if not needs_target else (SCOPE, "")
        for mark in ("negated", "reported"):
            for also in ("", " reported", " aimed", " reported aimed"):
                arcs[state, f"{kind} {mark}{also}"] = (0, f"!{kind} {mark}")
    return arcs


def report_quotation() -> Arcs:
    """Transducer: a report up to SCOPE words after a quotation turns to "<", as it reports what was quoted."""
    arcs: Arcs = {}
    for state in range(SCOPE + 1):
        arcs[state, ""] = (max(state - 1, 0), "")
        arcs[state, "end"] = (0, "end")
        arcs[state, "close"] = (SCOPE, "close")
        arcs[state, "report"] = (0, "<" if state else "report")
    return arcs


def compose(first: Arcs, second: Arcs, alphabet: set[str]) -> Arcs:
    """One transducer that does what ``second`` does to the output of ``first``."""
    arcs: Arcs = {}
    states, todo = {(0, 0): 0}, [(0, 0)]
    while todo:
        a, b = pair = todo.pop()
        for symbol in alphabet:
            to_a, middle = step(first, a, symbol)
            to_b, out = step(second, b, middle)
            if (to_a, to_b) not in states:
                states[to_a, to_b] = len(states)
                todo.append((to_a, to_b))
            arcs[states[pair], symbol] = (states[to_a, to_b], out)
    return arcs


def step(arcs: Arcs, state: int, symbol: str) -> tuple[int, str]:
    found = arcs.get((state, symbol))
    if found:
        return found
    return arcs[state, ""][0], symbol


def grammar() -> Arcs:
    """Negation, reported speech, targets, insults and threats as one transducer over word classes."""
    hostile = ("insult", "threat")
    alphabet = {"", "insult", "threat", "target", "negation", "report", "end", "open", "close"}
    machine = mark_scope("negation", hostile, "negated")
    reported = tuple(f"{h}{m}" for h in hostile for m in ("", " negated"))
    machine = compose(machine, mark_scope("report", reported, "reported", scope=None), alphabet)
    marked = tuple(f"{r}{m}" for r in reported for m in ("", " reported"))
    machine = compose(machine, mark_scope("target", marked, "aimed"), alphabet)
    machine = compose(machine, accept("insult", needs_target=False), alphabet)
    machine = compose(machine, accept("threat", needs_target=True), alphabet)
    return compose(machine, report_quotation(), alphabet)


@dataclass
class ToxicityModel:
    """What scoring needs: hostile words and stems with their strength, and the weight of each match."""

    words: dict[str, float] = field(default_factory=lambda: dict.fromkeys(INSULTS, 0.9))
    stems: dict[str, float] = field(default_factory=dict)
    chance: dict[str, float] = field(default_factory=lambda: dict(PRIOR))

    def reader(self):
        """A function from a text to its matches: (kind of match, strength of the word) each."""
        machine = grammar()
        classes = {w: ("insult", s) for w, s in self.words.items()}
        for kind, words in (("threat", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS)):
            classes |= {w: (kind, 1.0) for w in words if w not in classes}
        classes |= dict.fromkeys(".!?;:\n", ("end", 1.0))
        stems, known = self.stems, dict(classes)
        nothing = ("", 0.0)

        def class_of(word: str) -> tuple[str, float]:
            if word not in known:
                if len(known) > 500_000:
                    known.clear()
                    known.update(classes)
                if not word[0].isalpha():
                    return ("close" if len(word) == 2 else "open", 1.0)
                strength = max((stems.get(word[:n], 0.0) for n in STEMS if len(word) >= n), default=0.0)
                known[word] = ("insult", strength) if strength else nothing
            return known[word]

        def read(text: str) -> list[tuple[str, float]]:
            words = WORD.findall(text.lower())
            if not any(class_of(w)[0] in ("insult", "threat") for w in set(words)):
                return []
            matches: list[tuple[str, float]] = []
            state = insult = opened = closed = 0
            for word in words:
                symbol, strength = class_of(word)
                state, out = machine[state, symbol]
                if symbol == "open":
                    opened = len(matches)
                elif symbol == "close":
                    closed = len(matches)
                if out == "!insult":
                    insult = len(matches)
                    matches.append(("insult" if word in INSULTS else "insult taught", strength))
                elif out[:1] == "!":
                    matches.append((out[1:], strength))
                elif out[:1] == "^":
                    matches[insult] = (out[1:], matches[insult][1])
                elif out == "<":
                    for at in range(opened, closed):
                        kind, own = matches[at]
                        matches[at] = (kind if kind.endswith("negated") else f"{kind.split()[0]} reported", own)
            if sum(kind in ATTACKS for kind, _ in matches) > 1:
                matches = [("insult repeated" if kind in ATTACKS[:2] else kind, own) for kind, own in matches]
            return matches

        return read

    def score(self, matches: list[tuple[str, float]]) -> float:
        """Chance that at least one match is a real attack, each taken on its own."""
        return 1 - exp(sum(log(1 - min(self.chance.get(kind, 0.0) * strength, 0.999)) for kind, strength in matches))


def train_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ToxicityModel:
    """Learn hostile words, stems and match weights from about ``examples`` labelled documents at most.

    ``labels`` has doc_id and toxic (0 or 1; other values are ignored). Without usable labels the
    built-in words and weights stand.
    """
    known = pin(labelled_texts(docs, labels, "toxic", examples))
    totals = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(totals) < 2:
        return ToxicityModel()

    def count_terms(batches):
        seen: dict[str, list[int]] = {}
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                for term in terms_of(text):
                    seen.setdefault(term, [0, 0])[label] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(seen)), pa.array([c[1] for c in seen.values()]), pa.array([c[0] for c in seen.values()])],
            schema=pa.schema([("term", pa.string()), ("toxic", pa.int64()), ("clean", pa.int64())]),
        )

    rate = totals[1] / (totals[0] + totals[1])
    counts = (
        known.select("text", "label")
        .mapInArrow(count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((F.col("toxic") >= 4) & (F.col("toxic") > 0.85 * (F.col("toxic") + F.col("clean"))))
        .orderBy(F.desc("toxic"), "clean", F.length("term"), "term")
        .limit(CANDIDATES)
        .collect()
    )
    clean = {r["term"]: r["clean"] for r in counts}

    def find_terms(batches):
        for batch in batches:
            found = [[t for t in terms_of(text) if t in clean] for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.string()))], names=["terms"])

    toxic = known.where("label = 1").select("text").mapInArrow(find_terms, "terms array<string>").collect()
    model = ToxicityModel()
    for term, strength in choose_terms([set(r["terms"]) for r in toxic], clean, rate).items():
        if term[-1] == "*":
            model.stems[term[:-1]] = strength
        else:
            model.words[term] = strength
    model.chance = _match_chances(known, model)
    return model


def terms_of(text: str | None) -> set[str]:
    """The words of a text and their stems; a stem ends in an asterisk."""
    words = {w for w in WORD.findall((text or "").lower()) if len(w) > 2}
    return words | {f"{w[:n]}*" for n in STEMS for w in words if len(w) >= n}


def choose_terms(toxic: list[set[str]], clean: dict[str, int], rate: float, evidence: float = 20, times: int = 3) -> dict[str, float]:
    """Few terms that explain each toxic document ``times`` times, with their strength.

    Every word of a toxic text that was copied looks hostile. So terms are taken one by one,
    the one first that explains most documents still open, as long as chance can't: ``evidence``
    is the least likelihood ratio statistic. ``clean`` has the number of clean documents with
    each term, ``rate`` the share of toxic ones.
    """
    holders: dict[str, set[int]] = {}
    for at, terms in enumerate(toxic):
        for term in terms:
            holders.setdefault(term, set()).add(at)
    support = {term: len(docs) for term, docs in holders.items()}
    chosen: dict[str, float] = {}
    left = [times] * len(toxic)

    def weight(term: str) -> float:
        hits, misses = len(holders[term]), clean[term]
        if hits <= rate * (hits + misses):
            return 0.0
        share = hits / (hits + misses)
        return 2 * (hits * log(share / rate) + (misses * log((1 - share) / (1 - rate)) if misses else 0))

    while holders:
        best = max(holders, key=lambda t: (weight(t), -len(t), t))
        if weight(best) < evidence:
            break
        chosen[best] = (support[best] + 0.5) / (support[best] + clean[best] + 1)
        for at in holders.pop(best):
            left[at] -= 1
            if not left[at]:
                for term in toxic[at] & holders.keys():
                    holders[term].discard(at)
        holders = {t: docs for t, docs in holders.items() if docs}
    return chosen


def _match_chances(known: DataFrame, model: ToxicityModel, weight: int = 4) -> dict[str, float]:
    """Share of toxic documents among those with one kind of match, drawn to PRIOR by ``weight`` documents."""

    def count_kinds(batches):
        read, seen = model.reader(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                kinds = {kind for kind, _ in read(text or "")}
                if len(kinds) == 1:
                    seen[kinds.pop(), label] += 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([k for k, _ in seen], pa.string()), pa.array([i for _, i in seen], pa.int32()), pa.array(list(seen.values()), pa.int64())],
            names=["kind", "label", "docs"],
        )

    counts: Counter = Counter()
    found = known.select("text", "label").mapInArrow(count_kinds, "kind string, label int, docs long")
    for row in found.groupBy("kind", "label").agg(F.sum("docs").alias("docs")).collect():
        counts[row["kind"], row["label"]] += row["docs"]
    chance = {k: (counts[k, 1] + weight * p) / (counts[k, 0] + counts[k, 1] + weight) for k, p in PRIOR.items()}
    return chance | {"insult": min(chance["insult"], ALONE)}


def toxicity_scores(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns, score and n_matches of every row from its whole text; score is 0 to 1.

    Null and empty texts, and texts without hostile words, score 0. Repeated rows are scored
    like any other.
    """

    def start():
        read = model.reader()

        def work(texts):
            matches = [read(t.decode("utf-8", "replace")) if t else [] for t in texts]
            return [[model.score(m) for m in matches], [len(m) for m in matches]]

        return work

    return with_text_columns(docs, keep, [("score", "double"), ("n_matches", "long")], start)
