"""Language-model scores of documents by prediction by partial matching (PPM).

A trie holds, for every context of up to ORDER bytes, how often each byte followed. The next
byte is predicted in the longest known context; if it never followed there, the model pays for
an escape and tries the context without its oldest byte, leaving out the bytes that it has
just ruled out. Escapes are estimated by the number of different bytes seen. Contexts begin at
the space before a word, so the trie can be learned from counted words, and a word costs the
same wherever it stands.

There is one trie for each language of the training texts. A text's chance is the sum over
languages of its chance in that trie, so its own language isn't asked for.

Words and contexts are counted over all training texts, and every count is used. Only the tops
of the tries, contexts of up to TOP_ORDER bytes, go to every task: their number depends on the
alphabets, not on the number of texts. Longer contexts stay a Spark table. Those that end in the
same bytes meet in one task, which holds that branch of every trie, and each distinct word is
scored once by the contexts of its bytes. A table of frequent words with their scores goes to
every task; all other words are joined in, which also keeps frequent words out of the shuffle.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.texts import with_text_columns
from tablesmith.session import pin

ORDER = 6
SYMBOL_BITS = 9  # byte + 1, so that 0 can mean "no byte"
TOP_ORDER = 2
FREQUENT_WORDS = 100_000
WORDS_AT_ONCE = 100_000
CONTEXTS_AT_ONCE = 5000
SPACE, END = 32, 10
LOG10 = np.log(10)


def byte_contexts(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte of the words and the space after each: its key and the number of bytes before it.

    A key holds the byte in its lowest bits and up to ORDER bytes before it, back to the space
    before the word.
    """
    codes = np.frombuffer(b" " + b" ".join(words) + b" ", dtype=np.uint8)
    at = np.arange(1, len(codes))
    space = np.maximum.accumulate(np.where(codes == SPACE, np.arange(len(codes)), 0))
    before = np.minimum(at - space[:-1], ORDER)
    symbols = codes.astype(np.uint64) + np.uint64(1)
    keys = symbols[1:].copy()
    for back in range(1, ORDER + 1):
        reach = np.flatnonzero(before >= back)
        keys[reach] |= symbols[at[reach] - back] << np.uint64(SYMBOL_BITS * back)
    return keys, before


@dataclass
class ByteTrie:
    """By context length: sorted (context, byte) keys with log chances, and contexts with the log cost of leaving them."""

    keys: list[np.ndarray]
    chances: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def log_chances(self, keys: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Log chance of the byte of each key after the ``before`` bytes that the key holds."""
        total = np.zeros(len(keys))
        open_ = np.arange(len(keys))
        for order in range(len(self.keys) - 1, -1, -1):
            here = open_[before[open_] >= order]
            key = keys[here] & np.uint64((1 << SYMBOL_BITS * (order + 1)) - 1)
            place, known = find(self.keys[order], key)
            total[here[known]] += self.chances[order][place[known]]
            lost = here[~known]
            place, seen = find(self.contexts[order], key[~known] >> np.uint64(SYMBOL_BITS))
            total[lost[seen]] += self.escapes[order][place[seen]]
            open_ = np.concatenate([open_[before[open_] < order], lost])
        total[open_] -= np.log(256)
        return total

    def end_score(self) -> float:
        """Log10 chance that a text ends instead of going on with a word."""
        place, known = find(self.keys[1], np.array([(SPACE + 1) << SYMBOL_BITS | (END + 1)], dtype=np.uint64))
        return float(self.chances[1][place[0]] / LOG10) if known[0] else -np.log10(256)


def find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each key in a sorted table, and whether it is there."""
    if not len(table):
        return np.zeros(len(keys), dtype=np.int64), np.zeros(len(keys), dtype=bool)
    place = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return place, table[place] == keys


def build_trie(keys: np.ndarray, counts: np.ndarray, top: ByteTrie | None = None, order: int = ORDER) -> ByteTrie:
    """Trie up to ``order`` from the counts of the longest contexts; shorter ones are sums over the bytes left out.

    With ``top``, the contexts that it has are taken from there, and only longer ones are built.
    """
    trie = ByteTrie([], [], [], [])
    lower_keys, lower = np.zeros(0, dtype=np.uint64), np.zeros(0)
    if top:
        trie = ByteTrie(list(top.keys), list(top.chances), list(top.contexts), list(top.escapes))
        lower_keys, lower = top.keys[-1], np.exp(top.chances[-1])
    for order in range(len(trie.keys), order + 1):
        long_enough = keys >> np.uint64(SYMBOL_BITS * order) > 0
        own, group = np.unique(keys[long_enough] & np.uint64((1 << SYMBOL_BITS * (order + 1)) - 1), return_inverse=True)
        seen = np.bincount(group, weights=counts[long_enough], minlength=len(own))
        contexts, first = np.unique(own >> np.uint64(SYMBOL_BITS), return_index=True)
        kinds = np.diff(np.r_[first, len(own)])
        total = np.add.reduceat(seen, first) if len(own) else np.zeros(0)
        chance = (seen - 0.5) / np.repeat(total, kinds)  # half a count of each byte pays for the escape
        # The shorter context predicts the rest: the bytes seen here are excluded from it.
        if order:
            shorter = lower[find(lower_keys, own & np.uint64((1 << SYMBOL_BITS * order) - 1))[0]]
        else:
            shorter = np.full(len(own), 1 / 256)
        excluded = np.add.reduceat(shorter, first) if len(own) else np.zeros(0)
        escape = 0.5 * kinds / total / np.maximum(1 - excluded, 1e-12)
        trie.keys.append(own)
        trie.chances.append(np.log(chance))
        trie.contexts.append(contexts)
        trie.escapes.append(np.log(escape))
        lower_keys, lower = own, chance
    return trie


def log10_sum(logs: list[Column]) -> Column:
    """Log10 of the sum of numbers given by their log10."""
    most = F.array_max(F.array(*logs))
    return most + F.log10(sum((F.pow(F.lit(10.0), log - most) for log in logs), F.lit(0.0)))


def text_words(text: bytes | None) -> list[bytes]:
    """Words between ASCII white space, with A to Z in lower case."""
    return (text or b"").lower().split()


def count_words(docs: DataFrame, held: int = 300_000) -> DataFrame:
    """(word, n, parts): how often each word occurs, and in the texts of each ``part``, a number: an array of part and n."""

    def run(batches):
        seen: dict[int, Counter] = {}
        for batch in batches:
            for part, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                counter = seen.setdefault(part, Counter())
                counter.update(text_words(text))
                if len(counter) > held:
                    yield flushed(part, seen.pop(part))
        for part, counter in seen.items():
            yield flushed(part, counter)

    def flushed(part: int, counter: Counter) -> pa.RecordBatch:
        words, counts = pa.array(list(counter), pa.binary()), pa.array(list(counter.values()), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array([part] * len(words), pa.int32()), words, counts], names=["part", "word", "n"])

    rows = docs.select("part", F.col("text").cast("binary").alias("text"))
    counted = rows.mapInArrow(run, "part int, word binary, n long")
    # Shuffled by word alone, so both sums find their rows together.
    by_part = counted.repartition("word").groupBy("part", "word").agg(F.sum("n").alias("n"))
    return by_part.groupBy("word").agg(F.sum("n").alias("n"), F.collect_list(F.struct("part", "n")).alias("parts"))


def most_frequent(rows: DataFrame, entries: int) -> Column:
    """Condition that keeps the rows with the largest ``n``, at most ``entries`` of them."""
    level = F.floor(F.log2("n") * 16)
    kept, least = 0, 1 << 62
    for row in sorted(rows.groupBy(level.alias("level")).count().collect(), key=lambda r: -r["level"]):
        kept += row["count"]
        if kept > entries:
            break
        least = row["level"]
    return level >= F.lit(least)


def count_contexts(words: DataFrame, held: int = 400_000) -> DataFrame:
    """(part, key, n): how often each byte follows each context, from counted words."""

    def run(batches):
        kept, size = [], 0
        for batch in batches:
            kept.append(batch)
            size += len(batch)
            if size >= held:
                yield from summed(pa.Table.from_batches(kept))
                kept, size = [], 0
        if size:
            yield from summed(pa.Table.from_batches(kept))

    def summed(table):
        parts = table.column("part").to_numpy()
        for part in np.unique(parts):
            own = table.filter(pa.array(parts == part))
            words = own.column("word").to_pylist()
            keys, group = np.unique(byte_contexts(words)[0], return_inverse=True)
            weights = np.repeat(own.column("n").to_numpy(), [len(w) + 1 for w in words])
            total = np.bincount(group, weights=weights).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), part, np.int32)), pa.array(keys.view(np.int64)), pa.array(total)], names=["part", "key", "n"]
            )

    counted = words.select("part", "word", "n").mapInArrow(run, "part int, key long, n long")
    return counted.groupBy("part", "key").agg(F.sum("n").alias("n"))


def word_scores(words: DataFrame, contexts: DataFrame, tops: dict[int, ByteTrie]) -> DataFrame:
    """(word, s0, s1, ...): log10 chance of each word and the space after it, in the trie of each part.

    ``words`` are distinct. They are taken in groups, each of which asks once for every context in it.
    """
    names = [f"s{i}" for i in range(len(tops))]
    columns = ", ".join(f"{name} double" for name in names)
    send = words.sparkSession.sparkContext.broadcast(tops)
    words = pin(words.select("word"))
    groups = F.lit(1 + words.count() // WORDS_AT_ONCE)
    words = words.select(F.pmod(F.xxhash64("word"), groups).alias("chunk"), "word")
    # Contexts with the same last bytes belong to one branch, so they share a place.
    last = F.shiftright("key", SYMBOL_BITS).bitwiseAND(F.lit((1 << SYMBOL_BITS * (TOP_ORDER + 1)) - 1))
    place = F.pmod(F.xxhash64(last), F.lit(64 + contexts.count() // CONTEXTS_AT_ONCE)).alias("place")

    def ask(table: pa.Table) -> pa.Table:
        keys = np.unique(byte_contexts(table.column("word").to_pylist())[0])
        return pa.table({"chunk": np.full(len(keys), table.column("chunk")[0].as_py()), "key": keys.view(np.int64)})

    def answer(asked: pa.Table, known: pa.Table) -> pa.Table:
        keys, group = np.unique(asked.column("key").to_numpy().view(np.uint64), return_inverse=True)
        before = sum((keys >> np.uint64(SYMBOL_BITS * back) > 0).astype(np.int64) for back in range(1, ORDER + 1))
        parts, seen, counts = (known.column(c).to_numpy() for c in ("part", "key", "n"))
        found = {"chunk": asked.column("chunk"), "key": asked.column("key")}
        for name, (part, top) in zip(names, send.value.items(), strict=True):
            own = parts == part
            branch = build_trie(seen[own].view(np.uint64), counts[own].astype(np.float64), top)
            found[name] = branch.log_chances(keys, before)[group] / LOG10
        return pa.table(found)

    def add_up(table: pa.Table, answers: pa.Table) -> pa.Table:
        own = table.column("word").to_pylist()
        keys = answers.column("key").to_numpy().view(np.uint64)
        order = np.argsort(keys)
        at = order[np.searchsorted(keys[order], byte_contexts(own)[0])]
        starts = np.cumsum([0] + [len(w) + 1 for w in own[:-1]])
        return pa.table({"word": table.column("word")} | {n: np.add.reduceat(answers.column(n).to_numpy()[at], starts) for n in names})

    asked = words.groupBy("chunk").applyInArrow(ask, "chunk long, key long").select(place, "chunk", "key")
    known = contexts.select(place, "part", "key", "n")
    answers = asked.groupBy("place").cogroup(known.groupBy("place")).applyInArrow(answer, f"chunk long, key long, {columns}")
    return words.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(add_up, f"word binary, {columns}")


@dataclass
class LanguageModel:
    """Counted contexts, the tops of their tries, frequent words with counts and scores, and the totals for add-one smoothing."""

    words: DataFrame  # (word, n) of all training words
    rare: Column  # which of them are not in ``frequent``
    frequent: dict[bytes, int]
    counts: np.ndarray
    scores: np.ndarray  # frequent words x tries
    contexts: DataFrame  # (part, key, n) of all training texts
    tries: list[ByteTrie]  # their contexts of up to TOP_ORDER bytes
    parts: list[int]  # the part of each trie
    shares: np.ndarray  # log10 share of the training texts of each trie
    tokens: int
    kinds: int
    texts: int


def train(docs: DataFrame, frequent_words: int = FREQUENT_WORDS, languages: int = 8) -> LanguageModel:
    """Count the words of all texts and learn a trie for each of the most frequent languages.

    Texts of other languages, or of none (null ``lang``), share one more trie. ``frequent_words``
    bounds the table of words that is sent to every task; the rarer words are joined.
    """
    sizes = docs.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(languages + 1).collect()
    names = [r["lang"] for r in sizes if r["lang"] is not None][:languages]
    part = F.coalesce(*[F.when(F.col("lang") == name, i) for i, name in enumerate(names)], F.lit(len(names)))
    parted = docs.select(part.alias("part"), "text")
    texts = {r["part"]: r["count"] for r in parted.groupBy("part").count().collect()}
    counted = pin(count_words(parted))
    words = counted.select("word", "n")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    contexts = pin(count_contexts(counted.select("word", F.inline("parts"))))
    end = np.uint64((SPACE + 1) << SYMBOL_BITS | (END + 1))
    short = F.col("key").bitwiseAND(F.lit((1 << SYMBOL_BITS * (TOP_ORDER + 1)) - 1))
    short = contexts.groupBy("part", short.alias("key")).agg(F.sum("n").alias("n")).toPandas()
    tops = {}
    for number in sorted(texts) or [0]:
        own = short[short["part"] == number]
        keys = np.r_[own["key"].to_numpy(np.int64).view(np.uint64), end]
        tops[number] = build_trie(keys, np.r_[own["n"].to_numpy(np.float64), texts.get(number, 1)], order=TOP_ORDER)
    all_texts = sum(texts.values())
    often = most_frequent(words, frequent_words) & (F.length("word") <= 64)
    top = words.where(often)
    top = top.join(word_scores(top, contexts, tops), "word").toPandas()
    frequent = [bytes(w) for w in top["word"]]
    return LanguageModel(
        words,
        ~often,
        {w: i for i, w in enumerate(frequent)},
        top["n"].to_numpy(np.int64),
        top[[f"s{i}" for i in range(len(tops))]].to_numpy(np.float64),
        contexts,
        list(tops.values()),
        list(tops),
        np.log10([texts[n] / all_texts for n in sorted(texts)] or [1.0]),
        total[0] + all_texts,
        total[1] + (all_texts > 0),
        all_texts,
    )


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Scores of every row from its whole text.

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in training), base_score
    (log10 chance by add-one smoothed token counts) and score (log10 chance by the tries). A null
    or empty text is only its end. Repeated rows are scored like any other.
    """
    smoothing = float(np.log10(model.tokens + model.kinds + 1))
    send = docs.sparkSession.sparkContext.broadcast((model.frequent, np.log10(model.counts + 1.0), model.scores))
    end_count, end_scores = model.texts, model.shares + [t.end_score() for t in model.tries]

    def start():
        frequent, counts, scores = send.value

        def work(texts):
            tokens, known, base, total, rare = [], [], [], [], []
            for text in texts:
                words = text_words(text)
                place = np.fromiter((frequent.get(w, -1) for w in words), dtype=np.int64, count=len(words))
                often = place[place >= 0]
                rare.append([words[i] for i in np.flatnonzero(place < 0)])
                tokens.append(len(words) + 1)
                known.append(len(often) + (end_count > 0))
                base.append(counts[often].sum() + np.log10(end_count + 1.0))
                total.append(scores[often].sum(axis=0) + end_scores)
            return [tokens, known, base, rare, *np.reshape(total, (len(texts), len(end_scores))).T]

        return work

    names = [f"s{i}" for i in range(len(model.tries))]
    fields = [("tokens", "long"), ("known", "long"), ("base", "double"), ("rare", "words"), *[(name, "double") for name in names]]
    # The row numbers are those of written rows, so they stay the same when a task runs again.
    parts = pin(with_text_columns(docs, ["doc_id"], fields, start)).withColumn("row", F.monotonically_increasing_id())
    rare = parts.select("row", F.explode("rare").alias("word"))
    scores = word_scores(rare.select("word").distinct(), model.contexts, dict(zip(model.parts, model.tries, strict=True)))
    joined = (
        rare.join(scores.join(model.words.where(model.rare), "word", "left"), "word")
        .groupBy("row")
        .agg(
            F.count("n").alias("more_known"),
            F.sum(F.log10(F.col("n") + 1)).alias("more_base"),
            *[F.sum(name).alias(f"more_{name}") for name in names],
        )
    )
    return parts.drop("rare").join(joined, "row", "left").select(
        "doc_id",
        F.col("tokens").alias("n_tokens"),
        (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("more_base", F.lit(0.0)) - F.col("tokens") * smoothing).alias("base_score"),
        log10_sum([F.col(name) + F.coalesce(f"more_{name}", F.lit(0.0)) for name in names]).alias("score"),
    )
