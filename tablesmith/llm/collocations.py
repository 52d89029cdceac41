"""Collocations: phrases of two or three words that occur together more often than their parts do apart.

Phrases are counted in counting quotient filters. A phrase of frequent words is packed into one
number from the numbers of its words, and an invertible permutation spreads these numbers evenly.
The high bits of the permuted number, the quotient, name a slot; a filter keeps, slot by slot, the
sorted low bits (the remainders) with their counts. As the permutation can be undone and remainders are kept whole,
no two phrases share a counter. Every task builds filters of its own texts; cut by the highest bits
into shelves, they are merged as sorted lists, shelf by shelf. Frequent phrases add to one counter
before anything is sent, so they weigh no more than others.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.plans.order import sorted_index
from tablesmith.session import pin

#: Occurrences of a phrase from which it counts.
LEAST = 10
#: A phrase goes if a longer one around it has at least this share of its occurrences, in percent.
COVERED = 50
TOP = 2000
#: Frequent words up to which every task gets all their numbers (some 15 MB); beyond that, the words of texts are joined with them.
BROADCAST_WORDS = 1 << 19
#: Words of texts whose different words are joined together, about.
PARCEL = 1 << 20
#: Words whose phrases are counted together.
CHUNK = 1 << 18
#: Phrases that a task holds before it builds a filter of them.
HELD = 1 << 21
#: Different words that a task holds before it hands on their counts.
HELD_WORDS = 1 << 20
#: Phrases that one shelf of all filters holds, about.
SHELF = 1 << 21

#: Marks the end of a piece; no word holds it.
GAP = b"."
_READ = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + GAP * 9)

FILTER = "size int, top long, shelf int, bits int, used binary, rest binary, counts binary"


def collocations(docs: DataFrame, least: int = LEAST, covered: int = COVERED, top: int = TOP, broadcast_words: int = BROADCAST_WORDS) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has text and lang; a null language is 'und'. Texts are cut into pieces at ``.,;:!?`` and line ends, and
    those into words at spaces and tabs; A to Z are lower-cased. ``a`` counts the phrase, ``l`` and ``r`` the
    two parts of its weakest cut, and ``n`` all words of the language. The score is a million times a * a / (l * r),
    rounded down. Phrases with fewer than ``least`` occurrences don't count; see COVERED for parts of longer ones. Ties go to
    the more frequent phrase, then by the bytes of the text. Null, empty and blank texts add
    nothing; repeated rows count each time; an empty table gives no rows.
    """
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    words = pin(texts.mapInArrow(_count_words, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")))
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.where(F.col("n") >= least)
    vocabulary = sorted_index(frequent, [F.desc("n"), F.col("lang"), F.col("word")], out="id")
    size, tokens = vocabulary.count(), words.agg(F.sum("n")).first()[0] or 0
    phrases = pin(count_phrases(*numbered_words(texts, vocabulary, size, broadcast_words), size, tokens, least))
    return _ranked(phrases, vocabulary, totals, covered, top)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, Counter] = {}

    def counted() -> pa.RecordBatch:
        rows = [(lang, word, n) for lang, words in held.items() for word, n in words.items() if word != GAP]
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        kinds = {"lang": pa.string(), "word": pa.binary(), "n": pa.int64()}
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            held.setdefault(lang, Counter()).update(read_words(text))
        if sum(map(len, held.values())) > HELD_WORDS:
            yield counted()
            held = {}
    yield counted()


def read_words(text: bytes | None) -> list[bytes]:
    """The words of a text, with GAP between its pieces."""
    return (text or b"").translate(_READ).replace(GAP, b" . ").split()


def numbered_words(texts: DataFrame, vocabulary: DataFrame, size: int, broadcast_words: int = BROADCAST_WORDS) -> tuple[DataFrame, Callable]:
    """Rows, and a function from batches of them to arrays of the word numbers of whole texts.

    A word has 1 more than its number in ``vocabulary``; other words, gaps and the start of each text have 0.
    """
    if size <= broadcast_words:
        known: dict[str, dict[bytes, int]] = {}
        for lang, word, place in vocabulary.select("lang", "word", "id").collect():
            known.setdefault(lang, {})[bytes(word)] = place + 1
        shared = texts.sparkSession.sparkContext.broadcast(known)

        def look_up(batches):
            for batch in batches:
                for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                    own = shared.value.get(lang.as_py(), {})
                    yield np.array([0, *[own.get(w, 0) for w in read_words(text.as_py())]], dtype=np.int64)

        return texts, lambda batches: _joined(look_up(batches))

    spread = pin(texts.mapInArrow(_parcels, "lang string, numbers binary, words binary").withColumn("at", F.monotonically_increasing_id()))

    def listed(batches):
        for batch in batches:
            for at, lang, words in zip(*[batch.column(c).to_pylist() for c in ("at", "lang", "words")], strict=True):
                words = zstandard.decompress(words).split(b"\n")
                own = {"at": pa.array([at] * len(words)), "lang": pa.array([lang] * len(words)), "word": pa.array(words, pa.binary())}
                yield pa.RecordBatch.from_pydict(own | {"place": pa.array(range(1, len(words) + 1), pa.int32())})

    words = spread.select("at", "lang", "words").mapInArrow(listed, "at long, lang string, word binary, place int")
    found = words.join(vocabulary.select("lang", "word", "id"), ["lang", "word"]).groupBy("at")
    found = found.agg(F.collect_list(F.struct("place", "id")).alias("found"))

    def fill(batches):
        for batch in batches:
            for numbers, found in zip(batch.column(0), batch.column(1), strict=True):
                numbers = np.frombuffer(zstandard.decompress(numbers.as_py()), np.int32)
                ids = np.zeros(numbers.max() + 1, dtype=np.int64)
                ids[found.values.field("place").to_numpy()] = found.values.field("id").to_numpy() + 1
                yield ids[numbers]

    return spread.select("at", "numbers").join(found, "at").select("numbers", "found"), lambda batches: _joined(fill(batches))


def _parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of one language together, as the list of their different words and, for each word, its number there.

    Numbers start at 1; gaps and the start of each text have 0. So a word is looked up once for many texts.
    """
    held: dict[str, tuple[defaultdict, list[np.ndarray]]] = {}
    size = 0

    def packed() -> pa.RecordBatch:
        pack = zstandard.ZstdCompressor().compress
        rows = [(lang, pack(np.concatenate(texts).tobytes()), pack(b"\n".join(list(known)[1:]))) for lang, (known, texts) in held.items() if len(known) > 1]
        columns = list(zip(*rows, strict=True)) or [[]] * 3
        kinds = {"lang": pa.string(), "numbers": pa.binary(), "words": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values(), strict=True)], names=list(kinds))

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if lang not in held:
                held[lang] = defaultdict(count(1).__next__, {GAP: 0}), []
            known, texts = held[lang]
            texts.append(np.array([0, *[known[w] for w in read_words(text)]], dtype=np.int32))
            size += len(texts[-1])
            if size >= PARCEL:
                yield packed()
                held, size = {}, 0
    yield packed()


def _joined(texts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """The texts one after another, in arrays of about CHUNK words."""
    waiting, size = [], 0
    for ids in texts:
        waiting.append(ids)
        size += len(ids)
        if size >= CHUNK:
            yield np.concatenate(waiting)
            waiting, size = [], 0
    if waiting:
        yield np.concatenate(waiting)


class Packing:
    """Packs the word numbers of a phrase into a 64-bit number and permutes its bits, both ways.

    With so many words that three numbers take more bits, the first word's surplus bits are ``top``, kept
    apart and whole.
    """

    FACTOR = 0x9E3779B97F4A7C15

    def __init__(self, words: int, size: int):
        self.width, self.size = max(1, (words + 1).bit_length()), size
        self.bits = min(64, self.width * size)
        self.first = self.bits - self.width * (size - 1)  # bits of the first word that fit
        self.mask = np.uint64((1 << self.bits) - 1)
        self.half = np.uint64((self.bits + 1) // 2)

    def pack(self, ids: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        key = ids[0].astype(np.uint64) & np.uint64((1 << self.first) - 1)
        for more in ids[1:]:
            key = key << np.uint64(self.width) | more.astype(np.uint64)
        return ids[0] >> self.first, self._spread(key, self.FACTOR)

    def unpack(self, top: int, keys: np.ndarray) -> list[np.ndarray]:
        key = self._spread(keys, pow(self.FACTOR, -1, 1 << 64))
        ids = []
        for _ in range(self.size - 1):
            ids.append((key & np.uint64((1 << self.width) - 1)).astype(np.int64))
            key = key >> np.uint64(self.width)
        return [key.astype(np.int64) | top << self.first, *reversed(ids)]

    def _spread(self, key: np.ndarray, factor: int) -> np.ndarray:
        """Multiply, fold the high half onto the low one, multiply: undone by the inverse factor."""
        key = key * np.uint64(factor) & self.mask
        key = key ^ (key >> self.half)
        return key * np.uint64(factor) & self.mask


def build_filter(keys: np.ndarray, counts: np.ndarray, bits: int, shelf_bits: int) -> Iterator[tuple]:
    """Shelves of the filter of sorted ``keys`` of ``bits`` bits: (shelf, quotient bits, keys in each slot, remainders, counts)."""
    slot_bits = min(bits, max(shelf_bits, len(keys).bit_length()))
    rest_bits = bits - slot_bits
    width = -(-rest_bits // 8)
    quotients = _shifted(keys, rest_bits)
    rest = (keys & np.uint64((1 << rest_bits) - 1)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
    shelves = _shifted(keys, bits - shelf_bits).astype(np.int64)
    cuts = np.searchsorted(shelves, np.arange((1 << shelf_bits) + 1))
    slots = 1 << (slot_bits - shelf_bits)
    for shelf in np.flatnonzero(np.diff(cuts)).tolist():
        own = slice(cuts[shelf], cuts[shelf + 1])
        used = np.bincount((quotients[own] - np.uint64(shelf * slots)).astype(np.int64), minlength=slots)
        yield shelf, slot_bits, _narrow(used), rest[own].tobytes(), _narrow(counts[own])


def read_filter(shelf: int, slot_bits: int, used: bytes, rest: bytes, counts: bytes, bits: int, shelf_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted keys of a shelf and their counts."""
    used, counts = _wide(used), _wide(counts)
    rest_bits = bits - slot_bits
    width = -(-rest_bits // 8)
    low = np.zeros((len(counts), 8), dtype=np.uint8)
    low[:, :width] = np.frombuffer(rest, dtype=np.uint8).reshape(len(counts), width)
    slots = np.repeat(np.arange(len(used), dtype=np.uint64), used) + np.uint64(shelf << (slot_bits - shelf_bits))
    high = slots << np.uint64(rest_bits) if rest_bits < 64 else np.zeros(len(counts), dtype=np.uint64)
    return high | low.view("<u8").ravel().astype(np.uint64), counts


def merge_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys, each once, with the sum of its counts."""
    order = np.argsort(keys, kind="stable")  # merges lists that are sorted already
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _shifted(keys: np.ndarray, by: int) -> np.ndarray:
    return keys >> np.uint64(by) if by < 64 else np.zeros_like(keys)


def _narrow(values: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs; the first byte says how many."""
    kind = np.min_scalar_type(int(values.max(initial=0)))
    return bytes([kind.itemsize]) + values.astype(kind).tobytes()


def _wide(data: bytes) -> np.ndarray:
    return np.frombuffer(data, dtype=f"<u{data[0]}", offset=1).astype(np.int64)


def count_phrases(texts: DataFrame, read_ids: Callable, words: int, tokens: int, least: int = LEAST) -> DataFrame:
    """(size, w0, w1, w2, a): phrases of two and three words with at least ``least`` occurrences; w2 is null in pairs.

    ``texts`` and ``read_ids`` come from numbered_words; ``words`` is the number of different ones, and ``tokens`` that of all words.
    """
    packings = {size: Packing(words, size) for size in (2, 3)}
    shelf_bits = min(30, max(2, (tokens // SHELF).bit_length()), *(p.bits for p in packings.values()))

    def build(batches):
        held: dict[tuple[int, int], list] = {}
        waiting = 0

        def filters() -> pa.RecordBatch:
            rows = []
            for (size, top), lists in held.items():
                keys, counts = merge_counts(np.concatenate([k for k, _ in lists]), np.concatenate([c for _, c in lists]))
                rows += [(size, top, *shelf) for shelf in build_filter(keys, counts, packings[size].bits, shelf_bits)]
            columns = list(zip(*rows, strict=True)) or [[]] * 7
            kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            names = [part.split()[0] for part in FILTER.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

        for ids in read_ids(batches):
            for size, packing in packings.items():
                parts = [ids[i : len(ids) - size + 1 + i] for i in range(size)]
                whole = np.logical_and.reduce([part > 0 for part in parts])
                tops, keys = packing.pack([part[whole] for part in parts])
                for top in np.unique(tops).tolist():
                    found, counts = np.unique(keys[tops == top], return_counts=True)
                    held.setdefault((size, top), []).append((found, counts))
                    waiting += len(found)
            if waiting > HELD:
                yield filters()
                held, waiting = {}, 0
        yield filters()

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        size, top = rows[0]["size"], rows[0]["top"]
        packing = packings[size]
        parts = [read_filter(r["shelf"], r["bits"], r["used"], r["rest"], r["counts"], packing.bits, shelf_bits) for r in rows]
        keys, counts = merge_counts(np.concatenate([k for k, _ in parts]), np.concatenate([c for _, c in parts]))
        ids = packing.unpack(top, keys[counts >= least])
        third = pa.array(ids[2] - 1) if size == 3 else pa.nulls(len(ids[0]), pa.int64())
        columns = [pa.array(np.full(len(ids[0]), size, dtype=np.int32)), pa.array(ids[0] - 1), pa.array(ids[1] - 1), third, pa.array(counts[counts >= least])]
        return pa.Table.from_arrays(columns, names=["size", "w0", "w1", "w2", "a"])

    return texts.mapInArrow(build, FILTER).groupBy("size", "top", "shelf").applyInArrow(merge, "size int, w0 long, w1 long, w2 long, a long")


def _ranked(phrases: DataFrame, vocabulary: DataFrame, totals: DataFrame, covered: int, top: int) -> DataFrame:
    pairs, triples = phrases.where("size = 2").select("w0", "w1", "a"), phrases.where("size = 3")
    around = triples.select(F.explode(F.array(F.struct("w0", "w1"), F.struct(F.col("w1").alias("w0"), F.col("w2").alias("w1")))).alias("part"), "a")
    around = around.groupBy("part.w0", "part.w1").agg(F.max("a").alias("longer"))
    kept = pairs.join(around, ["w0", "w1"], "left").where(F.coalesce(100 * F.col("longer") < covered * F.col("a"), F.lit(True)))
    kept = kept.select("w0", "w1", F.lit(None).cast("long").alias("w2"), "a", F.lit(None).cast("long").alias("f01"), F.lit(None).cast("long").alias("f12"))
    triples = triples.join(pairs.select("w0", "w1", F.col("a").alias("f01")), ["w0", "w1"])
    triples = triples.join(pairs.select(F.col("w0").alias("w1"), F.col("w1").alias("w2"), F.col("a").alias("f12")), ["w1", "w2"])
    found = kept.unionByName(triples.select(*kept.columns))
    for i in range(3):
        word = vocabulary.select(F.col("id").alias(f"w{i}"), F.col("word").cast("string").alias(f"t{i}"), F.col("n").alias(f"f{i}"), *[F.col("lang")] * (i == 0))
        found = found.join(word, f"w{i}", "left" if i == 2 else "inner")
    # The weakest cut; among equal scores, the one after the fewest words.
    cuts = F.when(F.col("w2").isNull(), F.array(_cut(1, "f0", "f1"))).otherwise(F.array(_cut(1, "f0", "f12"), _cut(2, "f01", "f2")))
    found = found.select("lang", F.concat_ws(" ", "t0", "t1", "t2").alias("phrase"), "a", F.array_min(cuts).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    found = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return found.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def _cut(after: int, left: str, right: str) -> Column:
    # Decimals of 38 digits keep the products exact.
    share = F.expr(f"(1000000 * cast(a AS decimal(15,0)) * cast(a AS decimal(15,0))) div (cast({left} AS decimal(18,0)) * cast({right} AS decimal(18,0)))")
    return F.struct(share.alias("score"), F.lit(after).alias("after"), F.col(left).alias("l"), F.col(right).alias("r"))
