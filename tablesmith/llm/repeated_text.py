"""Repeated text: removes every byte inside a long stretch that also starts anywhere else, by sorting suffixes.

A stretch of ``width`` bytes is a window. The sixteen bytes of a window with the smallest hash are its
anchor, so equal windows have equal anchors at the same place. All windows with one anchor in common
overlap and form a segment. Segments that are the same throughout, and anchors that occur once, are settled by
counting. Only the different segments around one anchor are compared byte by byte:

* Spark sorts the suffixes that start at the anchors, spilling to disk where needed. Each suffix
  carries the length of the prefix that it shares with the one before it.
* The sorted list of suffixes that start r bytes before the anchors induces the list for r + 1: suffixes are
  queued by the byte before them and keep their order inside each queue. Suffixes that end up alone leave.
* Two windows are equal if their suffixes share a queue and the prefix shared behind the anchor
  is long enough.

A task holds some numbers for each segment. The bytes before the anchors lie in a queue file, one
row for each distance, that goes to the task's disk as it grows and is gone when the task ends.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablesmith.session import pin

WIDTH = 400
#: Bytes of an anchor, a power of two.
GRAM = 16
#: Windows of a text that are hashed together.
BLOCK = 1 << 20
#: Segments that are sorted together, at least.
SHARD = 1 << 15
#: Bytes of a queue file that stay in memory.
QUEUE_BYTES = 1 << 25
#: Different segments around an anchor beyond which its windows are counted one by one, all over the cluster.
CROWDED = 1 << 20

SEGMENT = "a long, b long, anchor long, digest long, first long, last long, at long, until long, times long"
PIECE = "anchor long, digest long, low long, high long, before binary, after binary, window long"
SHARED = "anchor long, digest long, low long, high long"


def remove_repeats(
    docs: DataFrame, keep: Sequence[str] = ("doc_id",), width: int = WIDTH, gram: int = GRAM, crowded: int = CROWDED, text: str = "text"
) -> DataFrame:
    """The ``keep`` columns of every document with n_bytes, n_removed, n_spans and ``kept``, the bytes that stay.

    A byte goes if any stretch of ``width`` bytes around it also starts elsewhere, in another document or the same
    one; all such stretches go, the first too. ``n_spans`` counts the removed runs. Texts are UTF-8; a cut
    can fall inside a character, so ``kept`` is binary. Null counts as empty; texts shorter than ``width`` stay
    whole. Repeated rows are copies of each other and go, if long enough.
    """
    own = [f"c{i}" for i in range(len(keep))]
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.coalesce(F.col(f"`{text}`").cast("binary"), F.lit(b""))).toDF(*own, "text")
    # Two hashes with different seeds name a text.
    rows = rows.select("*", F.xxhash64("text").alias("a"), F.xxhash64(F.lit(1), "text").alias("b"))

    def cut(batches):
        for batch in batches:
            found = [
                (a, b, *segment)
                for a, b, t in zip(*[c.to_pylist() for c in batch.columns], strict=True)
                for segment in segments(t, width, gram)
            ]
            yield _longs(found, SEGMENT)

    parts = pin(rows.where(F.length("text") >= width).select("a", "b", "text").mapInArrow(cut, SEGMENT))
    anchors = parts.groupBy("anchor").agg(F.sum("times").alias("n"), (F.min("digest") != F.max("digest")).alias("mixed"))
    repeated = pin(parts.join(anchors.where("n > 1").select("anchor", "mixed"), "anchor"))
    contents = repeated.groupBy("anchor", "digest", "mixed")
    contents = pin(contents.agg(F.sum("times").alias("n"), F.min(F.struct("a", "b", "first", "last", "at")).alias("place")))
    shared = _shared_windows(rows, contents.where("mixed"), width, crowded).groupBy("anchor", "digest")
    shared = shared.agg(F.collect_list(F.struct("low", "high")).alias("shared"))

    twice = contents.select("anchor", "digest", "n").join(shared, ["anchor", "digest"], "left").where("n > 1 OR shared IS NOT NULL")
    spans = F.expr(
        f"CASE WHEN n > 1 THEN array(struct(first AS start, until + {width} AS end))"
        f" ELSE transform(shared, s -> struct(at - s.high AS start, at - s.low + {width} AS end)) END"
    )
    spans = repeated.join(twice, ["anchor", "digest"]).select("a", "b", F.explode(spans).alias("span"))
    spans = spans.groupBy("a", "b").agg(F.sort_array(F.collect_set("span")).alias("spans"))
    joined = _zipped(rows.select(*own, "a", "b", "text")).join(spans, ["a", "b"], "left").select(*own, "text", "spans")

    schema = T.StructType(joined.schema.fields[: len(own)])
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema.add(f"r_{name}", T.LongType())
    schema.add("r_kept", T.BinaryType())

    def remove(batches):
        unzip = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            results = [without(unzip(t), found or []) for t, found in zip(*[batch.column(c).to_pylist() for c in ("text", "spans")], strict=True)]
            made = [pa.array([r[i] for r in results], pa.int64() if i < 3 else pa.binary()) for i in range(4)]
            yield pa.RecordBatch.from_arrays(batch.columns[: len(own)] + made, names=schema.names)

    return joined.mapInArrow(remove, schema).toDF(*keep, "n_bytes", "n_removed", "n_spans", "kept")


def _zipped(rows: DataFrame) -> DataFrame:
    """The rows with the last column, a text, compressed, as whole texts are shuffled twice."""

    def run(batches):
        pack = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            texts = pa.array([pack(t) for t in batch.columns[-1].to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=batch.schema.names)

    return rows.mapInArrow(run, rows.schema)


def without(text: bytes, spans: list[dict]) -> tuple[int, int, int, bytes]:
    """Length of the text, bytes removed, runs removed, and the rest; spans are sorted and may overlap."""
    kept, end, runs = [], 0, 0
    for span in spans:
        if span["start"] > end or not runs:
            kept.append(text[end : span["start"]])
            runs += 1
        end = max(end, span["end"])
    kept = b"".join([*kept, text[end:]])
    return len(text), len(text) - len(kept), runs, kept


def _longs(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names = [field.split()[0] for field in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=names)


def segments(text: bytes, width: int, gram: int) -> list[tuple]:
    """(anchor, digest, first, last, at, until, times) of the stretches of windows with one anchor.

    ``first`` and ``last`` are the places of the outer windows, ``at`` that of the anchor. A segment that
    follows itself ``times`` times, as in periodic text, is given once, with the last window of all as ``until``.
    """
    found: list[tuple] = []
    view = memoryview(text)
    for start in range(0, len(text) - width + 1, BLOCK):
        data = np.frombuffer(text, np.uint8, min(BLOCK + width - 1, len(text) - start), start)
        hashes = _gram_hashes(data, gram)
        # Half of the hash, then the place: the first of equals wins.
        ranked = hashes >> np.uint64(32) << np.uint64(32) | np.arange(len(hashes), dtype=np.uint64)
        places = (_sliding_least(ranked, width - gram + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        cuts = np.flatnonzero(np.diff(places)) + 1
        firsts, lasts = np.r_[0, cuts], np.r_[cuts, len(places)] - 1
        at = places[firsts]
        anchors = hashes[at].view(np.int64)
        for anchor, first, last, place in zip(anchors.tolist(), (firsts + start).tolist(), (lasts + start).tolist(), (at + start).tolist(), strict=True):
            digest = xxhash.xxh3_64_intdigest(view[first : last + width]) - (1 << 63)
            if found and found[-1][:2] == (anchor, digest):
                found[-1] = (*found[-1][:5], last, found[-1][6] + 1)
            else:
                found.append((anchor, digest, first, last, place, last, 1))
    return found


def _gram_hashes(data: np.ndarray, gram: int) -> np.ndarray:
    hashes, size = data.astype(np.uint64) + np.uint64(1), 1
    factor = np.uint64(0x9E3779B97F4A7C15)
    while size < gram:
        later = hashes[size:]
        hashes = (hashes[:-size] * factor + (later ^ later >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
        hashes ^= hashes >> np.uint64(32)
        size *= 2
    return hashes * factor


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every ``width`` neighbours, from running minima to both ends of fixed blocks."""
    blocks = np.concatenate([values, np.full(-len(values) % width, np.iinfo(values.dtype).max, values.dtype)]).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(back[: len(values) - width + 1], ahead[width - 1 : len(values)])


def _shared_windows(rows: DataFrame, contents: DataFrame, width: int, crowded: int) -> DataFrame:
    """(anchor, digest, low, high): windows that start ``low`` to ``high`` bytes before the anchor and also occur in another segment."""
    crowds = pin(contents.groupBy("anchor").count().where(F.col("count") > crowded).select("anchor", F.lit(True).alias("crowd")))
    any_crowd = not crowds.isEmpty()
    wanted = contents.select("place.*", "anchor", "digest")
    wanted = wanted.join(crowds, "anchor", "left") if any_crowd else wanted.withColumn("crowd", F.lit(False))
    wanted = wanted.groupBy("a", "b").agg(F.collect_list(F.struct("anchor", "digest", "first", "last", "at", "crowd")).alias("parts"))
    placed = _zipped(rows.select("a", "b", "text")).join(wanted, ["a", "b"])

    def pieces(batches):
        seen = set()  # copies of a text give the same pieces
        unzip = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            found = []
            for a, b, text, parts in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                if (a, b) in seen:
                    continue
                seen.add((a, b))
                text = unzip(text)
                for p in parts:
                    own, at = (p["anchor"], p["digest"]), p["at"]
                    if p["crowd"]:
                        for i in range(p["first"], p["last"] + 1):
                            found.append((*own, at - i, at - i, None, None, xxhash.xxh3_64_intdigest(text[i : i + width]) - (1 << 63)))
                    else:
                        after = text[at : min(p["last"], at) + width]
                        found.append((*own, at - p["last"], at - p["first"], text[p["first"] : at], after, None))
            columns = list(zip(*found, strict=True)) or [[]] * 7
            kinds = [pa.int64()] * 4 + [pa.binary()] * 2 + [pa.int64()]
            names = [field.split()[0] for field in PIECE.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)

    cut = placed.select("a", "b", "text", "parts").mapInArrow(pieces, PIECE)
    cut = pin(cut) if any_crowd else cut
    ordered = cut.where("window IS NULL").repartition("anchor").sortWithinPartitions("anchor", "after")
    shared = ordered.select("anchor", "digest", "low", "high", "before", "after").mapInArrow(lambda batches: _induce(batches, width), SHARED)
    if not any_crowd:
        return shared
    windows = cut.where("window IS NOT NULL").select("anchor", "digest", "low", "high", "window")
    twice = windows.groupBy("anchor", "low", "window").count().where("count > 1")
    return shared.unionByName(windows.join(twice, ["anchor", "low", "window"], "left_semi").drop("window"))


def _induce(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    shard = Shard(width)
    for batch in batches:
        if not batch.num_rows:
            continue
        anchors = batch.column(0).to_numpy()
        begins = np.flatnonzero(np.r_[anchors[0] != shard.anchor, anchors[1:] != anchors[:-1]])
        if shard.size >= SHARD and len(begins):
            shard.add(batch.slice(0, int(begins[0])))
            yield shard.shared()
            shard, batch = Shard(width), batch.slice(int(begins[0]))
        shard.add(batch)
    yield shard.shared()


class Shard:
    """Whole groups of suffixes, each group sorted, with the bytes before them in a queue file."""

    def __init__(self, width: int):
        self.width, self.size = width, 0
        self.anchor, self.after = None, b""  # of the last suffix
        self.queue = tempfile.SpooledTemporaryFile(max_size=QUEUE_BYTES)
        self.blocks: list[tuple[int, int]] = []  # place in the queue file, suffixes
        self.columns: list[list[np.ndarray]] = [[], [], [], []]  # anchor, digest, farthest window, shared prefix

    def add(self, batch: pa.RecordBatch) -> None:
        """Append suffixes (anchor, digest, low, high, before, after) that continue the order."""
        size = batch.num_rows
        if not size:
            return
        anchors, digests, _, highs = (batch.column(i).to_numpy() for i in range(4))
        befores, afters = batch.column(4).to_pylist(), [self.after, *batch.column(5).to_pylist()]
        letters = np.frombuffer(b"".join(a.ljust(self.width, b"\0") for a in afters), np.uint8).reshape(-1, self.width)
        lengths = np.array([len(a) for a in afters])
        differ = letters[1:] != letters[:-1]
        common = np.where(differ.any(axis=1), differ.argmax(axis=1), self.width)
        common = np.minimum(common, np.minimum(lengths[1:], lengths[:-1]))
        common[np.r_[anchors[0] != self.anchor, anchors[1:] != anchors[:-1]]] = -1
        # One row for each distance from the anchors.
        back = np.frombuffer(b"".join(b[::-1].ljust(self.width, b"\0") for b in befores), np.uint8).reshape(size, self.width)
        self.blocks.append((self.queue.seek(0, 2), size))
        self.queue.write(np.ascontiguousarray(back.T).tobytes())
        for column, values in zip(self.columns, (anchors, digests, highs, common), strict=True):
            column.append(values)
        self.size += size
        self.anchor, self.after = anchors[-1], afters[-1]

    def _bytes_before(self, distance: int) -> np.ndarray:
        """The byte ``distance`` before each anchor."""
        rows = []
        for place, size in self.blocks:
            self.queue.seek(place + (distance - 1) * size)
            rows.append(np.frombuffer(self.queue.read(size), np.uint8))
        return np.concatenate(rows)

    def shared(self) -> pa.RecordBatch:
        """(anchor, digest, low, high) of the windows that two suffixes or more have in common."""
        if not self.size:
            return _longs([], SHARED)
        anchors, digests, highs, common = (np.concatenate(c) for c in self.columns)
        order, queues = np.arange(self.size), np.cumsum(common < 0)
        since, found = np.full(self.size, -1), []

        def close(items: np.ndarray, distance: int) -> None:
            found.append(np.stack([anchors[items], digests[items], since[items], np.full(len(items), distance - 1)]))
            since[items] = -1

        for distance in range(self.width):
            if distance:
                stays = highs[order] >= distance
                order, queues = order[stays], queues[stays]
                queues = queues * 256 + self._bytes_before(distance)[order]
                sort = np.argsort(queues, kind="stable")
                order, queues = order[sort], queues[sort]
            new = np.r_[True, queues[1:] != queues[:-1], True]
            company = ~(new[:-1] & new[1:])[: len(order)]
            order, queues = order[company], np.cumsum(new[:-1])[: len(order)][company]
            # Suffixes between two cuts share all that a window holds behind the anchor.
            cuts = np.cumsum(common < self.width - distance)[order]
            same = np.flatnonzero((queues[1:] == queues[:-1]) & (cuts[1:] == cuts[:-1]))
            hit = np.zeros(self.size, dtype=bool)
            hit[order[same]] = hit[order[same + 1]] = True
            close(np.flatnonzero(~hit & (since >= 0)), distance)
            since[hit & (since < 0)] = distance
            if not len(order):
                break
        close(np.flatnonzero(since >= 0), self.width)
        self.queue.close()
        columns = np.concatenate(found, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=[field.split()[0] for field in SHARED.split(", ")])
