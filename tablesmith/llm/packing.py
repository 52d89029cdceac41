"""Packing documents into training sequences of a fixed number of tokens.

A document first fills whole windows of its own. For what remains, lengths are counted in
units, all combinations of one to three lengths that fill a window are listed, and
non-negative least squares finds how often each must be used to consume the histogram of
lengths. Rounded down, these counts say which remainders share a window; the last one is cut
where the window ends. Remainders that no combination took, and the cut ends, follow each
other through further windows. What is left at the end goes into sequences whose lengths are
powers of two, which need no padding.

Tokens never leave the task that made them: each task packs its documents in groups of about
``GROUP`` tokens, so there is no shuffle, and memory doesn't depend on the corpus.
"""

from __future__ import annotations

import base64
import os
from itertools import combinations_with_replacement
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WINDOW = 2048
UNITS = 64
GROUP = 8_000_000
END_ID = 1
SPECIAL = {"<|endoftext|>": 50256}
#: How byte-level BPE splits text into pieces that are merged on their own.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def text_encoder(folder: str | None = None):
    """Function from a text to its ids in the vocabulary byte_bpe_50k, as little-endian 32-bit numbers.

    ``folder`` holds the vocabulary's rank file; default: the environment's TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=SPECIAL)
    return lambda text: encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


def combinations_filling(units: int = UNITS, depth: int = 3) -> np.ndarray:
    """All combinations of at most ``depth`` lengths of 1 to ``units`` that add up to ``units``, one a row (0: unused)."""
    found = [c for c in combinations_with_replacement(range(units + 1), depth) if sum(c) == units]
    return np.array(found)


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the least |a x - b|, by the active set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], dtype=bool)
    for _ in range(3 * a.shape[1]):
        slope = a.T @ (b - a @ x)
        slope[used] = -np.inf
        best = int(slope.argmax())
        if slope[best] <= 1e-7 * max(b.max(), 1):
            break
        used[best] = True
        while True:
            free = np.flatnonzero(used)
            goal = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            if (goal > 1e-9).all():
                x[:] = 0
                x[free] = goal
                break
            low = goal <= 1e-9
            gap = x[free][low] - goal[low]
            step = np.min(np.where(gap > 0, x[free][low] / np.where(gap > 0, gap, 1), 0.0))
            x[free] += step * (goal - x[free])
            used[free[x[free] <= 1e-9]] = False
            x[~used] = 0
            if not used.any():
                break
    return x


def pack(lengths: np.ndarray, combos: np.ndarray, window: int = WINDOW) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of each piece; every token is in exactly one.

    Every sequence is full or as long as a power of two.
    """
    pieces: list[tuple[int, int, int, int, int]] = []
    sequence = 0
    rest: list[list[int]] = [[] for _ in range(UNITS + 1)]  # documents with a remainder, by length in units
    for doc, length in enumerate(lengths.tolist()):
        for start in range(0, length - window + 1, window):
            pieces.append((doc, start, window, sequence, 0))
            sequence += 1
        if length % window:
            rest[length % window * UNITS // window].append(doc)

    histogram = np.array([len(docs) for docs in rest[1:]], dtype=np.float64)
    uses = np.stack([(combos == u).sum(axis=1) for u in range(1, UNITS + 1)]).astype(np.float64)
    repeats = np.floor(nonnegative_least_squares(uses, histogram) + 1e-6).astype(int)
    stream: list[tuple[int, int, int]] = []
    for combo, repeat in zip(combos.tolist(), repeats.tolist(), strict=True):
        parts = [u for u in combo if u]
        for _ in range(min([repeat, *(len(rest[u]) // parts.count(u) for u in parts)])):
            offset = 0
            for u in parts:
                doc = rest[u].pop()
                size = int(lengths[doc]) % window
                start, taken = int(lengths[doc]) - size, min(size, window - offset)
                pieces.append((doc, start, taken, sequence, offset))
                offset += taken
                if taken < size:
                    stream.append((doc, start + taken, size - taken))
            sequence += 1
    whole = [(d, int(lengths[d]) // window * window, int(lengths[d]) % window) for docs in reversed(rest) for d in docs]

    stream = whole + stream
    left = sum(size for _, _, size in stream)
    room, offset = 0, 0
    for doc, start, size in stream:
        while size:
            if not room:
                room, offset = min(window, 1 << (left.bit_length() - 1)), 0
                sequence += 1
            taken = min(size, room)
            pieces.append((doc, start, taken, sequence - 1, offset))
            start, size, offset, room, left = start + taken, size - taken, offset + taken, room - taken, left - taken
    return pieces


def pack_documents(docs: DataFrame, folder: str | None = None, group: int = GROUP) -> DataFrame:
    """Pieces of all documents, dealt to sequences of at most WINDOW tokens without padding.

    Returns doc_id, start (tokens of the document before the piece), length, ids_crc32 (of the
    piece's ids as little-endian 32-bit numbers), doc_tokens, sequence_id and offset (in the
    sequence). Each document ends with END_ID, so a null or empty text is one token. Repeated
    rows are documents of their own. An empty table gives no pieces.
    """
    columns = {"start": "int64", "length": "int64", "ids_crc32": "int64", "doc_tokens": "int64", "sequence_id": "int64", "offset": "int64"}
    rows = docs.select("doc_id", F.col("text").alias("text"))

    def run(batches):
        encode, combos, end = text_encoder(folder), combinations_filling(), np.array([END_ID], dtype="<u4").tobytes()
        used = TaskContext.get().partitionId() << 40
        ids, texts, size = [], [], 0

        def flush():
            nonlocal used
            lengths = np.array([len(t) // 4 for t in texts])
            pieces = pack(lengths, combos)
            doc, start, length, sequence, offset = (np.array(c, dtype=np.int64) for c in zip(*pieces, strict=True))
            crc = [crc32(memoryview(texts[d])[4 * s : 4 * (s + n)]) for d, s, n, _, _ in pieces]
            found = [start, length, np.array(crc), lengths[doc], sequence + used, offset]
            used += int(sequence.max()) + 1
            return pa.RecordBatch.from_arrays(
                [pa.concat_arrays(ids).take(pa.array(doc)), *(pa.array(c, pa.int64()) for c in found)], names=["doc_id", *columns]
            )

        for batch in batches:
            for at, text in enumerate(batch.column(1).to_pylist()):
                texts.append(encode(text or "") + end)
                ids.append(batch.column(0).slice(at, 1))
                size += len(texts[-1]) // 4
                if size >= group:
                    yield flush()
                    ids, texts, size = [], [], 0
        if texts:
            yield flush()

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, " + ", ".join(f"`{c}` bigint" for c in columns))
