"""Quality rules from compression: text that packs too well or hardly at all is rejected.

Zstandard finds repetition that word counts miss (shuffled templates, copied tables) and
hardly shrinks text that is not language (keys, encoded binaries). How well prose packs
depends on its length and on the kind of prose, so each length has its own band of accepted
ratios, learned from all texts of the corpus. The whole text must lie in its band, and so must
most of its chunks, which catches a long text whose repetitive half hides behind a normal average.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import inf, log2

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.texts import with_text_columns

#: (bytes from which the band holds, smallest ratio, largest ratio) of compressed to plain size. No band learned
#: from a corpus is wider: manuals and stories in English lie within these limits, hex and base64 of some length don't.
WIDEST = (
    (0, 0.0, inf),
    (128, 0.4, 1.1),
    (256, 0.37, 0.85),
    (512, 0.30, 0.75),
    (1024, 0.25, 0.64),
    (1448, 0.22, 0.60),
    (2048, 0.20, 0.56),
    (2896, 0.18, 0.53),
    (4096, 0.14, 0.515),
    (8192, 0.11, 0.50),
    (16384, 0.09, 0.48),
)
#: Learned bands reach this many times the distance of the nearer quartile to each side of the median, four standard
#: deviations of normally spread ratios.
REACH = 6
#: A widest band counts as much as this many texts when a band is learned, so a few texts decide little.
WIDEST_WEIGHT = 3
CHUNK = 4096
BAD_CHUNKS = 0.4
LEVEL = 3
SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\v\f\r"

FIELDS = [
    ("n_words", "long"),
    ("word_chars", "long"),
    ("n_symbols", "long"),
    ("n_dup_lines", "long"),
    ("n_repeat_words", "long"),
    ("base_failed", "boolean"),
    ("kept", "boolean"),
    ("ratio", "double"),
    ("bad_chunks", "double"),
]


def band_of(size: int) -> int:
    """Number of the half octave in which a text of ``size`` bytes lies."""
    return int(2 * log2(size))


def widest_band(size: float) -> tuple[float, float]:
    return next((low, high) for least, low, high in reversed(WIDEST) if size >= least)


def learn_bands(docs: DataFrame) -> dict[int, tuple[float, float]]:
    """Accepted ratios of each half octave of length, from all texts that pass the word rules.

    Each text counts once, however many copies it has. The driver sees one count for each half octave
    and thousandth of a ratio, at most 1,100 for each half octave.
    """

    def start():
        pack = zstandard.ZstdCompressor(level=LEVEL).compress

        def measure(text: bytes | None) -> tuple:
            if not text or len(text) < 256 or fails_word_rules(words := text.split(), repeated_words(words)):
                return None, None
            return band_of(len(text)), int(1000 * len(pack(text)) / len(text))

        return lambda texts: list(zip(*map(measure, texts), strict=True)) or [[], []]

    texts = docs.select(F.xxhash64("text").alias("key"), "text")
    ratios = with_text_columns(texts, ["key"], [("band", "long"), ("ratio", "long")], start).where("band IS NOT NULL")
    counts = ratios.groupBy("band", "ratio").agg(F.approx_count_distinct("key").alias("texts"))
    found: dict[int, list] = {}
    for band, ratio, texts in counts.orderBy("band", "ratio").collect():
        found.setdefault(band, []).append(((ratio + 0.5) / 1000, texts))
    learned = {}
    for band, rows in found.items():
        values, weights = np.array(rows).T
        share = np.cumsum(weights) / weights.sum()
        first, middle, third = values[np.searchsorted(share, (0.25, 0.5, 0.75))]
        # Junk lies to one side of the prose, so the nearer quartile shows how far prose spreads.
        spread = min(middle - first, third - middle)
        low, high = widest_band(2 ** (band / 2))
        drawn = [
            (weights.sum() * own + WIDEST_WEIGHT * widest) / (weights.sum() + WIDEST_WEIGHT)
            for own, widest in ((middle - REACH * spread, low), (middle + REACH * spread, high))
        ]
        learned[band] = max(low, drawn[0]), min(high, drawn[1])
    return learned


def fails_word_rules(words: list[bytes], repeated: int) -> bool:
    """Fewer than 50 words, or more than half of them in repeated three-word windows."""
    return len(words) < 50 or 100 * repeated > 50 * len(words)


def compression_verdicts(
    docs: DataFrame,
    bands: dict[int, tuple[float, float]] | None = None,
    chunk: int = CHUNK,
    bad_chunks: float = BAD_CHUNKS,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Counts, compression ratio and verdict of every document, from its whole text.

    Returns the ``keep`` columns, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed,
    kept, ratio (of the whole text; null if it is empty) and bad_chunks (share of its chunks
    outside their band). ``base_failed`` marks texts of fewer than 50 words and texts more
    than half of whose words lie in repeated three-word windows. A document is kept if that
    doesn't hold, its ratio lies in its band and at most ``bad_chunks`` of its chunks don't.
    ``bands`` are those of ``learn_bands``, of these documents unless given; lengths without one
    take the widest. Null and empty texts have no words, so they are not kept. Every row gets its
    own verdict, repeated rows included.
    """
    bands = learn_bands(docs) if bands is None else bands

    def start():
        pack = zstandard.ZstdCompressor(level=LEVEL).compress

        def within(data: bytes) -> tuple[float, bool]:
            ratio = len(pack(data)) / len(data)
            low, high = bands.get(band_of(len(data))) or widest_band(len(data))
            return ratio, low <= ratio <= high

        def measure(text: bytes | None) -> tuple:
            text = text or b""
            words = text.split()
            repeated = repeated_words(words)
            failed = fails_word_rules(words, repeated)
            lines = [line for line in text.split(b"\n") if line.strip(WHITE)]
            bare = text.translate(None, WHITE)
            ratio, accepted = within(text) if text else (None, False)
            pieces = [text[at : at + chunk] for at in range(0, len(text), chunk)] if len(text) > chunk else []
            bad = sum(not within(p)[1] for p in pieces) / max(len(pieces), 1)
            return (
                len(words),
                len(bare.decode("utf-8", "replace")),
                len(text) - len(text.translate(None, SYMBOLS)),
                len(lines) - len(set(lines)),
                repeated,
                failed,
                not failed and accepted and bad <= bad_chunks,
                ratio,
                bad,
            )

        return lambda texts: list(zip(*map(measure, texts), strict=True)) or [[] for _ in FIELDS]

    return with_text_columns(docs, keep, FIELDS, start)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window which occurs twice or more in the text."""
    windows = list(zip(words, words[1:], words[2:], strict=False))
    if len(set(windows)) == len(windows):
        return 0
    seen: dict[tuple, int] = {}
    twice = np.zeros(len(words), dtype=bool)
    for at, window in enumerate(windows):
        first = seen.setdefault(window, at)
        if first != at:
            twice[first : first + 3] = twice[at : at + 3] = True
    return int(twice.sum())
