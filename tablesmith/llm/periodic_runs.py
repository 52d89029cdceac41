"""Periodic runs: stretches of words that repeat with a period, found by catching squares as words arrive.

A run of period q holds a square, the same q words twice. The text is read in order. Every
completed block of 2**k words becomes a catcher: it watches the words that arrive about two to
four block lengths later, and when its own words come by again it has caught the half of a
possible square. Comparing the words before and after both places then gives the whole run. The
periods that a block size watches double with it, so a text of n words needs log n sizes, and
each word meets two catchers of every size. The comparisons of all words of a batch of texts
with the catchers of one size are one array operation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from tablesmith.llm.texts import with_text_columns

#: Words that a run has at least; it also holds two periods.
LEAST_WORDS = 12
#: Words of the texts that are searched together.
BATCH_WORDS = 1 << 20

FIELDS = [("runs", "runs"), ("collapsed", "string")]


def find_runs(docs: DataFrame, keep: Sequence[str] = ("doc_id",), least: int = LEAST_WORDS, text: str = "text") -> DataFrame:
    """The ``keep`` columns, ``runs`` and ``collapsed`` of every document.

    ``runs`` lists each longest stretch of at least ``least`` words and two periods whose words
    equal those one period on, as (start, length, period) with its smallest period, by start and
    period. ``collapsed`` holds the words outside all repetitions, joined by one space: of every run,
    only the first period stays. Words are separated by ASCII white space. Null, empty and
    blank texts have no runs and collapse to ''. Every row is searched on its own, repeated rows included.
    """

    def start():
        def work(texts: list[bytes | None]) -> list[list]:
            words = [(t or b"").split() for t in texts]
            runs, collapsed = [], []
            for chunk in _chunks(words):
                for own, found in zip(chunk, runs_of_texts(chunk, least), strict=True):
                    runs.append(found)
                    collapsed.append(b" ".join(_first_periods(own, found)).decode("utf-8", "replace"))
            return [runs, collapsed]

        return work

    return with_text_columns(docs, keep, FIELDS, start, text)


def _chunks(texts: list[list[bytes]]):
    """The texts in order, in lists of about BATCH_WORDS words."""
    chunk, size = [], 0
    for words in texts:
        chunk.append(words)
        size += len(words) + 1
        if size >= BATCH_WORDS:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _first_periods(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    if not runs:
        return words
    stays = np.ones(len(words), dtype=bool)
    for start, length, period in runs:
        stays[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(stays)]


def runs_of_texts(texts: list[list[bytes]], least: int = LEAST_WORDS) -> list[list[tuple[int, int, int]]]:
    """(start, length, period) of the runs of each text, a list of words."""
    ids = defaultdict(count(len(texts) + 1).__next__)
    numbers: list[int] = []
    starts = [0]
    for place, words in enumerate(texts):
        numbers.extend(map(ids.__getitem__, words))
        numbers.append(place)  # the end of a text, a word that occurs nowhere else
        starts.append(len(numbers))
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    begins = np.array(starts)
    longest = int(np.diff(begins).max(initial=1)) - 1
    for first, end, period in SquareCatcher(np.array(numbers, dtype=np.int64), longest, least).runs():
        place = int(np.searchsorted(begins, first, "right")) - 1
        found[place].append((first - starts[place], end - first, period))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


class SquareCatcher:
    """Finds the runs of a sequence of word numbers whose parts of at most ``longest`` words share none."""

    def __init__(self, words: np.ndarray, longest: int, least: int):
        self.words, self.longest, self.least = words, longest, least
        self.bounds: dict[tuple[int, int], int] = {}  # (first word, end) of each run: its period
        self.run_at = np.full(len(words), -1, dtype=np.int64)  # a run that covers the word
        self.ends: list[int] = []
        self.periods: list[int] = []

    def runs(self) -> list[tuple[int, int, int]]:
        """(first word, end, smallest period) of all runs."""
        size, names = 1, self.words.astype(np.uint64)
        # The words of a run that equal those a period on number half of ``least`` or more: blocks of
        # ``size`` are small enough if one of them always lies inside.
        while 2 * (2 * size) - 1 <= -(-self.least // 2):
            size, names = 2 * size, _joined(names, size)
        period = 1
        while 2 * period <= self.longest:
            self._watch(names, size, period, 4 * size - 2)
            period = 4 * size - 1
            size, names = 2 * size, _joined(names, size)
        return [(first, end, period) for (first, end), period in self.bounds.items()]

    def _watch(self, names: np.ndarray, size: int, low: int, high: int) -> None:
        """Let every completed block of ``size`` words catch itself among the words ``low`` to ``high`` later."""
        catchers = (len(names) - 1) // size + 1 if len(names) else 0
        later = np.concatenate([names, np.zeros(high + size, dtype=np.uint64)])
        watched = np.lib.stride_tricks.sliding_window_view(later[low:], high - low + 1)[::size][:catchers]
        block, offset = np.nonzero(watched == names[::size, None])
        at, periods = block * size, offset + low
        inside = at + periods < len(names)
        at, periods = at[inside], periods[inside]
        order = np.argsort(periods, kind="stable")
        at, periods = at[order], periods[order]
        cuts = np.flatnonzero(np.diff(periods)) + 1
        for places, same in zip(np.split(at, cuts), np.split(periods, cuts), strict=True):
            if len(places):
                self._complete(places, int(same[0]), size)

    def _complete(self, places: np.ndarray, period: int, size: int) -> None:
        """Turn caught blocks, which occur again ``period`` words later, into runs."""
        if self.ends:
            # A run whose period divides this one has caught the same words before.
            known = self.run_at[places]
            ends, periods = np.array(self.ends)[known], np.array(self.periods)[known]
            places = places[(known < 0) | (ends < places + period + size) | (period % periods != 0)]
        done = -1
        for place in places.tolist():
            if place < done:
                continue
            done = place + self._agreeing(place, period, 1)
            first, end = place - self._agreeing(place - 1, period, -1), done + period
            if end - first >= max(self.least, 2 * period) and (first, end) not in self.bounds:
                self.bounds[first, end] = period
                self.run_at[first:end] = len(self.ends)
                self.ends.append(end)
                self.periods.append(period)

    def _agreeing(self, place: int, period: int, step: int) -> int:
        """Words from ``place`` on, in direction ``step``, that equal those ``period`` words later."""
        agreed, width = 0, 16
        while True:
            low = place + agreed if step > 0 else max(0, place - agreed - width + 1)
            high = min(low + width, len(self.words) - period) if step > 0 else place - agreed + 1
            same = self.words[low:high] == self.words[low + period : high + period]
            same = same[::step]
            if not same.all():
                return agreed + int(same.argmin())
            agreed += len(same)
            if len(same) < width:
                return agreed
            width *= 2


def _joined(names: np.ndarray, size: int) -> np.ndarray:
    """Names of the stretches of twice ``size`` words, from those of ``size`` words."""
    if len(names) <= size:
        return names[:0]
    mixed = (names[:-size] ^ (names[:-size] >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + names[size:]
    return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
