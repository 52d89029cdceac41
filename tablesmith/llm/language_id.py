"""Language identification with string kernels.

Two texts are alike if they share many character n-grams, whatever their counts: the blended
spectrum kernel compares the sets of their 1- to 4-grams. A few hundred landmark texts stand
for the training set (Nystrom), and one ridge regression per language on the kernel values
tells it from the rest. As the kernel is an inner product of presence vectors, landmarks and
regressions fold into one weight per n-gram slot and language, and a batch of texts is scored
by one matrix product.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.texts import bounded_sample, with_text_columns
from tablesmith.session import pin

SLOTS = 1 << 14
SPAN = 2000
EXAMPLES = 4000
LANDMARKS = 256
UNKNOWN = "und"


def letter_table() -> np.ndarray:
    """For each code point: is it a letter?"""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def spans(text: str, letters: np.ndarray) -> list[np.ndarray]:
    """The text as lower-case letters and single spaces, in spans of at most SPAN characters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), dtype=np.uint32)
    codes = np.where(letters[codes], codes, 32)
    gap = codes == 32
    codes = codes[~(gap & np.r_[True, gap[:-1]])]
    if not len(codes):
        return []
    parts = -(-len(codes) // SPAN)
    return [np.r_[32, part, 32].astype(np.uint64) for part in np.array_split(codes, parts)]


def mark_grams(row: np.ndarray, codes: np.ndarray) -> None:
    """Set the slots of all 1- to 4-grams of one span; equal n-grams share a slot."""
    key = np.zeros(len(codes), dtype=np.uint64)
    for n in range(4):
        key = key[: len(codes) - n] * np.uint64(0x100000001B3) + codes[n:] + np.uint64(n + 1)
        row[(key * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(50)] = 1


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # slots x languages
    base: np.ndarray

    def outputs(self, marks: np.ndarray) -> np.ndarray:
        """One regression value per row and language: near 1 for its own, near 0 for the rest."""
        size = np.sqrt(np.maximum(marks.sum(axis=1, keepdims=True), 1))
        return marks @ self.weights / size + self.base


def train_languages(docs: DataFrame, examples: int = EXAMPLES, landmarks: int = LANDMARKS, ridge: float = 1e-2) -> LanguageModel | None:
    """Learn from about ``examples`` documents at most, an equal share for each value of ``lang``.

    One span of each chosen text, drawn by its id, is an example. Rows without a language, an
    id or letters are ignored; None if no other is left.
    """
    chosen = bounded_sample(docs.select("doc_id", "text", "lang").where("lang IS NOT NULL AND doc_id IS NOT NULL"), examples, by="lang")

    def start():
        letters = letter_table()

        def work(texts):
            parts = [spans(t.decode("utf-8", "replace"), letters) if t else [] for t in texts]
            return [["".join(map(chr, p[len(p) * 7919 % 31 % len(p)][1:-1])) if p else "" for p in parts]]

        return work

    rows = pin(with_text_columns(chosen, ["doc_id", "lang"], [("span", "string")], start).where("span <> ''")).orderBy(F.xxhash64("doc_id"), "span").toPandas()
    if rows.empty:
        return None
    marks = np.zeros((len(rows), SLOTS), dtype=np.uint8)
    letters = letter_table()
    for row, text in zip(marks, rows["span"], strict=True):
        for codes in spans(text, letters)[:1]:
            mark_grams(row, codes)
    languages = sorted(rows["lang"].unique())
    size = np.sqrt(np.maximum(marks.sum(axis=1, dtype=np.float64), 1))
    # Landmarks in turn from each language, so that each has its share.
    turn = rows.groupby("lang").cumcount().to_numpy()
    chosen_rows = np.lexsort((rows["lang"].to_numpy().astype(str), turn))[:landmarks]
    own = marks[chosen_rows].astype(np.float32) / size[chosen_rows, None].astype(np.float32)
    kernel = np.concatenate([marks[i : i + 256].astype(np.float32) @ own.T for i in range(0, len(marks), 256)]) / size[:, None]
    values, vectors = np.linalg.eigh(kernel[chosen_rows])
    strong = values > 1e-6 * values.max()
    root = vectors[:, strong] / np.sqrt(values[strong])
    space = kernel @ root
    goal = (rows["lang"].to_numpy()[:, None] == np.array(languages, dtype=object)[None]).astype(np.float64)
    middle, base = space.mean(axis=0), goal.mean(axis=0)
    centred = space - middle
    fitted = np.linalg.solve(centred.T @ centred + ridge * len(rows) / 100 * np.eye(space.shape[1]), centred.T @ (goal - base))
    return LanguageModel(languages, (own.T @ (root @ fitted)).astype(np.float32), (base - middle @ fitted).astype(np.float32))


def predict_languages(docs: DataFrame, model: LanguageModel | None, batch: int = 128) -> DataFrame:
    """(doc_id, lang_pred, score) of every row from its whole text.

    Long texts are scored span by span and each span counts by its length. ``lang_pred`` is
    ``und`` with score 0 if the text is null or has no letter, or if nothing was learned.
    """

    def start():
        letters = letter_table()

        def work(texts):
            if model is None:
                return [[UNKNOWN] * len(texts), [0.0] * len(texts)]
            totals = np.zeros((len(texts), len(model.languages)))
            lengths = np.zeros(len(texts))
            marks = np.zeros((batch, SLOTS), dtype=np.float32)
            owners: list[tuple[int, int]] = []

            def flush():
                values = model.outputs(marks[: len(owners)])
                for (owner, size), value in zip(owners, values, strict=True):
                    totals[owner] += size * value
                    lengths[owner] += size
                marks[: len(owners)] = 0
                owners.clear()

            for owner, text in enumerate(texts):
                for codes in spans(text.decode("utf-8", "replace"), letters) if text else []:
                    mark_grams(marks[len(owners)], codes)
                    owners.append((owner, len(codes) - 2))
                    if len(owners) == batch:
                        flush()
            flush()
            means = np.clip(totals / np.maximum(lengths, 1)[:, None], 0, 1)
            best = means.argmax(axis=1)
            found = [model.languages[b] if n else UNKNOWN for b, n in zip(best, lengths, strict=True)]
            return [found, np.where(lengths > 0, means[np.arange(len(texts)), best], 0.0) if len(texts) else []]

        return work

    return with_text_columns(docs, ["doc_id"], [("lang_pred", "string"), ("score", "double")], start)
