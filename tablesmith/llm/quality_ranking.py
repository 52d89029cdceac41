"""Text quality by Bradley-Terry ranking.

A document has a hidden worth; of a pair, the better one wins with a chance that follows the
difference of their worths. The worth is linear in features of the text, so logistic loss on
feature differences of labelled pairs (one good, one bad document each) learns it. A quantile
of the worths seen in training, at the share of bad documents there, is the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.texts import with_text_columns
from tablesmith.session import pin

#: Pairs to learn from at least; small sets of labels are paired more often.
PAIRS = 40_000
#: Labelled texts that are paired in one task, about, and rows that are expanded at once.
BLOCK = 4096
ROWS = 4096
BINS = 12
#: The threshold on the worth is where the score is this.
CUT = 0.3
SYMBOLS = (b"#", b"*", b"$", b"%", b"&", b"|", b"<>{}[]\\^~=", b"!?", b".,;:", b"0123456789", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n")


def text_features(text: bytes | None) -> list[float]:
    """Shares and rates that tell prose from junk; zeros for a text without words."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * (len(SYMBOLS) + 7)
    n, size = len(words), len(text)
    shares = [(size - len(text.translate(None, s))) / size for s in SYMBOLS]
    lines = [line for line in text.split(b"\n") if line]
    pairs = set(zip(words, words[1:], strict=False))
    kinds = set(words)
    return [
        *shares,
        np.log(n),
        size / n,
        len(kinds) / n,
        len(pairs) / max(n - 1, 1),
        len(set(lines)) / len(lines),
        max(map(len, kinds)) / 100,
        sum(map(len, kinds)) / len(kinds),
    ]


@dataclass
class QualityModel:
    """Bin edges per feature, the worth of each bin, and the threshold."""

    edges: np.ndarray
    worth: np.ndarray
    threshold: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """0 to 1; CUT at the threshold, higher for better texts."""
        gap = expand(features, self.edges) @ self.worth - self.threshold
        return 1 / (1 + (1 - CUT) / CUT * np.exp(-np.clip(gap, -500, 500)))


def expand(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One 0/1 column for each feature and edge: is the feature above the edge?"""
    return (features[:, :, None] > edges[None]).reshape(len(features), -1).astype(np.float64)


def fit_pairs(pairs: DataFrame, edges: np.ndarray, ridge: float = 3.0) -> np.ndarray:
    """Weights that let the good text of each pair win, by Newton steps on the logistic loss of all pairs.

    ``pairs`` has the features of ``good`` and ``bad``. Tasks sum up slope and curvature, so no pair leaves them.
    """
    size = edges.size
    weights = np.zeros(size)

    def total(tables):
        return [pa.array([sum(np.frombuffer(t.as_py()) for t in tables).tobytes()], pa.binary())]

    for _ in range(25):

        def slopes(batches, weights=weights):
            slope, curve = np.zeros(size), np.zeros((size, size))
            for batch in batches:
                for at in range(0, len(batch), ROWS):
                    good, bad = (expand(_matrix(batch.column(i).slice(at, ROWS)), edges) for i in (0, 1))
                    gap = good - bad
                    lost = 1 / (1 + np.exp(np.clip(gap @ weights, -500, 500)))
                    slope += gap.T @ lost
                    curve += (gap * (lost * (1 - lost))[:, None]).T @ gap
            yield pa.RecordBatch.from_arrays([pa.array([np.r_[slope, curve.ravel()].tobytes()], pa.binary())], names=["sums"])

        sums = pairs.mapInArrow(slopes, "sums binary").withColumn("part", F.spark_partition_id() % 8)
        sums = sums.groupBy("part").applyInArrow(lambda t: pa.Table.from_arrays(total(t.column("sums")), names=["sums"]), "sums binary")
        found = sum(np.frombuffer(r["sums"]) for r in sums.collect())
        move = np.linalg.solve(found[size:].reshape(size, size) + ridge * np.eye(size), found[:size] - ridge * weights)
        weights = weights + move
        if np.abs(move).max() < 1e-6:
            break
    return weights


def _matrix(features: pa.Array) -> np.ndarray:
    return features.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(features), -1)


def paired_texts(known: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """(good, bad): features of texts with unlike labels. Every text meets at least two others.

    Texts are dealt by their ids into blocks that hold some of both labels, and paired inside them.
    """
    blocks = min(sum(sizes.values()) // BLOCK, min(sizes.values()) // 32) + 1
    each = max(2, PAIRS // sum(sizes.values()))

    def pair(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
        label = table.column("label").to_numpy()
        sides = [np.flatnonzero(label == k) for k in (1, 0)]
        count = each * max(map(len, sides)) if min(map(len, sides)) else 0
        rng = np.random.default_rng(7)
        rounds = [[rng.permutation(side) for _ in range(-(-count // len(side)))] if count else [side[:0]] for side in sides]
        features = table.column("features").combine_chunks()
        return pa.Table.from_arrays([features.take(pa.array(np.concatenate(r)[:count])) for r in rounds], names=["good", "bad"])

    dealt = known.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    return dealt.groupBy("block").applyInArrow(pair, "good array<float>, bad array<float>")


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel | None:
    """Learn from all labelled documents; None if one label is missing.

    ``labels`` has doc_id and quality (1 good, 0 bad; other values are ignored).
    """
    marks = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("label IN (0, 1)")
    marks = marks.groupBy("doc_id").agg(F.max("label").alias("label"))
    # Features are joined instead of texts, as they are small.
    known = pin(with_text_columns(docs, ["doc_id"], [("features", "floats")], _start_features).join(marks, "doc_id"))
    sizes = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    if len(sizes) < 2:
        return None
    # Edges at quantiles of each class, as bad documents are few, and at zero.
    steps = np.linspace(0, 1, BINS // 2 + 1).tolist()
    values = known.select("label", F.posexplode("features").alias("place", "value")).groupBy("label", "place")
    values = values.agg(F.percentile_approx("value", steps, 10_000).alias("edges")).orderBy("place", "label").collect()
    edges = np.array([r["edges"] for r in values]).reshape(len(values) // 2, -1)
    edges = np.c_[edges, np.zeros(len(edges))]
    worth = fit_pairs(pin(paired_texts(known, sizes)), edges)

    def worths(batches):
        for batch in batches:
            found = [expand(_matrix(batch.column(0).slice(at, ROWS)), edges) @ worth for at in range(0, len(batch), ROWS)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([[], *found]))], names=["worth"])

    share = sizes[0] / sum(sizes.values())
    threshold = known.select("features").mapInArrow(worths, "worth double").agg(F.percentile_approx("worth", share, 10_000)).first()[0]
    return QualityModel(edges, worth, float(threshold))


def _start_features():
    return lambda texts: [[text_features(t) for t in texts]]


def quality_scores(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """(doc_id, score) of every row from its whole text; 0 to 1, higher is better.

    Null and empty texts are scored by their features, which are all zero. Without a model
    every score is 0.5.
    """

    def start():
        def work(texts):
            if model is None or not texts:
                return [[0.5] * len(texts)]
            return [model.scores(np.array([text_features(t) for t in texts]))]

        return work

    return with_text_columns(docs, ["doc_id"], [("score", "double")], start)
