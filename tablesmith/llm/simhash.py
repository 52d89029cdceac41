"""Near-duplicate documents by SimHash fingerprints, linked through BK-trees.

Every text gets one 64-bit fingerprint: the bitwise majority of the hashes of its word
shingles. Two documents are linked when their fingerprints differ in at most ``radius`` bits.

Fingerprints that close agree on some blocks of bits, so each fingerprint is filed once per
choice of blocks under the bits of those blocks. Each such shard becomes a BK-tree, whose
children are keyed by their integer Hamming distance to the parent; a search follows only
the edges that can lead within the radius. A shard that outgrows ``tree_size`` is cut into
several trees, and each tree meets each part of the shard in a task of its own, so no task
grows with a group of copies. Trees travel in the shuffle and not in a broadcast, because
their size follows the corpus.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tablesmith.llm.texts import smallest_reachable, with_text_columns
from tablesmith.plans.components import connected_components
from tablesmith.session import pin

SEED = 42
TREE_SIZE = 1024


def fingerprint(text: bytes | None, words: int) -> int:
    """The fingerprint of one text as an unsigned number; 0 for a text without words."""
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    if len(tokens) <= words:
        return xxh64_intdigest(b" ".join(tokens), SEED)
    shingles = zip(*[tokens[i:] for i in range(words)], strict=False)
    count = len(tokens) - words + 1
    hashes = np.fromiter((xxh64_intdigest(b" ".join(s), SEED) for s in shingles), dtype="<u8", count=count)
    votes = np.zeros(64, dtype=np.int64)
    for at in range(0, count, 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > count, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = 3) -> DataFrame:
    """(doc_id, simhash): the fingerprint of each whole text, as a signed 64-bit number."""

    def start():
        def work(texts):
            prints = np.array([fingerprint(t, words) for t in texts], dtype=np.uint64)
            return [prints.view(np.int64)]

        return work

    return with_text_columns(docs, ["doc_id"], [("simhash", "long")], start)


def near_duplicates(docs: DataFrame, words: int = 3, radius: int = 3, tree_size: int = TREE_SIZE) -> DataFrame:
    """(doc_id, simhash, component_id) for every row of ``docs``.

    ``component_id`` is the smallest doc_id reachable over links, the document's own included.
    ASCII letters are lower-cased; words are separated by ASCII whitespace; a text of fewer
    than ``words`` words is one shingle. Null, empty and blank texts have fingerprint 0 and are
    linked like any other. Rows that share a doc_id count as one document. A row without a
    doc_id has the component of its fingerprint, or null if no document with an id has it.
    An empty table gives an empty result.
    """
    prints = pin(fingerprints(docs, words))
    firsts = pin(prints.groupBy("simhash").agg(F.min("doc_id").alias("first")))
    links = _links(firsts.where("first IS NOT NULL"), radius, tree_size)
    # One document may have several rows with other fingerprints; its id ties them together.
    split = prints.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("simhash").alias("low"), F.max("simhash").alias("high"))
    split = pin(split.where("low <> high").select("doc_id"))
    if split.count():
        tied = prints.join(split, "doc_id").join(firsts, "simhash")
        links = links.unionAll(tied.select("doc_id", "first"))
    groups = connected_components(links)
    labels = firsts.join(groups, firsts["first"] == groups["node"], "left").select(
        "simhash", F.coalesce("component", "first").alias("component_id")
    )
    return prints.join(labels, "simhash").select("doc_id", "simhash", "component_id")


def _links(prints: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """(a, b): links between ``first`` ids that connect all fingerprints within the radius."""
    count = prints.count()
    # radius differing bits leave all but radius blocks equal; more blocks give longer keys.
    kept = 1
    while kept < 4 and count >> (64 * kept // (kept + radius)) > tree_size // 4:
        kept += 1
    blocks = kept + radius
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1] - edges[i]) - 1) << edges[i] for i in c) for c in combinations(range(blocks), kept)]
    assert len(masks) == comb(blocks, radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    filed = prints.select(
        "simhash",
        "first",
        F.posexplode(F.array(*[F.col("simhash").bitwiseAND(F.lit(m)) for m in signed])).alias("choice", "bits"),
    )
    full = filed.groupBy("choice", "bits").agg(F.count("*").alias("members")).where("members > 1")
    parts = F.ceil(F.col("members") / tree_size).cast("int")
    own = F.pmod(F.xxhash64("simhash", F.lit(1)), F.col("parts")).cast("int")
    shards = (
        filed.join(full.withColumn("parts", parts), ["choice", "bits"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select(
            F.xxhash64("choice", "bits", F.least("own", "other"), F.greatest("own", "other")).alias("shard"),
            (F.col("own") <= F.col("other")).alias("in_tree"),
            (F.col("own") >= F.col("other")).alias("asks"),
            "simhash",
            "first",
        )
    )
    return shards.repartition("shard").sortWithinPartitions("shard").mapInArrow(_search_shards(radius), "a long, b long")


def _search_shards(radius: int, rows_at_once: int = 50_000):
    """Task function: whole shards in sorted order in, connecting links out."""

    def run(batches):
        held: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows < rows_at_once:
                continue
            table = pa.Table.from_batches(held)
            shard = table.column("shard").to_numpy()
            whole = int(np.searchsorted(shard, shard[-1]))  # the last shard may go on
            if whole:
                yield _found(table.slice(0, whole), radius)
            held = table.slice(whole).combine_chunks().to_batches()
            rows = len(table) - whole
        if held:
            yield _found(pa.Table.from_batches(held), radius)

    return run


def _found(table: pa.Table, radius: int) -> pa.RecordBatch:
    shard, prints = table.column("shard").to_numpy(), table.column("simhash").to_numpy().view(np.uint64)
    first, in_tree, asks = (table.column(c).to_numpy() for c in ("first", "in_tree", "asks"))
    left, right = search_forest(shard, prints, in_tree, asks, radius)
    ids, place = np.unique(first, return_inverse=True)
    label = smallest_reachable(place[left], place[right], len(ids))
    moved = np.flatnonzero(label != np.arange(len(ids)))
    return pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[label[moved]])], names=["a", "b"])


def search_forest(
    shard: np.ndarray, prints: np.ndarray, in_tree: np.ndarray, asks: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Row pairs of equal ``shard`` within ``radius`` bits, one row from the tree, one asking.

    All trees grow level by level together: the first waiting row of each slot becomes its
    node, and the others move on to the slot for their distance to it.
    """
    shards, slot = np.unique(shard, return_inverse=True)
    roots = np.full(len(shards), -1)
    waiting = np.flatnonzero(in_tree)
    goal = slot[waiting]
    edge_keys, edge_nodes = [], []
    level = 0
    while len(waiting):
        keys, at, group = np.unique(goal, return_index=True, return_inverse=True)
        nodes = waiting[at]
        if level == 0:
            roots[keys] = nodes
        else:
            edge_keys.append(keys)
            edge_nodes.append(nodes)
        parent = nodes[group]
        later = waiting != parent
        waiting, parent = waiting[later], parent[later]
        goal = parent * 65 + np.bitwise_count(prints[waiting] ^ prints[parent])
        level += 1
    keys = np.concatenate([*edge_keys, np.empty(0, dtype=np.int64)]).astype(np.int64)
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    children = np.concatenate([*edge_nodes, np.empty(0, dtype=np.int64)]).astype(np.int64)[order]

    left, right = [], []
    asking = np.flatnonzero(asks & (roots[slot] >= 0))
    for block in range(0, len(asking), 4096):
        rows = asking[block : block + 4096]
        nodes = roots[slot[rows]]
        while len(rows):
            apart = np.bitwise_count(prints[rows] ^ prints[nodes]).astype(np.int64)
            near = (apart <= radius) & (rows != nodes)
            left.append(nodes[near])
            right.append(rows[near])
            start = np.searchsorted(keys, nodes * 65 + np.maximum(apart - radius, 0))
            count = np.searchsorted(keys, nodes * 65 + np.minimum(apart + radius, 64), side="right") - start
            rows = np.repeat(rows, count)
            within = np.arange(len(rows)) - np.repeat(np.cumsum(count) - count, count)
            nodes = children[np.repeat(start, count) + within]
    none = np.empty(0, dtype=np.int64)
    return np.concatenate([*left, none]), np.concatenate([*right, none])
