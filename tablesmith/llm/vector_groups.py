"""Near-duplicate vectors by an exact metric range join.

Unit vectors with a cosine of at least ``cosine`` lie within a known distance of each other.
Every vector belongs to the cell of its nearest pivot. The triangle inequality (a cell's ring
of distances) and the plane between two pivots say which other cells can hold a vector so
near; only there it is compared. Each cell is joined on its own, in blocks of bounded size, so a
cell that holds a third of all vectors is spread over many tasks. A block returns counts and one
link per vector, never its pairs.

Nothing is approximated: where vectors lie so evenly that no cell can be ruled out, the join
compares them all. Every vector then travels to each block before its own, so blocks grow with the table up to
LARGEST_BLOCK, and their number, with it the copies of a vector, stays the same until then.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.llm.texts import bounded_sample, smallest_reachable
from tablesmith.plans.components import connected_components
from tablesmith.session import pin

#: Blocks that a table is cut into, about, and the fewest and most vectors that one of them then holds.
BLOCKS = 8
SMALLEST_BLOCK = 2048
LARGEST_BLOCK = 1 << 15
#: Guests of so many blocks meet a block in one task.
GUEST_BLOCKS = 2
MOST_PIVOTS = 1024
#: Guests that are compared at once.
STRIP = 2048
#: Most guests that leave a task in one batch.
GUEST_ROWS = 1 << 14


def unit_rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors.to_numpy(zero_copy_only=False)])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps squares of huge and tiny numbers in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def linked_vectors(vectors: DataFrame, cosine: float = 0.9, block: int | None = None, cell: int | None = None) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row with ``vec_id`` and ``embedding``.

    ``n_links`` counts the other rows with a cosine of at least ``cosine``, ``component_id`` is the
    smallest vec_id reachable over links, and ``kept`` marks that vector. Vectors that are null,
    empty, zero or hold null or non-finite components link with nothing, nor do vectors of
    different lengths. Rows that share a vec_id each count, and share a component.

    ``block`` is the most vectors to a block and ``cell`` the vectors to a cell on average; both follow the table's size unless given.
    """
    embedding = F.col("embedding")
    sound = (
        (F.size(embedding) > 0)
        & F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
        & F.exists(embedding, lambda x: x != 0)
    )
    # Two hashes stand for the vector; equal vectors are compared once.
    same = F.when(sound, F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b")))
    rows = vectors.select("vec_id", same.alias("same"), "embedding")
    kinds = pin(
        rows.where("same IS NOT NULL AND vec_id IS NOT NULL")
        .groupBy("same")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        .withColumn("length", F.size("embedding"))
    )
    parts = [_blocks(kinds.where(F.col("length") == r["length"]), cosine, block, cell) for r in kinds.select("length").distinct().collect()]
    labels = kinds.select("same", "first", (F.col("copies") - 1).alias("others"))
    if parts:
        found = parts[0]
        for part in parts[1:]:
            found = found.unionAll(part)
        found = pin(found)
        groups = connected_components(found.where("first <> root"), "first", "root")
        counts = found.groupBy("a", "b").agg(F.sum("links").alias("links"))
        key = (F.col("same.a") == counts["a"]) & (F.col("same.b") == counts["b"])
        labels = labels.join(counts, key, "left").join(groups, F.col("first") == F.col("node"), "left")
    else:
        labels = labels.withColumns({"links": F.lit(0), "component": F.lit(None).cast("long")})
    labels = labels.select(
        F.col("same.a").alias("a"),
        F.col("same.b").alias("b"),
        (F.col("others") + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    key = (F.col("same.a") == labels["a"]) & (F.col("same.b") == labels["b"])
    component = F.coalesce("component_id", "vec_id")
    return rows.select("vec_id", "same").join(labels, key, "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def _blocks(kinds: DataFrame, cosine: float, block: int | None, cell: int | None) -> DataFrame:
    """(a, b, first, links, root): partial link counts and local groups of vectors of one length."""
    reach = sqrt(2 - 2 * cosine) + 1e-9
    size = kinds.count()
    block = block or block_size(size)
    pivots = min(MOST_PIVOTS, size // (cell or block) + 1)
    chosen = bounded_sample(kinds, 4 * pivots + 8, key="first").select("first", "embedding").toPandas()
    chosen = chosen.sort_values("first")["embedding"] if len(chosen) else kinds.limit(1).toPandas()["embedding"]
    centres = spread_pivots(unit_rows(pa.array(chosen.tolist())), pivots)
    between = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-12))

    def homes(batches):
        for batch in batches:
            if len(batch):
                near = unit_rows(batch.column("embedding")) @ centres.T
                cell = near.argmax(axis=1)
                away = np.sqrt(np.maximum(2 - 2 * near[np.arange(len(cell)), cell], 0))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(cell.astype(np.int32)), pa.array(away)], names=[*batch.schema.names, "cell", "away"]
                )

    base = kinds.select(F.col("same.a").alias("a"), F.col("same.b").alias("b"), "first", "copies", "embedding")
    kind = base.schema["embedding"].dataType.simpleString()
    fields = f"a long, b long, first long, copies long, embedding {kind}"
    at_home = pin(base.mapInArrow(homes, f"{fields}, cell int, away double"))
    rings = at_home.groupBy("cell").agg(F.min("away").alias("inner"), F.max("away").alias("outer"), F.count("*").alias("n")).collect()
    inner, outer = np.full(len(centres), np.inf), np.full(len(centres), -np.inf)
    parts = np.zeros(len(centres), dtype=np.int64)
    for r in rings:
        inner[r["cell"]], outer[r["cell"]], parts[r["cell"]] = r["inner"], r["outer"], -(-r["n"] // block)
    before = np.cumsum(parts) - parts  # blocks of the cells before
    layout = [(c, int(parts[c]), int(before[c])) for c in range(len(parts))]
    layout = kinds.sparkSession.createDataFrame(layout, "cell int, parts long, earlier long")
    site = (F.col("earlier") + F.pmod("a", "parts")).alias("block")
    placed = at_home.join(F.broadcast(layout), "cell").select("a", "b", "first", "copies", "embedding", "cell", site)

    def open_blocks(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Rows of the batch and, for each, a block before its own that may hold a link."""
        near = unit_rows(batch.column("embedding")) @ centres.T
        home, own = batch.column("cell").to_numpy(), batch.column("block").to_numpy()
        away = np.sqrt(np.maximum(2 - 2 * near, 0))
        plane = (near[np.arange(len(home)), home][:, None] - near) / between[home]
        open_ = (plane <= reach) & (away <= outer + reach) & (away >= inner - reach) & (np.arange(len(centres)) < home[:, None])
        row, cell = np.nonzero(open_)
        row, first, count = np.r_[row, np.arange(len(home))], np.r_[before[cell], before[home]], np.r_[parts[cell], own - before[home]]
        row, start = np.repeat(row, count), np.repeat(first - (np.cumsum(count) - count), count)
        return row, start + np.arange(len(row))

    def visits(batches):
        """Each vector as a guest of all blocks before its own that may hold a link."""
        for batch in portions(batches, int(parts.sum())):
            row, host = open_blocks(batch)
            guests = batch.column("block").to_numpy()[row] // GUEST_BLOCKS
            yield pa.RecordBatch.from_arrays(
                [c.take(pa.array(row)) for c in batch.columns[:5]] + [pa.array(host), pa.array(guests)],
                names=[*batch.schema.names[:5], "host", "guests"],
            )

    def meet(batches):
        """The blocks and groups of guests that meet."""
        for batch in portions(batches, int(parts.sum())):
            row, host = open_blocks(batch)
            pairs = np.unique(np.stack([host, batch.column("block").to_numpy()[row] // GUEST_BLOCKS]), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], names=["host", "guests"])

    def compare(table: pa.Table) -> pa.Table:
        """Links within one block, or between one block and some blocks of guests."""
        table = table.take(pa.array(np.argsort(~table.column("own").to_numpy(), kind="stable")))
        own = int(table.column("own").to_numpy().sum())
        units, copies = unit_rows(table.column("embedding").combine_chunks()), table.column("copies").to_numpy()
        links, root = block_links(units, copies, own, cosine)
        ids, place = np.unique(table.column("first").to_numpy(), return_inverse=True)
        label = smallest_reachable(place, place[root], len(ids))
        hit = np.flatnonzero(links)
        found = table.select(["a", "b", "first"]).take(pa.array(hit))
        return found.append_column("links", pa.array(links[hit])).append_column("root", pa.array(ids[label[place[hit]]]))

    guests = placed.mapInArrow(visits, f"{fields}, host long, guests long")
    meetings = placed.mapInArrow(meet, "host long, guests long").distinct()
    alone = placed.drop("cell").withColumnRenamed("block", "host").withColumn("guests", F.lit(-1).cast("long"))
    hosts = alone.unionByName(alone.drop("guests").join(meetings, "host"))
    met = hosts.withColumn("own", F.lit(True)).unionByName(guests.withColumn("own", F.lit(False)))
    return met.groupBy("host", "guests").applyInArrow(compare, "a long, b long, first long, links long, root long")


def block_size(vectors: int) -> int:
    """Most vectors to a block of a table with so many."""
    return min(LARGEST_BLOCK, max(SMALLEST_BLOCK, vectors // BLOCKS))


def portions(batches: Iterable[pa.RecordBatch], copies: int) -> Iterator[pa.RecordBatch]:
    """The batches in parts that have at most GUEST_ROWS rows once each row is repeated ``copies`` times."""
    size = max(1, GUEST_ROWS // copies)
    for batch in batches:
        for at in range(0, len(batch), size):
            yield batch.slice(at, size)


def spread_pivots(rows: np.ndarray, count: int) -> np.ndarray:
    """``count`` of the rows, each as far as possible from those before it."""
    chosen = [0]
    nearest = rows @ rows[0]
    while len(chosen) < min(count, len(rows)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, rows @ rows[chosen[-1]])
    return rows[chosen]


def block_links(units: np.ndarray, copies: np.ndarray, own: int, cosine: float, stripe: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row, copies counted, and the first row of its group.

    The first ``own`` rows are compared with all later rows, or with each other if there are none.
    """
    links, root = np.zeros(len(units), dtype=np.int64), np.arange(len(units))
    alone = own == len(units)
    for side in range(0 if alone else own, len(units), STRIP):
        others = units[side : side + STRIP]
        for at in range(0, own, stripe):
            left, right = np.nonzero(units[at : min(at + stripe, own)] @ others.T >= cosine)
            left, right = left + at, right + side
            if alone:
                left, right = left[left < right], right[left < right]
            if len(left):
                links += np.bincount(left, weights=copies[right], minlength=len(units)).astype(np.int64)
                links += np.bincount(right, weights=copies[left], minlength=len(units)).astype(np.int64)
                apart = root[left] != root[right]
                if apart.any():
                    root = smallest_reachable(root[left[apart]], root[right[apart]], len(units))[root]
    return links, root
