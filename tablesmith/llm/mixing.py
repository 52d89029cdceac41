"""Mixing overlapping sources to target weights.

A document may belong to several sources. Documents with the same sources are interchangeable,
so only the words of each such pattern are summed. A minimum-cost flow then sends words from
patterns to sources up to each source's target; each further repetition of a document costs
more than the last, so texts are repeated evenly and only where needed. The flow of a pattern
says how often its documents are taken: all of them as often as it fits, and a seeded choice
of them once more.

The driver sees one row per pattern. The choice is a threshold on a hash, found from sums per
hash range, so a pattern of any size is never sorted or gathered.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Mapping, Sequence
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablesmith.session import pin

RANGES = 4096
#: Added cost of the first, second, ... copy of a document; its length is the most copies taken.
REPEAT_COSTS = (0.0, 1.0)
WORD = r"[^\x20\x09-\x0D]+"


def weighted_targets(
    sizes: Mapping[str | None, int], weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0
) -> dict[str | None, float]:
    """Each source's target: ``share`` of all words, dealt by weight, at most ``most`` times its size.

    Sources in code point order, the null source last, take the weights in turn. What a source
    can't take is dealt to the others again by weight, until none is above its limit.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    targets: dict[str | None, float] = {}
    left, open_ = share * sum(sizes.values()), list(order)
    while open_:
        rate = left / sum(weight[s] for s in open_)
        full = [s for s in open_ if rate * weight[s] >= most * sizes[s]]
        if not full:
            return targets | {s: rate * weight[s] for s in open_}
        for s in full:
            targets[s] = most * sizes[s]
            left -= targets[s]
        left, open_ = max(left, 0.0), [s for s in open_ if s not in targets]
    return targets


def route(
    words: Mapping[tuple, int], targets: Mapping[str | None, float], costs: Sequence[float] = REPEAT_COSTS
) -> dict[tuple, dict[str | None, float]]:
    """Words that each pattern gives to each of its sources: the cheapest way to meet the targets.

    ``words`` has the size of each pattern (a tuple of sources). A pattern gives at most its size
    per entry of ``costs``, the cheapest first. If the targets can't all be met, as much as
    possible is sent. Shortest augmenting paths on a graph of patterns and sources.
    """
    arcs: list[list] = []  # [to, capacity, cost]; arc i ^ 1 is the way back
    leaving: dict[object, list[int]] = {}

    def connect(a, b, capacity, cost):
        for end, other, room, price in ((a, b, capacity, cost), (b, a, 0.0, -cost)):
            leaving.setdefault(end, []).append(len(arcs))
            arcs.append([other, room, price])

    gives: dict[tuple, list[tuple[str | None, int]]] = {}
    for pattern, size in words.items():
        for cost in costs:
            connect("from", ("pattern", pattern), float(size), cost)
        gives[pattern] = []
        for source in dict.fromkeys(pattern):
            if source in targets:
                gives[pattern].append((source, len(arcs)))
                connect(("pattern", pattern), ("source", source), inf, 0.0)
    for source, target in targets.items():
        connect(("source", source), "to", float(target), 0.0)

    while True:
        cost, via, queue = {"from": 0.0}, {}, deque(["from"])
        while queue:
            node = queue.popleft()
            for arc in leaving.get(node, ()):
                to, room, price = arcs[arc]
                if room > 1e-6 and cost[node] + price < cost.get(to, inf) - 1e-9:
                    cost[to], via[to] = cost[node] + price, arc
                    queue.append(to)
        if "to" not in via:
            return {p: {s: arcs[a ^ 1][1] for s, a in found} for p, found in gives.items()}
        path, node = [], "to"
        while node != "from":
            path.append(via[node])
            node = arcs[via[node] ^ 1][0]
        amount = min(arcs[a][1] for a in path)
        for arc in path:
            arcs[arc][1] -= amount
            arcs[arc ^ 1][1] += amount


def word_count(text: Column) -> Column:
    """Words of a text between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def mix(docs: DataFrame, sources: Column, targets=weighted_targets, seed: int = 11, costs: Sequence[float] = REPEAT_COSTS) -> DataFrame:
    """``docs`` with ``mix_size`` (words), ``mix_sources`` and ``mix_copies`` (times taken, 0 or more).

    ``sources`` is each row's array of sources; an element may be null, which is a source of its
    own. ``targets`` maps {source: words} to {source: words wanted}. Null and empty texts have
    size 0 and are taken or not with no effect on the targets. Rows with equal id and text are
    taken together. Reruns over the same rows choose the same documents. The new columns come last, so where
    ``docs`` has columns of the same names, tell them apart by place.

    The number of patterns must suit the driver's memory; documents may be any number.
    """
    key = F.xxhash64(F.lit(seed), "doc_id", F.xxhash64("text"))
    # Numbered names inside, as columns of the documents may be called like those made here.
    own = [f"c{i}" for i in range(len(docs.columns))]
    sized = docs.select(
        *[F.col(f"`{c}`").alias(name) for c, name in zip(docs.columns, own, strict=True)],
        word_count(F.col("text")).alias("mix_size"),
        F.array_sort(F.array_distinct(sources)).alias("mix_sources"),
        key.alias("mix_key"),
    )
    facts = pin(sized.groupBy("mix_sources", "mix_key").agg(F.sum("mix_size").alias("size")))
    in_range = F.floor((F.shiftrightunsigned("mix_key", 1)) / F.lit((1 << 63) // RANGES)).cast("int")
    sums = pin(facts.groupBy("mix_sources", in_range.alias("range")).agg(F.sum("size").alias("size")))
    patterns = {tuple(r["mix_sources"]): r["size"] for r in sums.groupBy("mix_sources").agg(F.sum("size").alias("size")).collect()}
    sizes: dict[str | None, int] = {}
    for pattern, size in patterns.items():
        for source in pattern:
            sizes[source] = sizes.get(source, 0) + size
    flow = route(patterns, targets(sizes), costs)

    spark = docs.sparkSession
    rows = []
    for pattern, size in patterns.items():
        wanted = sum(flow[pattern].values())
        copies = min(int((wanted + 1e-3) // size), len(costs)) if size else 0
        rows.append((list(pattern), copies, max(wanted - copies * size, 0.0)))
    plan = spark.createDataFrame(rows, "mix_sources array<string>, copies int, more double")
    cuts = _cuts(facts, sums, plan, in_range)
    once_more = (F.shiftrightunsigned("mix_key", 1) < F.col("cut")) | F.coalesce(F.col("mix_key") == F.col("extra"), F.lit(False))
    return (
        sized.join(F.broadcast(cuts), "mix_sources")  # one row per pattern
        .withColumn("mix_copies", F.col("copies") + once_more.cast("int"))
        .select(*own, "mix_size", "mix_sources", "mix_copies")
        .toDF(*docs.columns, "mix_size", "mix_sources", "mix_copies")
    )


def _cuts(facts: DataFrame, sums: DataFrame, plan: DataFrame, in_range: Column) -> DataFrame:
    """For each pattern the copies of all its documents, the hash below which one more is taken, and one extra key.

    The hash range where the words run out is found from the sums; only its documents are put in
    order. The extra document is the one that best fills what is still missing.
    """
    order = Window.partitionBy("mix_sources").orderBy("range")
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    edge = (
        sums.withColumn("before", before)
        .join(F.broadcast(plan), "mix_sources")
        .where("before <= more")
        .groupBy("mix_sources", "copies", "more")
        .agg(F.max_by(F.struct("range", "before"), "range").alias("edge"))
    )
    place = F.shiftrightunsigned("mix_key", 1)
    taken = F.sum("size").over(Window.partitionBy("mix_sources").orderBy(place).rangeBetween(Window.unboundedPreceding, 0))
    last = (
        facts.withColumn("range", in_range)
        .join(F.broadcast(edge), "mix_sources")
        .where(F.col("range") == F.col("edge.range"))
        .withColumn("missing", F.col("more") - F.col("edge.before") - taken)
        .groupBy("mix_sources")
        .agg(
            F.max(F.when(F.col("missing") >= 0, place) + 1).alias("cut"),
            F.min(F.when(F.col("missing") >= 0, F.col("missing"))).alias("missing"),
        )
    )
    found = pin(
        edge.join(last, "mix_sources", "left").select(
            "mix_sources",
            "copies",
            F.coalesce("cut", F.col("edge.range") * F.lit((1 << 63) // RANGES)).alias("cut"),
            F.coalesce("missing", F.col("more") - F.col("edge.before")).alias("missing"),
        )
    )
    off = F.abs(F.col("size") - F.col("missing"))
    extra = (
        facts.join(F.broadcast(found), "mix_sources")
        .where((place >= F.col("cut")) & (F.col("size") > 0) & (off < F.col("missing")))
        .groupBy("mix_sources")
        .agg(F.min_by("mix_key", F.struct(off, "mix_key")).alias("extra"))
    )
    return pin(found.join(extra, "mix_sources", "left").select("mix_sources", "copies", "cut", "extra"))
