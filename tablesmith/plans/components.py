"""Connected components of a graph given as a table of links.

Alternating large-star and small-star steps: every round hangs each node on the smallest
node it can see, first among its larger neighbours and then among its smaller ones, until
each component is one star around its smallest node. The number of rounds grows with the
logarithm of the longest chain. No node's links are ever gathered in one place: each step
is a minimum per node (combined before the shuffle) and a join, which Spark splits when a
node has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.session import pin


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """(node, component) for every node with a link to another node.

    ``component`` is the smallest node reachable. Links are undirected; repeated links, links
    of a node to itself and links with a null end change nothing.
    """
    stars = pin(
        links.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("high") > F.col("low")))
        .distinct()
    )
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return stars.select(F.col("high").alias("node"), F.col("low").alias("component")).unionAll(
                stars.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = state
        stars = pin(_small_star(_large_star(stars)))


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node among it and its neighbours."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionAll(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("seen")).select("node", F.least("node", "seen").alias("low"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), "low").distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node, and its smaller neighbours, on the smallest of those neighbours."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.unionAll(least.select("high", F.col("least").alias("low"))).distinct()
