"""Dense row positions after a sort, and group offsets for multi-key orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.plans.scan import number_rows
from tablesmith.session import checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def sorted_index(df: DataFrame, sort_keys: Sequence[Column], out: str = "row_index") -> DataFrame:
    """Sort by ``sort_keys`` (a total order) and add ``out``, the dense 0-based position.

    Spark range-partitions the sort; range bounds are sampled, so a recomputation could
    cut the partitions differently. The sorted rows are therefore pinned with a reliable
    checkpoint in the shared checkpoint folder before positions are derived from
    (partition, offset in partition). The offset table has one row per partition, a size
    bounded by the shuffle partition count, so it is broadcast.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    tagged = df.orderBy(*sort_keys).withColumn("__mid", F.monotonically_increasing_id())
    pinned = tagged.checkpoint(eager=True)
    part = F.shiftrightunsigned(F.col("__mid"), 33)
    counts = pinned.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    # one row per partition of the sort: a window over it is tiny by construction
    w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    res = pinned.withColumn("__part", part).join(F.broadcast(offsets), "__part")
    res = res.withColumn(out, (F.col("__off") + (F.col("__mid").bitwiseAND(F.lit(_LOW_BITS)))).cast("long"))
    return res.drop("__part", "__off", "__mid")


def grouped_index(
    df: DataFrame, group: str, order: str, out: str = "row_index", within: str | None = None
) -> DataFrame:
    """Dense position by (``group``, ``order``): rows of earlier groups, then the rank inside.

    ``order`` is integral and unique per group. The inner rank is a bucketed scan; the
    group offsets come from one row per group. ``within`` names an optional column that
    receives the position inside the group.
    """
    inner = within or "__within"
    d = number_rows(df, order, by=[group], out=inner)
    counts = d.groupBy(group).agg(F.count(F.lit(1)).alias("__n"))
    # one row per group (file); the prefix sum over groups is a window over that small table
    w = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__off"))
    d = d.join(offsets, group).withColumn(out, (F.col("__off") + F.col(inner)).cast("long")).drop("__off")
    if within is None:
        d = d.drop(inner)
    return d
