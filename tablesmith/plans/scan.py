"""Ordered scans that stay distributed: fill-down, previous value, running sums, numbering.

A window ordered over a whole table runs in one task. These scans instead cut the order
key into buckets of ``bucket`` consecutive key values, scan inside each bucket with a
window partitioned by (group, bucket), and carry values across buckets through a summary
with one row per bucket. The summary is scanned the same way, recursively, until it is
small enough for one window per group, so no task ever holds more than about
``bucket`` rows of the data or ``DIRECT_SPAN`` rows of a summary. When the whole key
range is narrower than one bucket and the scan has groups, every group already fits in
one task, and the scan is a plain window per group with no summary and no join. A scan
without groups always takes the bucketed path, so its rows never gather in one task.

The carry is joined back on (group, bucket), the same keys the bucket window is
partitioned by, so the big side is shuffled once and the join reuses that partitioning.

Numbering rows without groups needs neither: the positions taken, as bits, are small enough for every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.functions.text import cell
from tablesmith.session import pin

BUCKET = 1 << 16
MIN_BUCKET = 1 << 12
DIRECT_SPAN = 1 << 16
#: Blocks of 4,096 positions that every task can hold, some 70 MB.
MOST_BLOCKS = 1 << 16

_GROUP = "__scan_g"


def key_span(df: DataFrame, order: str) -> int:
    """Width of the order key's range: one small aggregate over a single column."""
    lo, hi = df.agg(F.min(order), F.max(order)).first()
    return 0 if lo is None else int(hi) - int(lo)


def _with_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    # A struct is never null and null fields compare equal, so rows with null group
    # values form one group and the join below needs no null-safe rewrite.
    if by:
        return df.withColumn(_GROUP, F.struct(*[cell(c).alias(f"g{i}") for i, c in enumerate(by)]))
    return df.withColumn(_GROUP, F.lit(0))


def _choose_bucket(df: DataFrame, by: Sequence[str], span: int) -> int:
    # Grouped scans spread over their groups. A scan without groups gets about two
    # buckets per shuffle partition, between MIN_BUCKET and BUCKET positions each.
    if by:
        return BUCKET
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(MIN_BUCKET, min(BUCKET, span // (2 * parts) + 1))


def _group_window(by: Sequence[str], order: str, inclusive: bool):
    # Partitioned by the group columns themselves, so consecutive scans over the same
    # groups share one shuffle.
    w = Window.partitionBy(*[cell(c) for c in by]).orderBy(order)
    return w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)


def _bucket_col(order: str, bucket: int) -> Column:
    return F.floor(F.col(order) / F.lit(bucket)).cast("long")


def fill_down(
    df: DataFrame,
    value: str,
    order: str,
    by: Sequence[str] = (),
    out: str | None = None,
    inclusive: bool = True,
    bucket: int | None = None,
    span: int | None = None,
) -> DataFrame:
    """Add ``out``: the last non-null ``value`` at (inclusive) or strictly before each row.

    ``order`` is an integral column, unique within each group of ``by``; groups restart.
    """
    out = out or value
    if span is None:
        span = key_span(df, order)
    if bucket is None:
        bucket = _choose_bucket(df, by, span)
    if by and span < bucket:
        frame = _group_window(by, order, inclusive)
        return df.withColumn(out, F.last(value, ignorenulls=True).over(frame))
    g = _with_group(df, by)
    res = _fill(g, value, order, out, inclusive, bucket, span, 0)
    return res.drop(_GROUP)


def _fill(df, value, order, out, inclusive, bucket, span, level):
    b = f"__scan_b{level}"
    loc = f"__scan_l{level}"
    last = f"__scan_s{level}"
    carry = f"__scan_c{level}"
    d = df.withColumn(b, _bucket_col(order, bucket))
    w = Window.partitionBy(_GROUP, b).orderBy(order)
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    d = d.withColumn(loc, F.last(value, ignorenulls=True).over(frame))
    summary = d.groupBy(_GROUP, b).agg(
        F.max_by(F.col(value), F.when(F.col(value).isNotNull(), F.col(order))).alias(last)
    )
    nspan = span // bucket
    if nspan <= DIRECT_SPAN:
        wc = Window.partitionBy(_GROUP).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
        carried = summary.select(_GROUP, b, F.last(last, ignorenulls=True).over(wc).alias(carry))
    else:
        carried = _fill(summary, last, b, carry, False, bucket, nspan, level + 1).select(_GROUP, b, carry)
    joined = d.join(carried, on=[_GROUP, b], how="left")
    return joined.withColumn(out, F.coalesce(F.col(loc), F.col(carry))).drop(b, loc, carry)


def previous_value(
    df: DataFrame,
    value: str,
    order: str,
    by: Sequence[str] = (),
    out: str | None = None,
    bucket: int | None = None,
    span: int | None = None,
) -> DataFrame:
    """Add ``out``: ``value`` of the row directly before (null on the first row of a group).

    The value is wrapped in a struct, which is never null, so the exclusive fill-down
    lands exactly on the row above even when that row's value is null.
    """
    out = out or f"prev_{value}"
    wrapped = "__prev_wrap"
    d = df.withColumn(wrapped, F.struct(F.col(value).alias("v")))
    d = fill_down(d, wrapped, order, by, out=wrapped + "_o", inclusive=False, bucket=bucket, span=span)
    return d.withColumn(out, F.col(wrapped + "_o.v")).drop(wrapped, wrapped + "_o")


def running_sum(
    df: DataFrame,
    value: Column | str,
    order: str,
    by: Sequence[str] = (),
    out: str = "running_sum",
    inclusive: bool = True,
    bucket: int | None = None,
    span: int | None = None,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows at (or strictly before) each row's position."""
    if span is None:
        span = key_span(df, order)
    if bucket is None:
        bucket = _choose_bucket(df, by, span)
    if by and span < bucket:
        v = value if isinstance(value, Column) else F.col(value)
        return df.withColumn(out, F.coalesce(F.sum(v).over(_group_window(by, order, inclusive)), F.lit(0)))
    vcol = "__scan_v"
    d = _with_group(df, by).withColumn(vcol, value if isinstance(value, Column) else F.col(value))
    res = _sum(d, vcol, order, out, inclusive, bucket, span, 0)
    return res.drop(_GROUP, vcol)


def _sum(df, value, order, out, inclusive, bucket, span, level):
    b = f"__sum_b{level}"
    loc = f"__sum_l{level}"
    tot = f"__sum_t{level}"
    carry = f"__sum_c{level}"
    d = df.withColumn(b, _bucket_col(order, bucket))
    w = Window.partitionBy(_GROUP, b).orderBy(order)
    frame = w.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    d = d.withColumn(loc, F.coalesce(F.sum(value).over(frame), F.lit(0)))
    summary = d.groupBy(_GROUP, b).agg(F.sum(value).alias(tot))
    nspan = span // bucket
    if nspan <= DIRECT_SPAN:
        wc = Window.partitionBy(_GROUP).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
        carried = summary.select(_GROUP, b, F.sum(tot).over(wc).alias(carry))
    else:
        carried = _sum(summary, tot, b, carry, False, bucket, nspan, level + 1).select(_GROUP, b, carry)
    joined = d.join(carried, on=[_GROUP, b], how="left")
    return joined.withColumn(out, F.col(loc) + F.coalesce(F.col(carry), F.lit(0))).drop(b, loc, carry)


def number_rows(
    df: DataFrame,
    order: str,
    by: Sequence[str] = (),
    out: str = "row_index",
    bucket: int | None = None,
    span: int | None = None,
    places: DataFrame | None = None,
) -> DataFrame:
    """Add ``out``: a dense 0-based position by ``order`` (integral, unique per group).

    Without groups, rows stay where they are and count the positions taken before theirs, as long as ``_taken`` can list them.
    ``places`` may give the same values of ``order`` from less work than all of ``df``.
    """
    if not by and bucket is None:
        span = key_span(df, order) if span is None else span
        taken = _taken(df if places is None else places, order) if span >> 12 <= MOST_BLOCKS else None
        if taken is not None:
            at = cell(order).cast("long")
            word = F.shiftright(at, 6).bitwiseAND(F.lit(63)).cast("int")
            lower = F.bitwise_not(F.call_function("shiftleft", F.lit(-1).cast("long"), at.bitwiseAND(F.lit(63)).cast("int")))
            inside = F.get("__ranks", word) + F.bit_count(F.get("__bits", word).bitwiseAND(lower))
            d = df.join(F.broadcast(taken), F.shiftright(at, 12) == F.col("__block"))
            return d.withColumn(out, (F.col("__earlier") + inside).cast("long")).drop("__block", "__bits", "__ranks", "__earlier")
    d = running_sum(df, F.lit(1).cast("long"), order, by, out=out, inclusive=False, bucket=bucket, span=span)
    return d.withColumn(out, F.col(out).cast("long"))


def last_marked(df: DataFrame, mark: Column, order: str, out: str) -> DataFrame | None:
    """Add ``out``: the ``order`` of the nearest row at or above each row for which ``mark`` is true, or null.

    Rows stay where they are and look it up among the marked positions, as in ``number_rows``. None if ``_taken`` can't list those.
    """
    low, high = df.agg(F.min(order), F.max(order)).first()
    if low is None or (int(high) - int(low)) >> 12 > MOST_BLOCKS:
        return None
    marked = _taken(df.where(mark), order)
    if marked is None:
        return None
    blocks = df.sparkSession.range(int(low) >> 12, (int(high) >> 12) + 1).withColumnRenamed("id", "__block")
    blocks = blocks.join(F.broadcast(marked), "__block", "left")
    # The last marked position of each word of bits, and the last one before the block.
    ends = F.transform("__bits", lambda b, i: F.when(b != 0, F.col("__block") * 4096 + i * 64 + _highest_bit(b)))
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)  # at most MOST_BLOCKS rows
    blocks = blocks.select("__block", "__bits", ends.alias("__ends"))
    blocks = blocks.select("*", F.last(F.array_max("__ends"), ignorenulls=True).over(earlier).alias("__carry"))
    above = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.coalesce(F.array_max(F.slice("__ends", 1, i)), F.col("__carry")))
    at = cell(order).cast("long")
    word = F.shiftright(at, 6).bitwiseAND(F.lit(63)).cast("int")
    place = at.bitwiseAND(F.lit(63))
    upto = F.bitwise_not(F.call_function("shiftleft", F.lit(-2).cast("long"), place.cast("int")))
    own = F.get("__bits", word).bitwiseAND(upto)
    d = df.join(F.broadcast(blocks.select("__block", "__bits", above.alias("__above"))), F.shiftright(at, 12) == F.col("__block"), "left")
    found = F.when(own != 0, at - place + _highest_bit(own)).otherwise(F.get("__above", word))
    return d.withColumn(out, found).drop("__block", "__bits", "__above")


def _highest_bit(bits: Column) -> Column:
    return F.length(F.bin(bits)) - 1


def _taken(df: DataFrame, order: str) -> DataFrame | None:
    """The values of ``order`` as bits, 4,096 to a row, with the number of those before; None if any is null or recurs."""
    at = cell(order).cast("long")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), at.bitwiseAND(F.lit(63)).cast("int"))
    words = df.groupBy(F.shiftright(at, 6).alias("word")).agg(F.bit_or(bit).alias("bits"), F.count("*").alias("n"))
    found = F.map_from_entries(F.collect_list(F.struct(F.coalesce(F.col("word").bitwiseAND(F.lit(63)).cast("int"), F.lit(0)).alias("place"), "bits")))
    blocks = words.groupBy(F.shiftright("word", 6).alias("__block")).agg(found.alias("found"), F.sum("n").alias("n"))
    bits = F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.coalesce(F.try_element_at("found", i), F.lit(0).cast("long")))
    blocks = blocks.select("__block", "n", bits.alias("__bits"))
    total = F.lit(0).cast("long")
    ranks = F.transform(
        F.sequence(F.lit(0), F.lit(64)), lambda i: F.aggregate(F.slice("__bits", 1, i), total, lambda sum_, b: sum_ + F.bit_count(b))
    )
    blocks = pin(blocks.select("*", ranks.alias("__ranks")))
    if not blocks.where(F.col("__block").isNull() | (F.col("n") != F.get("__ranks", F.lit(64)))).isEmpty():
        return None
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)  # at most MOST_BLOCKS rows
    return blocks.select("__block", "__bits", "__ranks", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("__earlier"))
