"""Row-order operators: numbering, blank-down, fill-down, records, sorting, removal.

Order-dependent operators take the name of an integral order column that is unique
within each group (``by``). They run on the bucketed scans of ``tablesmith.plans.scan``,
so results do not depend on partitioning and no task holds a whole table or group.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.text import NUMBER_TEXT, blank, cell
from tablesmith.operators.columns import require
from tablesmith.plans.order import sorted_index
from tablesmith.plans.scan import fill_down as scan_fill_down
from tablesmith.plans.scan import last_marked, number_rows, running_sum
from tablesmith.session import pin


def with_row_index(df: DataFrame, order: str, out: str = "row_index", by: Sequence[str] = ()) -> DataFrame:
    """Dense 0-based position by ``order`` (restarting per group of ``by``)."""
    return number_rows(df, order, by=by, out=out)


def remove_rows(df: DataFrame, where: Column) -> DataFrame:
    """Drop the rows where ``where`` is true; null counts as false."""
    return df.filter(~F.coalesce(where, F.lit(False)))


def _selected(where: Column | None) -> Column:
    return F.lit(True) if where is None else F.coalesce(where, F.lit(False))


def blank_down(df: DataFrame, column: str, order: str, by: Sequence[str] = (), where: Column | None = None) -> DataFrame:
    """Null a cell equal to the original cell directly above it (within its group).

    A null above never matches, so a null ends a run. With ``where``, only the rows for which it is
    true are changed or compared: the cell above is that of the nearest such row.
    """
    require(df, [column])
    # A struct is never null, so the scan stops at the nearest selected row even if its cell is null.
    d = df.withColumn("__own", F.when(_selected(where), F.struct(cell(column).alias("v"))))
    d = scan_fill_down(d, "__own", order, by=by, out="__above", inclusive=False)
    same = F.coalesce(F.col("__own.v") == F.col("__above.v"), F.lit(False))
    return d.withColumn(column, F.when(~same, cell(column))).drop("__own", "__above")


def fill_down(df: DataFrame, column: str, order: str, by: Sequence[str] = (), where: Column | None = None) -> DataFrame:
    """Fill blank cells (null or '') with the nearest non-blank value above.

    Cells before the first value keep what they had; values carry across any number
    of blank rows, buckets and partitions. With ``where``, only the rows for which it is true are
    filled or looked at.
    """
    require(df, [column])
    d = df.withColumn("__open", _selected(where) & blank(cell(column)))
    d = d.withColumn("__v", F.when(_selected(where) & ~F.col("__open"), cell(column)))
    d = scan_fill_down(d, "__v", order, by=by, out="__filled")
    filled = F.when(F.col("__open"), F.coalesce(F.col("__filled"), cell(column))).otherwise(cell(column))
    return d.withColumn(column, filled).drop("__v", "__filled", "__open")


def with_record_id(
    df: DataFrame, key: str, index: str, out: str = "record_id", by: Sequence[str] = (), blank_is: str = "blank"
) -> DataFrame:
    """Record id per row: the ``index`` of the latest row at or above whose ``key`` is set.

    ``index`` is a dense position. A record starts at each row whose key is not blank
    (``blank_is='blank'``: null or '') or not null (``blank_is='null'``). Rows before the
    first start belong to record 0; with ``by`` they form the group's record -1, which
    sorts before the group's other records.
    """
    require(df, [key])
    k = cell(key)
    starts = k.isNotNull() if blank_is == "null" else ~blank(k)
    d = None if by else last_marked(df, starts, index, out)
    if d is None:
        d = df.withColumn("__start", F.when(starts, F.col(index)))
        d = scan_fill_down(d, "__start", index, by=by, out=out).drop("__start")
    lead = F.lit(-1 if by else 0).cast("long")
    return d.withColumn(out, F.coalesce(F.col(out), lead).cast("long"))


@dataclass
class Criterion:
    """One sort criterion.

    value_type 'string' or 'number'. Valid values rank 0; blanks rank
    ``blank_position`` and errors (cells that do not read as the type) ``error_position``.
    ``reverse`` flips only the values. ``empty_is_blank`` tells whether '' is a blank, like null, or a text.
    """

    column: str
    value_type: str = "string"
    reverse: bool = False
    case_sensitive: bool = False
    blank_position: int = 2
    error_position: int = 1
    empty_is_blank: bool = True

    @classmethod
    def from_json(cls, c: dict) -> "Criterion":
        return cls(
            column=c["column"],
            value_type=c.get("valueType", "string"),
            reverse=bool(c.get("reverse", False)),
            case_sensitive=bool(c.get("caseSensitive", False)),
            blank_position=int(c.get("blankPosition", 2)),
            error_position=int(c.get("errorPosition", 1)),
        )

    def key_and_rank(self) -> tuple[Column, Column]:
        v = cell(self.column)
        if self.value_type == "number":
            t = F.trim(v)
            ok = t.rlike(NUMBER_TEXT)
            # Doubles order numbers of any size; the decimal tells apart those they round together.
            key = F.when(ok, F.struct(t.try_cast("double").alias("near"), t.try_cast("decimal(38,9)").alias("exact")))
            rank = F.when(blank(v), self.blank_position).when(ok, 0).otherwise(self.error_position)
            return key, rank
        if self.value_type in ("date", "boolean"):
            value = F.trim(v).try_cast("timestamp" if self.value_type == "date" else "boolean")
            rank = F.when(blank(v), self.blank_position).when(value.isNotNull(), 0).otherwise(self.error_position)
            return value, rank
        if self.value_type not in ("string", "text"):
            raise ValueError(f"cannot sort by value type {self.value_type!r}")
        key = v if self.case_sensitive else F.lower(v)
        none = blank(v) if self.empty_is_blank else v.isNull()
        key = F.when(~none, key)
        rank = F.when(none, self.blank_position).otherwise(0)
        return key, rank


def sort_rows(
    df: DataFrame, criteria: Sequence[Criterion], order: str, out: str = "row_index", by: Sequence[str] = ()
) -> DataFrame:
    """Stable sort by ``criteria``; ``out`` is the new dense position (ties keep ``order``).

    With ``by``, rows are sorted inside each group and groups keep their order.
    """
    require(df, [c.column for c in criteria])
    keys = [cell(b).asc() for b in by]
    d = df
    for i, c in enumerate(criteria):
        key, rank = c.key_and_rank()
        d = d.withColumn(f"__rank{i}", rank).withColumn(f"__key{i}", key)
        keys += [F.col(f"__rank{i}").asc(), F.col(f"__key{i}").desc() if c.reverse else F.col(f"__key{i}").asc()]
    keys.append(F.col(order).asc())
    res = sorted_index(d, keys, out=out)
    return res.drop(*[f"__rank{i}" for i in range(len(criteria))], *[f"__key{i}" for i in range(len(criteria))])


def sort_records(
    df: DataFrame,
    criteria: Sequence[Criterion],
    record: str,
    order: str,
    out: str = "row_index",
    by: Sequence[str] = (),
    dense: bool = False,
) -> DataFrame:
    """Sort whole records: each record sorts by its smallest valid key (largest when
    reversed); records with no valid key take the best rank among their rows. Rows of a
    record stay together and in order; ties keep record order.

    With ``by``, records are sorted inside each group and groups keep their order. The
    per-record keys are a partial aggregate on the record id, joined back on it.

    ``dense`` says that ``order`` counts the rows from 0 and that ``record`` is the place of a record's first row, as
    ``with_record_id`` gives it without groups. Then only the records are sorted, and their rows move along with them.
    """
    require(df, [c.column for c in criteria])
    aggs = []
    d = df
    for i, c in enumerate(criteria):
        key, rank = c.key_and_rank()
        d = d.withColumn(f"__rank{i}", rank).withColumn(f"__key{i}", F.when(rank == 0, key))
        best = F.max(f"__key{i}") if c.reverse else F.min(f"__key{i}")
        has_value = F.max(F.when(F.col(f"__rank{i}") == 0, 1))
        aggs += [
            best.alias(f"__rk{i}"),
            F.when(has_value == 1, F.lit(0)).otherwise(F.min(F.when(F.col(f"__rank{i}") != 0, F.col(f"__rank{i}")))).alias(f"__rr{i}"),
        ]
    keys = [cell(b).asc() for b in by]
    for i, c in enumerate(criteria):
        keys += [F.col(f"__rr{i}").asc(), F.col(f"__rk{i}").desc() if c.reverse else F.col(f"__rk{i}").asc()]
    keys.append(F.col(record).asc())
    if dense and not by:
        records = sorted_index(d.groupBy(record).agg(*aggs, F.count("*").alias("__size")), keys, out="__rank")
        starts = running_sum(records, "__size", "__rank", out="__start", inclusive=False).select(record, "__start")
        moved = df.join(starts, record)
        # Written once, as later steps read the rows several times.
        return pin(moved.withColumn(out, F.col("__start") + F.col(order) - F.col(record)).drop("__start"))
    per_record = d.groupBy(*[cell(b) for b in by], record).agg(*aggs)
    d = df.join(per_record, [*by, record], "left")
    res = sorted_index(d, [*keys, F.col(order).asc()], out=out)
    return res.drop(*[f"__rk{i}" for i in range(len(criteria))], *[f"__rr{i}" for i in range(len(criteria))])
