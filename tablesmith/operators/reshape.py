"""Reshaping: key/value columnize, columns to rows, rows to columns, split and merge rows.

Pivots aggregate partially on (group, key) before any shuffle, so a hot group costs
no more than its number of distinct keys. Row-multiplying steps number their output
with a bucketed running count, so positions stay dense and partition-independent.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.functions.text import blank, cell
from tablesmith.operators.columns import ColumnError, data_columns, literal_pattern, require
from tablesmith.plans.scan import key_span, number_rows, running_sum

#: Up to so many keys, each is an aggregate of its own, and a pivot shuffles one row per group.
FEW_KEYS = 64


def discover_keys(df: DataFrame, key: str, order: str, limit: int | None = None, by: Sequence[str] = ()) -> list[str]:
    """Distinct non-blank keys in order of first appearance (by group of ``by``); raises above ``limit``, if given.

    A partial aggregate gives one row per key. Each key becomes a column, so the driver must
    know them all; with a limit, at most ``limit + 1`` reach it.
    """
    place = F.struct(*[cell(b).alias(f"b{i}") for i, b in enumerate(by)], order)
    firsts = df.filter(~blank(cell(key))).groupBy(cell(key).alias("__key")).agg(F.min(place).alias("__first"))
    firsts = firsts.orderBy("__first")
    rows = (firsts if limit is None else firsts.limit(limit + 1)).collect()
    if limit is not None and len(rows) > limit:
        raise ColumnError(f"more than {limit} distinct keys in {key!r}")
    return [r["__key"] for r in rows]


def key_cells(df: DataFrame, key: str, value: str, order: str, group: Sequence[str], note: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """What each row group knows of each key, from which pivots are made: by0.., group, key, first, last and notes.

    ``group`` is a struct of the group's columns, ``key`` null for blank keys, ``first`` the first position,
    ``last`` the last position and its value, ``notes`` the positions and texts of non-null notes.
    """
    own = df.select(
        *[cell(b).alias(f"by{i}") for i, b in enumerate(by)],
        F.struct(F.lit(0).alias("any"), *[cell(g).alias(f"g{i}") for i, g in enumerate(group)]).alias("group"),
        F.when(~blank(cell(key)), cell(key)).alias("key"),
        cell(value).alias("value"),
        cell(order).alias("at"),
        (cell(note) if note else F.lit(None).cast("string")).alias("note"),
    )
    noted = F.when(F.col("key").isNotNull() & F.col("note").isNotNull(), F.struct("at", "note"))
    return own.groupBy(*[f"by{i}" for i in range(len(by))], "group", "key").agg(
        F.min("at").alias("first"),
        F.max(F.when(F.col("key").isNotNull(), F.struct("at", "value"))).alias("last"),
        F.collect_list(noted).alias("notes"),
    )


def merge_key_cells(parts: DataFrame, by: int = 0) -> DataFrame:
    """Of ``key_cells`` made inside groups, those over larger groups: only the first ``by`` of the by columns remain."""
    return parts.groupBy(*[f"by{i}" for i in range(by)], "group", "key").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.flatten(F.collect_list("notes")).alias("notes")
    )


def pivot_key_cells(parts: DataFrame, by: int = 0) -> DataFrame:
    """One row per row group from its ``key_cells``: by0.., group, first, and the maps cells and notes."""
    present = F.col("key").isNotNull() & F.col("last.value").isNotNull()
    joined = F.array_join(F.transform(F.array_sort("notes"), lambda n: n["note"]), ";")
    return parts.groupBy(*[f"by{i}" for i in range(by)], "group").agg(
        F.min("first").alias("first"),
        F.map_from_entries(F.collect_list(F.when(present, F.struct("key", "last.value")))).alias("cells"),
        F.map_from_entries(F.collect_list(F.when(F.size("notes") > 0, F.struct(F.col("key"), joined.alias("note"))))).alias("notes"),
    )


def columnize_maps(
    df: DataFrame,
    key: str,
    value: str,
    order: str,
    group: Sequence[str],
    note: str | None = None,
    out: str = "row_index",
    by: Sequence[str] = (),
) -> DataFrame:
    """Pivot key/value rows into one row per group, cells held as maps.

    Groups are equal values of ``group`` (nulls equal). Each group takes its first
    row's position; ``out`` numbers groups densely in that order. ``cells`` maps each
    non-blank key to the value of the group's last row with that key (null cells are
    left out); ``notes`` maps each key to the group's non-null notes for it, joined by
    ';' in row order. With ``by``, each group of those columns is pivoted and numbered on its own.
    """
    parts = key_cells(df, key, value, order, group, note, by)
    places = [f"by{i}" for i in range(len(by))]
    # The span of all positions and the first of each group are at hand without the pivot.
    firsts = None if by else df.groupBy(*[cell(g).alias(f"g{i}") for i, g in enumerate(group)]).agg(F.min(cell(order)).alias("first"))
    res = number_rows(pivot_key_cells(parts, len(by)), "first", by=places, out="__place", span=key_span(df, order), places=firsts)
    return res.select(
        F.col("__place").alias(out),
        *[F.col(p).alias(b) for p, b in zip(places, by, strict=True)],
        *[F.col("group")[f"g{i}"].alias(g) for i, g in enumerate(group)],
        "cells",
        *(["notes"] if note else []),
    )


def _stretches(df: DataFrame, key: str, order: str, by: Sequence[str]) -> DataFrame:
    """Rows with a key, and ``__stretch``: how many rows above have the first key of all, this one included, less one."""
    keyed = df.filter(~blank(cell(key)))
    places = F.struct(F.lit(0).alias("any"), *[cell(b).alias(f"b{i}") for i, b in enumerate(by)])
    heads = keyed.groupBy(places.alias("__by")).agg(F.min_by(cell(key), cell(order)).alias("__head"))
    marked = keyed.withColumn("__by", places).join(heads, "__by").drop("__by")
    marked = marked.withColumn("__stretch", (cell(key) == F.col("__head")).cast("long")).drop("__head")
    marked = running_sum(marked, "__stretch", order, by=by, out="__heads", span=key_span(df, order))
    return marked.withColumn("__stretch", F.col("__heads") - 1).drop("__heads")


def _few_cells(
    df: DataFrame, key: str, value: str, order: str, group: Sequence[str], keys: Sequence[str], note: str | None, by: Sequence[str]
) -> DataFrame:
    """One row per row group: by0.., g0.., first, the cells k0.. of ``keys`` and their notes n0.., as in columnize_maps."""
    own = df.select(
        *[cell(b).alias(f"by{i}") for i, b in enumerate(by)],
        *[cell(g).alias(f"g{i}") for i, g in enumerate(group)],
        F.when(~blank(cell(key)), cell(key)).alias("key"),
        cell(value).alias("value"),
        cell(order).alias("at"),
        (cell(note) if note else F.lit(None).cast("string")).alias("note"),
    )
    found = [F.max(F.when(F.col("key") == k, F.struct("at", "value")))["value"].alias(f"k{i}") for i, k in enumerate(keys)]
    for i, k in enumerate(keys if note else []):
        notes = F.array_sort(F.collect_list(F.when((F.col("key") == k) & F.col("note").isNotNull(), F.struct("at", "note"))))
        found.append(F.when(F.size(notes) > 0, F.array_join(F.transform(notes, lambda n: n["note"]), ";")).alias(f"n{i}"))
    places = [f"by{i}" for i in range(len(by))] + [f"g{i}" for i in range(len(group))]
    return own.groupBy(*places).agg(F.min("at").alias("first"), *found)


def columnize(
    df: DataFrame,
    key: str,
    value: str,
    order: str,
    note: str | None = None,
    group: Sequence[str] | None = None,
    keys: Sequence[str] | None = None,
    out: str = "row_index",
    reserved: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Pivot with one real column per key (first appearance order), then note columns
    ``'<note> : <key>'``. ``group`` defaults to all other data columns. Keys are found
    over the whole table unless given. With ``by``, each group of those columns is pivoted on its own.

    A table without other columns starts a new row at each place where its first key recurs.
    Key columns may differ only in case or hold dots: build further steps inside ``session.exact_names``.
    """
    cols = data_columns(df, [*reserved, *by, order])
    require(df, [key, value] + ([note] if note else []), [*reserved, *by, order])
    if group is None:
        group = [c for c in cols if c not in (key, value, note)]
    if keys is None:
        keys = discover_keys(df, key, order, by=by)
    clash = [k for k in keys if k in group]
    if clash:
        raise ColumnError(f"key columns clash with {clash}")
    sheet = not group
    if sheet:
        df, group = _stretches(df, key, order, by), ["__stretch"]
    if len(keys) <= FEW_KEYS:
        m = _few_cells(df, key, value, order, group, keys, note, by)
        places = [f"by{i}" for i in range(len(by))]
        # The stretches of a sheet are numbered already.
        m = m.withColumn("__place", F.col("g0")) if sheet else number_rows(m, "first", by=places, out="__place", span=key_span(df, order))
        return m.select(
            F.col("__place").alias(out),
            *[F.col(p).alias(b) for p, b in zip(places, by, strict=True)],
            *([] if sheet else [F.col(f"g{i}").alias(g) for i, g in enumerate(group)]),
            *[F.col(f"k{i}").alias(k) for i, k in enumerate(keys)],
            *([F.col(f"n{i}").alias(f"{note} : {k}") for i, k in enumerate(keys)] if note else []),
        )
    m = columnize_maps(df, key, value, order, group, note=note, out=out, by=by)
    key_cols = [F.col("cells")[k].alias(k) for k in keys]
    note_cols = [F.col("notes")[k].alias(f"{note} : {k}") for k in keys] if note else []
    return m.select(out, *[cell(b) for b in by], *([] if sheet else [cell(g) for g in group]), *key_cols, *note_cols)


def columns_to_rows(
    df: DataFrame,
    start: str,
    count: int,
    key: str,
    value: str,
    order: str,
    ignore_blanks: bool = True,
    fill_down: bool = False,
    keep_empty_rows: bool = True,
    out: str = "row_index",
    source: str | None = None,
    reserved: Sequence[str] = (),
    by: Sequence[str] = (),
    dense: bool = False,
) -> DataFrame:
    """Fold ``count`` adjacent columns from ``start`` into ``key``/``value`` rows.

    Key and value take the folded columns' place. Each source row gives one row per
    kept cell in column order (null cells are skipped with ``ignore_blanks``); a row
    with none kept gives one row with null key and value unless ``keep_empty_rows`` is
    false. Without ``fill_down`` only the first produced row keeps the other columns.
    ``out`` is the new dense position, restarting in each group of ``by``; ``source`` optionally keeps the
    source ``order``. ``dense`` says that ``order`` counts the rows from 0; if blanks are kept too, the new positions follow
    from it row by row.
    """
    reserved = [*reserved, *[b for b in by if b not in reserved]]
    cols = data_columns(df, [*reserved, order])
    if start not in cols:
        raise ColumnError(f"unknown column {start!r}")
    i0 = cols.index(start)
    folded = cols[i0 : i0 + count]
    if len(folded) < count:
        raise ColumnError(f"only {len(folded)} columns from {start!r}")
    others = [c for c in cols if c not in folded]
    for n in (key, value):
        if n in others:
            raise ColumnError(f"column {n!r} already exists")
    cells = F.array(*[F.struct(F.lit(c).alias("k"), cell(c).cast("string").alias("v")) for c in folded])
    if ignore_blanks:
        cells = F.filter(cells, lambda s: s["v"].isNotNull())
    empty = F.array(F.struct(F.lit(None).cast("string").alias("k"), F.lit(None).cast("string").alias("v")))
    if keep_empty_rows:
        cells = F.when(F.size(cells) > 0, cells).otherwise(empty)
    d = df.withColumn("__cells", cells).withColumn("__n", F.size("__cells").cast("long"))
    if dense and folded and not ignore_blanks:
        d = d.withColumn("__before", F.col(order) * len(folded))
    else:
        d = running_sum(d, "__n", order, by=by, out="__before", inclusive=False)
    d = d.select("*", F.posexplode("__cells").alias("__i", "__c"))
    d = d.withColumn(out, (F.col("__before") + F.col("__i")).cast("long"))
    keep = F.lit(True) if fill_down else (F.col("__i") == 0)
    new_cols = []
    for c in cols[:i0] + [key, value] + cols[i0 + count :]:
        if c == key:
            new_cols.append(F.col("__c.k").alias(key))
        elif c == value:
            new_cols.append(F.col("__c.v").alias(value))
        else:
            new_cols.append(F.when(keep, cell(c)).alias(c))
    extra = [F.col(order).alias(source)] if source else []
    return d.select(F.col(out), *extra, *[cell(r) for r in reserved if r in df.columns and r != order], *new_cols)


def rows_to_columns(
    df: DataFrame,
    column: str,
    n: int,
    index: str,
    name_format: str = "{column} {i}",
    reserved: Sequence[str] = (),
    by: Sequence[str] = (),
) -> DataFrame:
    """Spread every ``n`` consecutive cells of ``column`` across ``n`` new columns.

    ``index`` is a dense position. Blocks are positions [k*n, k*n + n). The block's
    first row gets the block's cells (a short last block pads with null); its other
    rows get nulls and are dropped if their remaining cells are all null. A block is
    gathered by a window partitioned on the block number, so it holds ``n`` rows. With ``by``,
    positions and blocks are those inside each group of these columns.
    """
    reserved = [*reserved, *[b for b in by if b not in reserved]]
    cols = data_columns(df, [*reserved, index])
    if column not in cols:
        raise ColumnError(f"unknown column {column!r}")
    names = [name_format.format(column=column, i=i) for i in range(1, n + 1)]
    block = F.floor(F.col(index) / F.lit(n))
    w = Window.partitionBy(*[cell(b) for b in by], block)
    d = df.withColumn("__cells", F.collect_list(F.struct((F.col(index) % n).alias("k"), cell(column).alias("v"))).over(w))
    first = (F.col(index) % n) == 0
    d = d.withColumn("__cells", F.array_sort("__cells"))
    new = {nm: F.when(first, F.get(F.col("__cells"), i)["v"]) for i, nm in enumerate(names)}
    rest = [c for c in cols if c != column]
    keep = first | reduce(or_, [cell(c).isNotNull() for c in rest]) if rest else first
    at = cols.index(column)
    order = cols[:at] + names + cols[at + 1 :]
    d = d.filter(keep)
    return d.select(*[cell(r) for r in [*reserved, index] if r in df.columns], *[new.get(c, cell(c)).alias(c) for c in order])


def split_to_rows(
    df: DataFrame,
    column: str,
    separator: str,
    order: str,
    piece: str = "piece_no",
    regex: bool = False,
    reserved: Sequence[str] = (),
) -> DataFrame:
    """One row per non-empty piece of ``column``; other columns only on the first piece.

    A null cell, or one with no non-empty piece, gives one row with null. ``piece``
    numbers the pieces of each source row from 0.
    """
    cols = data_columns(df, [*reserved, order])
    if column not in cols:
        raise ColumnError(f"unknown column {column!r}")
    pattern = separator if regex else literal_pattern(separator)
    pieces = F.filter(F.split(F.col(column), pattern), lambda p: p != F.lit(""))
    pieces = F.when(F.size(pieces) > 0, pieces).otherwise(F.array(F.lit(None).cast("string")))
    d = df.select("*", F.posexplode(F.coalesce(pieces, F.array(F.lit(None).cast("string")))).alias("__i", "__p"))
    first = F.col("__i") == 0
    out_cols = [F.col("__p").alias(c) if c == column else F.when(first, F.col(c)).alias(c) for c in cols]
    keep = [F.col(r) for r in [*reserved, order] if r in df.columns]
    return d.select(*keep, F.col("__i").cast("int").alias(piece), *out_cols)


def merge_rows(
    df: DataFrame,
    column: str,
    separator: str,
    record: str,
    order: str,
    reserved: Sequence[str] = (),
) -> DataFrame:
    """Join a record's non-blank cells of ``column`` into its first row, in row order.

    The record's other rows get null there; rows whose data cells are then all blank are
    dropped. Per-record text is a partial aggregate joined back on the record id.
    """
    cols = data_columns(df, [*reserved, order, record])
    if column not in cols:
        raise ColumnError(f"unknown column {column!r}")
    parts = df.filter(~blank(F.col(column))).groupBy(record).agg(
        F.array_sort(F.collect_list(F.struct(F.col(order), F.col(column)))).alias("__parts")
    )
    merged = parts.select(record, F.array_join(F.transform("__parts", lambda s: s[column]), separator).alias("__merged"))
    firsts = df.groupBy(record).agg(F.min(order).alias("__first"))
    d = df.join(firsts, record).join(merged, record, "left")
    is_first = F.col(order) == F.col("__first")
    d = d.withColumn(column, F.when(is_first, F.col("__merged")))
    filled = reduce(or_, [~blank(F.col(f"`{c}`")) for c in cols])
    return d.filter(filled).drop("__first", "__merged")
