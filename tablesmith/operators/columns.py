"""Column operators: add, remove, move, reorder, rename, split and type guessing.

Positions count data columns only. ``reserved`` names bookkeeping columns (row order,
line ids) that stay in front and are never counted, moved or split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.text import DECIMAL_TEXT, INTEGER_TEXT, blank, cell

Expr = Column | Callable[[Column], Column]


class ColumnError(ValueError):
    """A step names a column that is missing, clashes with one, or an index out of range."""


def data_columns(df: DataFrame, reserved: Sequence[str] = ()) -> list[str]:
    return [c for c in df.columns if c not in reserved]


def require(df: DataFrame, names: Sequence[str], reserved: Sequence[str] = ()) -> None:
    """Raise ColumnError unless ``df`` has all of ``names`` as data columns."""
    cols = data_columns(df, reserved)
    missing = [n for n in names if n not in cols]
    if missing:
        raise ColumnError(f"unknown column(s): {missing}; table has {cols}")


def _arrange(df: DataFrame, order: Sequence[str], reserved: Sequence[str], exprs: dict | None = None) -> DataFrame:
    exprs = exprs or {}
    names = [*[c for c in reserved if c in df.columns], *order]
    if not exprs:
        # By place, as pivoted columns may hold dots or differ from others only in case.
        placed = df.toDF(*[f"c{i}" for i in range(len(df.columns))])
        return placed.select(*[f"c{df.columns.index(c)}" for c in names]).toDF(*names)
    return df.select(*[exprs.get(c, cell(c)).alias(c) for c in names])


def resolve(expr: Expr, base: Column) -> Column:
    """A step's expression as a Column: a Column as is, or a function of the base cell."""
    return expr(base) if callable(expr) and not isinstance(expr, Column) else expr


def add_column(
    df: DataFrame,
    name: str,
    base: str,
    expr: Expr,
    index: int,
    failed: Callable[[Column], Column] | None = None,
    on_error: str = "set-to-blank",
    where: Column | None = None,
    reserved: Sequence[str] = (),
) -> DataFrame:
    """Derive ``name`` from ``base`` and place it at final position ``index``.

    A cell is in error only where ``failed(base)`` is true; then it becomes null
    (set-to-blank) or the base value (keep-original). Unselected rows (``where``) get null.
    """
    require(df, [base], reserved)
    cols = data_columns(df, reserved)
    if name in cols or name in reserved:
        raise ColumnError(f"column {name!r} already exists")
    if not 0 <= index <= len(cols):
        raise ColumnError(f"insert index {index} outside 0..{len(cols)}")
    b = cell(base)
    new = resolve(expr, b)
    if failed is not None:
        fallback = b if on_error == "keep-original" else F.lit(None)
        new = F.when(failed(b), fallback).otherwise(new)
    if where is not None:
        new = F.when(F.coalesce(where, F.lit(False)), new)
    order = cols[:index] + [name] + cols[index:]
    return _arrange(df, order, reserved, {name: new.cast("string") if new is not None else F.lit(None)})


def remove_column(df: DataFrame, name: str, reserved: Sequence[str] = ()) -> DataFrame:
    """Drop ``name``; dropping a column the table lacks is an error."""
    require(df, [name], reserved)
    return _arrange(df, [c for c in data_columns(df, reserved) if c != name], reserved)


def move_column(df: DataFrame, name: str, index: int, reserved: Sequence[str] = ()) -> DataFrame:
    """Move ``name`` so that its final position is ``index``."""
    require(df, [name], reserved)
    cols = data_columns(df, reserved)
    if not 0 <= index < len(cols):
        raise ColumnError(f"move index {index} outside 0..{len(cols) - 1}")
    rest = [c for c in cols if c != name]
    return _arrange(df, rest[:index] + [name] + rest[index:], reserved)


def reorder_columns(df: DataFrame, names: Sequence[str], reserved: Sequence[str] = ()) -> DataFrame:
    """Keep the listed columns in the listed order; the others are dropped."""
    require(df, names, reserved)
    if len(set(names)) != len(names):
        raise ColumnError(f"column listed twice in {list(names)}")
    return _arrange(df, list(names), reserved)


def rename_column(df: DataFrame, old: str, new: str, reserved: Sequence[str] = ()) -> DataFrame:
    """Rename ``old`` to ``new`` in place."""
    require(df, [old], reserved)
    if new in df.columns:
        raise ColumnError(f"column {new!r} already exists")
    return df.withColumnRenamed(old, new)


def literal_pattern(sep: str) -> str:
    """A Java regex that matches ``sep`` literally."""
    return "".join("\\" + ch if not ch.isalnum() and ch != " " else ch for ch in sep)


def split_names(column: str, count: int, name_format: str = "{column} {i}") -> list[str]:
    return [name_format.format(column=column, i=i) for i in range(1, count + 1)]


def split_column(
    df: DataFrame,
    column: str,
    separator: str,
    regex: bool = False,
    max_columns: int = 0,
    remove_original: bool = True,
    guess: bool = False,
    name_format: str = "{column} {i}",
    reserved: Sequence[str] = (),
) -> DataFrame:
    """Split ``column`` on a literal or a regex into ``<column> 1 .. <column> k``.

    The new columns follow the source column. ``max_columns = 0`` takes the widest row
    of the whole table (one aggregate); with a cap the last column keeps the remainder.
    Empty and missing pieces are null.
    """
    require(df, [column], reserved)
    pattern = separator if regex else literal_pattern(separator)
    limit = max_columns if max_columns > 0 else -1
    pieces = F.split(cell(column), pattern, limit)
    if max_columns > 0:
        width = max_columns
    else:
        width = df.select(F.max(F.size(pieces))).first()[0] or 0
        width = max(int(width), 1)
    names = split_names(column, width, name_format)
    clash = [n for n in names if n in df.columns]
    if clash:
        raise ColumnError(f"split would overwrite {clash}")
    cols = data_columns(df, reserved)
    exprs = {}
    for i, n in enumerate(names):
        p = F.get(pieces, i)
        exprs[n] = F.when(p != F.lit(""), p)
    at = cols.index(column) + 1
    order = cols[:at] + names + cols[at:]
    if remove_original:
        order.remove(column)
    out = _arrange(df, order, reserved, exprs)
    return guess_types(out, names) if guess else out


def split_by_lengths(
    df: DataFrame,
    column: str,
    lengths: Sequence[int],
    remove_original: bool = True,
    guess: bool = False,
    name_format: str = "{column} {i}",
    reserved: Sequence[str] = (),
) -> DataFrame:
    """Cut fixed-width fields (in characters); text past the last width is discarded."""
    require(df, [column], reserved)
    names = split_names(column, len(lengths), name_format)
    cols = data_columns(df, reserved)
    exprs, start = {}, 1
    for n, ln in zip(names, lengths):
        p = F.substring(cell(column), start, ln)
        exprs[n] = F.when(p != F.lit(""), p)
        start += ln
    at = cols.index(column) + 1
    order = cols[:at] + names + cols[at:]
    if remove_original:
        order.remove(column)
    out = _arrange(df, order, reserved, exprs)
    return guess_types(out, names) if guess else out


def type_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column: column_name, non_blank, integer_cells, decimal_cells, guessed.

    All columns are measured in one aggregate pass.
    """
    aggs = []
    for i, c in enumerate(columns):
        v = cell(c)
        nb = ~blank(v)
        is_int = nb & v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNotNull()
        is_dec = nb & (is_int | v.rlike(DECIMAL_TEXT))
        aggs += [
            F.count_if(nb).alias(f"n{i}"),
            F.count_if(is_int).alias(f"i{i}"),
            F.count_if(is_dec).alias(f"d{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n{i}").alias("non_blank"),
            F.col(f"i{i}").alias("integer_cells"),
            F.col(f"d{i}").alias("decimal_cells"),
        )
        for i, c in enumerate(columns)
    ]
    long = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    guessed = (
        F.when(F.col("non_blank") == 0, "string")
        .when(F.col("integer_cells") == F.col("non_blank"), "long")
        .when(F.col("decimal_cells") == F.col("non_blank"), "double")
        .otherwise("string")
    )
    return long.withColumn("guessed", guessed)


def guess_types(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast each column to long or double when every non-blank cell reads as one."""
    kinds = {r["column_name"]: r["guessed"] for r in type_counts(df, columns).collect()}
    exprs = {}
    for c in columns:
        v = cell(c)
        if kinds[c] == "long":
            exprs[c] = F.when(~blank(v), v.try_cast("bigint"))
        elif kinds[c] == "double":
            exprs[c] = F.when(~blank(v), v.try_cast("double"))
    return df.select(*[exprs.get(c, cell(c)).alias(c) for c in df.columns])
