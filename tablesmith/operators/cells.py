"""Cell operators: rewrite a column, blank it out, and mass-edit listed values.

Every operator here is row-local: it adds no shuffle, and Catalyst fuses consecutive
steps into one projection inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.functions.text import blank, cell
from tablesmith.operators.columns import Expr, require, resolve
from tablesmith.session import pin


def transform_cells(
    df: DataFrame,
    column: str,
    expr: Expr,
    failed: Callable[[Column], Column] | None = None,
    on_error: str = "keep-original",
    where: Column | None = None,
    repeat: int = 0,
    reserved: Sequence[str] = (),
) -> DataFrame:
    """Rewrite ``column`` in place with ``expr`` (a Column or a function of the cell).

    ``failed(cell)`` marks cells whose conversion fails: they keep their value
    (keep-original) or become null (set-to-blank). A null result is not an error.
    ``repeat`` applies the expression up to that many more times while the value
    changes; it runs as one SQL ``aggregate`` so the plan does not grow with it.
    Rows outside ``where`` keep their value.
    """
    require(df, [column], reserved)
    old = cell(column)

    def once(v: Column) -> Column:
        new = resolve(expr, v)
        if failed is not None:
            fallback = v if on_error == "keep-original" else F.lit(None).cast("string")
            new = F.when(failed(v), fallback).otherwise(new)
        return new

    new = once(old)
    if repeat > 0:
        init = F.struct(new.alias("v"), (~new.eqNullSafe(old)).alias("go"))

        def step(acc, _):
            nxt = once(acc["v"])
            changed = acc["go"] & ~nxt.eqNullSafe(acc["v"])
            return F.struct(F.when(changed, nxt).otherwise(acc["v"]).alias("v"), changed.alias("go"))

        new = F.aggregate(F.sequence(F.lit(1), F.lit(repeat)), init, step)["v"]
    if where is not None:
        new = F.when(F.coalesce(where, F.lit(False)), new).otherwise(old)
    return df.withColumn(column, new)


def blank_out(df: DataFrame, column: str, where: Column | None = None, reserved: Sequence[str] = ()) -> DataFrame:
    """Set every cell of ``column`` (or of the rows in ``where``) to null."""
    require(df, [column], reserved)
    dtype = df.schema[column].dataType
    new = F.lit(None).cast(dtype)
    if where is not None:
        new = F.when(F.coalesce(where, F.lit(False)), new).otherwise(cell(column))
    return df.withColumn(column, new)


def mass_edit(
    df: DataFrame,
    column: str,
    edits: Sequence[dict],
    where: Column | None = None,
    failed: Callable[[Column], Column] | None = None,
    reserved: Sequence[str] = (),
    expr: Expr | None = None,
) -> DataFrame:
    """Replace listed values with targets, matching the value before the step exactly.

    Each edit is ``{"from": [values], "fromBlank": bool, "fromError": bool, "to": text or None}``.
    Edits do not chain; when two edits list the same value the later one wins. A blank edit
    matches null and '', an error edit the cells that ``failed`` marks. With ``expr``, a Column or a function
    of the cell, its result is matched instead of the cell; cells that match nothing stay as they are.
    For a long edit list held as a table, use ``edit_with_rules``.
    """
    require(df, [column], reserved)
    c = cell(column)
    result = c
    read = c if expr is None else resolve(expr, c)
    # later edits win: build the CASE so that later edits are tested first
    for e in reversed(list(edits)):
        to = F.lit(e.get("to")).cast("string")
        hit = F.lit(False)
        values = [v for v in e.get("from", []) if v is not None]
        if values:
            hit = hit | F.coalesce(read.isin(values), F.lit(False))
        if e.get("fromBlank"):
            hit = hit | blank(read)
        if e.get("fromError") and failed is not None:
            hit = hit | failed(c)
        result = F.when(hit, to).otherwise(result)
    if where is not None:
        result = F.when(F.coalesce(where, F.lit(False)), result).otherwise(c)
    return df.withColumn(column, result)


def effective_rules(rules: DataFrame) -> DataFrame:
    """One rule per (column_name, from_blank, from_value): the highest rule_id wins.

    Columns: column_name, from_blank, from_value (null for blank rules), to_value, rule_id.
    """
    r = rules.withColumn("from_value", F.when(~F.col("from_blank"), F.col("from_value")))
    return r.groupBy("column_name", "from_blank", "from_value").agg(
        F.max_by("to_value", "rule_id").alias("to_value"), F.max("rule_id").cast("long").alias("rule_id")
    )


def edit_with_rules(df: DataFrame, rules: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Apply an edit-rule table to ``columns`` in one pass; edits never chain.

    A blank cell (null or '') takes its column's blank rule when there is one; otherwise
    a cell equal to a rule's from_value takes that rule's to_value. Rules naming other
    columns are ignored. Each column is one equi-join of the table with that column's
    lookup, keyed on (cell is null, cell text); the lookup holds at most one row per
    rule, so Spark broadcasts it under its size threshold and shuffles beyond it.
    """
    eff = effective_rules(rules)
    # lookup rows: an exact rule keys (false, value); a blank rule keys both (true, '')
    # and (false, ''), and beats an exact rule for '' on the latter
    exact = eff.filter(~F.col("from_blank")).select(
        "column_name", F.lit(False).alias("k_null"), F.col("from_value").alias("k_text"), "to_value", F.lit(1).alias("prio")
    )
    blanks = eff.filter(F.col("from_blank"))
    blank_keys = blanks.select(
        "column_name", F.explode(F.array(F.lit(True), F.lit(False))).alias("k_null"), F.lit("").alias("k_text"), "to_value", F.lit(2).alias("prio")
    )
    lookup = exact.unionByName(blank_keys)
    w = Window.partitionBy("column_name", "k_null", "k_text").orderBy(F.col("prio").desc())
    # resolved once, then read by the join of every column
    lookup = pin(lookup.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") == 1).drop("__r", "prio"))
    out = df
    for c in columns:
        lk = lookup.filter(F.col("column_name") == c).select(
            F.struct(F.col("k_null"), F.col("k_text")).alias(f"__k_{c}"),
            F.col("to_value").alias(f"__to_{c}"),
            F.lit(True).alias(f"__hit_{c}"),
        )
        key = F.struct(F.col(c).isNull().alias("k_null"), F.coalesce(F.col(c), F.lit("")).alias("k_text"))
        out = out.withColumn(f"__key_{c}", key).join(lk, F.col(f"__key_{c}") == F.col(f"__k_{c}"), "left")
        out = out.withColumn(c, F.when(F.col(f"__hit_{c}"), F.col(f"__to_{c}")).otherwise(F.col(c)))
        out = out.drop(f"__key_{c}", f"__k_{c}", f"__to_{c}", f"__hit_{c}")
    return out
