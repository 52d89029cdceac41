"""Differences between two versions of a table, cell by cell."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.text import nonblank_or_null


def changed_cells(before: DataFrame, after: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """One row per cell that differs: ``key``, column_name, old_value and new_value (null if blanked).

    Rows are matched by ``key``, unique in both tables; order doesn't matter. Text is compared exactly, but
    null and '' are both blank. The filled cells of a row that one table lacks all count as changed.
    """
    old = before.select(F.col(key).alias("k"), *[F.col(f"`{c}`").alias(f"old{i}") for i, c in enumerate(columns)])
    new = after.select(F.col(key).alias("k"), *[F.col(f"`{c}`").alias(f"new{i}") for i, c in enumerate(columns)])
    cells = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"old{i}").alias("old_value"),
                nonblank_or_null(F.col(f"new{i}")).alias("new_value"),
            )
            for i, c in enumerate(columns)
        ]
    )
    changed = F.filter(cells, lambda c: ~nonblank_or_null(c["old_value"]).eqNullSafe(c["new_value"]))
    return old.join(new, "k", "full").select(F.col("k").alias(key), F.inline(changed))


def apply_changes(df: DataFrame, changes: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """``df`` with each new_value of ``changes`` put into its cell; '' counts as null."""
    per_row = changes.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("column_name", "new_value"))).alias("__new"))
    joined = df.join(per_row, key, "left")
    names = F.coalesce(F.map_keys("__new"), F.array().cast("array<string>"))
    cells = {c: F.when(F.array_contains(names, c), F.col("__new")[c]).otherwise(nonblank_or_null(F.col(f"`{c}`"))) for c in columns}
    return joined.select(*[cells.get(c, F.col(f"`{c}`")).alias(c) for c in df.columns])
