"""Profiles that size a run before it starts: distinct counts and heavy hitters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct(df: DataFrame, columns: Sequence[str], rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null values per column: (column_name, approx_distinct).

    HyperLogLog++ sketches with relative standard deviation ``rsd``, all columns in one
    pass; each task keeps a fixed-size sketch per column, whatever the data size.
    """
    wide = df.agg(*[F.approx_count_distinct(F.col(c), rsd).alias(f"c{i}") for i, c in enumerate(columns)])
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").cast("double").alias("approx_distinct")) for i, c in enumerate(columns)]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def heavy_hitters(df: DataFrame, column: str, share: float = 0.015, name: str | None = None) -> DataFrame:
    """Values holding at least ``share`` of all rows: (value, est_rows, share).

    Counts come from a partial aggregate per value (map-side combine keeps a hot value
    to one row per task before the shuffle); the table's row count is a scalar subquery.
    """
    name = name or column
    total = df.agg(F.count(F.lit(1)).cast("double")).scalar()
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).cast("double").alias("est_rows"))
    counts = counts.withColumn("share", F.col("est_rows") / total)
    return counts.filter(F.col("share") >= share).select(F.col(column).alias(name), "est_rows", "share")
