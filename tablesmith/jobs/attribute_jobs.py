"""Queries over the long attribute sheet: one row per shop attribute, pivoted per shop."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablesmith.jobs.common import table
from tablesmith.operators import reshape, rows


#: More attribute names than this point to a broken sheet.
MAX_ATTRIBUTE_KEYS = 10_000


def _checked(sheet: DataFrame) -> DataFrame:
    """The sheet; raises if it has more than MAX_ATTRIBUTE_KEYS distinct attribute names."""
    reshape.discover_keys(sheet, "attr_key", "line_id", limit=MAX_ATTRIBUTE_KEYS)
    return sheet


def _sheet(spark: SparkSession, folder: str) -> DataFrame:
    return _checked(table(spark, folder, "attribute_rows"))


def columnize_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """One row per shop, one cell per attribute key; the last value of a key wins."""
    d = reshape.columnize_maps(_sheet(spark, folder), "attr_key", "attr_value", "line_id", ["entity"])
    return d.select("row_index", "entity", "cells")


def columnize_attributes_with_notes(spark: SparkSession, folder: str) -> DataFrame:
    """As columnize_attributes, with each key's notes joined by ';' in sheet order."""
    d = reshape.columnize_maps(_sheet(spark, folder), "attr_key", "attr_value", "line_id", ["entity"], note="attr_note")
    return d.select("row_index", "entity", "cells", "notes")


def fill_entity_then_columnize(spark: SparkSession, folder: str) -> DataFrame:
    """Fill blank shop names down the sheet, then pivot one row per shop."""
    d = rows.fill_down(_sheet(spark, folder), "entity", "line_id")
    d = reshape.columnize_maps(d, "attr_key", "attr_value", "line_id", ["entity"])
    return d.select("row_index", "entity", "cells")


def table_from_sheet(sheet: DataFrame, key: str, value: str, order: str, columns: Sequence[str]) -> DataFrame:
    """A sheet that has only keys and values, in ``order``, as the table that it was made from.

    A new row starts wherever the sheet's first key recurs. Returns row_index and ``columns``; a column
    that no key names is null.
    """
    table_ = reshape.columnize(sheet.select(order, key, value), key, value, order, keys=columns)
    return table_.select("row_index", *columns)
