"""Versions of register entries that come in several deliveries: finding entries, choosing among them, and their history.

An entry is the rows of one file from a row with a number (``Nr``) up to the next such row, so it spans
several rows that must be kept or replaced together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablesmith.operators import rows
from tablesmith.plans.scan import number_rows
from tablesmith.session import pin


def with_entries(records: DataFrame, number: str = "Nr") -> DataFrame:
    """Add ``entry``: the line_no at which the row's entry starts in its file, -1 for rows above the first number."""
    return rows.with_record_id(records, number, "line_no", out="entry", by=["file_name"], blank_is="null")


def entry_versions(entries: DataFrame, files: DataFrame, number: str = "Nr", keep: Sequence[str] = ()) -> DataFrame:
    """One row per entry: its number and ``version``, which orders the entries of one number from old to new.

    The ``keep`` columns of the entry's first row follow.

    A version is a later one if it reports on a later month (``period_start``), then if it landed
    later (``modified_at``), then by greater file name and line. Files that ``files`` lacks are the oldest.
    """
    months = files.groupBy("file_name").agg(F.max(F.struct("period_start", "modified_at")).alias("month"))
    heads = entries.where("entry = line_no").select(F.col(number).alias("number"), "file_name", "entry", *keep)
    dated = heads.join(months, "file_name", "left")
    # Nulls come first in structs, so files without a month are older than all others.
    version = F.struct(F.col("month.period_start"), F.col("month.modified_at"), "file_name", "entry")
    return dated.select("number", version.alias("version"), *keep)


def newest_entries(entries: DataFrame, files: DataFrame, number: str = "Nr") -> DataFrame:
    """The rows of the newest entry of each number, whole; other rows, and rows of no entry, are left out.

    Choosing needs one short row per entry, combined before it is shuffled, so a number that stands in
    every delivery costs no more than any other. The rows are then joined with the chosen entries.
    """
    newest = entry_versions(entries, files, number).groupBy("number").agg(F.max("version").alias("version"))
    chosen = newest.select("version.file_name", "version.entry")
    return entries.join(chosen, ["file_name", "entry"], "left_semi")


def entry_history(entries: DataFrame, files: DataFrame, columns: Sequence[str], number: str = "Nr") -> DataFrame:
    """What each number's entry said over the months: (number, valid_from, valid_to, row_no, other ``columns``).

    Of the entries that one month has for a number, only the newest counts. One that says the same as that of
    the month before prolongs its period; any other opens a new one, which lasts until the next opens (null:
    still valid). Months without the number end nothing. Files that ``files`` lacks form a month of their
    own, null, before all others. Rows of no entry are left out.

    Entries are compared by two 64-bit hashes over all their rows, combined before they are shuffled. So a
    number has one short row per month, however long its entries are.
    """
    placed = pin(number_rows(entries.where("entry >= 0"), "line_no", by=["file_name", "entry"], out="row_no"))
    # Hashes pass over nulls, so each null is also told apart by place.
    row = ["row_no", *columns, *[F.col(c).isNull() for c in columns]]
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), *row)) for seed in (1, 2)]
    said = placed.groupBy("file_name", "entry").agg(
        F.min("line_no").alias("line_no"),
        F.max(number).alias(number),
        F.struct(F.count("*").alias("n"), hashes[0].alias("a"), hashes[1].alias("b")).alias("content"),
    )
    dated = entry_versions(said, files, number, keep=["content"])
    monthly = dated.groupBy("number", F.col("version.period_start").alias("valid_from")).agg(
        F.max(F.struct("version", "content")).alias("newest")
    )
    months = Window.partitionBy("number").orderBy("valid_from")
    opened = monthly.withColumn("before", F.lag("newest.content").over(months)).where("before IS NULL OR before <> newest.content")
    periods = opened.select(
        "newest.version.file_name", "newest.version.entry", "number", "valid_from", F.lead("valid_from").over(months).alias("valid_to")
    )
    return placed.join(periods, ["file_name", "entry"]).select(
        F.col("number").alias(number), "valid_from", "valid_to", "row_no", *[c for c in columns if c != number]
    )
