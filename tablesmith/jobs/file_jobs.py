"""Jobs over the delivered register files: CSV lines in, cleaned ordered CSV out.

Each ``job_*`` function reads the raw lines of every delivered file, parses them into
records (bad headers rejected, malformed records quarantined), applies one recipe step
over the whole table, writes ordered CSV part files with one header under the session's
output folder, and returns the rows (or the written records) as a DataFrame.
"""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith import REGISTER_COLUMNS as COLS
from tablesmith.functions import text as T
from tablesmith.jobs.common import (
    job_output,
    job_table,
    parsed_register,
    register_lines,
    result_folder,
    table,
    write_records_job,
    write_rows_job,
)
from tablesmith.operators import cells, columns, reshape, rows
from tablesmith.plans import recipe
from tablesmith.plans.scan import number_rows
from tablesmith.plans.timing import pin_with_times
from tablesmith.session import pin
from tablesmith.sources import csv_lines
from tablesmith.sources.text_out import keyed_records, write_keyed_records

LOG = logging.getLogger(__name__)


def parse_register_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records of all files in file order, numbered densely from 0."""
    return parsed_register(spark, folder)


def validate_file_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Header verdict per delivered file, with the reason for a rejection."""
    return csv_lines.header_checks(register_lines(spark, folder))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed records of accepted files, also written as their own table."""
    q = csv_lines.quarantine(register_lines(spark, folder))
    output = job_output(spark, "quarantine")
    q.write.parquet(output)
    return spark.read.parquet(output)


def job_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and records read, accepted and rejected per file.

    The run's total seconds are logged, and the measured time of each split is written beside the report.
    """
    report, times, seconds = timed_run_report(spark, folder)
    LOG.info("run report: %.3f seconds in all", seconds)
    times.withColumn("total_seconds", F.lit(seconds)).write.json(job_output(spark, "job_run_report_times"))
    return report


def timed_run_report(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, float]:
    """The run report, computed once; the time of each split in which records were parsed; and the seconds in all."""
    t0 = time.time()
    lines = register_lines(spark, folder)
    fates, times = pin_with_times(csv_lines.record_fates(lines))
    report = pin(csv_lines.run_counts(lines, fates))
    return report, times, time.time() - t0


def job_blank_down_comune(spark: SparkSession, folder: str) -> DataFrame:
    """Blank each Comune equal to the Comune directly above, across all files."""
    d = rows.blank_down(job_table(spark, folder, "job_blank_down_comune"), "Comune", "row_index")
    return write_rows_job(d, folder, "job_blank_down_comune", COLS)


def job_blank_out_insegna(spark: SparkSession, folder: str) -> DataFrame:
    """Set every Insegna cell to null."""
    d = cells.blank_out(job_table(spark, folder, "job_blank_out_insegna"), "Insegna", reserved=["row_index"])
    return write_rows_job(d, folder, "job_blank_out_insegna", COLS)


def job_add_column_new(spark: SparkSession, folder: str) -> DataFrame:
    """Insert a copy of Tipo named new at index 4."""
    d = columns.add_column(job_table(spark, folder, "job_add_column_new"), "new", "Tipo", lambda v: v, 4, reserved=["row_index"])
    return write_rows_job(d, folder, "job_add_column_new", ["Nr", "Insegna", "Comune", "Tipo", "new", "Frazione", "Civico", "Indirizzo"])


def job_move_tipo_column(spark: SparkSession, folder: str) -> DataFrame:
    """Move Tipo to index 6."""
    d = columns.move_column(job_table(spark, folder, "job_move_tipo_column"), "Tipo", 6, reserved=["row_index"])
    return write_rows_job(d, folder, "job_move_tipo_column", columns.data_columns(d, ["row_index"]))


def job_remove_tipo_column(spark: SparkSession, folder: str) -> DataFrame:
    """Drop Tipo."""
    d = columns.remove_column(job_table(spark, folder, "job_remove_tipo_column"), "Tipo", reserved=["row_index"])
    return write_rows_job(d, folder, "job_remove_tipo_column", columns.data_columns(d, ["row_index"]))


def job_remove_insegna_column(spark: SparkSession, folder: str) -> DataFrame:
    """Drop Insegna."""
    d = columns.remove_column(job_table(spark, folder, "job_remove_insegna_column"), "Insegna", reserved=["row_index"])
    return write_rows_job(d, folder, "job_remove_insegna_column", columns.data_columns(d, ["row_index"]))


def job_reorder_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Arrange the seven columns in the standard order."""
    d = columns.reorder_columns(job_table(spark, folder, "job_reorder_columns"), COLS, reserved=["row_index"])
    return write_rows_job(d, folder, "job_reorder_columns", COLS)


def job_lowercase_insegna(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-case every Insegna cell."""
    d = cells.transform_cells(job_table(spark, folder, "job_lowercase_insegna"), "Insegna", T.lower)
    return write_rows_job(d, folder, "job_lowercase_insegna", COLS)


def job_mass_edit_comune(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the Comune value VALDORNA with WALDORN, matching exactly."""
    d = cells.mass_edit(job_table(spark, folder, "job_mass_edit_comune"), "Comune", [{"from": ["VALDORNA"], "to": "WALDORN"}])
    return write_rows_job(d, folder, "job_mass_edit_comune", COLS)


def job_split_insegna_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Cut Insegna into 1, 2 and 3 characters, guess their types, drop Insegna."""
    d = columns.split_by_lengths(
        job_table(spark, folder, "job_split_insegna_lengths"), "Insegna", [1, 2, 3], guess=True, name_format="{column}_{i}", reserved=["row_index"]
    )
    cols = columns.data_columns(d, ["row_index"])
    d = d.select("row_index", *[F.col(c).cast("string").alias(c) for c in cols])
    return write_rows_job(d, folder, "job_split_insegna_lengths", cols)


#: Split the business types, label each sign, decode the town's entities, and collapse the hamlet's spaces.
LABEL_AND_TIDY_RECIPE = [
    {"op": "core/column-split", "columnName": "Tipo", "mode": "separator", "separator": "-", "guessCellType": True},
    {
        "op": "core/text-transform",
        "columnName": "Insegna",
        "expression": 'value.split(" ")[0] + " First Word Is All That Matters: " + mod(row.index, 48) + if(mod(row.index, 2) == 0, " even", " odd")',
    },
    {"op": "core/text-transform", "columnName": "Comune", "expression": "value.unescape('html')", "repeat": True, "repeatCount": 10},
    {"op": "core/text-transform", "columnName": "Frazione", "expression": "value.replace(/\\s+/,' ')"},
]


def job_composite_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Split Tipo, label Insegna, unescape Comune repeatedly, collapse Frazione spaces."""
    d = recipe.apply_recipe(job_table(spark, folder, "job_composite_transform"), LABEL_AND_TIDY_RECIPE)
    return write_records_job(d, folder, "job_composite_transform", columns.data_columns(d, ["row_index"]))


#: The columns that describe a business, by which its types are pivoted.
BUSINESS = ["Insegna", "Comune", "Frazione", "Indirizzo"]


def columnize_tipo_nr_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot Nr by Tipo inside each delivered file, and whether the pivot of all files together gives a group other cells.

    Both pivots are made from one aggregate of the records, by file, group and key.
    """
    records = parsed_register(spark, folder)
    parts = pin(reshape.key_cells(records, "Tipo", "Nr", "row_index", BUSINESS, note="Civico", by=["file_name"]))
    whole = reshape.pivot_key_cells(reshape.merge_key_cells(parts))
    whole = whole.select("group", F.col("cells").alias("all_cells"), F.col("notes").alias("all_notes"))
    own = number_rows(reshape.pivot_key_cells(parts, by=1), "first", by=["by0"], out="group_index")
    same = [F.array_sort(F.map_entries(a)) == F.array_sort(F.map_entries(b)) for a, b in (("cells", "all_cells"), ("notes", "all_notes"))]
    return own.join(whole, "group").select(
        F.col("by0").alias("file_name"),
        "group_index",
        *[F.col("group")[f"g{i}"].alias(c) for i, c in enumerate(BUSINESS)],
        "cells",
        "notes",
        (~(same[0] & same[1])).alias("differs"),
    )


def job_columnize_tipo_nr(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot Nr into one column per Tipo value, with Civico as notes."""
    d = job_table(spark, folder, "job_columnize_tipo_nr")
    keys = reshape.discover_keys(d, "Tipo", "row_index")
    m = pin(reshape.columnize_maps(d, "Tipo", "Nr", "row_index", BUSINESS, note="Civico"))
    maps = [("cells", keys, "{key}"), ("notes", keys, "Civico : {key}")]
    write_keyed_records(m, result_folder(spark, folder, "job_columnize_tipo_nr"), "row_index", BUSINESS, maps)
    return keyed_records(m, "row_index", BUSINESS, maps)


def job_sort_records_by_comune(spark: SparkSession, folder: str) -> DataFrame:
    """Sort whole records by Comune ignoring case, blanks last."""
    d = job_table(spark, folder, "job_sort_records_by_comune")
    d = rows.with_record_id(d, "Nr", "row_index", out="record_id", blank_is="null")
    crit = [rows.Criterion("Comune", case_sensitive=False, blank_position=2)]
    d = rows.sort_records(d, crit, "record_id", "row_index", out="new_index")
    d = d.withColumnRenamed("row_index", "source_index").withColumnRenamed("new_index", "row_index")
    return write_rows_job(d, folder, "job_sort_records_by_comune", COLS, keep=["source_index"])


def job_fold_frazione_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fold Frazione and Civico into key/value rows, skipping blank cells."""
    d = reshape.columns_to_rows(
        job_table(spark, folder, "job_fold_frazione_rows"), "Frazione", 2, "key", "value", "row_index", ignore_blanks=True, fill_down=False, out="new_index"
    )
    d = d.withColumnRenamed("new_index", "row_index")
    return write_rows_job(d, folder, "job_fold_frazione_rows", ["Nr", "Insegna", "Comune", "Tipo", "key", "value", "Indirizzo"])


def job_spread_insegna_70(spark: SparkSession, folder: str) -> DataFrame:
    """Spread every 70 consecutive Insegna cells across 70 columns on the block's first row."""
    d = reshape.rows_to_columns(job_table(spark, folder, "job_spread_insegna_70"), "Insegna", 70, "row_index")
    d = number_rows(d.withColumnRenamed("row_index", "source_index"), "source_index", out="row_index")
    return write_records_job(d, folder, "job_spread_insegna_70", columns.data_columns(d, ["row_index", "source_index"]))


def per_file_blank_down_comune(spark: SparkSession, folder: str) -> DataFrame:
    """Blank down Comune separately inside each delivered file."""
    d = parsed_register(spark, folder)
    d = rows.blank_down(d, "Comune", "line_no", by=["file_name"])
    return d.select("file_name", "line_no", "Comune")


def per_file_sort_records_by_comune(spark: SparkSession, folder: str) -> DataFrame:
    """Sort records by Comune (ignoring case, blanks last) inside each delivered file."""
    d = parsed_register(spark, folder)
    d = rows.with_record_id(d, "Nr", "row_index", out="record_id", by=["file_name"], blank_is="null")
    crit = [rows.Criterion("Comune", case_sensitive=False, blank_position=2)]
    d = rows.sort_records(d, crit, "record_id", "row_index", out="sorted_index", by=["file_name"])
    d = number_rows(d, "sorted_index", by=["file_name"], out="position")
    return d.select("file_name", "line_no", "position")


def first_word_labels_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Label Insegna with its first word and the record's position within its file."""
    d = number_rows(parsed_register(spark, folder), "line_no", by=["file_name"], out="file_index")
    return d.select("file_name", "line_no", T.first_word_label(F.col("Insegna"), F.col("file_index")).alias("Insegna"))


def run_recipe_job(spark: SparkSession, folder: str, recipe_id: int = 1, min_partitions: int = 0, output: str | None = None) -> DataFrame:
    """Run a stored recipe end to end over the delivered files and report the timing.

    Reads the register files and the stored recipe, checks the recipe, applies it, writes ordered CSV to
    ``output`` (default: a folder of its own under the output folder) in place of a former result, and returns
    one report row. Its splits each have a number, rows, start, end and measured seconds.
    """
    steps = recipe.load_recipe(table(spark, folder, "recipes"), recipe_id)
    out = output or result_folder(spark, folder, f"recipe_{recipe_id}")
    report = recipe.run_job(spark, job_table(spark, folder, "run_recipe_job"), steps, out, min_partitions=min_partitions)
    return report.select(F.lit(recipe_id).cast("long").alias("recipe_id"), "*")
