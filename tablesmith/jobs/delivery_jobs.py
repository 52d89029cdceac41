"""Jobs over many deliveries: one current register out of all of them, and records from files in any dialect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablesmith import REGISTER_COLUMNS as COLS
from tablesmith.jobs.common import job_output, register_lines, register_rows, table
from tablesmith.operators import spelling, versions
from tablesmith.session import pin
from tablesmith.sources.csv_lines import parse_records
from tablesmith.sources.uploads import read_uploads


def merge_deliveries_into_register(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version of every register entry, from all delivered files.

    The merged register is written as a table, in order of file and line. Rows above the first number of
    their file belong to no entry and are written beside it.
    """
    records = parse_records(register_lines(spark, folder), numbered=False).select("file_name", "line_no", *COLS)
    entries = pin(versions.with_entries(records))
    columns = ["file_name", "line_no", *COLS]
    entries.where("entry < 0").select(*columns).write.parquet(job_output(spark, "rows_without_entry"))
    merged = versions.newest_entries(entries, table(spark, folder, "register_files")).select(*columns)
    path = job_output(spark, "merged_register")
    merged.repartitionByRange("file_name", "line_no").sortWithinPartitions("file_name", "line_no").write.parquet(path)
    return spark.read.parquet(path)


def register_history(spark: SparkSession, folder: str) -> DataFrame:
    """What every register entry said, from which month and until when, from all delivered files.

    The history is written as a table in order of number and month, so that one entry's past is found in few files.
    """
    records = parse_records(register_lines(spark, folder), numbered=False).select("file_name", "line_no", *COLS)
    history = versions.entry_history(versions.with_entries(records), table(spark, folder, "register_files"), COLS)
    path, order = job_output(spark, "register_history"), ["Nr", "valid_from", "row_no"]
    history.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(path)
    return spark.read.parquet(path)


def read_office_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Records of all uploaded files, whatever their delimiter, encoding and line ends.

    A report of every file, rejected ones included, and the rejected records are written beside them.
    """
    records, malformed, report = read_uploads(table(spark, folder, "register_uploads"))
    report.write.parquet(job_output(spark, "upload_report"))
    malformed.write.parquet(job_output(spark, "upload_quarantine"))
    return records


def propose_typing_edits(spark: SparkSession, folder: str) -> DataFrame:
    """An edit list that turns mistyped towns and streets of the uploads into the register's spellings."""
    columns = ["Comune", "Indirizzo"]
    return spelling.propose_typing_edits(read_office_uploads(spark, folder), register_rows(spark, folder), columns)
