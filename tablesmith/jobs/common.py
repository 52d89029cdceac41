"""Shared pieces of the register jobs: table loading, parsing and ordered output."""

from __future__ import annotations

from collections.abc import Sequence
from uuid import uuid4
from zlib import crc32

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith import REGISTER_COLUMNS
from tablesmith.functions.text import cell
from tablesmith.plans.scan import number_rows
from tablesmith.session import output_dir, pin, publish
from tablesmith.sources.csv_lines import parse_records, parse_with_quarantine
from tablesmith.sources.text_out import delimited_records, write_records


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One parquet table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def register_lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "register_lines")


def register_rows(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "register_rows")


def parsed_register(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted register records: row_index, file_name, line_no and the seven columns."""
    return parse_records(register_lines(spark, folder))


def parsed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted records as a recipe table: row_index and the seven columns."""
    return parsed_register(spark, folder).select("row_index", *REGISTER_COLUMNS)


def indexed_rows(spark: SparkSession, folder: str) -> DataFrame:
    """register_rows with row_index, its dense position in line_id order."""
    return number_rows(register_rows(spark, folder), "line_id", out="row_index")


def underscore_names(df: DataFrame) -> DataFrame:
    """Spaces in column names become '_' (``Tipo 1`` becomes ``Tipo_1``)."""
    return df.select(*[F.col(f"`{c}`").alias(c.replace(" ", "_")) for c in df.columns])


def job_output(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, so that no run changes the result of another."""
    return f"{output_dir(spark)}/{name}/{uuid4().hex}"


def result_folder(spark: SparkSession, folder: str, name: str) -> str:
    """The folder that holds a job's result for the data in ``folder``, the same in every run."""
    folder = folder.rstrip("/")
    return f"{output_dir(spark)}/{name}/{folder.rsplit('/', 1)[-1]}-{crc32(folder.encode()):08x}"


def job_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """As parsed_table; the malformed records are written as the job's quarantine."""
    records, malformed = parse_with_quarantine(register_lines(spark, folder))
    publish(spark, result_folder(spark, folder, f"{name}_quarantine"), malformed.write.parquet)
    return records.select("row_index", *REGISTER_COLUMNS)


def write_rows_job(
    df: DataFrame, folder: str, name: str, columns: Sequence[str], order: str = "row_index", keep: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as ordered CSV (header once), in place of the job's former result for ``folder``, and return its rows.

    The rows are pinned first, so writing and returning them computes the plan once, and a later
    run doesn't change them.
    """
    res = pin(df.select(order, *keep, *[cell(c) for c in columns]))
    write_records(delimited_records(res, order, columns), result_folder(df.sparkSession, folder, name))
    return res


def write_records_job(df: DataFrame, folder: str, name: str, columns: Sequence[str], order: str = "row_index", sep: str = ",") -> DataFrame:
    """As write_rows_job, but return the written records (record_no, record)."""
    recs = pin(delimited_records(df, order, columns, sep))
    write_records(recs, result_folder(df.sparkSession, folder, name))
    return recs
