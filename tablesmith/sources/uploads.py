"""CSV files as bytes, in whatever encoding, delimiter and line ends their senders use.

Each file is decoded and its delimiter found from its header. Delimiter and comma then change places in its
lines, which makes them ordinary CSV for ``tablesmith.sources.csv_lines``, and change back in the fields read.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith import REGISTER_COLUMNS
from tablesmith.plans.scan import number_rows
from tablesmith.session import join_side, pin, planned_with
from tablesmith.sources.csv_lines import BOM, parse_fields, parse_with_quarantine

DELIMITERS = (",", ";", "\t", "|")


def _swap(text: Column, delimiter: Column) -> Column:
    """``text`` with its delimiter and the comma in each other's place; doing it twice changes nothing."""
    return reduce(lambda done, d: F.when(delimiter == d, F.translate(text, f"{d},", f",{d}")).otherwise(done), DELIMITERS[1:], text)


def decoded_files(uploads: DataFrame, expected: Sequence[str] = REGISTER_COLUMNS) -> DataFrame:
    """(file_name, encoding, delimiter, text) of each file; delimiter is null if none gives the ``expected`` header.

    Files that start with a byte-order mark of UTF-16 are UTF-16, other valid UTF-8 is that, and the rest is
    ISO-8859-1. Broken UTF-16 characters become replacement characters.
    """
    start = F.hex(F.substring("content", 1, 2))
    encoding = F.when(start.isin("FFFE", "FEFF"), "UTF-16").when(F.is_valid_utf8(F.col("content").cast("string")), "UTF-8").otherwise("ISO-8859-1")
    with planned_with(uploads.sparkSession, "spark.sql.legacy.codingErrorAction", "true"):
        files = uploads.select("file_name", encoding.alias("encoding"), "content").withColumn(
            "text",
            F.when(F.col("encoding") == "UTF-8", F.col("content").cast("string"))
            .when(F.col("encoding") == "UTF-16", F.decode("content", "UTF-16"))
            .otherwise(F.decode("content", "ISO-8859-1")),
        )
    files = files.withColumn("text", F.when(F.col("text").startswith(BOM), F.substring("text", 2, 1 << 30)).otherwise(F.col("text")))
    header = F.regexp_replace(F.substring_index("text", "\n", 1), r"\r\z", "")
    names = F.array(*[F.lit(c) for c in expected])
    fits = [F.when(parse_fields(_swap(header, F.lit(d))) == names, F.lit(d)) for d in DELIMITERS]
    return files.select("file_name", "encoding", F.coalesce(*fits).alias("delimiter"), "text")


def read_uploads(uploads: DataFrame, expected: Sequence[str] = REGISTER_COLUMNS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Records, rejected records and a report of all files in ``uploads`` (file_name, content).

    Records have file_name, record_no (from 0 in each file) and the ``expected`` columns; rejected ones file_name,
    line_no, field_count, reason and raw. The report has file_name, encoding, delimiter (null: the file is rejected)
    and records. Line breaks inside quotes stay as stored. One file must fit in a task's memory; its lines don't stay together.
    """
    files = decoded_files(uploads, expected)
    lines = files.select("file_name", "encoding", "delimiter", F.posexplode(F.split(_swap(F.col("text"), F.col("delimiter")), "\n")).alias("no", "line"))
    # Decoding happens once: lines are read several times from where they are written.
    lines = pin(lines.where("delimiter IS NOT NULL OR no = 0").withColumn("line_no", F.col("no").cast("long")))
    first = F.col("line_no") == 0
    clean = lines.select("file_name", "line_no", F.when(first, F.regexp_replace("line", r"\r\z", "")).otherwise(F.col("line")).alias("line"))
    records, malformed = parse_with_quarantine(clean, expected, crlf=True)

    heads = lines.where(first).select("file_name", "encoding", "delimiter")
    delimiters = join_side(heads.select("file_name", "delimiter"), heads.count())
    records = number_rows(records.drop("row_index"), "line_no", by=["file_name"], out="record_no").join(delimiters, "file_name")
    records = pin(records.select("file_name", "record_no", *[_swap(F.col(c), F.col("delimiter")).alias(c) for c in expected]))
    malformed = malformed.join(delimiters, "file_name").withColumn("raw", _swap(F.col("raw"), F.col("delimiter"))).drop("delimiter")
    counts = records.groupBy("file_name").agg(F.count("*").alias("records"))
    return records, malformed, heads.join(counts, "file_name", "left").fillna(0, ["records"])
