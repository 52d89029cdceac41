"""Register files arriving in a landing folder, processed once each as they land.

A landed file is one parquet file holding the lines of one delivered register file
(file_name, line_no, line). Spark's file stream source lists the folder, takes new
files oldest first, and records every file it has taken in the query's checkpoint, so a
restarted query neither skips nor repeats a file. Each micro-batch holds whole files
(one landed file per delivered file), as many as have landed up to a bounded size, so that
thousands of small files take a few batches. It is parsed with ``tablesmith.sources.csv_lines``
and written under ``<output>/batch=<id>``. A micro-batch replayed after a stop
rewrites the same folder, so every accepted record lands in the output exactly once.

``ingest_new_content`` also remembers what every file held, so a file that lands again under
another name is listed as a copy instead of being appended, even after a restart.

There is no lateness cutoff: a file for an old reporting month is processed like any
other whenever it lands, and its month's counts are updated.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablesmith import REGISTER_COLUMNS as COLS
from tablesmith.functions import text as T
from tablesmith.operators import cells
from tablesmith.session import pin
from tablesmith.sources import csv_lines

LINE_SCHEMA = "file_name string, line_no long, line string"

#: Landed files are taken together up to this many bytes; a larger file is taken alone.
BATCH_SIZE = 128 << 20

BatchFn = Callable[[DataFrame, int], None]


def arriving_lines(spark: SparkSession, landing: str, files_per_batch: int | None = None, with_time: bool = False) -> DataFrame:
    """The landing folder as a stream of lines, in batches of BATCH_SIZE or of ``files_per_batch`` files.

    ``with_time`` adds ``landed``, the time at which the line's file landed.
    """
    bound = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_SIZE)
    lines = (
        spark.readStream.schema(LINE_SCHEMA)
        .option(*bound)
        .option("latestFirst", "false")
        .option("maxFileAge", "36500d")  # files count by when they land, however old they are
        .parquet(landing)
    )
    return lines.select("*", F.col("_metadata.file_modification_time").alias("landed")) if with_time else lines


def run_until_drained(stream: DataFrame, handle: BatchFn, checkpoint: str) -> None:
    """Process every file that has landed so far, then stop; progress lives in ``checkpoint``."""
    q = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")


def parse_handler(output: str, quarantine: str, clean: Callable[[DataFrame], DataFrame] | None = None) -> BatchFn:
    """Batch handler: parse the batch's files, append accepted (optionally cleaned) records,
    and send malformed records and rejected files to quarantine."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist()
        recs, malformed = csv_lines.parse_with_quarantine(lines, numbered=False)
        if clean is not None:
            recs = clean(recs)
        _write_batch(recs.select("file_name", "line_no", *COLS), output, batch_id)
        bad = malformed.withColumn("file_rejected", F.lit(False))
        heads = csv_lines.header_checks(lines).filter(~F.col("accepted"))
        rejected = heads.select(
            "file_name", F.lit(0).cast("long").alias("line_no"), F.lit(None).cast("int").alias("field_count"),
            F.concat(F.lit("header: "), F.col("problem")).alias("reason"), F.col("header").alias("raw"),
            F.lit(True).alias("file_rejected"),
        )
        _write_batch(bad.unionByName(rejected), quarantine, batch_id)
        lines.unpersist()

    return handle


def read_output(spark: SparkSession, output: str) -> DataFrame:
    """All records appended so far."""
    return spark.read.parquet(output).drop("batch")


def clean_row_local(recs: DataFrame) -> DataFrame:
    """Lower-case Insegna, decode Comune entities to a fixpoint, collapse Frazione spaces."""
    return (
        recs.withColumn("Insegna", T.lower(F.col("Insegna")))
        .withColumn("Comune", T.unescape_html_repeat(F.col("Comune"), 10)[0])
        .withColumn("Frazione", T.collapse_whitespace(F.col("Frazione")))
    )


def edit_handler_cleaner(rules: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """A batch cleaner that applies the edit-rule table to the seven columns."""
    return lambda recs: cells.edit_with_rules(recs, rules, COLS)


def ingest(
    spark: SparkSession,
    landing: str,
    output: str,
    quarantine: str,
    checkpoint: str,
    clean: Callable[[DataFrame], DataFrame] | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Parse every landed file once, append accepted records to ``output``; return them."""
    run_until_drained(arriving_lines(spark, landing, files_per_batch), parse_handler(output, quarantine, clean), checkpoint)
    return read_output(spark, output)


def content_prints(lines: DataFrame) -> DataFrame:
    """One row per file: file_name, landed and ``content``, which is equal only for files with exactly the same lines.

    Two 64-bit hashes of every line and its number are combined whatever the order of the lines, so a
    file of any size is summed up where its lines are and never gathered.
    """
    hashes = [F.hex(F.bit_xor(F.xxhash64(F.lit(salt), "line_no", "line"))) for salt in ("first", "second")]
    return lines.groupBy("file_name").agg(
        F.max("landed").alias("landed"), F.concat_ws("-", F.count("*").cast("string"), *hashes).alias("content")
    )


def new_content_handler(handle: BatchFn, seen: str, copies: str) -> BatchFn:
    """Batch handler: pass on to ``handle`` only files whose content has not landed before.

    The content and name of each such file is kept in ``seen``, and every skipped file in ``copies`` with
    the file that it repeats. A batch that is run again after a stop looks only at what earlier batches
    saw, so it decides as it did before.
    """
    schema = "file_name string, landed timestamp, content string, batch int"

    def skip(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.persist()
        if batch_id == 0:  # so that the folder exists for the read below
            _write_batch(spark.createDataFrame([], schema).drop("batch"), seen, -1)
        earlier = spark.read.schema(schema).parquet(seen).where(F.col("batch") < batch_id)
        earlier = earlier.select("content", F.col("file_name").alias("repeats"))
        own_first = F.first("file_name").over(Window.partitionBy("content").orderBy("landed", "file_name"))
        prints = content_prints(lines).withColumn("own_first", own_first)
        prints = pin(prints.join(earlier, "content", "left").withColumn("repeats", F.coalesce("repeats", "own_first")))
        new = prints.where("repeats = file_name")
        _write_batch(new.select("file_name", "landed", "content"), seen, batch_id)
        _write_batch(prints.where("repeats <> file_name").select("file_name", "landed", "repeats"), copies, batch_id)
        handle(lines.join(new.select("file_name"), "file_name", "left_semi"), batch_id)
        lines.unpersist()

    return skip


def ingest_new_content(
    spark: SparkSession, landing: str, output: str, quarantine: str, seen: str, copies: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """As ``ingest``, but a file that has landed before under another name adds nothing and is listed in ``copies``."""
    handle = new_content_handler(parse_handler(output, quarantine), seen, copies)
    run_until_drained(arriving_lines(spark, landing, files_per_batch, with_time=True), handle, checkpoint)
    return read_output(spark, output)


def period_handler(files: DataFrame, state: str) -> BatchFn:
    """Batch handler: per reporting month, accepted files and records of this batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.persist()
        heads = csv_lines.header_checks(lines).filter(F.col("accepted")).select("file_name")
        recs = csv_lines.parse_records(lines, numbered=False).groupBy("file_name").agg(F.count(F.lit(1)).alias("records"))
        per_file = heads.join(recs, "file_name", "left").join(files.select("file_name", "period_start"), "file_name")
        counts = per_file.groupBy("period_start").agg(
            F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("records"), F.lit(0)).alias("records")
        )
        _write_batch(counts, state, batch_id)
        lines.unpersist()

    return handle


def period_counts(
    spark: SparkSession, landing: str, files: DataFrame, state: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running counts of accepted files and records per reporting month.

    Each batch adds its per-month counts to ``state``; the current totals are the sum
    over all batches, so a late file updates its own month whenever it lands.
    """
    run_until_drained(arriving_lines(spark, landing, files_per_batch), period_handler(files, state), checkpoint)
    st = spark.read.parquet(state)
    return st.groupBy("period_start").agg(
        F.sum("files").cast("long").alias("files"), F.sum("records").cast("long").alias("records")
    )
