"""Ordered text output: CSV or tab-separated records with one header, and JSON lines.

Rows are turned into record text with Spark SQL, so quoting is exact and the same on
every executor. Records are range-partitioned on their number and sorted inside each
partition; Spark names part files by partition, so the parts, concatenated in name
order, hold the records in order and the header (record 0) exactly once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablesmith.functions.text import cell
from tablesmith.session import publish


def format_field(c: Column, sep: str = ",") -> Column:
    """One field of a delimited record.

    Null and '' give an empty field. A value holding the separator, a double quote, CR
    or LF is quoted with inner quotes doubled; other values are written exactly.
    """
    special = "[" + ("\\t" if sep == "\t" else sep) + '"\\r\\n]'
    text = c.cast("string")
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(text.rlike(special), quoted).otherwise(text)


def format_record(cols: Sequence[str], sep: str = ",") -> Column:
    """The record text of one row: its fields joined by ``sep``."""
    return F.concat_ws(sep, *[format_field(cell(c), sep) for c in cols])


def delimited_records(df: DataFrame, order: str, columns: Sequence[str] | None = None, sep: str = ",") -> DataFrame:
    """(record_no, record): record 0 is the header; record k is the row at position k-1.

    ``order`` must be a dense 0-based position column.
    """
    columns = list(columns) if columns is not None else [c for c in df.columns if c != order]
    spark = df.sparkSession
    header_text = sep.join(_header_field(c, sep) for c in columns)
    header = spark.createDataFrame([(0, header_text)], "record_no long, record string")
    # Columns are picked by position: names such as 'Bar' and 'BAR' are distinct cells
    # but would be ambiguous to Spark's case-insensitive name resolution.
    slots = [f"__f{i}" for i in range(len(df.columns))]
    pos = {name: i for i, name in enumerate(df.columns)}
    body = df.toDF(*slots).select(
        (F.col(slots[pos[order]]) + 1).cast("long").alias("record_no"),
        format_record([slots[pos[c]] for c in columns], sep).alias("record"),
    )
    return header.unionByName(body)


def keyed_records(
    df: DataFrame,
    order: str,
    columns: Sequence[str],
    maps: Sequence[tuple[str, Sequence[str], str]],
    sep: str = ",",
) -> DataFrame:
    """(record_no, record) for a table whose trailing cells are held in map columns.

    ``maps`` lists (map column, keys, header format); each adds one field per key, read
    from the map (a missing key is an empty field), and one header name per key from
    ``header format`` (``'{key}'``, ``'Civico : {key}'``). Most rows fill a few of thousands
    of fields: only those are formatted, in key order, and separators fill the gaps.
    """
    spark = df.sparkSession
    names = list(columns) + [fmt.format(key=k) for _, keys, fmt in maps for k in keys]
    header_text = sep.join(_header_field(c, sep) for c in names)
    header = spark.createDataFrame([(0, header_text)], "record_no long, record string")
    parts = [format_field(F.col(c), sep) for c in columns]
    for col, keys, _ in maps:
        if keys:
            parts.append(_sparse_fields(F.col(col), keys, sep))
    body = df.select((F.col(order) + 1).cast("long").alias("record_no"), F.concat_ws(sep, *parts).alias("record"))
    return header.unionByName(body)


def write_keyed_records(df: DataFrame, path: str, order: str, columns: Sequence[str], maps: Sequence[tuple[str, Sequence[str], str]]) -> None:
    """Write the ``keyed_records`` of ``df`` in order to the folder ``path``, in place of what it held.

    Rows are put in order while their cells are still maps. The records, mostly separators, are many times as
    large, so they are only made as they are written, and the part files are gzipped.
    """
    ordered = df.repartitionByRange(order).sortWithinPartitions(order)
    records = keyed_records(ordered, order, columns, maps).select("record")
    publish(df.sparkSession, path, lambda folder: records.write.option("compression", "gzip").text(folder))


def _sparse_fields(cells: Column, keys: Sequence[str], sep: str) -> Column:
    """One field for each of ``keys``, joined by ``sep``; those that the map lacks are empty."""
    places = F.array(*[F.lit(k) for k in keys])

    def placed(entry: Column) -> Column:
        return F.struct(F.array_position(places, entry["key"]).cast("int").alias("at"), format_field(entry["value"], sep).alias("field"))

    def append(done: Column, entry: Column) -> Column:
        gap = F.repeat(F.lit(sep), entry["at"] - done["at"])
        return F.struct(F.concat(done["text"], gap, F.coalesce(entry["field"], F.lit(""))).alias("text"), entry["at"].alias("at"))

    entries = F.array_sort(F.filter(F.transform(F.map_entries(cells), placed), lambda e: e["at"] > 0))
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("at"))
    return F.aggregate(entries, start, append, lambda done: F.concat(done["text"], F.repeat(F.lit(sep), F.lit(len(keys)) - done["at"])))


def _header_field(name: str, sep: str) -> str:
    if any(ch in name for ch in (sep, '"', "\r", "\n")):
        return '"' + name.replace('"', '""') + '"'
    return name


def write_records(records: DataFrame, path: str, order: str = "record_no", value: str = "record") -> None:
    """Write text part files in ``order`` to the folder ``path``, in place of what it held."""
    ordered = records.repartitionByRange(order).sortWithinPartitions(order).select(value)
    publish(records.sparkSession, path, lambda folder: ordered.write.option("compression", "none").text(folder))


def write_delimited(df: DataFrame, order: str, path: str, columns: Sequence[str] | None = None, sep: str = ",") -> DataFrame:
    """Write ``df`` as ordered delimited text with one header; return its records."""
    recs = delimited_records(df, order, columns, sep)
    write_records(recs, path)
    return recs


def json_lines(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """(key, doc): one JSON object per row; null cells are left out, '' is kept."""
    doc = F.to_json(F.struct(F.col(key), *[F.col(c) for c in columns]), {"ignoreNullFields": "true"})
    return df.select(F.col(key), doc.alias("doc"))


def write_json_lines(df: DataFrame, columns: Sequence[str], key: str, path: str) -> DataFrame:
    """Write JSON-lines part files ordered by ``key``; return (key, doc)."""
    docs = json_lines(df, columns, key)
    write_records(docs, path, order=key, value="doc")
    return docs
