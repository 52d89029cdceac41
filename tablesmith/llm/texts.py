"""Shared helpers: whole texts through Python tasks, and small graphs inside one task."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Field kinds as Arrow and Spark types.
KINDS = {
    "long": (pa.int64(), T.LongType()),
    "double": (pa.float64(), T.DoubleType()),
    "boolean": (pa.bool_(), T.BooleanType()),
    "string": (pa.string(), T.StringType()),
    "floats": (pa.list_(pa.float32()), T.ArrayType(T.FloatType())),
    "words": (pa.list_(pa.binary()), T.ArrayType(T.BinaryType())),
    "runs": (
        pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])),
        T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])),
    ),
}


def with_text_columns(
    docs: DataFrame,
    keep: Sequence[str],
    fields: Sequence[tuple[str, str]],
    start: Callable[[], Callable[[list[bytes | None]], Sequence[Sequence]]],
    text: str = "text",
) -> DataFrame:
    """The ``keep`` columns of every document and the columns ``fields`` computed from its text.

    ``start()`` runs once per task and returns a function from a batch of UTF-8 texts (None
    for null) to one sequence per field. Other columns of ``docs`` never reach Python.
    """
    kinds = [KINDS[kind] for _, kind in fields]
    rows = docs.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{text}`").cast("binary"))
    # Numbered names inside, as a kept column may be called like a field.
    schema = T.StructType()
    for field in rows.schema.fields[:-1]:
        schema.add(f"c{len(schema)}", field.dataType)
    for _, kind in kinds:
        schema.add(f"c{len(schema)}", kind)
    names, own = schema.names, len(keep)

    def run(batches):
        work = start()
        for batch in batches:
            found = work(batch.column(own).to_pylist())
            made = [pa.array(values, kind) for values, (kind, _) in zip(found, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(i) for i in range(own)] + made, names=names)

    return rows.toDF(*[f"c{i}" for i in range(own + 1)]).mapInArrow(run, schema).toDF(*keep, *[name for name, _ in fields])


def fold(id_column: str, parts: int) -> Column:
    """Fixed fold of a document: the CRC-32 of its id, as text, modulo ``parts`` (null id: 0)."""
    return F.coalesce(F.crc32(F.col(f"`{id_column}`").cast("string").cast("binary")) % parts, F.lit(0))


def smallest_reachable(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` nodes the smallest node it reaches over the links left[i] - right[i]."""
    label = np.arange(size)
    while True:
        a, b = label[left], label[right]
        open_ = a != b
        if not open_.any():
            return label
        left, right, a, b = left[open_], right[open_], a[open_], b[open_]
        np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
        while (label[label] != label).any():
            label = label[label]


def bounded_sample(rows: DataFrame, limit: int, key: str = "doc_id", by: str | None = None, strata: int = 1000) -> DataFrame:
    """About ``limit`` rows at most, chosen by a hash of ``key``, so that reruns agree.

    With ``by``, each of the ``strata`` most frequent values of that column gets an equal share of
    the limit, and the rarer of them keep all their rows. The limit holds on average; a table below it is returned whole.
    """
    chance = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(1 << 40)) / F.lit(float(1 << 40))
    if by is None:
        return rows.where(chance < limit / max(rows.count(), 1))
    sizes = rows.groupBy(F.col(by).alias("stratum")).agg(F.count("*").alias("stratum_rows"))
    sizes = sizes.orderBy(F.desc("stratum_rows"), "stratum").limit(strata)
    share = limit / max(sizes.count(), 1)
    return (
        rows.join(F.broadcast(sizes), rows[by] == sizes["stratum"])
        .where(chance * F.col("stratum_rows") < share)
        .drop("stratum", "stratum_rows")
    )


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """(doc_id, text, label): about ``limit`` documents at most that have a 0 or 1 in ``label``."""
    known = labels.select(F.col("doc_id").alias("doc_id"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    chosen = bounded_sample(known.groupBy("doc_id").agg(F.max("label").alias("label")), limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
