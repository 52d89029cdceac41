"""Training sequences from a raw corpus: one job of five stages.

Each stage is a function of (spark, docs, folder), where ``docs`` has at least doc_id, text, lang
and source, and ``folder`` holds the tables that a stage learns from. All stages but the last
return the columns of ``docs``. A stage reads what the one before it has written, so a lost
executor never costs more than part of one stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import compression_rules, mixing, packing, simhash, toxicity
from tablesmith.session import output_dir

TOXIC = 0.3


def _where(docs: DataFrame, judged: DataFrame, verdict: str, passes: Callable[[Column], Column]) -> DataFrame:
    """Rows of ``docs`` whose ``verdict`` passes; ``judged`` has the columns of ``docs`` and then its own.

    Columns are taken by place, as ``docs`` may have one that is called like the verdict.
    """
    width = len(docs.columns)
    place = width + judged.columns[width:].index(verdict)
    numbered = judged.toDF(*[f"c{i}" for i in range(len(judged.columns))])
    return numbered.where(passes(F.col(f"c{place}"))).select(*numbered.columns[:width]).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity grammar, trained on all labels, scores below TOXIC.

    Null and empty texts are not toxic.
    """
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")
    scored = toxicity.toxicity_scores(docs, toxicity.train_toxicity(docs, labels), keep=docs.columns)
    return _where(docs, scored, "score", lambda score: score < TOXIC)


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the compression and repetition rules; null and empty texts don't."""
    return _where(docs, compression_rules.compression_verdicts(docs, keep=docs.columns), "kept", lambda kept: kept)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of SimHash near-duplicates, the one with the smallest doc_id.

    Of several rows with that doc_id one stays. Rows without a doc_id all stay.
    """
    groups = simhash.near_duplicates(docs, words=3, radius=3)
    firsts = groups.where("doc_id = component_id").select("doc_id")
    named = docs.join(firsts, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return docs.where("doc_id IS NULL").unionAll(named)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them: not at all, once or twice.

    Null and empty texts have no words, so whether they are taken doesn't matter to the mix.
    """
    mixed = mixing.mix(docs, F.array("source"))
    numbered = mixed.toDF(*[f"c{i}" for i in range(len(mixed.columns))])
    width = len(docs.columns)
    copies = F.explode(F.array_repeat(F.lit(0), F.col(numbered.columns[-1])))
    return numbered.select(*numbered.columns[:width], copies.alias("copy")).drop("copy").toDF(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token pieces of all documents, dealt to sequences of at most 2048 tokens; null and empty texts are one end token."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a folder, each written to the output folder and read again."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    run_id = spark.sql("SELECT uuid()").first()[0]
    for number, (name, stage) in enumerate(STAGES):
        path = f"{output_dir(spark)}/corpus-{run_id}/{number}-{name.replace(' ', '-')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
