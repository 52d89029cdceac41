"""Each operator applied to the whole tables of a data folder, as (spark, folder) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesmith.llm import (
    collocations,
    compression_rules,
    language_id,
    language_model,
    licenses,
    mixing,
    packing,
    quality_ranking,
    repeated_text,
    simhash,
    toxicity,
    vector_groups,
)
from tablesmith.llm.texts import fold
from tablesmith.session import pin


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; documents of one fold in four are held out from training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.train_toxicity(docs, labels.where(fold("doc_id", 4) != 2))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id",
        (fold("doc_id", 4) == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
        "n_matches",
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; documents of one fold in five are held out from training."""
    docs = _table(spark, folder, "documents")
    model = language_id.train_languages(docs.where(fold("doc_id", 5) != 0))
    return language_id.predict_languages(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "lang_pred", "score"
    )


def rank_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; documents of one fold in five are held out from training."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = quality_ranking.train_quality(docs, labels.where(fold("doc_id", 5) != 0))
    return quality_ranking.quality_scores(docs, model).select(
        "doc_id",
        (fold("doc_id", 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= quality_ranking.CUT).cast("int").alias("predicted"),
    )


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), words=3, radius=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def check_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Word and line counts of every document, and whether its compression ratios are those of prose."""
    return compression_rules.compression_verdicts(_table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words the mix takes from every document, with its source's size and target."""
    mixed = mixing.mix(_table(spark, folder, "documents").select("doc_id", "text", "source"), F.array("source"))
    mixed = pin(mixed.select("doc_id", "source", F.col("mix_size").alias("size"), F.col("mix_copies").alias("copies")))
    sizes = {r["source"]: r["size"] for r in mixed.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = mixing.weighted_targets(sizes)
    rows = [(s, size, float(targets[s])) for s, size in sizes.items()]
    totals = spark.createDataFrame(rows, "name string, source_size long, target double")
    return mixed.join(F.broadcast(totals), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token pieces in sequences of at most 2048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def score_language_model(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document; one fold in seven is held out from training."""
    docs = _table(spark, folder, "documents")
    model = language_model.train(docs.where(fold("doc_id", 7) != 2))
    return language_model.score(docs, model).select(
        "doc_id",
        (fold("doc_id", 7) == 2).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def link_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Vectors with a cosine of 0.9 or more: number of links, group and the vector kept of each group."""
    return vector_groups.linked_vectors(_table(spark, folder, "embeddings"))


def scan_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document's sentences declare."""
    return licenses.find_licences(_table(spark, folder, "documents"))


def find_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language."""
    return collocations.collocations(_table(spark, folder, "documents"))


def remove_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without stretches of 400 bytes that also stand elsewhere."""
    found = repeated_text.remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
