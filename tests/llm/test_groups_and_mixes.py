"""Near-duplicate groups, licence notices, source mixes, packing, and the whole pipeline."""

from __future__ import annotations

import os
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tablesmith.llm import licenses, mixing, packing, simhash, vector_groups

from .conftest import prose


def test_simhash_groups_match_comparing_all(spark, odd_docs, no_docs):
    near = [(100 + i, prose(3, 900) + f" tail{i}", None, None, None, None) for i in range(30)]
    docs = odd_docs.unionAll(spark.createDataFrame(near + [(200 + i, prose(i), None, None, None, None) for i in range(40)], odd_docs.schema))
    found = simhash.near_duplicates(docs, tree_size=8).collect()
    assert len(found) == docs.count()
    prints = {r["doc_id"]: simhash.fingerprint((r["text"] or "").encode(), 3) for r in docs.collect() if r["doc_id"] is not None}
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            group[a] = min(group[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
    for row in found:
        if row["doc_id"] is not None:
            assert row["simhash"] % 2**64 == prints[row["doc_id"]] and row["component_id"] == group[row["doc_id"]]
    assert group[3] == group[4] == 2 and simhash.near_duplicates(no_docs).count() == 0


def test_forest_search_finds_all_pairs():
    rng = np.random.default_rng(1)
    prints = np.unique(rng.integers(0, 2**12, 400).astype(np.uint64))
    shard, both = np.zeros(len(prints), np.int64), np.ones(len(prints), bool)
    left, right = simhash.search_forest(shard, prints, both, both, 2)
    apart = np.bitwise_count(prints[:, None] ^ prints[None])
    want = {(a, b) for a, b in zip(*np.nonzero(apart <= 2), strict=True) if a != b}
    assert set(zip(left.tolist(), right.tolist(), strict=True)) == want


def test_vector_links_match_all_cosines(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 16))
    rows = [centres[i % 6] + rng.normal(size=16) * 0.25 for i in range(300)] + [centres[0]] * 3
    table = [(i, [float(np.float32(x)) for x in v]) for i, v in enumerate(rows)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] + [1.0] * 15), (903, [None] + [1.0] * 15), (904, [])]
    vectors = spark.createDataFrame(table + odd, "vec_id long, embedding array<float>")
    units = np.array([v for _, v in table])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    reach = np.linalg.matrix_power(linked.astype(float), 20) > 0
    found = {r["vec_id"]: r for r in vector_groups.linked_vectors(vectors, block=32).collect()}
    for i in range(len(table)):
        assert (found[i]["n_links"], found[i]["component_id"]) == (linked[i].sum() - 1, int(reach[i].argmax()))
    assert all((found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True) for i, _ in odd)
    assert vector_groups.linked_vectors(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("cell", [400, 25])
def test_links_between_many_cells_match_all_pairs(spark, cell):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    spread = rng.uniform(0.05, 0.6, size=(900, 1))
    table = centres[rng.integers(0, 12, 900)] + spread * rng.normal(size=(900, 8))
    units = table / np.linalg.norm(table, axis=1, keepdims=True)
    linked = units @ units.T >= 0.95
    group = np.arange(len(table))
    while (lower := np.where(linked, group, len(table)).min(axis=1)).sum() < group.sum():
        group = lower
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(table)], "vec_id long, embedding array<double>")
    found = sorted(vector_groups.linked_vectors(vectors, cosine=0.95, block=16, cell=cell).collect())
    assert len(set(group)) > 20 and linked.sum() > 10_000
    assert [(r["n_links"], r["component_id"]) for r in found] == list(zip(linked.sum(axis=1) - 1, group, strict=True))


def test_guests_leave_in_small_batches_and_few_copies():
    batch = pa.RecordBatch.from_arrays([pa.array(range(10_000))], names=["a"])
    parts = list(vector_groups.portions([batch], 300))
    assert max(len(p) for p in parts) * 300 <= vector_groups.GUEST_ROWS
    assert pa.Table.from_batches(parts).column("a").to_pylist() == list(range(10_000))
    assert all(size // vector_groups.block_size(size) <= vector_groups.BLOCKS for size in (1000, 50_000, 250_000))


def test_licence_rules(spark, odd_docs, no_docs):
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:\n1. Redistributions of source code must retain the above copyright notice,\nthis list of conditions and the following disclaimer.\n2. Redistributions in binary form must reproduce the above copyright\nnotice, this list of conditions and the following disclaimer in the\ndocumentation and/or other materials provided with the distribution.\n"
    names = "3. Neither the name of the copyright holder nor the names of its\ncontributors may be used to endorse or promote products derived from\nthis software without specific prior written permission.\n"
    texts = [
        (1, "some text\nLicensed under the Apache License, Version 2.0.\nmore", ["Apache-2.0"]),
        (2, "Text. Released under the MIT License. Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0", "MIT"]),
        (3, bsd, ["BSD-2-Clause"]),
        (4, bsd + names, ["BSD-3-Clause"]),
        (5, "The licence was not mentioned, nor any permission.", []),
    ]
    docs = spark.createDataFrame([(i, t) for i, t, _ in texts], "doc_id long, text string")
    assert {r["doc_id"]: r["licences"] for r in licenses.find_licences(docs).collect()} == {i: want for i, _, want in texts}
    assert [r["licences"] for r in licenses.find_licences(odd_docs).collect()] == [[]] * 8
    assert licenses.find_licences(no_docs).count() == 0
    sentences = [(v,) for variants in licenses.SENTENCES.values() for v in variants]
    assert spark.createDataFrame(sentences, "s string").where(~F.col("s").rlike(licenses.HINT)).count() == 0


def test_targets_and_flow():
    assert mixing.weighted_targets({"a": 100, "b": 100, None: 100}) == pytest.approx({"a": 200, "b": 500 / 3, None: 250 / 3})
    # "b" can only be filled by the shared pattern, so "a" takes what is its own.
    flow = mixing.route({("a",): 50, ("a", "b"): 50}, {"a": 60, "b": 60})
    assert sum(flow["a", "b"].values()) + sum(flow[("a",)].values()) == pytest.approx(120)
    assert flow["a", "b"]["b"] == pytest.approx(60) and flow[("a",)]["a"] + flow["a", "b"]["a"] == pytest.approx(60)


def test_mix_meets_targets_with_whole_documents(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, prose(i, 5 + i % 90), "abc"[i % 3]) for i in range(300)], "doc_id long, text string, source string")
    mixed = mixing.mix(docs, F.array("source"))
    taken = {r["source"]: (r["t"], r["s"]) for r in mixed.groupBy("source").agg(F.sum(F.col("mix_copies") * F.col("mix_size")).alias("t"), F.sum("mix_size").alias("s")).collect()}
    targets = mixing.weighted_targets({s: size for s, (_, size) in taken.items()})
    assert all(abs(taken[s][0] - targets[s]) < 0.01 * targets[s] for s in "abc")
    assert mixed.agg(F.max("mix_copies")).first()[0] == 2
    assert sorted(mixed.collect()) == sorted(mixing.mix(docs.repartition(7), F.array("source")).collect())
    assert mixing.mix(odd_docs, F.array("source")).count() == 8 and mixing.mix(no_docs, F.array("source")).count() == 0


def test_packed_pieces_rebuild_every_document(odd_docs, no_docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = odd_docs.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    ids = {r["doc_id"]: [*tokenizer.encode(r["text"] or "", add_special_tokens=False).ids, 1] for r in docs.collect()}
    pieces = packing.pack_documents(docs).collect()
    for doc, want in ids.items():
        at = 0
        for p in sorted((p for p in pieces if p["doc_id"] == doc), key=lambda p: p["start"]):
            own = np.array(want[at : at + p["length"]], dtype="<u4").tobytes()
            assert (p["start"], p["ids_crc32"], p["doc_tokens"]) == (at, crc32(own), len(want))
            at += p["length"]
        assert at == len(want)
    for sequence in {p["sequence_id"] for p in pieces}:
        parts = sorted((p["offset"], p["length"]) for p in pieces if p["sequence_id"] == sequence)
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:i]) for i in range(len(parts))]
        assert sum(n for _, n in parts).bit_count() == 1 and sum(n for _, n in parts) <= 2048
    assert packing.pack_documents(odd_docs).where("doc_id IS NULL").count() > 0
    assert packing.pack_documents(no_docs).count() == 0


def test_least_squares_matches_a_known_solution():
    a = np.array([[1.0, 0, 1], [0, 1, 1], [1, 1, 0]])
    assert packing.nonnegative_least_squares(a, a @ np.array([2.0, 0, 3])) == pytest.approx([2, 0, 3], abs=1e-6)


def test_pipeline_runs_on_odd_rows(spark, odd_docs, no_docs, tmp_path):
    import corpus_pipeline

    spark.createDataFrame([(1, 1, 0), (5, None, None)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for name, docs in (("odd", odd_docs), ("none", no_docs)):
        for number, (stage, run) in enumerate(corpus_pipeline.STAGES):
            found = run(spark, docs, str(tmp_path))
            assert stage == "packing" or found.columns == docs.columns
            found.write.parquet(f"{tmp_path}/{name}-{number}")
            docs = spark.read.parquet(f"{tmp_path}/{name}-{number}")
        assert (docs.count() > 0) == (name == "odd")


def test_columns_may_be_called_like_those_of_the_mix(spark):
    names = ["copies", "mix_size", "mix_copies", "cut", "extra"]
    docs = spark.createDataFrame([(i, f"word {i}", "ab"[i % 2], *names) for i in range(40)], ["doc_id", "text", "source", *names])
    mixed = mixing.mix(docs, F.array("source"))
    assert mixed.columns == [*docs.columns, "mix_size", "mix_sources", "mix_copies"]
    assert {tuple(r)[3:8] for r in mixed.collect()} == {tuple(names)} and {r[8] for r in map(tuple, mixed.collect())} == {2}
    import corpus_pipeline

    taken = corpus_pipeline.mix_sources(spark, docs, "")
    assert taken.columns == docs.columns and {tuple(r)[3:] for r in taken.collect()} == {tuple(names)}


def test_rows_of_one_document_stay_in_one_group(spark):
    one, two, three = "the river ran past old mills", "farmers carried grain along narrow roads", "winter closed every pass and buried it"
    docs = spark.createDataFrame([(9, one), (4, one), (9, two), (7, two), (9, three), (8, "quite another text")], "doc_id long, text string")
    found = simhash.near_duplicates(docs).collect()
    assert sorted((r["doc_id"], r["component_id"]) for r in found) == [(4, 4), (7, 4), (8, 8), (9, 4), (9, 4), (9, 4)]
