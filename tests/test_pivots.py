"""Pivots: their cells, and how often their rows are shuffled."""

from __future__ import annotations

from tablesmith.operators import reshape
from tablesmith.plans import scan


def shuffles(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_sheets_become_tables_with_few_shuffles(spark):
    cells = [("a", "1"), ("b", "x"), ("b", "y"), ("a", None), ("", "lost"), ("c", "2"), ("a", "3")]
    sheet = spark.createDataFrame([(5 * i, k, v, f"n{i}") for i, (k, v) in enumerate(cells)], "at long, k string, v string, n string")
    found = reshape.columnize(sheet, "k", "v", "at", note="n")
    assert found.columns == ["row_index", "a", "b", "c", "n : a", "n : b", "n : c"]
    assert [tuple(r) for r in found.orderBy("row_index").collect()] == [
        (0, "1", "y", None, "n0", "n1;n2", None), (1, None, None, "2", "n3", None, "n5"), (2, "3", None, None, "n6", None, None),
    ]
    assert shuffles(reshape.columnize(sheet, "k", "v", "at", note="n", keys=["a", "b", "c"])) <= 6


def test_few_and_many_keys_give_the_same_pivot(spark, monkeypatch):
    rows = [(i, f"g{i % 7}" if i % 5 else None, f"k{i % 3}" if i % 4 else None, str(i) if i % 2 else None) for i in range(200)]
    df = spark.createDataFrame(rows, "at long, g string, k string, v string").repartition(3)
    few = reshape.columnize(df, "k", "v", "at")
    monkeypatch.setattr(reshape, "FEW_KEYS", 0)
    many = reshape.columnize(df, "k", "v", "at")
    assert few.columns == many.columns and few.count() == 8
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, many.collect()))


def test_rows_of_a_pivot_are_numbered_without_a_pivot_for_their_span(spark, monkeypatch):
    df = spark.createDataFrame([(9, "g", "k", "1"), (3, "h", "k", "2"), (4, "g", "l", "3")], "at long, g string, k string, v string")

    def pivoted_twice(*_):
        raise AssertionError("the pivot is computed to find its span")

    monkeypatch.setattr(scan, "key_span", pivoted_twice)
    found = reshape.columnize_maps(df, "k", "v", "at", ["g"])
    assert sorted(map(tuple, found.collect())) == [(0, "h", {"k": "2"}), (1, "g", {"k": "1", "l": "3"})]


def test_groups_of_a_pivot_are_placed_without_their_cells(spark, monkeypatch):
    listed, taken = [], scan._taken
    monkeypatch.setattr(scan, "_taken", lambda df, order: listed.append(df) or taken(df, order))
    rows = [(9, None, "k", "1"), (3, "h", "k", "2"), (4, None, "l", "3"), (5, "", "k", None)]
    df = spark.createDataFrame(rows, "at long, g string, k string, v string")
    found = reshape.columnize_maps(df, "k", "v", "at", ["g"])
    assert sorted(map(tuple, found.collect())) == [(0, "h", {"k": "2"}), (1, None, {"k": "1", "l": "3"}), (2, "", {})]
    assert [shuffles(d) for d in listed] == [1]
