"""Bucketed ordered scans against a sequential pass in pandas.

Tiny buckets force many buckets per group; sparse order keys force the carry summary
itself to be scanned recursively. Values include nulls, and groups include a null key.
"""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablesmith.plans import scan

SCHEMA = "g string, pos long, v string, n long"


def made_up_rows(seed: int, sparse: bool) -> pd.DataFrame:
    rnd = random.Random(seed)
    rows = []
    for g in ["a", "b", None, "c"]:
        count = rnd.randint(1, 60)
        positions = rnd.sample(range(0, 300_000 if sparse else 400), count)
        for p in positions:
            v = rnd.choice([None, None, "x", "y", "z"])
            rows.append((g, p, v, rnd.randint(-5, 5)))
    return pd.DataFrame(rows, columns=["g", "pos", "v", "n"])


def sequential(pdf: pd.DataFrame) -> dict:
    """Per (g, pos): fill-down incl./excl., previous value, running sums, position."""
    out = {}
    for g, part in pdf.groupby("g", dropna=False, sort=False):
        part = part.sort_values("pos")
        last = prev = None
        seen_prev = False
        total = 0
        for i, (p, v, n) in enumerate(zip(part.pos, part.v, part.n)):
            v = None if pd.isna(v) else v
            before = last
            if v is not None:
                last = v
            out[(None if pd.isna(g) else g, int(p))] = dict(
                incl=last, excl=before, prev=prev if seen_prev else None, sum_incl=total + int(n), sum_excl=total, idx=i
            )
            prev, seen_prev = v, True
            total += int(n)
    return out


@pytest.mark.parametrize("sparse", [False, True])
@pytest.mark.parametrize("seed", [1, 2])
def test_scans_match_sequential(spark, seed, sparse):
    pdf = made_up_rows(seed, sparse)
    df = spark.createDataFrame(pdf, SCHEMA).repartition(5)
    bucket = 2 if sparse else 8
    results = [
        scan.fill_down(df, "v", "pos", by=["g"], out="incl", bucket=bucket),
        scan.fill_down(df, "v", "pos", by=["g"], out="excl", inclusive=False, bucket=bucket),
        scan.previous_value(df, "v", "pos", by=["g"], out="prev", bucket=bucket),
        scan.running_sum(df, "n", "pos", by=["g"], out="sum_incl", bucket=bucket),
        scan.running_sum(df, "n", "pos", by=["g"], out="sum_excl", inclusive=False, bucket=bucket),
        scan.number_rows(df, "pos", by=["g"], out="idx", bucket=bucket),
    ]
    got: dict = {}
    for res in results:
        name = res.columns[-1]
        for r in res.select("g", "pos", name).collect():
            got.setdefault((r.g, r.pos), {})[name] = r[name]
    want = sequential(pdf)
    assert got == want


def test_recursive_carry_is_used():
    # span / bucket above DIRECT_SPAN makes the summary scan itself bucketed
    pdf = made_up_rows(1, True)
    span = int(pdf.pos.max() - pdf.pos.min())
    assert span // 2 > scan.DIRECT_SPAN


def test_one_bucket_fast_path_matches(spark):
    pdf = made_up_rows(4, False)
    df = spark.createDataFrame(pdf, SCHEMA)
    got = {(r.g, r.pos): r.incl for r in scan.fill_down(df, "v", "pos", by=["g"], out="incl").collect()}
    assert got == {k: v["incl"] for k, v in sequential(pdf).items()}


def test_rows_without_groups_are_numbered_where_they_are(spark):
    places = [-70_000, -1, 0, 1, 63, 64, 65, 4095, 4096, 5000, 9_000_000]
    df = spark.createDataFrame([(p, str(p)) for p in reversed(places)], "at long, v string").repartition(3)
    found = scan.number_rows(df, "at")
    assert sorted((r["at"], r["row_index"]) for r in found.collect()) == [(p, i) for i, p in enumerate(places)]
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString().split("LogicalRDD")[0]
    # Positions that recur or are null still get a number of their own.
    for more in (64, None):
        again = scan.number_rows(df.unionAll(spark.createDataFrame([(more, "x")], df.schema)), "at")
        assert sorted(r["row_index"] for r in again.collect()) == list(range(len(places) + 1))


def test_last_marked_position_is_found_without_moving_rows(spark):
    marked = [3, 63, 64, 127, 4095, 20_000]
    places = sorted({*marked, 0, 2, 4, 62, 65, 128, 4094, 4096, 9000, 19_999, 20_001, 30_000})
    df = spark.createDataFrame([(p, p in marked) for p in reversed(places)], "at long, m boolean").repartition(3)
    found = scan.last_marked(df, F.col("m"), "at", "last")
    want = [(p, max((m for m in marked if m <= p), default=None)) for p in places]
    assert sorted((r["at"], r["last"]) for r in found.collect()) == want
    none = scan.last_marked(df, F.lit(False), "at", "last")
    assert {r["last"] for r in none.collect()} == {None}
