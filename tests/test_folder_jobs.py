"""Jobs from path to path, and what a second run leaves behind."""

from __future__ import annotations

import json
import os

import pytest
from tablesmith.jobs import file_jobs
from tablesmith.session import publish

STEPS = [
    {"op": "core/transpose-columns-into-rows", "startColumnName": "Civico", "columnCount": 2, "keyColumnName": "k", "valueColumnName": "v",
     "ignoreBlankCells": False, "fillDown": True},
    {"op": "core/key-value-columnize", "keyColumnName": "k", "valueColumnName": "v"},
]


def shown(folder: str) -> list[str]:
    return sorted(name for name in os.listdir(folder) if name[0] not in "_.")


def test_a_stopped_run_keeps_the_former_result(spark, tmp_path):
    publish(spark, f"{tmp_path}/r", lambda folder: spark.range(3).write.parquet(folder))

    def stop(folder: str) -> None:
        raise InterruptedError

    with pytest.raises(InterruptedError):
        publish(spark, f"{tmp_path}/r", stop)
    assert spark.read.parquet(f"{tmp_path}/r").count() == 3


def test_run_report_measures_its_splits(spark, data_root):
    report, times, seconds = file_jobs.timed_run_report(spark, f"{data_root}/odd")
    measured = times.collect()
    assert measured and all(0 <= t["seconds"] <= seconds for t in measured)
    assert sum(t["rows"] for t in measured) == report.groupBy().sum("records_in").first()[0]
