"""Small document tables for the text operators, made up for the tests."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score string, kept string"
PROSE = "the river ran past old mills while farmers carried grain along narrow roads toward a market town where traders from distant hills sold wool salt iron and bright painted bowls to anyone who had coins or stories worth hearing before winter closed every pass and snow buried the last small chapel near that silent lake".split()


def prose(seed: int, words: int = 60) -> str:
    """Words in an order of their own for each seed."""
    return " ".join(PROSE[(seed * 7 + i * (seed % 5 + 1) + i * i // 9) % len(PROSE)] + str((seed + i) % 13 or "") for i in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank and very long texts, a repeated row, null columns, and columns named like results."""
    rows = [
        (1, prose(1), "en", "a", "x", "y"),
        (1, prose(1), "en", "a", "x", "y"),
        (2, None, None, None, None, None),
        (3, "", "en", "b", "x", "y"),
        (4, " \n\t ", "de", "b", "x", "y"),
        (5, prose(5, 40_000), "en", "a", "x", "y"),
        (None, prose(6), "de", "a", "x", "y"),
        (7, "Größe … 漢字 \U0001f600 <|endoftext|>    x", "de", None, "x", "y"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
