"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import os

import pytest

# Python workers import the library too.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, bucket int"


def sentence(seed: int, words: int) -> str:
    """Words that no other seed has."""
    return " ".join(f"w{seed}x{i}" for i in range(words))


@pytest.fixture(scope="session", autouse=True)
def worker_path(spark):
    spark.sparkContext.environment["PYTHONPATH"] = ROOT


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty and very long texts, repeated rows, a null id, and columns named like results."""
    long_text = sentence(7, 30_000)
    texts = [
        (1, sentence(1, 60)), (2, sentence(1, 60)), (3, sentence(1, 59) + " changed"), (4, sentence(2, 40)),
        (5, None), (6, ""), (7, long_text), (8, "one two"), (9, "one two"), (10, "same " * 80),
        (11, sentence(3, 30) + " " + sentence(1, 25)), (12, sentence(2, 40)), (12, sentence(2, 40)), (None, sentence(4, 30)),
        (13, " \t\n"), (14, " ".join(["no", "break"]) + " ok"),
    ]
    return spark.createDataFrame([(i, t, None, "s", None if t is None else len(t), "x", 3) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
