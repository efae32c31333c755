"""Small corpora built for the tests, with the odd rows that real tables bring."""

from __future__ import annotations

import os
import random
import sys

import pytest

from canopy.sources.store import Store

sys.path.insert(0, os.path.dirname(__file__))

SCHEMA = "doc_id bigint, text string, lang string, source string, digest string, copies int"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    """(doc_id, text): copies, near copies, a shared passage, a repeated line, nulls, blanks and a very long text."""
    rng = random.Random(5)
    rows = [sentence(rng, rng.randint(1, 90)) for _ in range(30)]
    passage = sentence(rng, 60)
    rows += [f"{sentence(rng, 20)} {passage} {sentence(rng, 20)}" for _ in range(3)]
    rows += [rows[0].upper(), rows[0], rows[0], rows[5] + " x", "same line\n" * 60, "É é", "é é"]
    rows += [None, None, "", " \n\t", "one", "one two", "ONE two", sentence(rng, 30_000)]
    return list(enumerate(rows))


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with columns named like those the operators use inside."""
    rows = [(i, t, None if i % 7 == 0 else "xy"[i % 2], None if i % 5 == 0 else f"s{i % 4}", "taken", i) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture
def store(spark, scratch):
    return Store(spark, scratch)


@pytest.fixture
def odd_docs(spark):
    """Rows that repeat a doc_id or have none."""
    return spark.createDataFrame([(None, "a b c d"), (None, None), (1, "a b c d"), (1, "a b c d"), (1, None), (2, "q")], "doc_id bigint, text string")
