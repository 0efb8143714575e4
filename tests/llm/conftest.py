"""Small made-up corpora for the corpus operators."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, n_words string, place string"


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    """Invented documents: NULL, empty, blank, very long, equal and nearly equal ones."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    base = prose(200).split()
    rows: list[tuple[int, str | None]] = [(0, None), (1, ""), (2, " \n\t"), (3, "One two"), (4, "one TWO"), (5, prose(20000))]
    rows += [(10 + i, prose(rng.randint(1, 300))) for i in range(60)]
    for i in range(40):  # near copies: a few words of one text are changed
        copy = list(base)
        for _ in range(rng.randint(0, 6)):
            copy[rng.randrange(len(copy))] = prose(1)
        rows.append((100 + i, " ".join(copy)))
    return rows + [(200 + i, rows[8][1]) for i in range(5)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The documents with two further columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in texts], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
