"""Small tables of invented texts, odd rows included."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string"


def invented(seed: int, words: int, letters: str = "abcdefgh") -> str:
    """A text of made-up words; the same seed gives the same text."""
    r = random.Random(seed)
    return " ".join("".join(r.choices(letters, k=r.randint(2, 6))) for _ in range(words))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Rows with nulls, blank and very long texts, ties and repeated rows."""
    long = invented(1, 30_000)
    rows = [
        (1, invented(2, 60), "en", "a"),
        (2, invented(2, 60), "en", "b"),
        (3, invented(2, 60).replace(" ", "\n", 5) + "  ", None, "a"),
        (4, None, "en", None),
        (5, "", "fr", "a"),
        (6, " \t\n", None, None),
        (7, long, "fr", "c"),
        (8, long + " end", "fr", "c"),
        (None, invented(2, 60), "en", "a"),
        (None, None, None, None),
        (10, invented(3, 40, "ñéß漢"), "de", "b"),
        (11, "123 %% ||", "de", "b"),
        (12, "one", "de", "b"),
        (12, "one", "de", "b"),
    ]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    """The odd rows with further columns whose names the operators use themselves."""
    df = spark.createDataFrame(odd_rows, DOCS)
    return df.selectExpr("*", "'x' as kept", "1 as rep", "2 as n", "'y' as size", "3 as target", "'z' as key", "0 as block")


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
