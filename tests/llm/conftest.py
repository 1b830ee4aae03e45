"""Tables shared by the text tests. Their texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Documents with nulls, empty and very long texts, copies, near copies and a repeated row."""
    rng = random.Random(4)
    texts = [sentence(rng, rng.randint(30, 120)) for _ in range(25)]
    for base in texts[:8]:
        for changes in (1, 2, 4, 8):
            words = base.split()
            for _ in range(changes):
                words[rng.randrange(len(words))] = sentence(rng, 1)
            texts.append(" ".join(words))
    texts += [texts[0], texts[0].upper(), None, "", " \n\t ", "one", "two words", "one", "ß É 漢字 \U0001f600",
              sentence(rng, 30_000)]
    rows = [(k, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", None]), len(t or ""))
            for k, t in enumerate(texts)]
    return [*rows, rows[3]]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS).repartition(4)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
