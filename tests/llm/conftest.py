"""Small document tables for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, item string, kept string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table of the given texts, with further columns whose names operators use themselves."""

    def make(texts, first_id=0):
        rows = [(first_id + i, t, None, "s", len(t or ""), 0.5, "x", "y") for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, SCHEMA)

    return make


@pytest.fixture(scope="session")
def prose():
    """A function that makes ``n`` invented words from a seed."""

    def make(n, seed=0):
        choose = random.Random(seed)
        syllables = ["ta", "ro", "mi", "len", "su", "kor", "ép", "ñi", "wa", "dro"]
        return " ".join("".join(choose.choices(syllables, k=choose.randint(1, 4))) for _ in range(n))

    return make
