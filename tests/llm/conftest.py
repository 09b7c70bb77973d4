"""Fixtures for the corpus operators: small documents made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

from retentio.llm import tables


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """A function that makes a documents table of texts, numbered from 1, with an extra column."""
    def make(texts: list[str | None], sources: list[str | None] | None = None):
        rows = [(i, t, "en", (sources or ["s"] * len(texts))[i - 1], None, 7) for i, t in enumerate(texts, 1)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size int")
    return make


@pytest.fixture(scope="session")
def sentences():
    """A function that makes a text of invented words."""
    def make(seed: int, words: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choice("abcdeilmnorstu") for _ in range(draw.randint(2, 8))) for _ in range(words))
    return make


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], tables.DOCUMENTS)
