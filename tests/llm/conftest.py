"""Odd rows that every corpus operator has to take."""

from __future__ import annotations

import pytest

ODD_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id long, fingerprint string, row string, value string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls, empty, blank and long texts, repeated rows and ids, and columns named like the operators' own."""
    long_text = " ".join(f"word{i % 977} and{i}" for i in range(20_000))
    rows = [(1, "One short text, with a few words in it for a start."), (2, None), (3, ""), (4, " \n\t "), (5, long_text),
            (6, "One short text, with a few words in it for a start."), (6, "One short text, with a few words in it for a start."),
            (6, "The same id with another text."), (None, "No id here, but words all the same."), (None, None), (9, "Ünïcode 漢字 \x1c ß İ")]
    return spark.createDataFrame([(i, t, None, "s", None, 7, "f", "r", "v") for i, t in rows], ODD_SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], ODD_SCHEMA)
