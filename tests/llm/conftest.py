"""Fixtures of the corpus tests: small tables of documents that the tests make up."""

from __future__ import annotations

import pytest

LONG = "wide meadow under open sky " * 6_000  # several fingerprint chunks


@pytest.fixture
def table(spark):
    """Builds a documents table from (doc_id, text) pairs, with an extra column that clashes."""
    def build(rows, extra: str = "kept"):
        return spark.createDataFrame([(i, t, f"x{n}") for n, (i, t) in enumerate(rows)],
                                     f"doc_id long, text string, `{extra}` string")
    return build


@pytest.fixture
def odd_rows():
    """Null, empty, blank, very long, repeated and non-ASCII texts; a repeated row and a repeated id."""
    return [(1, None), (2, ""), (3, " \t\n\x0b\r "), (4, LONG), (5, LONG.upper()), (6, "Grüße, ÉTÉ 你好\n\nend"),
            (7, "one\ntwo\none"), (7, "one\ntwo\none"), (8, "one\ntwo\none"), (9, "a"), (9, "b"), (10, "\n")]
