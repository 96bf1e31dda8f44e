"""Small tables built by the tests of the corpus operators."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text[, source]) tuples; it has
    extra columns whose names clash with common working names."""

    def build(rows):
        full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", len(r[1] or "")) for r in rows]
        df = spark.createDataFrame(full, DOCUMENTS)
        return df.selectExpr("*", "'x' AS hash", "1 AS size", "2 AS position", "'y' AS shard", "3 AS component_id")

    return build
