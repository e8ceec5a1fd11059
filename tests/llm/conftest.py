"""Helpers of the text-operator tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a document table from texts, with columns that clash with internal names."""

    def build(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        return spark.createDataFrame(
            [(i, t, "en", "s", None, 1, 2) for i, t in zip(ids, texts)],
            "doc_id long, text string, lang string, source string, n_chars long, hash int, found int",
        ).repartition(3)

    return build
