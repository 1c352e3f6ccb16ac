"""Frames shared by the tests of the text operators."""

from __future__ import annotations

import pytest

from tests.llm.texts import corpus


@pytest.fixture(scope="session")
def texts():
    return corpus()


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The made-up corpus with extra columns whose names the operators use inside."""
    rows = [(i, t, "en", f"s{i % 4}", None, 7) for i, t in texts]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, home int"
    ).repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.limit(0)
