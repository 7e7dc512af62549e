from __future__ import annotations

import pytest

from tests.llm.texts import documents, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(big_spark):
    """Return edge-case documents in a session with automatic broadcast joins disabled."""
    return documents(big_spark, make_edge_case_rows())


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
