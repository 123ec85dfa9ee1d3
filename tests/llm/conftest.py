"""Fixtures for writing and loading synthetic documents."""

from __future__ import annotations

import pytest

from auditlake.llm.queries import read_table
from tests.llm.corpora import write_corpus


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure({"spark.sql.shuffle.partitions": "3"})


@pytest.fixture
def corpus(tmp_path_factory):
    """Return a factory that writes rows to a temporary corpus directory."""
    return lambda rows: write_corpus(tmp_path_factory.mktemp("corpus"), rows)


@pytest.fixture
def documents(spark, corpus):
    """Return a factory that builds a documents DataFrame from rows."""
    return lambda rows: read_table(spark, corpus(rows))
