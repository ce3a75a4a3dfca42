"""Shared dataset fixtures for the corpus tests."""

import os

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Corpus with nulls, duplicate rows and IDs, empty and huge texts, and conflicting columns."""
    data_dir = tmp_path_factory.mktemp("awkward-corpus")
    return corpora.write_corpus(data_dir, corpora.edge_case_rows(), corpora.BENCHMARK)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Corpus with the same table schemas but no rows."""
    return corpora.write_corpus(tmp_path_factory.mktemp("empty-corpus"), [], [])


@pytest.fixture(scope="session")
def large_data() -> str:
    """Path to a dataset of 10,000 documents, large enough to evaluate even rare labels."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
