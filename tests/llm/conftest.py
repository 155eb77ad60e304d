"""Data directory fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpora import write_data_dir


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("empty_corpus"), empty=True)
