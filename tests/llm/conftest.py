"""Shared corpus directory and vocabulary fixtures for the LLM tests."""

import pytest

from quotemill.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def corpus_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()
