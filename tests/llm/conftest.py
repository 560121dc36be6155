"""Fixtures for the reference tokenizer and for exercising large-table code paths on small inputs."""

import pytest
from tokenizers import Tokenizer

from gridloom.llm.tokenizer import default_path


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(default_path())


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Disable size-based broadcasts and treat join keys with more than ten rows as skewed."""
    monkeypatch.setattr("gridloom.operators.joins.BROADCAST_BYTES", 0)
    monkeypatch.setattr("gridloom.operators.joins.ROWS_PER_SALT", 10)
