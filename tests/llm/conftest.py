"""Expensive session-scoped fixtures shared by the corpus tests."""

import pytest

from saleyard.llm.pii.model import default_model
from saleyard.llm.tokenizer import Tokenizer


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.load()


@pytest.fixture(scope="session")
def span_model(spark):
    return default_model(spark)
