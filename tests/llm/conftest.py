"""Shared tokenizer fixtures for the corpus tests."""

import pytest
from tokenizers import Tokenizer

from reportlake.llm.queries import production_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return production_vocabulary()


@pytest.fixture(scope="session")
def tokenizer(vocabulary) -> Tokenizer:
    return Tokenizer.from_str(vocabulary.definition)
