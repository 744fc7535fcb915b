"""Fixtures for the corpus operators."""

import pytest

from kerbline.llm.tokens import Vocabulary, resolve_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load(resolve_tokenizer_path("byte_bpe_50k.json"))
