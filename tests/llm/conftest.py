"""Fixtures for tokenizers and generated corpora."""

import os

import pytest
from tokenizers import Tokenizer

from tallygrid.llm.tokenizer import resolve_tokenizer_path


class Vocabulary:
    """Loads a tokenizer file and provides reference token IDs by encoding whole texts with ``tokenizers``."""

    def __init__(self, name: str) -> None:
        self.path = resolve_tokenizer_path(name)
        self.tokenizer = Tokenizer.from_file(self.path)

    def ids(self, text: str | None) -> list[int]:
        return self.tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def byte_bpe() -> Vocabulary:
    return Vocabulary("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_bpe() -> Vocabulary:
    return Vocabulary("word_bpe_49k.json")


@pytest.fixture(scope="session")
def large_corpus() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
