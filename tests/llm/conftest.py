"""Shared fixtures that load public tokenizers for the corpus tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from cardwright.llm.vocabulary import DEFAULT_FILE, Vocabulary


def _load_tokenizer(file_name):
    path = Path(os.environ["TOKENIZER_DIR"], file_name)
    return Vocabulary(path), Tokenizer.from_file(str(path))


@pytest.fixture(scope="session", params=[DEFAULT_FILE, "byte_bpe_50k.json"])
def any_tokenizer(request):
    """Return a Vocabulary and the reference Hugging Face tokenizer loaded from the same file."""
    return _load_tokenizer(request.param)


@pytest.fixture(scope="session")
def word_tokenizer():
    return _load_tokenizer(DEFAULT_FILE)
