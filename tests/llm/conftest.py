import os

import pytest

from trialsift.llm import jobs
from trialsift.llm.lattice import Vocabulary


@pytest.fixture(scope="session")
def tokenizer_dir():
    """Return the directory containing the public tokenizers."""
    if jobs.TOKENIZER_DIR_ENV_VAR not in os.environ:
        pytest.skip(f"{jobs.TOKENIZER_DIR_ENV_VAR} does not name the tokenizers")
    return os.environ[jobs.TOKENIZER_DIR_ENV_VAR]


@pytest.fixture(scope="session")
def vocabulary(tokenizer_dir):
    return Vocabulary.from_ranks(
        jobs.tokenizer_file(jobs.LANGUAGE_VOCABULARY, tokenizer_dir)
    )
