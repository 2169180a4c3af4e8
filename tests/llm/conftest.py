"""TOKENIZER_DIR names the folder that holds the tokenizer files."""

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ.get("TOKENIZER_DIR") or pytest.fail(
        "set TOKENIZER_DIR to the folder of the tokenizer files"
    )
