"""Shared fixtures for the corpus operator tests."""

import random

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from carelake.llm.queries import TOKENIZER_FILE
from carelake.llm.tokenizer import get_vocabulary_path


@pytest.fixture
def draw() -> random.Random:
    return random.Random(11)


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return get_vocabulary_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library(tokenizer_path) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="session")
def sample_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def sample_documents(sample_dir) -> list[dict]:
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
