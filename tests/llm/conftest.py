"""Shared fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pytest

from brandloom.llm.queries import TOKENIZER_FILE
from tests.helpers import create_df
from tests.llm.corpora import EDGE_CASE_SCHEMA, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    return create_df(spark, EDGE_CASE_SCHEMA, make_edge_case_rows())


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE)
