"""Shared fixtures, including edge-case and empty corpora that every operator must handle."""

import pytest

from strata.llm.tokenizer import tokenizer_path
from tests.llm.corpus import make_documents, make_edge_case_documents


@pytest.fixture(scope="session")
def odd(spark):
    return make_edge_case_documents(spark)


@pytest.fixture(scope="session")
def nothing(spark):
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def word_bpe():
    return tokenizer_path("word_bpe_49k.json")
