"""Small corpus fixtures shared by the corpus operator tests."""

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    with_conflicting_columns,
)
from tests.support import get_data_folder
from txnsieve.llm.queries import TOKENIZER_NAME
from txnsieve.llm.tokenizer import TokenizerFile


@pytest.fixture(scope="session")
def odd_docs(table):
    """Return ``EDGE_CASE_DOCUMENTS`` in multiple partitions, with extra columns that collide with internal names."""
    return with_conflicting_columns(
        table(EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA).coalesce(3)
    )


@pytest.fixture(scope="session")
def no_docs(table):
    """Return an empty DataFrame with the document schema."""
    return table([], DOCUMENT_SCHEMA)


@pytest.fixture(scope="session")
def corpus_folder():
    """Return the data folder for end-to-end query tests."""
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def corpus(corpus_folder):
    """Load the documents in ``corpus_folder`` as a pandas DataFrame."""
    return pq.read_table(f"{corpus_folder}/documents.parquet").to_pandas()


@pytest.fixture(scope="session")
def byte_bpe():
    """Load the tokenizer file used by the queries."""
    return TokenizerFile.read(TOKENIZER_NAME)
