"""Fixtures for the sample corpus."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_folder(sample_libraries):
    return str(sample_libraries / "sf0.01")


@pytest.fixture(scope="session")
def sample_rows(corpus_folder):
    table = pq.read_table(
        f"{corpus_folder}/documents.parquet", columns=["doc_id", "text"]
    )
    return list(zip(*table.to_pydict().values()))
