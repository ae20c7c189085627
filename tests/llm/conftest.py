"""Fixtures for loading the shared sample corpus and disabling automatic broadcasts to force shuffle joins."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_documents(sample_dir):
    return pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()


@pytest.fixture
def no_broadcasts(setting):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
