from __future__ import annotations

import os

import pytest

from shelftick.llm.tokenizer import tokenizer_file


@pytest.fixture(scope="session")
def tokenizer_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizer_file


@pytest.fixture
def tiny_batches(spark):
    """Use small Arrow batches and disable AQE coalescing so groups span batches and partitions."""
    settings = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
