import os

import pytest


@pytest.fixture(scope="session")
def tokenizers() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture
def documents(spark):
    """Makes a table of documents from texts; ids count from 1, and some columns clash with result names."""
    def make(texts, sources=None):
        rows = [(i, t, "en", s, 0, "x") for i, (t, s) in enumerate(zip(texts, sources or ["a"] * len(texts)), 1)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long, fingerprint string")
    return make
