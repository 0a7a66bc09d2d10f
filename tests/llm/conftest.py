import os

import pytest


@pytest.fixture(scope="session")
def tables(data_root):
    """A small folder of corpus tables."""
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def docs_of(spark):
    """Makes documents of ``(doc_id, text)`` rows, with a column that operators might use themselves."""

    def make(rows):
        return spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, id string, component long")

    return make
