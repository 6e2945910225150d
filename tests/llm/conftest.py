import os
from pathlib import Path

import pytest

# Python workers import the package by this path.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [str(Path(__file__).parents[2]), os.environ.get("PYTHONPATH")]))

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_documents(spark):
    """Documents from texts, numbered from 0, with columns that operators don't know."""

    def make(texts, source="a"):
        rows = [(i, text, "en", source, None if text is None else len(text), "x", 1) for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENTS + ", match string, n_words int")

    return make
