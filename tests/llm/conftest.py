import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))

import pytest

#: Invented rows for the tests: nulls, empty and long texts, repeated rows and ids.
ODD_DOCUMENTS = [
    (1, "The quick brown fox jumps over the lazy dog near the river bank today", "en", "a", 1),
    (1, "The quick brown fox jumps over the lazy dog near the river bank today", "en", "a", 1),
    (2, None, "en", None, 0),
    (3, "", None, "b", None),
    (4, "   \n\t ", "en", "b", 6),
    (5, "word " * 30000, "en", "a", 150000),
    (6, "x" * 70000, "de", "c", 70000),
    (7, "Straße über Köln 🎉 ﬁn", "de", "a", 20),
    (None, "a row without an id", "en", "a", 19),
    (8, "12345 67890 !!!", "en", "b", 15),
]
DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Odd rows with one more column, whose name clashes with ones the operators use."""
    rows = [(*r, i) for i, r in enumerate(ODD_DOCUMENTS)]
    return spark.createDataFrame(rows, DOCUMENT_COLUMNS + ", size int").withColumnRenamed("size", "score")


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT_COLUMNS)
