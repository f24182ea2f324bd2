"""Small made-up documents that every text operator must cope with."""

import pytest

WORDS = "river stone market winter letter garden silver train".split()
LONG = " ".join(WORDS[k * k % 8] + str(k % 97) for k in range(60_000))

# Made up for the tests: (doc_id, text, id, size); the last two columns clash with usual names.
ODD_ROWS = [
    (1, None, "a", 1),
    (2, "", "b", None),
    (3, " \t\r\n\x0b\x0c ", None, 3),
    (4, "one", "d", 4),
    (5, "Été   é ß   x\n\n\U0001f600 \U0001f600", "e", 5),
    (6, LONG, "f", 6),
    (6, LONG, "f", 6),
    (7, "Same text in two rows of the table", "g", 7),
    (8, "Same text in two rows of the table", "h", 8),
    (None, "a row without an id", None, None),
    (9, "nul \x00 and ▁ mark​", "i", 9),
]
ODD_SCHEMA = "doc_id bigint, text string, id string, size int"


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(ODD_ROWS, ODD_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], ODD_SCHEMA)


@pytest.fixture(scope="session")
def some_docs(spark, data_root):
    """The documents of the smallest table set, as rows of (doc_id, text)."""
    table = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    return table, [(r.doc_id, r.text) for r in table.collect()]
