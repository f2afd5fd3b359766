import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars int"


@pytest.fixture(scope="session")
def make_docs(spark):
    """A documents table from (doc_id, text) pairs, spread over a few partitions."""

    def make(rows, partitions=3):
        full = [(k, text, "en", "web", None if text is None else len(text)) for k, text in rows]
        return spark.createDataFrame(full, SCHEMA).repartition(partitions)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made up for the tests: missing values, empty and long texts, ties and repeated rows."""
    return [
        (1, "the same short text"), (2, "the same short text"), (2, "the same short text"),
        (None, "the same short text"), (3, None), (4, ""), (5, " \n\t "), (6, "x"), (7, "é" * 5000),
        (8, " ".join(f"word{i}" for i in range(30_000))), (9, "\x01\x00 odd \U0001f600 signs"), (None, None),
    ]
