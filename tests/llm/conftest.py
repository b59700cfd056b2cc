import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, token string, n int, block int, component string"


@pytest.fixture
def docs(spark):
    """Rows as a documents table, with further columns whose names the operators use themselves."""

    def make(texts, source="s", start=0):
        rows = [(start + i, text, "en", source, None, "x", 1, 2, "y") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, DOCS)

    return make
