import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score double, words string, keys string"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents from texts, with columns named like some that operations use inside."""

    def make(texts, langs=None, sources=None):
        rows = [
            (i, t, langs[i] if langs else "en", sources[i] if sources else f"s{i % 3}", None, "x", None)
            for i, t in enumerate(texts)
        ]
        return spark.createDataFrame(rows, SCHEMA)

    return make
