import pytest

from bailwatch.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="bailwatch-llm-tests", shuffle_partitions=4)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table with a clashing extra column from (id, text, source, lang)."""

    def make(rows):
        full = [(i, text, lang, source, 0, "x") for i, text, source, lang in rows]
        return spark.createDataFrame(
            full, "doc_id long, text string, lang string, source string, size long, key string")

    return make
