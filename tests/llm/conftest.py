import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Documents from (id, text) pairs, with further columns whose names clash with those operators add."""
    def build(rows):
        return spark.createDataFrame([(i, text, "x", 1) for i, text in rows],
                                     "doc_id long, text string, words string, score int")
    return build
