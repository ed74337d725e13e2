import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table with extra columns from (id, text) rows."""

    def make(rows):
        rows = [(i, text, "x", None) for i, text in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, component_id string, runs array<int>")

    return make
