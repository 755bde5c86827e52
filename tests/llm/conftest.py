import pytest

SCHEMA = "doc_id long, text string, row string, start int, words array<string>, score double"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table with extra columns whose names the operators also use."""

    def make(rows):
        return spark.createDataFrame([(i, t, "kept", 1, ["w"], 0.5) for i, t in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def plain(data_root, spark):
    """Texts of the smallest documents table as (doc_id, text)."""
    return [tuple(r) for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select("doc_id", "text").collect()]
