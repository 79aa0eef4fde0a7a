"""Shared helpers: small document tables that tests make up, odd rows included."""

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a table with the columns of documents from (doc_id, text[, source]) rows."""
    def build(rows):
        return spark.createDataFrame([(i, text, "en", source[0] if source else "s", len(text or "")) for i, text, *source in rows], SCHEMA)
    return build


@pytest.fixture()
def documents_folder(spark, scratch):
    """Write whole rows of ``documents`` that a test makes up, and give the folder of tables."""
    def build(rows, schema=SCHEMA):
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
        return scratch
    return build
