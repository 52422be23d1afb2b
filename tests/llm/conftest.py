import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Builds documents from ``(doc_id, text, source)`` rows, with columns whose names operators also use inside."""

    def build(rows):
        full = [(i, t, "en", s, len(t or ""), "x", 7) for i, t, s in rows]
        schema = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, block int"
        return spark.createDataFrame(full, schema).repartition(3)

    return build
