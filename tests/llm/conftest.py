import pytest

SCHEMA = "doc_id LONG, text STRING, source STRING, kept BOOLEAN, component_id LONG, size STRING"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Invented rows for the tests: nulls, empty and long texts, copies, a
    repeated row, and extra columns named like some of the results."""
    long = " ".join(f"word{i % 977}x{i % 13}" for i in range(30_000))
    base = " ".join(f"alpha{i}" for i in range(120))
    rows = [(1, base, "a"), (2, base, "a"), (3, base.replace("alpha60", "changed"), "b"), (4, None, "b"),
            (5, "", None), (6, " \n\t ", None), (7, long, "b"), (8, "one", "a"), (8, "one", "a"),
            (9, "one two", None), (10, "ΑΣ é <|endoftext|> It's x\x00y\n\nit's", "c"),
            (11, "same line here\n" * 40, "c"), (12, base.upper(), "c")]
    return spark.createDataFrame([(i, t, s, None, -1, "big") for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
