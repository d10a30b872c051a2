import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, size long, words int, score string"


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table from (id, text) or (id, text, source), with more columns that operators use inside."""

    def make(rows):
        full = [(r[0], r[1], None, r[2] if len(r) > 2 else "a", len(r[1] or ""), "x", 7, 1, "y") for r in rows]
        return spark.createDataFrame(full, SCHEMA)

    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Null ids and texts, empty, blank and very long texts, repeated rows and characters of all sizes."""
    long_line = " ".join(f"word{i % 997}" for i in range(30_000))
    return [
        (1, None), (2, ""), (3, " \n\t\n "), (None, "no id here"), (None, None), (4, long_line), (5, "x" * 200_000),
        (6, "same row same row"), (6, "same row same row"), (7, "😀 é ß\n\n😀 é ß one"), (8, "one", None),
    ]
