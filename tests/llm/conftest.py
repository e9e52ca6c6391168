"""Small document tables that the tests build."""

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def docs(spark):
    """Builds a documents table from texts or (doc_id, text) pairs, with columns of clashing names."""
    def build(texts, **columns):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        frame = spark.createDataFrame([(i, t, None, "made up", None) for i, t in rows], COLUMNS)
        for name in ("id", "digest", "fingerprint", "n", "start", "words", "length"):
            frame = frame.selectExpr("*", f"'clash' AS {name}")
        return frame
    return build
