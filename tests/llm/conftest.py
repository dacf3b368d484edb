import pytest

#: Made-up rows with the oddities a corpus has.
ODD = [
    (1, "the quick brown fox jumps over the lazy dog near the old river bank", "a", 7),
    (2, None, "a", 7),
    (3, "", None, 7),
    (4, "the quick brown fox jumps over the lazy dog near the old river bank", "b", None),
    (4, "the quick brown fox jumps over the lazy dog near the old river bank", "b", None),
    (None, "Été à la mer\n\nété à la mer", "b", 7),
    (5, "word " * 50_000, None, 7),
    (6, "   \n\t ", "c", 7),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd rows whose extra columns are named like those the operators add or use."""
    schema = "doc_id long, text string, source string, size int"
    docs = spark.createDataFrame(ODD, schema)
    for name in ("score", "shard", "slot", "taken", "removed", "block", "line", "carried_", "quality", "fingerprint"):
        docs = docs.selectExpr("*", f"'own' as {name}")
    return docs


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
