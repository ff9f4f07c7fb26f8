import pytest

# Made-up texts with the odd cases that every operator must take: NULL, empty, only signs, repeats.
ROWS = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank today", "a", "en"),
    (2, "the quick brown fox jumps over the lazy dog near the old river bank today", "a", "en"),
    (3, None, None, None),
    (4, "", "b", None),
    (5, "?! ...", "b", "en"),
    (6, "Der schnelle Fuchs springt über den faulen Hund und läuft weiter", "b", "de"),
    (6, "Der schnelle Fuchs springt über den faulen Hund und läuft weiter", "b", "de"),
    (7, "word " * 5000, "a", "en"),
    (None, "no id here", "a", "en"),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with an extra column named like the operators' own."""
    return spark.createDataFrame([(*r, "x") for r in ROWS], "doc_id long, text string, source string, lang string, score string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
