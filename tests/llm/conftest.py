import pytest

# Made-up documents: copies, near copies, repeated rows, nulls, a very long text, and columns named like inner ones.
WORDS = "the quick brown fox jumps over one lazy dog while seven old men watch from a tall green hill".split()
STORY = " ".join(WORDS[(i * i) % 19] + str(i % 7) for i in range(300))
ROWS = [
    (1, STORY, "a", 1), (2, STORY, "a", 2), (3, STORY + " end", "b", 3), (4, None, "b", 4), (5, "", None, 5), (None, "no id here", None, 6),
    (7, "one", "c", 7), (7, "one", "c", 7), (8, " ".join(f"w{i}" for i in range(30_000)), "a", 8), (9, "Zwei Wörter\tund\nmehr é", "b", None),
    (10, "one", "d", 9),
]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame([(*r, "x", 0) for r in ROWS], "doc_id long, text string, source string, row long, key string, id int").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
