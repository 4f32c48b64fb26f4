"""Small made-up documents for the text operators, odd ones included."""

import pytest

WORDS = "the of and to in that is was he for it with as his on be at by had not are but from or have".split()


def prose(seed: int, n: int) -> str:
    """Invented prose: words in an order that depends on ``seed``."""
    out = []
    for k in range(n):
        seed = (seed * 1103515245 + 12345) % 2**31
        out.append(WORDS[seed % len(WORDS)] + str(seed // 64 % 40) * (seed % 3 == 0))
    return " ".join(out)


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank, tiny and very long texts, equal texts, a repeated row, and columns with names that clash."""
    long = "\n".join(prose(i, 60) for i in range(400))
    rows = [
        (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, prose(5, 300)), (6, prose(5, 300)), (7, long),
        (8, prose(8, 200)), (8, prose(8, 200)), (9, "x" * 30_000), (10, "▁ ünï  <|endoftext|>　漢字 \r\n\n end "),
    ]
    names = "doc_id long, text string, score int, kept string, tokens string, node int, word string"
    return spark.createDataFrame([(i, t, 1, "a", "b", 2, "c") for i, t in rows], names)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("false")


@pytest.fixture(scope="session")
def no_labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")
