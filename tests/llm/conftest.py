"""Documents for the operators' tests."""

from __future__ import annotations

import os
import random

import pytest

from textmill.session import read_table

SCHEMA = "doc_id long, text string, source string, n long, id long, bucket string, content string"


def made_up_texts() -> list[str | None]:
    """Texts made up for the tests: null, empty, blank, very long, copies, near copies, shared passages."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abcdefghilmnorst", k=draw.randint(2, 9))) for _ in range(900)]
    prose = lambda n: " ".join(draw.choices(vocabulary, k=n))
    texts: list[str | None] = [None, "", " \t\n", "one", "One", "two words", "two  words ", prose(30_000)]
    for _ in range(25):
        text = prose(draw.randint(5, 300)) + ".\n" + prose(draw.randint(5, 60)) + "!"
        texts.append(text)
        if draw.random() < 0.5:
            texts.append(text.replace(" ", "\n", 3))
            texts.append(text)
        words = text.split()
        for _ in range(draw.randint(0, 5)):
            near = list(words)
            near[draw.randrange(len(near))] = draw.choice(vocabulary)
            texts.append(" ".join(near))
    passage = prose(60)
    texts += [f"{prose(40)} {passage} {prose(9)}" for _ in range(6)]
    texts += [" ".join([prose(12)] * 9), "# $ 1 22 333 <b>É</b> ΑΣ <|endoftext|> it's we'll x\x1cy  z", "same line\n" * 30]
    return texts


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents with repeated rows and columns whose names the operators use themselves."""
    rows = [(7 * i % 1000, t, [None, "a", "b", "é"][i % 4], i, 1, "x", "y") for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def table_docs(spark):
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents")


@pytest.fixture(params=["odd_docs", "table_docs"])
def docs(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def null_rows(spark):
    """Two equal rows that are null in every column, and one with an id."""
    return spark.createDataFrame([(None,) * 7, (None,) * 7, (3,) + (None,) * 6], SCHEMA)


@pytest.fixture
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
