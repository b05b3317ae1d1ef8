"""Small tables of documents with odd rows."""

import os

import pytest

# Columns whose names the operators use themselves.
SCHEMA = ("doc_id long, text string, lang string, row int, bits int, language string, score int, "
          "n_words int, label_id int, count int")

#: Texts made up for the tests: empty, blank, very long, repeated, mixed scripts, marks of tokenizers.
ODD_TEXTS = [None, "", " \n\t", "word", "word", "Two  words", "a b 　c", "▁x ▁▁ y\x00z", "漢字 é ﬁ 😀",
             "<s> </s> <|endoftext|> <0x0A>", "x" * 30_000, "one two three four five six seven eight nine ten. " * 900,
             "It's 12.5% of the\r\nWHOLE thing, isn't it?\x1c\x85end", "***"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, "en" if i % 2 else None, *([i] * 2), "x", *([i] * 4)) for i, t in enumerate(ODD_TEXTS)]
    rows += [(3, "word", "en", 1, 1, "x", 1, 1, 1, 1), (None, "word", None, *([None] * 7)),
             (None, None, None, *([None] * 7))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
