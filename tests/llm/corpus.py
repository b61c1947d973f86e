"""Small made-up documents for the tests of the corpus operations."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, member string, size int"


def words(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=draw.randint(2, 7))) for _ in range(count))


def documents(spark, texts):
    """A table of documents with ids from 0 and two columns whose names operations also use inside."""
    rows = [(i, t, None, "made up", None if t is None else len(t), "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD_TEXTS = [None, "", " ", "one", "one", "two  spaces and\ttabs \n\n lines\n", "ünï ▁ 日本語 👩‍👧   x",
             "don't it's <|endoftext|> </s>", "x" * 3000, words(1, 6000)]
