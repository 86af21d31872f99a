"""Small tables for the tests of text operators."""

import random


def documents(spark, rows):
    """A documents table with further columns whose names the operators also use inside."""
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    return frame.selectExpr("'x' AS id", "'y' AS key", "doc_id", "text", "7 AS n", "'z' AS digest", "'w' AS component", "0 AS sha")


def odd_texts():
    """Null, empty, blank, very long and odd texts."""
    long_text = " ".join(f"w{i % 977}x{i}" for i in range(60_000))
    return [None, "", " ", "\n\t", "a", "  two  spaces ", "\x00\x1c\x85 　", "é́ ß \U0001f600\U0001f468‍\U0001f469", "..!?", long_text]


def sentence(rnd: random.Random, words: int, vocabulary: int = 400) -> str:
    return " ".join(f"w{rnd.randrange(vocabulary)}" for _ in range(words))
