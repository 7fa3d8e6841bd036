"""Small made-up corpora for the tests of corpus operators."""

from __future__ import annotations

import random

SYLLABLES = ["ta", "né", "or", "um", "zi", "ß", "the", "And", "ko", "re", "日", "x9"]

# Rows every operator must take: NULL, empty, blank, one word, repeated rows, a NULL id.
ODD = [(9001, None), (9002, ""), (9003, " \n\t "), (9004, "word"), (9005, "twice the same row"), (9005, "twice the same row"),
       (None, "no id here"), (9006, "a" * 70_000), (9007, "\n\n\n")]


def word(rng: random.Random) -> str:
    return "".join(rng.choice(SYLLABLES) for _ in range(rng.randint(1, 4)))


def text(rng: random.Random, words: int) -> str:
    return "".join(word(rng) + rng.choice([" ", " ", " ", "  ", "\n", ", ", "\t"]) for _ in range(words))


def documents(spark, rows):
    """Rows of (doc_id, text) as a documents table with some further columns."""
    return spark.createDataFrame([(i, t, "en", "src0", len(t or "")) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
