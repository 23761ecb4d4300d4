"""Small made-up documents for the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, id string, part string, length string"
WORDS = [f"{a}{b}" for a in ("ka", "lo", "mi", "tera", "su") for b in ("n", "po", "ri", "veld", "x", "zu")]


def prose(seed, words=60):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) for _ in range(words)).capitalize() + "."


def odd_documents(spark):
    """NULLs in every column, empty and blank texts, one very long text, ties, repeated rows,
    and extra columns named like the operators' own."""
    long_text = "\n".join(prose(i, 200) for i in range(200))
    rows = [(1, None, None, None), (2, "", "a", "s"), (3, " \t\n ", "a", "s"), (None, prose(1), "a", None),
            (4, long_text, "a", "s"), (5, prose(2), None, "t"), (5, prose(2), None, "t"), (None, None, None, None),
            (6, prose(2), "und", ""), (7, "A # B", "a", "t"), (0, prose(2) + " X", None, "")]
    return spark.createDataFrame([(*row, "x", "x", "x") for row in rows], SCHEMA)
