"""Small document tables for the tests, odd rows included. All texts are made up."""

import random

SCHEMA = "doc_id long, text string, item int, row string, size int"
VOCABULARY = [a + b for a in ("ka", "lo", "mi", "Ne", "ru", "zé") for b in ("ban", "dor", "fel", "gim", "sot")]


def sentence(rng, n):
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


def documents(spark, texts):
    """(doc_id, text) pairs as a table whose other columns have names that operators use inside."""
    return spark.createDataFrame([(i, t, 1, "x", None) for i, t in texts], SCHEMA)


def odd_texts():
    """Nulls, empty and white-space texts, repeated rows, a long text and near copies."""
    rng = random.Random(5)
    base = sentence(rng, 120).split(" ")
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in (0, 30, 60, 119)]
    return [(1, None), (2, ""), (3, " \n\t"), (4, "Kaban"), (5, "kaban"), (6, "one two"), (6, "one two"), (None, " ".join(base)),
            (7, " ".join(base)), (8, " ".join(base).replace("a", "A")), *enumerate(near, 10), (20, sentence(rng, 5000)), (21, "ab cd  x")]
