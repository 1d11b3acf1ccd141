"""Small document tables that the tests build; every text is made up for them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, component_id string, id int"
BREAKS = " \t\n\x0b\x0c\r"


def odd_documents(spark):
    """Nulls in every column, empty and blank texts, repeated rows and ids, one very long text, clashing column names."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(300)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(1, 60))) for _ in range(30)]
    shared = "This line stands in several documents"
    texts = [f"{t}\n  {shared.upper()} \nend" if i % 4 == 0 else t for i, t in enumerate(texts)]
    texts += [None, "", " \n\t ", "élan vital ça \U0001d4d0", " ".join(rng.choice(words) for _ in range(60000)), texts[3], texts[3] + " x"]
    rows = [(i, t, "xx" if i % 3 else None, f"s{i % 4}" if i % 5 else None, 1, "c", 1) for i, t in enumerate(texts)]
    rows += [rows[3], rows[4], (None, "text without an id", "xx", "s1", None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
