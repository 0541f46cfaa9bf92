"""Small document tables that the tests build."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, extra: str = ""):
    """Documents 0, 1, ... with the given texts; ``extra`` adds clashing columns."""
    rows = [(i, t, "en", f"src{i % 3}", len(t or "")) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.selectExpr("*", *([extra] if extra else []))


def words(rng: random.Random, n: int) -> str:
    """Made-up prose for the tests."""
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n))
