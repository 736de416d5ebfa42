"""Small documents made up for the tests, odd ones among them."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, anchors string, node string, n long"


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """``rows``: id, text, and maybe language and source; further columns have names that operators use inside."""
    return spark.createDataFrame([(*r, *[None] * (4 - len(r)), "x", "y", 7) for r in rows], SCHEMA)


def prose(seed: int, words: int, vocabulary: int = 400) -> list[str]:
    draw = random.Random(seed)
    return [f"w{draw.randrange(vocabulary)}" for _ in range(words)]


def odd_documents() -> list[tuple]:
    """Copies, near copies, shared passages, texts without words, short and long ones, and repeated rows."""
    base, other, shared = prose(1, 120), prose(2, 90), prose(3, 40)
    near = [*base[:60], "changed", *base[61:]]
    texts = [
        " ".join(base),
        " ".join(near),
        "\n".join(base),
        " ".join([*other, *shared]),
        " ".join([*shared, *prose(4, 70)]).upper(),
        " ".join([*shared, *prose(5, 80), *shared]),
        None,
        "",
        " \t\n ",
        "one two three",
        "One two three",
        "one two three four five",
        " ".join(["again"] * 60),
        " ".join(prose(6, 30_000)),
        "été über Straße " * 12,
    ]
    rows = [(i, t) for i, t in enumerate(texts)]
    return [*rows, rows[3], rows[6]]
