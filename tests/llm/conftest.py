"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, kept boolean, text_counts int"


def prose(seed: int, words: int) -> str:
    """Made-up text of lower-case words in sentences."""
    draw = random.Random(seed)
    syllables = ["the", "an", "or", "ti", "re", "wo", "li", "ma", "es", "ku"]
    made = ["".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(words)]
    return " ".join(w + (".\n" if draw.random() < 0.1 else "") for w in made)


def odd_rows() -> list[tuple]:
    """Null and empty texts, white space only, very long words and texts, repeated rows and ids."""
    return [
        (900, None, "en", "a"),
        (901, "", "en", None),
        (902, " \t\n\r\x0b\x0c ", None, "a"),
        (903, "one", "en", "a"),
        (904, "x" * 50_000, "en", "a"),
        (905, prose(5, 30_000), "en", "a"),
        (906, "ÀÉÎ 日本 𝕏    end\x85", "fr", "a"),
        (907, "same row", "en", "a"),
        (907, "same row", "en", "a"),
        (908, "One\x0bTWO three\tfour", None, None),
        (909, "one two THREE\n\nfour", None, None),
    ]


def table(spark, rows):
    """Documents with further columns whose names operators use themselves."""
    return spark.createDataFrame(
        [(i, text, lang, source, len(text or ""), True, 1) for i, text, lang, source in rows], SCHEMA
    )


@pytest.fixture(scope="session")
def odd_docs(spark):
    return table(spark, [(i, prose(i, 80 + i), "en", "b") for i in range(20)] + odd_rows())


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
