"""Rows that the tests of the corpus operators build. All texts are made up."""

import random

SPACE = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, source string"
SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi zo na ke li mo tu pa".split()


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, one word, non-ASCII words, one very long text."""
    rng = random.Random(5)
    return [None, "", " \t\n ", "word", "Ünïcode wörds … 日本語 ÀÉ", "a\n\na\n", " ".join(words(rng, 40_000))]


def documents(spark, texts, extra: str | None = None):
    """One row per text, ids from 1; ``extra`` adds a column of that name."""
    df = spark.createDataFrame([(i, t, "site") for i, t in enumerate(texts, 1)], SCHEMA)
    return df.selectExpr("*", f"'kept' as `{extra}`") if extra else df


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}
