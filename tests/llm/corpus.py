"""Builders for small test corpora. All words, texts and labels are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = {
    "north": ("ka", "tu", "ri", "mon", "sel", "vik", "ha", "jo"),
    "south": ("é", "lou", "an", "que", "ço", "bel", "ri", "dé"),
    "east": ("жи", "ко", "ва", "ст", "ом", "да", "ну", "ле"),
}

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = "row version score size words spans position seed label doc_key node tokens turn count a.b".split()

TEXTS_WITHOUT_WORDS = (None, "", " \t\r\n")


def words(seed, n_words: int, language: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(seed, n_words: int = 60, language: str = "north") -> str:
    return " ".join(words(seed, n_words, language)).capitalize() + "."


def documents(spark, rows, extra_schema: str = "") -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns in the DDL string ``extra_schema``."""
    return spark.createDataFrame(
        list(rows), ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    )


def labels(spark, rows) -> DataFrame:
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})
