"""Generators for small test corpora. All texts, clean or deliberately corrupted, are synthetic."""

from collections.abc import Iterable, Mapping
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.queries import DOCUMENTS_SCHEMA
from tests.helpers import create_df

SYLLABLES = "ka lo mi ren tu é sha vo ñi ber ön da".split()
COMMON_WORDS = "the of and to in is".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ÀB àb AB ab ab　海鮮 🍣\x00\x1f",
    "a a a a a a a a a a a a",
    "x" * 700,
    "same line\nsame line\r\nsame line\n\n\n",
]
# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    "doc",
    "row",
    "lines",
    "words",
    "removed",
    "place",
    "size",
    "copies",
    "unit",
    "kept",
    "score",
    "data",
    "digest",
    "lot",
    "col",
    "_key_hash",
    "features",
    "a.b",
]


def prose(random: Random, n_words: int, line_words: int = 20) -> str:
    """Generate random sentences, one per line, that overlap with other texts only by chance."""

    def random_word() -> str:
        if random.random() < 0.3:
            return random.choice(COMMON_WORDS)
        return "".join(random.choices(SYLLABLES, k=random.randint(1, 4)))

    lengths = (
        min(line_words, n_words - offset) for offset in range(0, n_words, line_words)
    )
    return "\n".join(
        " ".join(random_word() for _ in range(n)).capitalize() + "." for n in lengths
    )


def junk(random: Random, n_words: int) -> str:
    """Generate low-quality text with excess symbols, separators, all caps or repeated words."""
    words = prose(random, n_words).split()
    corrupted_texts = [
        " ".join(word + random.choice("#*$%&") * 3 for word in words),
        " | ".join(words),
        " ".join(word.upper() + "!!" for word in words),
        " ".join(word for word in words[: n_words // 10] for _ in range(10)),
    ]
    return random.choice(corrupted_texts)


def replace_random_words(random: Random, text: str, n_edits: int) -> str:
    """Return the text with up to ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[random.randrange(len(words))] = f"edit{random.randrange(50)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Mapping | Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame with extra columns that test for name collisions.

    ``texts`` is either a mapping of ID to text, or rows that start with ID and text.
    """
    df = create_df(
        spark, DOCUMENTS_SCHEMA, texts.items() if isinstance(texts, Mapping) else texts
    )
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )
