"""Text cleaning helpers. "Whitespace" always means all Unicode whitespace, not just spaces."""

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.conditions import any_of

# Characters with the Unicode White_Space property.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        0x20,
        0x85,
        0xA0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return F.nullif(trimmed(text), F.lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return trimmed(null_to_empty(text)) == ""


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.nvl(text, F.lit(""))


def normalize_lower(text: Column | str) -> Column:
    """Trim and lowercase a name for comparison. Blanks become null so they never match."""
    return F.lower(trim_to_null(text))


def normalize_upper(text: Column | str) -> Column:
    """Trim and uppercase a code for comparison. Blanks become null so they never match."""
    return F.upper(trim_to_null(text))


def squeezed_key(text: Column | str) -> Column:
    """Lowercase the text and remove all whitespace. Blanks become null so they never match."""
    return F.nullif(F.translate(F.lower(text), WHITE_SPACE, ""), F.lit(""))


def keep_ascii_alphanumerics(text: Column | str) -> Column:
    """Remove all characters except ASCII letters and digits."""
    return F.regexp_replace(text, "[^A-Za-z0-9]+", "")


def words(text: Column | str) -> Column:
    """Split the text on whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, f"[{WHITE_SPACE}]+"), "")


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether the text contains any of the literal ``substrings``."""
    return any_of(text.contains(substring) for substring in substrings)


def contains_word(text: Column, phrases: Iterable[str]) -> Column:
    """Check whether any phrase occurs in the text with no adjacent letter, digit or underscore."""
    word_char = r"[\p{L}\p{N}_]"
    return any_of(
        text.rlike(f"(?<!{word_char}){re.escape(phrase)}(?!{word_char})")
        for phrase in phrases
    )


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches ``pattern``.

    Unlike a ``$`` anchor, this does not ignore a trailing newline.
    """
    return text.rlike(rf"\A(?:{pattern})\z")


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last ``/``."""
    return F.substring_index(path, "/", -1)


def file_stem(name: Column | str) -> Column:
    """Return the file name without its last extension."""
    return F.regexp_replace(name, r"\.[^.]*\z", "")


def file_ending(name: Column | str) -> Column:
    """Return the last file extension, including the ``.``, or an empty string if there is none."""
    return F.regexp_extract(name, r"\.[^.]*\z", 0)
