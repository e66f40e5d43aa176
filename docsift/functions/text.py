"""Text column expressions: cleaning, word splitting and chunking.

All expressions are built-in Spark functions, so they run inside generated
code with no Python round trip. Character classes are derived from Python's
own character predicates, which makes word splitting and digit counting
agree exactly with ``str.split()`` and ``str.isdigit()``.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def _char_class(predicate) -> str:
    """A regex character class of every code point accepted by ``predicate``.

    Code points are written as ``\\x{H}`` escapes, a syntax that both Java
    regular expressions and RE2 accept, so the same class can be used in
    Spark and in SQL engines used for cross-checks.
    """
    ranges: list[tuple[int, int]] = []
    start = prev = None
    for cp in range(sys.maxunicode + 1):
        if predicate(chr(cp)):
            if start is None:
                start = prev = cp
            elif cp == prev + 1:
                prev = cp
            else:
                ranges.append((start, prev))
                start = prev = cp
    if start is not None:
        ranges.append((start, prev))
    parts = [f"\\x{{{a:X}}}" if a == b else f"\\x{{{a:X}}}-\\x{{{b:X}}}" for a, b in ranges]
    return "[" + "".join(parts) + "]"


# Whitespace: Unicode White_Space plus the four separators U+001C-U+001F,
# i.e. exactly the characters that Python's str.split() splits on.
WHITESPACE = _char_class(str.isspace)
# One character that is not whitespace.
NON_WHITESPACE = "[^" + WHITESPACE[1:]
# Decimal digits of any script (Unicode Numeric_Type=Decimal), Python's \d.
DECIMAL_DIGIT = _char_class(str.isdecimal)
# Digits in the wider sense of str.isdigit(): Numeric_Type Decimal or Digit,
# so superscripts such as U+00B2 count as well.
DIGIT = _char_class(str.isdigit)

# Reversed date codes left by chart axes, e.g. '71-rpA': two decimal digits,
# a hyphen and three ASCII letters, with no word boundaries.
DATE_CODE = DECIMAL_DIGIT + "{2}-[a-zA-Z]{3}"


def _chars(predicate) -> str:
    """Every code point accepted by ``predicate``, as one string."""
    return "".join(chr(cp) for cp in range(sys.maxunicode + 1) if predicate(chr(cp)))


def _ascii_first(char_class: str) -> str:
    """The same class for Java regexes, testing ASCII before the long range list.

    Java tests a character against each range of a class in turn; the
    intersection sends ASCII characters (most of the text) to a one-range
    test first.
    """
    return "[0-9[\\x{80}-\\x{10FFFF}&&" + char_class + "]]"


WHITESPACE_CHARS = _chars(str.isspace)
DIGIT_CHARS = _chars(str.isdigit)
_SPACES = " " * len(WHITESPACE_CHARS)
# The date-code pattern as run by Spark: same matches as DATE_CODE.
_DATE_CODE_JAVA = _ascii_first(DECIMAL_DIGIT) + "{2}-[a-zA-Z]{3}"

CHUNK_WORDS = 100
MIN_CHUNK_WORDS = 50


def strip_date_codes(text: Column, pattern: str | None = None) -> Column:
    """Delete every date code (or ``pattern`` match), left to right in one pass."""
    return F.regexp_replace(text, F.lit(pattern or _DATE_CODE_JAVA), F.lit(""))


def whitespace_to_spaces(text: Column) -> Column:
    """Replace every whitespace character by U+0020 (a lookup per character)."""
    return F.translate(text, WHITESPACE_CHARS, _SPACES)


def normalize_whitespace(text: Column) -> Column:
    """Collapse each whitespace run to one space and trim both ends."""
    collapsed = F.regexp_replace(whitespace_to_spaces(text), F.lit(" {2,}"), F.lit(" "))
    return F.btrim(collapsed, F.lit(" "))


def clean_text(text: Column, pattern: str | None = None) -> Column:
    """Remove date codes first, then normalise whitespace."""
    return normalize_whitespace(strip_date_codes(text, pattern))


def split_words(text: Column) -> Column:
    """Maximal runs of non-whitespace characters, as ``str.split()`` gives."""
    return F.array_remove(F.split(whitespace_to_spaces(text), " ", -1), "")


def split_clean_words(clean: Column) -> Column:
    """Words of text that is already cleaned (single spaces, trimmed)."""
    return F.array_remove(F.split(clean, " ", -1), "")


def word_count(text: Column) -> Column:
    """Number of words, as ``len(text.split())``; an empty text has none."""
    return F.size(split_words(text)).cast("int")


def chunk_word_arrays(words: Column, size: int = CHUNK_WORDS) -> Column:
    """Cut a word array into consecutive slices of ``size`` words.

    The last slice keeps the short tail; an empty array gives no slices.
    ``words`` should be a column computed in an earlier projection, so that
    the lambda reads it instead of recomputing it per slice.
    """
    n = F.size(words)
    starts = F.sequence(F.lit(0), F.ceil(n / F.lit(size)).cast("int") - 1)
    return F.when(n > 0, F.transform(starts, lambda i: F.slice(words, i * size + 1, size))) \
        .otherwise(F.array().cast("array<array<string>>"))


def normalize_question(text: Column) -> Column:
    """Lower-case (Unicode), collapse whitespace runs to one space, trim."""
    return normalize_whitespace(F.lower(text))
