"""Quality-gate rules for chunks, as column expressions.

The gate keeps a chunk only if it passes three rules, tested in this order:

1. ``digits``  - digit characters / all characters (spaces included) > 0.2
2. ``short``   - fewer words than ``min_words`` (an empty chunk is short)
3. ``hyphens`` - words that contain '-' and have at most 6 characters,
   divided by all words, > 0.3

The first failed rule is the reject reason; a passing chunk has none.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docsift.functions.text import DIGIT_CHARS, split_words

MAX_DIGIT_RATIO = 0.2
MAX_HYPHEN_RATIO = 0.3
SHORT_HYPHEN_WORD = 6
LOCAL_MIN_WORDS = 40
CLOUD_MIN_WORDS = 20


def digit_ratio(chunk: Column) -> Column:
    """Share of digit code points; null for an empty chunk."""
    digits = F.char_length(chunk) - F.char_length(F.translate(chunk, DIGIT_CHARS, ""))
    return F.try_divide(digits.cast("double"), F.char_length(chunk).cast("double"))


def short_hyphen_words(words: Column, max_len: int = SHORT_HYPHEN_WORD) -> Column:
    """Number of words holding '-' with at most ``max_len`` characters."""
    return F.size(F.filter(words, lambda w: (F.instr(w, "-") > 0) & (F.char_length(w) <= max_len)))


def hyphen_ratio(words: Column, max_len: int = SHORT_HYPHEN_WORD) -> Column:
    """Share of short hyphenated words; null when there are no words."""
    return F.try_divide(short_hyphen_words(words, max_len).cast("double"),
                        F.size(words).cast("double"))


def reject_reason(chunk: Column, words: Column | None = None, *,
                  min_words: int = LOCAL_MIN_WORDS,
                  max_digit_ratio: float = MAX_DIGIT_RATIO,
                  max_hyphen_ratio: float = MAX_HYPHEN_RATIO) -> Column:
    """The first rule the chunk fails, or null when it passes.

    ``words`` may be passed when the word array is already a column.
    """
    if words is None:
        words = split_words(chunk)
    d_ratio = digit_ratio(chunk)
    h_ratio = hyphen_ratio(words)
    return (F.when(d_ratio > max_digit_ratio, F.lit("digits"))
            .when(F.size(words) < min_words, F.lit("short"))
            .when(h_ratio > max_hyphen_ratio, F.lit("hyphens")))
