"""Column functions for tokens and words.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

# A token of a whitespace-run tokenizer: a run of characters other than
# space, tab, newline, carriage return and form feed.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Topics that the keyword tweet filter tracks when none are given: the sample feed's most frequent ones.
DEFAULT_KEYWORDS = ("neechyl", "steekaim", "klouheer", "baiteest")


def english_stop_words() -> list[str]:
    """Spark's own English stop-word list; needs a running session."""
    return StopWordsRemover.loadDefaultStopWords("english")


def words(text: Column | str) -> Column:
    """Non-empty pieces between whitespace runs; null text gives null."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0)


def space_pieces(text: Column | str) -> Column:
    """Pieces between single spaces, empty pieces kept."""
    return F.split(F.col(text) if isinstance(text, str) else text, " ", -1)


def letter_digit_words(text: Column | str) -> Column:
    """Maximal runs of Unicode letters and decimal digits of the lower-cased text."""
    col = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(col), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def anagram_signature(word: Column | str) -> Column:
    """The word's characters sorted by Unicode code point."""
    col = F.col(word) if isinstance(word, str) else word
    return F.array_join(F.array_sort(F.split(col, "")), "")


def clean_word_list(line: Column | str) -> Column:
    """Cleaned words of a trending line, in line order, duplicates kept.

    Split on single spaces; keep a piece only if it holds neither ``http`` nor
    ``#`` and is non-empty ASCII letters and digits only; lower-case it.  The
    pattern is anchored with ``\\A`` and ``\\z`` so a trailing newline fails.
    """
    col = F.col(line) if isinstance(line, str) else line
    kept = F.filter(
        space_pieces(col),
        lambda p: ~p.contains("http") & ~p.contains("#") & p.rlike(r"\A[A-Za-z0-9]+\z"),
    )
    return F.transform(kept, lambda p: F.lower(p))


def append_suffix(col: Column, suffix: str = "!!!", times: int = 1) -> Column:
    """Append ``suffix`` ``times`` times, as chained stages would."""
    out = col
    for _ in range(times):
        out = F.concat(out, F.lit(suffix))
    return out


def whole_long(col: Column) -> Column:
    """Parse an optionally signed decimal integer text as a 64-bit value.

    Anything else, including overflow, gives null.
    """
    return F.when(col.rlike(r"\A-?[0-9]+\z"), col.try_cast("long"))
