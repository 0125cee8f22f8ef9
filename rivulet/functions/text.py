"""String column expressions: tokenising, trimming, blank tests and id parsing.

The splitting helpers follow the JVM ``String.split`` rule that the jobs were
written against: leading and inner empty tokens are kept, trailing empty
tokens are dropped, the empty string splits into ``[""]`` and a string made
only of delimiters splits into ``[]``.  Spark's own ``split`` keeps trailing
empties, so the trailing delimiters are stripped first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters the JVM treats as white space (Character.isWhitespace).
JVM_WHITESPACE_CLASS = r"\p{javaWhitespace}"

# The symbol tokens excluded from the symbol-aware word count: , . ! # $ %
SYMBOL_TOKENS = [",", ".", "!", "#", "$", "%"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def jvm_split(c: Column | str, delimiter_regex: str) -> Column:
    """Split like ``java.lang.String.split(regex)``; null stays null."""
    s = _col(c)
    # A delimiter that already ends in '+' is not wrapped in another '+': nested
    # quantifiers backtrack exponentially on long delimiter runs.
    run = delimiter_regex if delimiter_regex.endswith("+") else f"(?:{delimiter_regex})+"
    stripped = F.regexp_replace(s, f"(?:{run})$", "")
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, delimiter_regex))
    )


def split_on_space(c: Column | str) -> Column:
    """Tokens of a line split on the single space character.

    Same result as ``jvm_split(c, " ")``; ``rtrim`` drops exactly the trailing
    spaces, so no regular expression runs before the split.
    """
    s = _col(c)
    stripped = F.rtrim(s)
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " "))
    )


def split_on_whitespace(c: Column | str) -> Column:
    r"""Tokens of a line split on runs of ``\s`` (space, tab, LF, VT, FF, CR).

    Same result as ``jvm_split(c, r"\s+")``, computed with one regex pass: the
    tokens are the runs of non-space characters, preceded by an empty token
    when the line starts with white space.
    """
    s = _col(c)
    runs = F.regexp_extract_all(s, F.lit(r"\S+"), 0)
    return (
        F.when(s == "", F.array(F.lit("")))
        .when(F.size(runs) == 0, F.array().cast("array<string>"))
        .when(s.rlike(r"^\s"), F.concat(F.array(F.lit("")), runs))
        .otherwise(runs)
    )


def split_lines(c: Column | str) -> Column:
    """Lines of a text split on '\\n', keeping every line, trailing empty ones included."""
    return F.split(_col(c), "\n")


def normalized_tokens(c: Column | str) -> Column:
    """Lower-cased tokens: runs of ASCII letters, digits and '_' ; empty tokens removed."""
    return F.array_remove(F.split(F.lower(_col(c)), r"[^A-Za-z0-9_]+"), "")


def is_non_blank(c: Column | str) -> Column:
    """True when the text holds a character that is not JVM white space; null is false."""
    return F.coalesce(_col(c).rlike(f"[^{JVM_WHITESPACE_CLASS}]"), F.lit(False))


def strip_brackets(c: Column | str) -> Column:
    """Remove every '[' and ']'."""
    return F.translate(_col(c), "[]", "")


def minute_bucket(c: Column | str) -> Column:
    """'HH:mm' from a 'HH:mm:ss' time text (its first five characters)."""
    return F.substring(_col(c), 1, 5)


def numeric_suffix(c: Column | str) -> Column:
    """The integer after the first '_' of ids like 'student_17' (white space around it ignored)."""
    part = F.split_part(_col(c), F.lit("_"), F.lit(2))
    return F.trim(F.when(part == "", None).otherwise(part)).try_cast("bigint")


def score_band(c: Column | str) -> Column:
    """Rating from a deduction score: <= 3 gives 3, 4..8 gives 2, >= 9 gives 1."""
    s = _col(c)
    return F.when(s <= 3, 3).when(s <= 8, 2).when(s.isNotNull(), 1)
