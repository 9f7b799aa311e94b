"""Column expressions that turn text into words and tokens.

``space_words`` splits at every single space, the way Java's ``String.split(" ")``
does: trailing spaces are removed first, an empty line gives one empty word and a
line of only spaces gives none.  Leading and doubled spaces give empty words.
Case, punctuation, tabs and Unicode stay inside the words.  It is a pure JVM
expression, so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII whitespace class of Java regular expressions (\s): space, tab,
# line feed, vertical tab, form feed and carriage return.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"


def _no_strings() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def space_words(line: Column | str) -> Column:
    """Array of the words of ``line`` split at single spaces (null for a null line)."""
    c = _col(line)
    stripped = F.rtrim(c)  # removes U+0020 only
    return (F.when(c == "", F.array(F.lit("")))
            .when(stripped == "", _no_strings())
            .otherwise(F.split(stripped, " ")))


def utf8_text(payload: Column | str) -> Column:
    """Binary payload decoded as UTF-8, invalid bytes replaced by U+FFFD; null stays null."""
    return F.make_valid_utf8(_col(payload).cast("string"))
