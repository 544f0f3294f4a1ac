"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The ASCII white-space characters: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = "[^ \t-\r]+"


def whole_text(text: Column) -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(text, F.lit(""))


def without_white_space(text: Column) -> Column:
    """The text without any ASCII white space; six byte searches cost less than one regular expression."""
    out = whole_text(text)
    for c in WHITE_SPACE:
        out = F.replace(out, F.lit(c), F.lit(""))
    return out


def word_count(text: Column) -> Column:
    """How many words (runs of anything but ASCII white space) a text has; 0 for NULL."""
    return F.regexp_count(whole_text(text), F.lit(WORD_PATTERN)).cast("bigint")
