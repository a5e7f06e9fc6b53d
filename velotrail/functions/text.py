"""Text predicates for trip fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that makes a field blank: tab, line feed, vertical tab, form
# feed, carriage return, the four information separators U+001C..U+001F,
# space, and the Unicode space and line/paragraph separators U+1680,
# U+2000..U+2006, U+2008..U+200A, U+2028, U+2029, U+205F and U+3000.
# The no-break spaces U+00A0, U+2007 and U+202F are deliberately absent:
# a name made of them is not blank.
WHITESPACE_CLASS = (
    r"[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}]"
)
BLANK_PATTERN = rf"^{WHITESPACE_CLASS}*\z"


# White space at either end.  The look-behind keeps long runs inside a text from being tried at every character.
_OUTER_WHITESPACE = rf"^{WHITESPACE_CLASS}++|(?<!{WHITESPACE_CLASS}){WHITESPACE_CLASS}++\z"


def without_outer_whitespace(c: Column) -> Column:
    """The text without white space at its ends, as ``is_blank`` knows it."""
    return F.regexp_replace(c, _OUTER_WHITESPACE, "")


def text_or_empty(c: Column) -> Column:
    """A missing or null text field reads as the empty string."""
    return F.coalesce(c, F.lit(""))


def is_blank(c: Column) -> Column:
    """True when the text is missing, empty or only white space.

    Names are never trimmed: ``" A"`` stays a different station from ``"A"``.
    """
    return text_or_empty(c).rlike(BLANK_PATTERN)
