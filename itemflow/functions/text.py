"""Column functions for cleaning and comparing document text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    trim,
)

# Unicode's White_Space characters and the four ASCII separators U+001C to U+001F.
WHITESPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def join_pages(pages: Column | str) -> Column:
    """Join the non-empty pages in order with newlines. Whitespace-only pages are kept."""
    return array_join(array_remove(pages, ""), "\n")


def fold(text: Column | str) -> Column:
    """Normalize text by lowercasing, collapsing ASCII whitespace to single spaces and trimming."""
    return trim(regexp_replace(lower(text), r"\s+", " "))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercased runs of letters and digits, in order."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def shape(text: Column | str) -> Column:
    """Return the word shape: each run of letters becomes `a` and each run of ASCII digits `9`."""
    return regexp_replace(regexp_replace(text, r"[\p{L}\p{M}]+", "a"), "[0-9]+", "9")
