"""Column functions for strings and arrays that run in roughly linear time in the text length."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    concat,
    decode,
    encode,
    expr,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    when,
)

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_UTF32_BOM = "\ufeff".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` references it for each array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def make_struct(**fields: Column) -> Column:
    """Build a struct whose field names are the keyword argument names."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def indices(count: Column, step: int = 1) -> Column:
    """Return the array equivalent of Python's `range(0, count, step)`."""
    return when(count > 0, sequence(lit(0), count - 1, lit(step))).otherwise(array())


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array, doubling the stride on each pass (Hillis-Steele)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(acc[i - stride], value)
            ),
        )

    strides = expr(f"array{tuple(1 << power for power in range(31))}")
    return let(
        values,
        lambda items: aggregate(
            F.filter(strides, lambda n: n < size(items)), items, scan_step
        ),
    )


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split the text into words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def split_lines(text: Column | str) -> Column:
    """Split the text on line feeds. Null or empty text yields one empty line."""
    return split(null_to_empty(text), "\n")


def shingles(words: Column, length: int) -> Column:
    """Return the space-joined n-grams of `length` consecutive words. Bind `words` with `let` first."""
    starts = indices(size(words) - (length - 1))
    return transform(
        starts, lambda start: array_join(F.slice(words, start + 1, length), " ")
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase the ASCII letters A to Z, leaving all other characters unchanged."""

    def to_lower(value: Column) -> Column:
        translated = translate(value, string.ascii_uppercase, string.ascii_lowercase)
        return when(F.length(value) == octet_length(value), lower(value)).otherwise(
            translated
        )

    return let(text, to_lower)


def encode_utf32(text: Column) -> Column:
    """Encode the text as fixed-width UTF-32, so `slice_utf32` can index it without scanning from the start."""
    return encode(text, "UTF-32")


def slice_utf32(encoded: Column, start: Column, end: Column) -> Column:
    """Decode the zero-based code point range [`start`, `end`) from the output of `encode_utf32`."""
    # The decoder strips one leading byte order mark, so prepend one to preserve any in the text itself.
    return decode(
        concat(lit(_UTF32_BOM), substring(encoded, start * 4 + 1, (end - start) * 4)),
        "UTF-32",
    )
