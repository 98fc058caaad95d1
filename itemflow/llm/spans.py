"""Find and replace text spans. Offsets are zero-based code point positions with an exclusive end."""

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    element_at,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    transform,
    when,
    zip_with,
)

from itemflow.llm.expressions import (
    encode_utf32,
    slice_utf32,
    let,
    make_struct,
    prefix_scan,
)


def find_spans(text: Column, pattern: str) -> Column:
    """Return the `start`, `end` and `value` of each leftmost, non-overlapping match. Matches must not be empty."""

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = prefix_scan(
            zip_with(gaps, matches, lambda gap, match: length(gap) + length(match)),
            operator.add,
        )
        spans = zip_with(
            matches,
            ends,
            lambda match, end: make_struct(
                start=end - length(match), end=end, value=match
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in `text` with `replacement(span, length)`. `spans` must be sorted by `start`.

    `length` excludes any overlap with earlier spans. A span fully covered by earlier spans is skipped.
    """

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            cursor = coalesce(get(max_ends, i - 1), lit(0))
            start = greatest(span.start, cursor)
            return when(
                span.end > cursor,
                concat(
                    slice_utf32(utf32, cursor, start),
                    replacement(span, span.end - start),
                ),
            )

        suffix = slice_utf32(utf32, element_at(max_ends, -1), length(text))
        return concat(array_join(transform(spans, build_segment), ""), suffix)

    ends = prefix_scan(transform(spans, lambda span: span.end), greatest)
    replaced = let(
        encode_utf32(text),
        lambda utf32: let(ends, lambda max_ends: rebuild_text(utf32, max_ends)),
    )
    return when(size(spans) > 0, replaced).otherwise(text)
