"""Regex-based detection of direct identifiers: email addresses, IP addresses, card numbers and phone numbers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    forall,
    length,
    lit,
    regexp_replace,
    reverse,
    sort_array,
    split,
    transform,
    when,
)

from itemflow.llm.expressions import let, make_struct
from itemflow.llm.spans import find_spans


@dataclass(frozen=True)
class Detector:
    """Detects one kind of identifier using a Java regex and an optional validator applied to each match."""

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return forall(split(match, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_card_number(match: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        weighted = digit.cast("int") * (index_from_right % 2 + 1)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    def is_valid(digits: Column) -> Column:
        terms = transform(split(reverse(digits), ""), luhn_term)
        return length(digits).between(12, 19) & (
            aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
        )

    return let(_extract_digits(match), is_valid)


def _is_phone_number(match: Column) -> Column:
    return length(_extract_digits(match)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. Without them, a very long run
# of letters or digits takes quadratic time or causes a stack overflow in Java's regex engine.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    Detector("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number),
    Detector("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number),
)


def find_identifiers(text: Column, detectors: Sequence[Detector] = DETECTORS) -> Column:
    """Return a sorted array with the `start`, `rank`, `end`, `kind` and `value` of each identifier.

    `rank` is the detector's index in `detectors`. Detectors run independently, so spans of different
    kinds may overlap. A match that fails validation is dropped, and its substrings are not retried.
    """

    def run_detector(rank: int, detector: Detector) -> Column:
        spans = find_spans(text, detector.pattern)
        if detector.accepts:
            spans = F.filter(spans, lambda span: detector.accepts(span.value))
        kind = lit(detector.kind)
        return transform(
            spans,
            lambda span: make_struct(
                start=span.start,
                rank=lit(rank),
                end=span.end,
                kind=kind,
                value=span.value,
            ),
        )

    return sort_array(
        concat(
            *(run_detector(rank, detector) for rank, detector in enumerate(detectors))
        )
    )
