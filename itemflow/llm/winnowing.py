"""Document fingerprinting with the winnowing algorithm (Schleimer, Wilkerson and Aiken, 2003).

A rolling hash is computed for every k-gram (`k` consecutive tokens). The minimum hash is selected
from each window of `window` consecutive hashes, with ties going to the rightmost. Two texts that
share `k + window - 1` consecutive words are therefore guaranteed to share a hash, and its positions
locate the match.

Tokens are words, or code points for text that is not delimited by whitespace. Partial windows are
included at both ends of a text, so its first and last k-grams are always selected. A text that
fills at most one window also keeps partial k-grams at both ends; shorter texts keep more of them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_min,
    array_position,
    array_repeat,
    array_size,
    array_union,
    col,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    transform,
    when,
    xxhash64,
    zip_with,
)

from itemflow.llm.expressions import indices, let, null_to_empty, make_struct

# Rolling hash chunk size. Appending copies the array, so the hash restarts after this many k-grams.
_STRETCH = 16
# Longer runs of code points are treated as text written without spaces.
_MAX_WORD_LENGTH = 24
_SPACE = r"[\x20\x09-\x0D]"
_NO_SPACE = r"[^\x20\x09-\x0D]"


def fingerprint_documents(
    docs: DataFrame, k: int = 5, window: int = 8, name: str = "fingerprint"
) -> DataFrame:
    """Add a fingerprint column for `text`. Each row is processed independently, regardless of its id."""
    return docs.withColumn(name, fingerprint(col("text"), k, window))


def fingerprint(text: Column, k: int = 5, window: int = 8) -> Column:
    """Return a struct of the selected `hashes` and their token `positions`, in text order.

    Case and whitespace differences are ignored. Partial k-grams at the start of a short text all
    have position 0. Null or blank text produces no hashes.
    """
    if k < 1 or window < 1:
        raise ValueError("`k` and `window` must be at least 1.")

    def winnow(gram_hashes: Column) -> Column:
        def build_fingerprint(selected: Column) -> Column:
            positions = transform(selected, lambda i: greatest(i - (k - 1), lit(0)))
            return make_struct(
                hashes=transform(selected, lambda i: gram_hashes[i]),
                positions=positions,
            )

        return let(_select_gram_positions(gram_hashes, k, window), build_fingerprint)

    token_hashes = transform(
        _tokenize(lower(text), k + window - 1), lambda token: xxhash64(token)
    )
    return let(
        let(
            _pad_hashes(token_hashes, 0, k - 1),
            lambda padded: _rolling_hashes(padded, k),
        ),
        winnow,
    )


def jaccard_similarity(first: Column, second: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints' hashes, or 1.0 if both are empty."""
    intersection = array_intersect(first.hashes, second.hashes)
    union = array_union(first.hashes, second.hashes)
    return let(
        array_size(union),
        lambda total: when(total == 0, 1.0).otherwise(size(intersection) / total),
    )


def shared_positions(first: Column, second: Column) -> Column:
    """For each shared hash, return its last position in `first` and its earliest position in `second`."""

    def tag_entries(fp: Column, side: int) -> Column:
        return zip_with(
            fp.hashes,
            fp.positions,
            lambda h, pos: make_struct(hash=h, side=lit(side), at=pos),
        )

    def find_matches(merged: Column) -> Column:
        def match_with_next(entry: Column, index: Column) -> Column:
            next_entry = get(merged, index + 1)
            is_match = (entry.hash == next_entry.hash) & (entry.side < next_entry.side)
            return when(is_match, make_struct(first=entry.at, second=next_entry.at))

        return sort_array(array_compact(transform(merged, match_with_next)))

    return let(
        sort_array(concat(tag_entries(first, 1), tag_entries(second, 2))), find_matches
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated `position:hash` entries, with hashes in hex."""
    entries = zip_with(
        fingerprint.positions,
        fingerprint.hashes,
        lambda pos, h: concat_ws(":", pos, F.hex(h)),
    )
    return lower(array_join(entries, " "))


def _tokenize(text: Column, guarantee_threshold: int) -> Column:
    """Split text into words, and overlong words into code points.

    Single-word text is also split into code points, unless one-word matches must be detected.
    """
    token_pattern = f"(?<!{_NO_SPACE}){_NO_SPACE}{{1,{_MAX_WORD_LENGTH}}}+(?!{_NO_SPACE})|{_NO_SPACE}"

    def split(value: Column) -> Column:
        use_code_points = value.rlike(rf"\A{_SPACE}*+{_NO_SPACE}++{_SPACE}*+\z") & lit(
            guarantee_threshold > 1
        )
        code_points = regexp_extract_all(value, lit(_NO_SPACE), 0)
        return when(use_code_points, code_points).otherwise(
            regexp_extract_all(value, lit(token_pattern), 0)
        )

    return let(null_to_empty(text), split)


def _pad_hashes(hashes: Column, pad_value: int, pad_width: int) -> Column:
    """Pad a non-empty hash array with `pad_width` copies of `pad_value` on each side."""
    padding = array_repeat(lit(pad_value).cast("long"), pad_width)
    return let(
        hashes,
        lambda items: when(size(items) > 0, concat(padding, items, padding)).otherwise(
            items
        ),
    )


def _count_windows(items: Column, length: int) -> Column:
    return size(items) - (length - 1)


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits % 64).bitwiseOR(shiftrightunsigned(value, -bits % 64))


def _rolling_hashes(tokens: Column, k: int) -> Column:
    """Compute the cyclic polynomial hash (Buzhash) of each k-gram.

    Each step rotates the previous hash, then XORs out the outgoing token and XORs in the next one.
    """

    def update_hash(acc: Column, delta: Column) -> Column:
        return _rotate_left(acc, 1).bitwiseXOR(delta)

    def hash_in_chunks(deltas: Column) -> Column:
        def hash_chunk(start: Column) -> Column:
            initial_hash = aggregate(
                F.slice(tokens, start + 1, k), lit(0).cast("long"), update_hash
            )
            return aggregate(
                F.slice(deltas, start + 1, _STRETCH - 1),
                array(initial_hash),
                lambda acc, delta: array_append(
                    acc, update_hash(element_at(acc, -1), delta)
                ),
            )

        return flatten(
            transform(indices(_count_windows(tokens, k), _STRETCH), hash_chunk)
        )

    deltas = transform(
        indices(size(tokens) - k),
        lambda i: _rotate_left(tokens[i], k).bitwiseXOR(tokens[i + k]),
    )
    return let(deltas, hash_in_chunks)


def _select_gram_positions(gram_hashes: Column, k: int, window: int) -> Column:
    """Return the sorted indices of the k-grams to keep. The first and last `k - 1` input k-grams include padding."""
    n_tokens = size(gram_hashes) - (k - 1)
    full_grams = F.slice(gram_hashes, k, greatest(n_tokens - (k - 1), lit(0)))
    minima = transform(_rightmost_minima(full_grams, window), lambda i: i + (k - 1))
    shortfall = k + window - n_tokens
    partials = F.filter(
        indices(size(gram_hashes)),
        lambda i: greatest(k - 1 - i, i + 1 - n_tokens).between(1, shortfall),
    )
    return when(shortfall > 0, sort_array(concat(minima, partials))).otherwise(minima)


def _rightmost_minima(gram_hashes: Column, window: int) -> Column:
    """Return the distinct indices of each window's rightmost minimum, in ascending order.

    The array is reversed so that `array_position` finds the rightmost occurrence first.
    """

    def find_minima(reversed_hashes: Column) -> Column:
        def window_argmin(offset: Column) -> Column:
            min_pos = let(
                F.slice(reversed_hashes, offset + 1, window),
                lambda xs: array_position(xs, array_min(xs)),
            )
            return size(reversed_hashes) - (window - 1) - offset - min_pos.cast("int")

        return reverse(
            array_distinct(
                transform(
                    indices(_count_windows(reversed_hashes, window)), window_argmin
                )
            )
        )

    return let(_pad_hashes(reverse(gram_hashes), 2**63 - 1, window - 1), find_minima)
