"""Near-duplicate detection with SimHash (Charikar, 2002) and an exact, tiled Hamming distance search.

If two fingerprints are within Hamming distance `radius`, their popcounts differ by at most `radius`.
The same bound holds for the sum of the popcount differences over several bit fields. Distinct
fingerprints are grouped into tiles by these popcounts, and only tiles whose popcounts are within the
radius are compared. Larger corpora use more fields, which limits the number of tiles per popcount
key without changing the result.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    min_by,
    pmod,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from itemflow.functions.lists import int_array_literal
from itemflow.functions.names import unique_column_name
from itemflow.llm.documents import document_key
from itemflow.llm.expressions import ascii_lower, let, shingles, split_words
from itemflow.operators.components import connected_components, spanning_links
from itemflow.operators.joins import skew_safe_join, salted_join
from itemflow.runtime import (
    materialize,
    materialize_and_coalesce,
    configure_arrow_batch_size,
)

_MAX_FIELDS = 16
_HASHES_PER_CHUNK = 1 << 16
_ROWS_PER_BLOCK = 32


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 2048
) -> DataFrame:
    """Return each row's `doc_id`, 64-bit `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `radius`, and grouping is transitive.
    Null texts and texts without words have fingerprint 0 and are matched like any other. Rows with a
    null id are also matched; `component_id` is null only if every id in the component is null.
    Duplicate rows get identical results. Texts can be any length, other columns are ignored, and
    empty input produces empty output.
    """
    members = _assign_groups(docs, shingle_words, radius, tile_size)
    return members.select(
        "key.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 2048
) -> DataFrame:
    """Keep exactly one row per group from `group_near_duplicates`, preserving the input schema.

    The row with the smallest id is kept, with nulls last. Ties are broken by a hash of the row's values.
    """
    key_col = unique_column_name("key", docs)
    members = _assign_groups(docs, shingle_words, radius, tile_size)
    key_counts = members.groupBy(
        col("key").alias(key_col), (col("key") == col("keeper")).alias("stays")
    ).count()
    duplicate_keys = materialize_and_coalesce(
        key_counts.filter(~col("stays") | (col("count") > 1))
    )

    keyed = docs.withColumn(key_col, document_key())
    retained = skew_safe_join(keyed, duplicate_keys, key_col, "left_anti").drop(key_col)
    ties = skew_safe_join(
        keyed, duplicate_keys.filter("stays"), key_col, "left_semi"
    ).select(key_col, struct("*").alias("row"))
    deduped_ties = ties.groupBy(key_col).agg(
        min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    )
    return retained.union(deduped_ties.select("row.*").drop(key_col))


def fingerprint_texts(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's document `key` and `fingerprint`, the bitwise majority of its shingles' XXH64 hashes.

    A bit is set if it is set in more than half of the hashes. ASCII letters are lowercased first. A text
    with fewer than `shingle_words` words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def build_shingles(words: Column) -> Column:
        is_too_short = size(words).between(1, shingle_words - 1)
        return when(is_too_short, array(array_join(words, " "))).otherwise(
            shingles(words, shingle_words)
        )

    configure_arrow_batch_size(docs.sparkSession)
    words = split_words(ascii_lower(col("text")))
    hashes = transform(let(words, build_shingles), lambda shingle: xxhash64(shingle))
    hashed = docs.select(document_key().alias("key"), hashes.alias("hashes"))
    return hashed.mapInArrow(
        _compute_fingerprints,
        "key struct<doc_id: bigint, text_hash: bigint>, fingerprint bigint",
    )


def link_fingerprints(
    fingerprints: DataFrame, radius: int = 2, tile_size: int = 2048
) -> DataFrame:
    """Return (`node`, `root`) edges that preserve the connected components of distinct `fingerprint`s within `radius`.

    Each tile pair emits a spanning forest of its matches, which avoids listing every pair in a dense group.
    """
    widths = _choose_field_widths(fingerprints.count(), tile_size)
    # Encode the per-field popcounts as the digits of one join key, so neighbouring keys are at fixed offsets.
    place_values = [(max(widths) + 1) ** field for field in range(len(widths))]
    keyed = fingerprints.select(
        "fingerprint", _population_counts(widths, place_values).alias("counts")
    )
    tile_counts = keyed.groupBy("counts").agg(
        ceil(count("*") / tile_size).alias("n_tiles")
    )
    tiled = skew_safe_join(keyed, tile_counts, "counts").withColumn(
        "tile", pmod(xxhash64("fingerprint"), "n_tiles")
    )
    tiles = materialize(
        tiled.groupBy("counts", "tile").agg(
            collect_list("fingerprint").alias("members")
        )
    )

    offsets = explode(
        int_array_literal(_neighbour_offsets(radius, place_values))
    ).alias("step")
    probe_tiles = tiles.select("*", offsets).select(
        (col("counts") + col("step")).alias("counts"),
        when(col("step") == 0, col("tile")).otherwise(0).alias("first_tile"),
        col("members").alias("visitors"),
    )
    pairs = probe_tiles.join(tiles.hint("merge"), "counts").filter(
        col("tile") >= col("first_tile")
    )
    return pairs.select("visitors", "members").mapInArrow(
        partial(_link_tiles, radius), "node bigint, root bigint"
    )


def _assign_groups(
    docs: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `keeper`, the key with the smallest id in its group.

    Intermediate steps run on distinct fingerprints, so exact duplicates are processed only once.
    """
    members = materialize(fingerprint_texts(docs, shingle_words))
    min_key = F.min(struct(col("key.doc_id").isNull(), "key")).alias("first")
    distinct = materialize_and_coalesce(members.groupBy("fingerprint").agg(min_key))
    roots = connected_components(
        link_fingerprints(distinct, radius, tile_size)
    ).withColumnRenamed("node", "fingerprint")
    components = distinct.join(roots.hint("merge"), "fingerprint", "left")
    components = materialize_and_coalesce(
        components.withColumn("root", coalesce("root", "fingerprint"))
    )
    canonical_keys = salted_join(
        components,
        components.groupBy("root").agg(F.min("first").key.alias("keeper")),
        "root",
    )
    return salted_join(
        members, canonical_keys.select("fingerprint", "keeper"), "fingerprint"
    )


def _compute_fingerprints(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = (
            _majority_bits(hashes.values.to_numpy()) for hashes in batch["hashes"]
        )
        yield batch.select(["key"]).append_column(
            "fingerprint", pa.array(fingerprints, pa.int64())
        )


def _majority_bits(hashes: np.ndarray) -> int:
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def _choose_field_widths(n_fingerprints: int, tile_size: int) -> list[int]:
    """Return widths for the fewest bit fields at which the largest bucket of random fingerprints fits in one tile."""
    for n_fields in range(1, _MAX_FIELDS + 1):
        widths = [(64 + field) // n_fields for field in range(n_fields)]
        if (
            n_fingerprints
            * math.prod(math.comb(width, width // 2) / 2**width for width in widths)
            <= tile_size
        ):
            break
    return widths


def _population_counts(widths: Sequence[int], place_values: Sequence[int]) -> Column:
    fields = (
        shiftrightunsigned(shiftleft("fingerprint", sum(widths[:field])), 64 - width)
        for field, width in enumerate(widths)
    )
    return sum(
        bit_count(field).cast("long") * value
        for field, value in zip(fields, place_values)
    )


def _neighbour_offsets(radius: int, place_values: Sequence[int]) -> list[int]:
    """Return the popcount key offsets reachable within `radius` bit flips. Negative ones are covered by symmetry."""
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * value
            for offset in offsets
            for value in place_values
            for sign in (1, -1)
        }
    return sorted(offset for offset in offsets if offset >= 0)


def _link_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["visitors"], batch["members"])
        matches = (
            _find_close_pairs(left.values.to_numpy(), right.values.to_numpy(), radius)
            for left, right in pairs
        )
        yield from spanning_links(edges for edges in matches if edges.num_rows)


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> pa.RecordBatch:
    """Find fingerprint pairs within `radius` across two tiles, working in blocks that fit in the CPU cache."""
    matches = []
    for start in range(0, len(left), _ROWS_PER_BLOCK):
        differing_bits = (left[start : start + _ROWS_PER_BLOCK, None] ^ right).view(
            np.uint64
        )
        matches.append(
            np.flatnonzero(np.bitwise_count(differing_bits) <= radius)
            + start * len(right)
        )
    left_idx, right_idx = np.divmod(np.concatenate(matches), len(right))
    is_distinct = left[left_idx] != right[right_idx]
    return pa.record_batch(
        {"node": left[left_idx][is_distinct], "root": right[right_idx][is_distinct]}
    )
