"""Joins against a lookup table of any size that has one row per join key."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from itemflow.functions.lists import int_array_literal
from itemflow.functions.names import unique_column_name
from itemflow.runtime import materialize_and_check_broadcast

KEY_BUCKETS = 4096
BITMAP_WORDS = 1 << 18


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Materialize the right side of a join and hint a broadcast or sort-merge join based on its size.

    This is sufficient when the left side has no skewed keys.
    """
    lookup_df, can_broadcast = materialize_and_check_broadcast(lookup_df)
    return lookup_df.hint("broadcast" if can_broadcast else "merge")


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    typical_rows: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, left semi or left anti join that tolerates key skew in `df`.

    `lookup_df` is materialized once to measure its size. If it is within the broadcast limit, it
    is broadcast and `df` is not shuffled. Otherwise this falls back to `salted_join`.
    """
    lookup_df, can_broadcast = materialize_and_check_broadcast(lookup_df)
    if can_broadcast:
        return df.join(broadcast(lookup_df), _as_list(on), how)
    return salted_join(df, lookup_df, on, how, typical_rows)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    typical_rows: DataFrame | None = None,
) -> DataFrame:
    """Join like `skew_safe_join` without broadcasting, using an extra pass over `df` to find hot keys to salt.

    A streaming DataFrame cannot be counted, so pass a representative batch as `typical_rows`.
    """
    keys = _as_list(on)
    # Count by hash bucket to bound the collected result regardless of key cardinality. Each bucket
    # gets salts in proportion to its row count, so replication grows `lookup_df` by about 50% at most.
    cast_keys = (
        col(key).try_cast(df.schema[key].dataType.simpleString()) for key in keys
    )
    bucket = pmod(xxhash64(*cast_keys), lit(KEY_BUCKETS)).cast("int")
    bucket_counts = dict(
        (df if typical_rows is None else typical_rows).groupBy(bucket).count().collect()
    )
    rows_per_salt = 2 * max(sum(bucket_counts.values()) / KEY_BUCKETS, 1)
    salt_counts = int_array_literal(
        [math.ceil(bucket_counts.get(i, 1) / rows_per_salt) for i in range(KEY_BUCKETS)]
    )
    salt_col = unique_column_name("salt", df, lookup_df)
    # A recomputed partition contains the same rows, so the partition id is a retry-safe salt.
    salted = df.withColumn(salt_col, spark_partition_id() % salt_counts[bucket])
    replicated = lookup_df.withColumn(
        salt_col, explode(sequence(lit(0), salt_counts[bucket] - 1))
    )
    return salted.join(replicated.hint("merge"), [*keys, salt_col], how).drop(salt_col)


def prefilter_by_key_bitmap(df: DataFrame, lookup_df: DataFrame, on: str) -> DataFrame:
    """Prefilter `df` to the keys in `lookup_df` without shuffling it, ahead of an exact join.

    As with a Bloom filter, false positives are possible. Only a bitmap of key hashes is broadcast,
    so its size is bounded however large `lookup_df` is. The key must have the same type on both sides.
    """
    word_col = unique_column_name("word", df)
    bits_col = unique_column_name("bits", df)
    key_hash = xxhash64(on)
    word_index = pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))
    bit_index = key_hash.bitwiseAND(63).cast("int")
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = lookup_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    is_set = (col(word_col) == word_index) & (bit_get(bits_col, bit_index) == 1)
    return df.join(broadcast(bitmap), is_set, "left_semi")


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)
