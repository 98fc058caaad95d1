"""Split a corpus, in id order, into contiguous shards of nearly equal byte size.

A document's global byte offset is the running total within its range partition plus the totals of
all preceding partitions. Shard boundaries are evenly spaced over the total byte size.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    lit,
    octet_length,
    row_number,
    zeroifnull,
)

from itemflow.functions.lists import int_array_literal
from itemflow.functions.names import unique_column_name
from itemflow.llm.documents import document_key
from itemflow.llm.expressions import make_struct
from itemflow.llm.ranges import KeyRanges
from itemflow.runtime import materialize


def assign_shards(
    docs: DataFrame, shards: int, row_overhead: int = 16, name: str = "placement"
) -> DataFrame:
    """Add a struct column with `size` and the zero-based global byte `offset`, `shard` and `slot` within the shard.

    A row's size is the UTF-8 byte length of its text (0 for null) plus `row_overhead`. Each row is
    assigned to the shard containing its midpoint, so a shard deviates from the target size by at most
    the size of the largest row. A row larger than the target size can leave some shards empty.

    Null ids sort first, and rows with the same id are ordered deterministically. Duplicate rows get
    consecutive positions. Empty input produces empty output.
    """
    if shards < 1 or row_overhead < 1:
        raise ValueError("`shards` and `row_overhead` must be at least 1.")
    sort_key = document_key().withField(
        "size", zeroifnull(octet_length("text")).cast("long") + row_overhead
    )
    keys = materialize(docs.select(sort_key.alias("key")))
    ranges = KeyRanges(keys)
    totals = sorted(
        keys.groupBy(ranges.number_of(col("key")))
        .agg(F.sum("key.size"), F.count("*"))
        .collect()
    )
    byte_offsets = list(accumulate((size for _, size, _ in totals), initial=0))
    row_offsets = list(accumulate((count for _, _, count in totals), initial=0))

    def add_placement(df: DataFrame, key: Column) -> DataFrame:
        """Add the placement struct, with `slot` as a global row index that is not yet relative to the shard."""
        order_col = unique_column_name("order", df)
        range_col = unique_column_name("range", df)
        ranged = df.withColumn(order_col, key).withColumn(
            range_col, ranges.number_of(col(order_col))
        )
        running_window = (
            Window.partitionBy(range_col)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        size = col(order_col).size
        offset = (
            int_array_literal(byte_offsets)[col(range_col)]
            + F.sum(size).over(running_window)
            - size
        )
        slot = (
            int_array_literal(row_offsets)[col(range_col)]
            + row_number().over(running_window)
            - 1
        )
        ranged = ranged.repartitionById(ranges.count, range_col)
        with_offsets = ranged.withColumn(
            name, make_struct(size=size, offset=offset, slot=slot)
        )
        twice_midpoint = (col(name).offset * 2 + col(name).size).cast("decimal(20)")
        shard = call_function(
            "div", twice_midpoint * shards, lit(max(2 * byte_offsets[-1], 1))
        ).cast("int")
        return with_offsets.withColumn(name, col(name).withField("shard", shard)).drop(
            order_col, range_col
        )

    placement = col(name)
    min_slots = dict(
        add_placement(keys, col("key"))
        .groupBy(placement.shard)
        .agg(F.min(placement.slot))
        .collect()
    )
    shard_starts = int_array_literal([min_slots.get(shard) for shard in range(shards)])
    return add_placement(docs, sort_key).withColumn(
        name,
        placement.withField("slot", placement.slot - shard_starts[placement.shard]),
    )


def write_shards(
    docs: DataFrame, output_dir: str, shards: int, row_overhead: int = 16
) -> None:
    """Write the rows and their `slot` as Parquet to `shard=<n>` partitions under a new directory.

    Reading a shard's files in filename order yields its rows in slot order. Input columns named
    `shard` or `slot` are overwritten.
    """
    placement_col = unique_column_name("placement", docs)
    sharded = assign_shards(docs, shards, row_overhead, placement_col)
    df = sharded.withColumns(
        {"shard": col(placement_col).shard, "slot": col(placement_col).slot}
    ).drop(placement_col)
    df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
