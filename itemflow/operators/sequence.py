"""Global row numbers and running aggregates over data too large for a single-partition window.

Rows are range-partitioned. Each partition is processed independently and then combined with the
aggregate of all preceding partitions. Partitioning uses every ordering column, so even one very
large group is distributed evenly. The ordering columns must uniquely identify a row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from itemflow.functions.lists import int_array_literal
from itemflow.runtime import materialize_with_metrics

SLICE, PLACE = "_slice", "_place"
# `monotonically_increasing_id` stores the row offset within a partition in its lower 33 bits.
ROW_OFFSET_MASK = (1 << 33) - 1


def next_id(rows: DataFrame, column: str, default: int) -> int:
    """Return the maximum id in `column` plus one, or `default` if there are no ids."""
    return rows.agg(coalesce(F.max(column) + 1, lit(default))).first()[0]


def number_rows(
    rows: DataFrame, order_by: Sequence[str], output_col: str, start: int = 0
) -> DataFrame:
    """Add consecutive row numbers beginning at `start`."""
    partitions = _SortedPartitions(rows, order_by)
    return partitions.with_column(
        output_col, partitions.carried(count("*"), sum, start) + col(PLACE)
    )


def number_rows_within_group(
    rows: DataFrame,
    group_col: str,
    order_by: Sequence[str],
    output_col: str,
    distinct: bool = False,
) -> DataFrame:
    """Add zero-based row numbers within each non-null value of `group_col`.

    If `distinct` is true, duplicate rows are dropped in the same shuffle.
    """
    partitioned = _SortedPartitions(rows, [group_col, *order_by], distinct).rows
    preceding_partitions = _preceding_rows(Window.partitionBy(group_col).orderBy(SLICE))
    offsets = (
        partitioned.groupBy(SLICE, group_col)
        .count()
        .select(
            SLICE, group_col, F.sum("count").over(preceding_partitions).alias("_carry")
        )
        .dropna()
    )
    local_index = (
        row_number().over(Window.partitionBy(SLICE, group_col).orderBy(PLACE)) - 1
    )
    # Only a partition's first group can start in an earlier partition, so there is at most one offset per partition.
    with_offsets = partitioned.join(broadcast(offsets), [SLICE, group_col], "left")
    return with_offsets.select(
        *rows.columns, (zeroifnull("_carry") + local_index).alias(output_col)
    )


def running_total(
    rows: DataFrame,
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Add the cumulative sum of an integer `value`, including the current row and offset by `start`."""
    partitions = _SortedPartitions(rows, order_by)
    local_sum = F.sum(value).over(Window.partitionBy(SLICE).orderBy(PLACE))
    return partitions.with_column(
        output_col, partitions.carried(F.sum(value), sum, start) + local_sum
    )


def running_max_before(
    rows: DataFrame,
    order_by: Sequence[str],
    value: Column,
    output_col: str,
    start: int | None = None,
) -> DataFrame:
    """Add the maximum of `start` and an integer `value` over all preceding rows, or null if neither exists."""
    partitions = _SortedPartitions(rows, order_by)
    local_max = F.max(value).over(
        _preceding_rows(Window.partitionBy(SLICE).orderBy(PLACE))
    )
    return partitions.with_column(
        output_col, greatest(partitions.carried(F.max(value), max, start), local_max)
    )


def compute_key_ranges(
    rows: DataFrame, key: str, weight: Column, max_weight: int
) -> list[tuple[int, int]]:
    """Return the inclusive bounds of consecutive integer `key` ranges that cover all rows.

    A key is never split across ranges, so a range can exceed `max_weight` by at most one key's weight.
    """
    weights = rows.select(key, weight.alias("weight"))
    min_key, max_key, total_weight = weights.agg(
        F.min(key), F.max(key), F.sum("weight")
    ).first()
    if total_weight is None or total_weight <= max_weight:
        return [] if total_weight is None else [(min_key, max_key)]
    key_weights = weights.groupBy(key).agg(F.sum("weight").alias("weight"))
    ranges = running_total(key_weights, [key], col("weight"), "end").groupBy(
        expr(f"(end - weight) div {max_weight}")
    )
    return sorted(
        (min_key, max_key)
        for _, min_key, max_key in ranges.agg(F.min(key), F.max(key)).collect()
    )


def with_offset_row(
    rows: DataFrame,
    row_number_col: str,
    offset: int,
    columns: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add a struct of `columns` from the row whose `row_number_col` is `offset` higher, or null if there is none."""
    shifted = rows.select(
        (col(row_number_col) - offset).alias(row_number_col),
        struct(*columns).alias(output_col),
    )
    return rows.join(shifted, row_number_col, "left")


class _SortedPartitions:
    """Range-partitioned, sorted rows, materialized because recomputing would sample different range bounds."""

    def __init__(
        self, rows: DataFrame, order_by: Sequence[str], distinct: bool = False
    ):
        partitioned = rows.repartitionByRange(*order_by)
        ordered = (
            partitioned.distinct() if distinct else partitioned
        ).sortWithinPartitions(*order_by)
        row_offset = monotonically_increasing_id().bitwiseAND(ROW_OFFSET_MASK)
        indexed = ordered.withColumns({SLICE: spark_partition_id(), PLACE: row_offset})
        self.rows, metrics = materialize_with_metrics(indexed, last=F.max(SLICE))
        self._last = metrics["last"] or 0

    def carried(
        self, agg_expr: Column, combine: Callable[[list[int]], int], start: int | None
    ) -> Column:
        """Return a column that combines `start` with the aggregates of all preceding partitions."""
        partition_aggs = (
            dict(self.rows.groupBy(SLICE).agg(agg_expr).collect()) if self._last else {}
        )
        prefix_aggs = [start]
        for partition_id in range(self._last):
            non_null = [
                value
                for value in (prefix_aggs[-1], partition_aggs.get(partition_id))
                if value is not None
            ]
            prefix_aggs.append(combine(non_null) if non_null else None)
        return int_array_literal(prefix_aggs)[col(SLICE)]

    def with_column(self, name: str, value: Column) -> DataFrame:
        """Return the rows with the given column added and the internal helper columns dropped."""
        return self.rows.withColumn(name, value).drop(SLICE, PLACE)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
