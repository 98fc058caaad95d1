"""Range partitioning for processing a corpus in global order with a single shuffle of the texts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    explode,
    from_json,
    get,
    lead,
    lit,
    pmod,
    sort_array,
    spark_partition_id,
    to_json,
    when,
)

from itemflow.functions.names import unique_column_name
from itemflow.llm.documents import document_key
from itemflow.llm.expressions import let, make_struct
from itemflow.runtime import materialize, get_shuffle_partitions


class KeyRanges:
    """Contiguous key ranges of roughly equal size, one per shuffle partition.

    Spark resamples range boundaries in every job. These boundaries are computed once, from the keys
    only, so they stay consistent across passes and task retries. `keys` has a single column, `key`.
    """

    def __init__(self, keys: DataFrame):
        partitioned = keys.repartitionByRange(
            get_shuffle_partitions(keys.sparkSession), "key"
        )
        lower_bounds = partitioned.groupBy(spark_partition_id()).agg(
            F.min("key").alias("key")
        )
        bounds_json, count = lower_bounds.agg(
            to_json(sort_array(collect_list("key"))), F.count("*")
        ).first()
        self.count = max(count, 1)
        self.first_keys = from_json(
            lit(bounds_json), f"array<{keys.schema['key'].dataType.simpleString()}>"
        )

    def number_of(self, key: Column) -> Column:
        """Return the index of the range that contains `key`, using binary search."""
        steps = lit([1 << power for power in reversed(range(self.count.bit_length()))])

        def binary_search(target: Column) -> Column:
            def advance(index: Column, step: Column) -> Column:
                return when(
                    get(self.first_keys, index + step) <= target, index + step
                ).otherwise(index)

            return aggregate(steps, lit(0), advance)

        return let(key, binary_search)


def with_next_document(docs: DataFrame, **columns: str) -> DataFrame:
    """Add columns from the next document in `doc_id` order, wrapping around from the last to the first.

    Each keyword argument maps an output column to a source column. Null ids sort first, and rows
    with the same id are ordered deterministically.
    """
    key_col, assignment_col, range_col = (
        unique_column_name(prefix, docs) for prefix in ("key", "visit", "range")
    )
    ranges = KeyRanges(materialize(docs.select(document_key().alias("key"))))

    def assign_ranges(range_id: Column) -> Column:
        # Copy each range's first document to the end of the previous range so `lead` works across the boundary.
        primary = make_struct(number=range_id, guest=lit(False))
        replica = make_struct(
            number=pmod(range_id - 1, lit(ranges.count)), guest=lit(True)
        )
        is_first = col(key_col) == ranges.first_keys[range_id]
        return when(is_first, array(primary, replica)).otherwise(array(primary))

    is_replica = col(assignment_col).guest
    window_spec = Window.partitionBy(range_col).orderBy(is_replica, key_col)
    return (
        docs.withColumn(key_col, document_key())
        .withColumn(
            assignment_col, explode(let(ranges.number_of(col(key_col)), assign_ranges))
        )
        .withColumn(range_col, col(assignment_col).number)
        .repartitionById(ranges.count, range_col)
        .withColumns(
            {name: lead(column).over(window_spec) for name, column in columns.items()}
        )
        .filter(~is_replica)
        .drop(key_col, assignment_col, range_col)
    )
