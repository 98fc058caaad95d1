"""Helpers for array literals and array aggregation."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import collect_list, from_json, lit, sort_array, struct


def int_array_literal(values: Sequence[int | None]) -> Column:
    """Build a constant array from a single literal; `lit` would create one expression per element."""
    return from_json(lit(json.dumps(values)), "array<bigint>")


def collect_in_order(value_col: str, *order_cols: str) -> Column:
    """Aggregate a column's values into an array sorted by `order_cols`."""
    return sort_array(collect_list(struct(*order_cols, value_col)))[value_col]
