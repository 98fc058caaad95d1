"""Collision-free names for temporary columns."""

from pyspark.sql import DataFrame


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a column name not used by any of the DataFrames, ignoring the case of their columns."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name
