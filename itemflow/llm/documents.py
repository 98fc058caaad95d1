"""Helpers for reading documents, building document keys and joining annotations back to their rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct, xxhash64

from itemflow.functions.names import unique_column_name
from itemflow.llm.expressions import make_struct
from itemflow.operators.joins import skew_safe_join


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def document_key() -> Column:
    """Return a composite key of id and text hash that identifies a document even if ids are null or reused."""
    return make_struct(doc_id=col("doc_id").cast("long"), text_hash=xxhash64("text"))


def annotate_documents(
    docs: DataFrame,
    join_key: Column,
    annotations_df: DataFrame,
    output_col: str,
    build_result: Callable[[Column], Column],
) -> DataFrame:
    """Left-join annotations to `docs` and add `build_result(annotation)` to every row as `output_col`.

    `annotations_df` must be unique on its `key` column. `annotation` is a struct of the matching row's
    other columns, or null if there is no match. Texts are not shuffled if `annotations_df` is small.
    """
    key_col = unique_column_name("key", docs)
    annotation_col = unique_column_name("found", docs)
    annotation = struct(*annotations_df.drop("key").columns)
    lookup_df = annotations_df.select(
        col("key").alias(key_col), annotation.alias(annotation_col)
    )
    joined_df = skew_safe_join(
        docs.withColumn(key_col, join_key), lookup_df, key_col, "left"
    )
    return joined_df.withColumn(output_col, build_result(col(annotation_col))).drop(
        key_col, annotation_col
    )
