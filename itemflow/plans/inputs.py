"""Input loaders shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from itemflow.backends import Embedder
from itemflow.backends.offline import precomputed_embedder
from itemflow.operators.embedding import (
    EmbeddedItems,
    embed_backlog,
    filter_valid_vectors,
)
from itemflow.sources.tables import read_catalog, read_table
from itemflow.sources.warehouse import Warehouse

ITEM_COLUMNS = ("file_seq", "item_pos", "raw_item")


def dimension(spark: SparkSession, data_dir: str) -> int:
    """Return the embedding dimension used in `data_dir`."""
    return Warehouse(spark, data_dir).dimension()


def embedder(spark: SparkSession, data_dir: str) -> Embedder:
    """Return an embedder that looks up precomputed vectors in `item_vectors`."""
    return precomputed_embedder(
        read_table(spark, data_dir, "item_vectors"), dimension(spark, data_dir)
    )


def vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the item texts that have a valid vector."""
    return filter_valid_vectors(
        read_table(spark, data_dir, "item_vectors"), dimension(spark, data_dir)
    )


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the catalog entries that have a valid vector; the others can never match."""
    return filter_valid_vectors(
        read_catalog(spark, data_dir), dimension(spark, data_dir)
    )


def load_backlog(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> EmbeddedItems:
    """Load the deduplicated `extracted_items` of files whose items all have a valid vector."""
    items = read_table(spark, data_dir, "extracted_items").select(
        *ITEM_COLUMNS, *extra_columns
    )
    return embed_backlog(items, embedder(spark, data_dir))
