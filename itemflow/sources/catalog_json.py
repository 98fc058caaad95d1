"""Read and write catalog names in the `{"items": [...]}` JSON format of single-machine installations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from itemflow.operators.sequence import number_rows

ENTRIES_PER_DOCUMENT = 1000
NAME_COLUMNS = ("raw_item_name", "processed_item_name")
DOCUMENT_SCHEMA = "items array<struct<raw_item_name: string, processed_item_name: string>>, document_no bigint"


def write_documents(
    catalog: DataFrame, folder: str, size: int = ENTRIES_PER_DOCUMENT
) -> None:
    """Write the names in `entry_id` order, one UTF-8 file for every `size` entries."""
    numbered = number_rows(
        catalog.select("entry_id", *NAME_COLUMNS), ["entry_id"], "entry_pos"
    )
    sorted_entries = sort_array(collect_list(struct("entry_pos", *NAME_COLUMNS)))
    documents = numbered.groupBy(
        expr(f"entry_pos div {size}").alias("document_no")
    ).agg(
        transform(sorted_entries, lambda entry: entry.dropFields("entry_pos")).alias(
            "items"
        )
    )
    documents.write.partitionBy("document_no").json(folder)


def read_name_files(spark: SparkSession, path: str) -> DataFrame:
    """Read installations' `.json` files as `legacy_stores` rows with null vectors, numbered in path order."""
    files = spark.read.text(
        path, wholetext=True, pathGlobFilter="*.json", recursiveFileLookup=True
    )
    documents = files.select(col("value").alias("metadata_json"), "_metadata.file_path")
    null_vectors = lit(None).cast("array<array<float>>").alias("vectors")
    numbered = number_rows(documents, ["file_path"], "store_id")
    return numbered.select("store_id", "metadata_json", null_vectors)


def read_documents(
    spark: SparkSession, folder: str, size: int = ENTRIES_PER_DOCUMENT
) -> DataFrame:
    """Read the output of `write_documents` as one row per entry, with its global position."""
    documents = spark.read.schema(DOCUMENT_SCHEMA).json(folder, mode="FAILFAST")
    entries = documents.select(
        "document_no", posexplode("items").alias("place", "entry")
    )
    entry_pos = col("document_no") * size + col("place")
    return entries.select(entry_pos.alias("entry_pos"), "document_no", "entry.*")
