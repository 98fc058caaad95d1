"""Migration of legacy single-node catalogs, each a JSON file of names and a parallel list of vectors."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    concat_ws,
    exists,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from itemflow.backends.base import Embedder
from itemflow.functions.replies import parse_catalog_names
from itemflow.functions.vectors import is_valid_vector
from itemflow.operators.catalog import reembed
from itemflow.operators.embedding import filter_valid_vectors
from itemflow.operators.learning import Learning
from itemflow.operators.matching import build_name_index
from itemflow.operators.sequence import next_id, number_rows
from itemflow.runtime import materialize
from itemflow.schemas import EMBEDDING_DIM, SIMILARITY_THRESHOLD

AUDIT_COLUMNS = ("store_id", "status", "n_names", "n_vectors")


def validate_stores(stores: DataFrame, dimension: int = EMBEDDING_DIM) -> DataFrame:
    """Validate each store and return its `AUDIT_COLUMNS`, parsed `names` and `vectors`.

    Names map to vectors by position only, so a store is 'ok' only if both lists are valid and
    have the same length. A missing list is treated as empty.
    """
    n_names = when(col("metadata_json").isNull(), 0).otherwise(array_size("names"))
    n_vectors = zeroifnull(array_size("vectors"))
    status = (
        when(n_names.isNull(), "bad_names")
        .when(n_names != n_vectors, "misaligned")
        .when(n_vectors == 0, "empty")
        .when(
            exists("vectors", lambda vector: ~is_valid_vector(vector, dimension)),
            "bad_vectors",
        )
        .otherwise("ok")
    )
    return stores.withColumn("names", parse_catalog_names("metadata_json")).select(
        "store_id",
        status.alias("status"),
        n_names.cast("long").alias("n_names"),
        n_vectors.cast("long").alias("n_vectors"),
        "names",
        "vectors",
    )


def rejected_stores(validated_stores: DataFrame) -> DataFrame:
    """Return the audit rows of stores that failed validation and so produce no entries."""
    return validated_stores.filter(col("status") != "ok").select(*AUDIT_COLUMNS)


def explode_store_entries(validated_stores: DataFrame) -> DataFrame:
    """Explode each valid store into one row per `entry_pos`, with its names and `embedding`."""
    elements = posexplode(arrays_zip("names", "vectors")).alias("entry_pos", "element")
    exploded = validated_stores.filter(col("status") == "ok").select(
        "store_id", elements
    )
    embedding = col("element.vectors").alias("embedding")
    return exploded.select("store_id", "entry_pos", "element.names.*", embedding)


def build_catalog_from_names(
    validated_stores: DataFrame, embedder: Embedder
) -> DataFrame:
    """Build a catalog in store order by re-embedding all parseable names, ignoring the stored vectors."""
    names = validated_stores.select(
        "store_id", posexplode("names").alias("entry_pos", "entry")
    )
    entries = materialize(names.select("store_id", "entry_pos", "entry.*"))
    numbered = number_rows(entries, ["store_id", "entry_pos"], "entry_id")
    return reembed(numbered.select("entry_id", *entries.columns), embedder)


def merge_stores(
    store_entries: DataFrame,
    catalog: DataFrame,
    threshold: float = SIMILARITY_THRESHOLD,
    dimension: int = EMBEDDING_DIM,
) -> tuple[DataFrame, DataFrame]:
    """Merge the output of `explode_store_entries` into the central catalog, store by store.

    Returns each store entry's `outcome` with its central catalog entry, and the newly added entries.
    """
    keyed = store_entries.withColumn("element", concat_ws(":", "store_id", "entry_pos"))
    learning = Learning(
        keyed.drop("embedding"),
        keyed.select("element", "embedding"),
        build_name_index(filter_valid_vectors(catalog, dimension)),
        key="element",
        step="store_id",
        threshold=threshold,
    )
    first_id = next_id(catalog, "entry_id", 0)
    added = number_rows(
        learning.misses(), ["store_id", "entry_pos"], "entry_id", first_id
    )
    added = added.withColumn("processed_item", col("processed_item_name"))

    def label_outcome(df: DataFrame, outcome: str) -> DataFrame:
        return df.select(
            "store_id",
            "entry_pos",
            lit(outcome).alias("outcome"),
            "entry_id",
            col("processed_item_name").alias("local_name"),
            col("processed_item").alias("central_name"),
        )

    outcomes = label_outcome(learning.hits(added), "matched").unionByName(
        label_outcome(added, "added")
    )
    return outcomes, added.select(*catalog.columns)
